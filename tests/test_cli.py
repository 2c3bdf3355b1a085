"""End-to-end tests that run sequences of CLI commands against captured feeds."""

import json
import tomllib
from pathlib import Path

import pytest

from siltline import cli
from siltline.plans import feeds
from siltline.sources.landing import write_to_landing
from siltline.streaming import settings
from siltline.tables.table import Table
from tests.comparing import assert_rows, collect_rows

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)

    def run_command(command, exit_code=0):
        assert cli.main(command.split()) == exit_code
        return capsys.readouterr().out

    return run_command


def test_flat_table_refresh_reflects_ingest_backfill_and_purge(
    spark, run, small_feeds, tmp_path, database
):
    (tmp_path / "topics.toml").write_text(f"""
        [tables.requested]
        base_path = "{tmp_path}"
        database = "{database}"
        files = "{feeds.path(small_feeds, "request_changes")}"
        shape = "document"
        target_schema = "bronze_text"
        key = ["oid"]
        order_by = ["ts", "seq"]
        partition_by = ["ts_date"]
        """)
    requests_df = feeds.read(spark, small_feeds, "request_changes")
    write_to_landing(requests_df.where("op != 'u'"), f"{tmp_path}/landing")
    bronze_args = f"--table {database}.requested --path {tmp_path}/{database}/requested"
    layout_args = f"--layout {EXAMPLES}/request_layout.toml"
    flat_args = f"--table {database}.flat --path {tmp_path}/flat"
    refresh_command = (
        f"refresh --bronze {tmp_path}/{database}/requested {flat_args} {layout_args}"
    )

    assert (
        json.loads(run(f"ingest {tmp_path}/topics.toml"))["read"] == requests_df.count()
    )
    assert json.loads(run(f"replay {tmp_path}/topics.toml"))["recovered"] == 0
    assert json.loads(run(f"verify {bronze_args}"))["agreeing_partitions"] >= 14
    run(refresh_command)
    initial_count = spark.table(f"{database}.flat").count()
    run(
        f"backfill --landing {tmp_path}/landing {bronze_args} --first 2025-03-02 --last 2025-03-09"
    )
    run(f"purge --landing {tmp_path}/landing {bronze_args}")
    assert run(refresh_command) == run(refresh_command)

    run(
        f"flatten --source {database}.requested --table {database}.whole --path {tmp_path}/whole {layout_args}"
    )
    columns = ("ts_date", "oid", "ts", "status", "user_phone_number", "device_kind")
    assert_rows(
        spark.table(f"{database}.flat"),
        collect_rows(spark.table(f"{database}.whole"), *columns),
        *columns,
    )
    assert 0 < spark.table(f"{database}.flat").count() < initial_count


def test_reloading_landing_directory_is_idempotent(
    spark, run, small_feeds, tmp_path, database
):
    write_to_landing(
        feeds.read(spark, small_feeds, "release_changes"), f"{tmp_path}/landing"
    )
    table_args = f"--table {database}.release --path {tmp_path}/release"
    run(f"load-parquet --landing {tmp_path}/landing {table_args}")
    loaded = collect_rows(spark.table(f"{database}.release"))
    quarantined = collect_rows(
        Table.open(spark, f"{tmp_path}/release_quarantine").read(), "seq"
    )
    run(f"load-parquet --landing {tmp_path}/landing/ts=2025-03-05 {table_args}")

    assert_rows(spark.table(f"{database}.release"), loaded)
    assert not {"before", "after", "source", "updateDescription"} & set(
        spark.table(f"{database}.release").columns
    )
    assert json.loads(run(f"sync {table_args}")) == {
        "added": 0,
        "moved": 0,
        "dropped": 0,
    }
    assert "ts_date=2025-03-05" in run(
        f"expired --path {tmp_path}/release --keep-commits 1"
    )
    assert "values: map" in run(f"preview --path {tmp_path}/release --rows 1")
    run(
        f"backfill --landing {tmp_path}/landing {table_args} --first 2025-03-01 --last 2025-03-14"
    )
    assert_rows(spark.table(f"{database}.release"), loaded)
    assert_rows(
        Table.open(spark, f"{tmp_path}/release_quarantine").read(), quarantined, "seq"
    )


def test_malformed_json_lines_are_quarantined_verbatim(
    spark, run, small_feeds, tmp_path, database
):
    write_to_landing(
        feeds.read(spark, small_feeds, "request_changes"), f"{tmp_path}/landing", "json"
    )
    # Synthetic, deliberately malformed records.
    lines = ['{"seq": 1, "after": ', '{"seq": "one"}']
    (tmp_path / "landing" / "ts=2025-03-05" / "broken.json").write_text(
        "\n".join(lines)
    )
    run(
        f"load-json --landing {tmp_path}/landing --table {database}.log --path {tmp_path}/log"
    )
    quarantine_df = (
        Table.open(spark, f"{tmp_path}/log_quarantine")
        .read()
        .where("rejected_for = 'unreadable_line'")
    )
    assert_rows(quarantine_df, [(line,) for line in lines], "unreadable_line")


def test_run_passes_cli_parameters_to_plan(spark, run, small_feeds, tmp_path):
    run(
        f"run table_as_of --feeds {small_feeds} --set day=2020-01-01 --output {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()
    with pytest.raises(SystemExit, match="takes"):
        run(f"run table_as_of --feeds {small_feeds} --set hour=1")


@pytest.mark.parametrize(
    "example", sorted(path.name for path in EXAMPLES.glob("*topic*.toml"))
)
def test_example_settings_are_valid(spark, example):
    config = tomllib.loads((EXAMPLES / example).read_text())
    assert [
        ingest.name for ingest in settings.ingests_from_settings(spark, config)
    ] == list(config["tables"])
