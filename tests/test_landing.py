"""Tests for loading landing directories from any file system."""

from datetime import date

from siltline import Table
from siltline.jobs import bronze
from siltline.jobs.bronze import backfill, load_parquet_landing
from siltline.plans import feeds
from siltline.sources.landing import write_to_landing
from tests.comparing import assert_rows, create_df


def test_storage_options_apply_to_file_and_catalog_access(
    spark, small_feeds, tmp_path, database
):
    write_to_landing(
        feeds.read(spark, small_feeds, "release_changes"), f"{tmp_path}/landing"
    )
    storage_options = {"fs.viewfs.mounttable.lake.link./data": tmp_path.as_uri()}
    root = "viewfs://lake/data"
    table = load_parquet_landing(
        spark,
        f"{root}/landing",
        f"{database}.release",
        f"{root}/release",
        storage_options,
    )
    assert spark.table(f"{database}.release").count() == table.read().count() > 0


def test_empty_landing_area_creates_empty_table(spark, small_feeds, tmp_path, database):
    changes_df = feeds.read(spark, small_feeds, "release_changes").limit(0)
    write_to_landing(changes_df, f"{tmp_path}/landing")
    load_parquet_landing(
        spark,
        f"{tmp_path}/landing",
        f"{database}.t",
        f"{tmp_path}/t",
        schema=changes_df.schema,
    )
    assert spark.table(f"{database}.t").isEmpty()


def test_daily_partitions_load_in_batches_and_backfill_quarantines_rejects(
    spark, tmp_path, database, monkeypatch
):
    def create_changes_df(*rows):
        # Synthetic changes with event date 1970-01-01, each arriving `seq` days later.
        df = create_df(spark, "seq bigint, ts_ms bigint, after string", rows)
        return df.selectExpr(
            "*",
            "after AS before",
            "'u' AS op",
            "timestamp_seconds(seq * 86400) AS arrived_at",
        )

    document = '{"_id": {"$oid": "a"}}'
    write_to_landing(
        create_changes_df((1, 9, document), (2, 8, document), (2, 8, document)),
        f"{tmp_path}/landing",
    )
    monkeypatch.setattr(bronze, "RUN_BYTES", 1)
    table = load_parquet_landing(
        spark, f"{tmp_path}/landing", f"{database}.t", f"{tmp_path}/t"
    )
    assert table.version == 2
    assert_rows(table.read(), [(1,)], "seq")

    backfill(
        table,
        create_changes_df((3, 7, document), (4, 7, "{")),
        date(1970, 1, 1),
        date(1970, 1, 1),
    )
    assert_rows(table.read(), [(3,)], "seq")
    assert_rows(
        Table.open(spark, f"{tmp_path}/t_quarantine").read(),
        [(4, "bad_document")],
        "seq",
        "rejected_for",
    )
