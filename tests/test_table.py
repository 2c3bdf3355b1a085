"""Tests for upserts, deletes, schema evolution and failure handling in keyed tables, using small synthetic datasets."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error

from siltline import DeletePolicy, KeyScope, MergePolicy, Table, TableSpec
from siltline.session import temporary_setting
from siltline.tables import table as table_module
from siltline.tables.manifest import BatchId, partition_of
from siltline.tables.spec import check_disjoint
from tests.comparing import assert_rows, create_df
from tests.plain import group_rows, nulls_first_key

COLUMNS = "day string, id string, ts bigint, seq bigint, op string, note string"


@pytest.fixture
def changes(spark):
    return lambda *rows: create_df(spark, COLUMNS, rows)


@pytest.fixture
def make_table(spark, tmp_path):
    def create_table(**overrides):
        defaults = {"key": "id", "order_by": ("ts", "seq"), "partition_by": "day"}
        return Table(spark, TableSpec(str(tmp_path / "table"), **defaults | overrides))

    return create_table


def random_batches():
    """Generate three batches with a hot key, duplicate rows, and null keys, timestamps and operations."""
    choice = random.Random(7).choice
    keys = ["hot"] * 8 + [None, "", "null", *"abcdefghijklm"]
    rows = [
        (
            choice(["d1", "d2", "a/b =%"]),
            choice(keys),
            choice([None, *range(5)]),
            i,
            choice([*"cuud", None]),
            f"note {i}",
        )
        for i in range(120)
    ]
    return [[choice(rows) for _ in range(50)] for _ in range(3)]


def reference_merge(batches, spec):
    def sort_key(indexed_row):
        batch_idx, (_, _, ts, seq, _, _) = indexed_row
        return nulls_first_key(
            batch_idx if spec.merge_policy is MergePolicy.COMMIT_TIME else 0, ts, seq
        )

    key_slice = slice(1, 2) if spec.key_scope is KeyScope.GLOBAL else slice(0, 2)
    sorted_rows = sorted(
        ((batch_idx, row) for batch_idx, batch in enumerate(batches) for row in batch),
        key=sort_key,
    )
    for versions in group_rows(
        (row for _, row in sorted_rows), lambda row: row[key_slice]
    ).values():
        latest = versions[-1]
        upserts = [row for row in versions if row[4] != "d"]
        if spec.delete_policy is DeletePolicy.SOFT:
            yield *latest[:4], upserts[-1][5] if upserts else None, latest[4] == "d"
        elif spec.delete_policy is DeletePolicy.KEEP or latest[4] != "d":
            yield *latest[:4], latest[5]


@pytest.mark.parametrize("key_scope", KeyScope)
@pytest.mark.parametrize("merge_policy", MergePolicy)
@pytest.mark.parametrize("delete_policy", DeletePolicy)
def test_upserts_match_reference_merge(
    make_table, changes, monkeypatch, key_scope, merge_policy, delete_policy
):
    table = make_table(
        key_scope=key_scope, merge_policy=merge_policy, delete_policy=delete_policy
    )
    first_batch, second_batch, third_batch = batches = random_batches()
    table.upsert(changes(*first_batch))
    table.upsert(changes(*second_batch))
    monkeypatch.setattr(table_module, "LARGE_STORED_BYTES", 0)
    table.upsert(changes(*third_batch))

    flag_cols = ["_deleted"] if delete_policy is DeletePolicy.SOFT else []
    assert_rows(
        table.read(),
        reference_merge(batches, table.spec),
        "day",
        "id",
        "ts",
        "seq",
        "note",
        *flag_cols,
    )


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshot_isolation(
    make_table, changes
):
    table = make_table()
    table.upsert(
        changes(
            ("d1", "a", 1, 1, "c", "old"),
            ("d2", "b", 1, 2, "c", "old"),
            ("d2", "c", 1, 3, "c", "old"),
        )
    )
    snapshot_df = table.read()
    partitions_before = table.snapshot().manifest.partitions
    table.upsert(changes(("d2", "b", 2, 4, "u", "new")))

    assert table.snapshot().manifest.partitions["d1",] == partitions_before["d1",]
    assert list(map(partition_of, table.snapshot().folders_since(1))) == [("d2",)]
    assert_rows(table.snapshot().changes(after=1), [("b", "new")], "id", "note")
    assert_rows(snapshot_df, [("old",)] * 3, "note")


def test_upsert_prefers_incoming_row_on_ordering_tie(make_table, changes):
    table = make_table(order_by="ts")
    table.upsert(changes(("d1", "a", 1, 9, "c", "stored")))
    table.upsert(changes(("d1", "a", 1, 1, "u", "change")))
    assert_rows(table.read(), [("change",)], "note")


def test_append_skips_duplicate_batches_per_writer(make_table, changes):
    table = make_table(key=(), order_by=())
    df = changes(("d1", "a", 1, 1, "c", None))
    batch_ids = [BatchId("one", 0), BatchId("one", 0), BatchId("other", 0)]
    assert [table.append(df, batch=batch_id) for batch_id in batch_ids] == [1, 1, 2]
    assert table.read().count() == 2


def test_failed_write_preserves_last_commit_and_leaves_no_orphan_files(
    make_table, changes, tmp_path
):
    table = make_table()
    table.upsert(changes(("d1", "a", 1, 1, "c", "kept")))
    error_expr = raise_error(lit("lost")).cast("string")
    with pytest.raises(PySparkException):
        table.upsert(
            changes(("d1", "a", 2, 2, "u", None)).withColumn("note", error_expr)
        )
    assert_rows(table.read(), [("kept",)], "note")
    assert len(list((tmp_path / "table").glob("_data/*"))) == 1


def test_rejects_conflicting_commit_of_same_version(make_table, changes):
    table = make_table()
    table.upsert(changes(("d1", "a", 1, 1, "c", None)))
    with pytest.raises(FileExistsError):
        table.snapshot().manifest.save(table.storage)


def test_schema_evolution_adds_and_widens_columns_without_data_loss_or_rewrites(
    spark, make_table
):
    table = make_table(order_by=())
    table.upsert(
        create_df(
            spark,
            "day string, id string, size int, gone boolean",
            [("d1", "a", 5, True)],
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(
        create_df(
            spark, "day string, id string, size string, new int", [("d2", "b", "XL", 1)]
        )
    )
    assert_rows(
        table.read(), [("d1", "a", "5", True, None), ("d2", "b", "XL", None, 1)]
    )
    assert files_before < set(table.read().inputFiles())


def test_delete_keys_drops_empty_partitions_and_is_idempotent(
    spark, make_table, changes
):
    table = make_table()
    table.upsert(
        changes(
            ("d1", "a", 1, 1, "c", None),
            ("d2", "a", 2, 2, "u", None),
            (None, "b", 2, 3, "c", None),
        )
    )
    keys_df = create_df(spark, "id string", [("a",), ("a",), ("unknown",)])
    assert table.delete_keys(keys_df) == table.delete_keys(keys_df) == 2
    assert list(table.snapshot().manifest.partitions) == [(None,)]


def test_overwrite_rejects_rows_outside_target_partitions(make_table, changes):
    table = make_table()
    table.upsert(changes(("d1", "a", 1, 1, "c", None)))
    with pytest.raises(ValueError, match="does not cover"):
        table.overwrite(
            changes(("d1", "b", 1, 2, "c", None)),
            partitions=lambda partition: partition == ("d2",),
        )


def test_cleanup_removes_only_expired_paths_written_by_current_run(
    make_table, changes, monkeypatch
):
    table = make_table(keep_commits=1)
    table.upsert(changes(("d1", "a", 1, 1, "c", None)))
    (prior_run_dir,) = table.snapshot().manifest.folders
    monkeypatch.setattr(table_module, "_written_in_this_run", set())
    table.upsert(changes(("d1", "a", 2, 2, "u", None)))
    (current_run_dir,) = table.snapshot().manifest.folders
    table.upsert(changes(("d1", "a", 3, 3, "u", None)))
    assert not table.storage.exists(current_run_dir)
    assert table.expired_paths() == [
        table.storage.locate(name)
        for name in (prior_run_dir, "_manifests/00000001.json")
    ]


def test_delete_keys_on_reopened_table_purges_partition_files(
    spark, make_table, changes
):
    path = make_table().spec.path
    make_table().upsert(
        changes(("d1", "a", 1, 1, "c", None), ("d2", "b", 1, 2, "c", None))
    )
    Table.open(spark, path, keep_commits=1).delete_keys(
        create_df(spark, "id string", [("a",)])
    )
    assert [folder.name for folder in Path(path).glob("_data/*/day=*")] == ["day=d2"]


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(
    spark, make_table, changes
):
    table = make_table()
    for seq in (1, 2):
        table.upsert(changes(("d1", "a", 1, seq, "u", None)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.spec.path)


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_small_upsert_rewrites_only_affected_key_range(
    spark, make_table, database, monkeypatch, key_type
):
    def make_batch(keys, ts):
        return create_df(spark, "id bigint, ts bigint", [(key, ts) for key in keys]).to(
            schema
        )

    schema = create_df(spark, f"id {key_type}, ts bigint", []).schema
    table = make_table(name=f"{database}.t", partition_by=(), order_by="ts")
    table.upsert(make_batch([None, -5, *range(1000, 3000)], 1))
    with monkeypatch.context() as patch:
        patch.setattr(
            table_module,
            "KEY_RANGE_BYTES",
            sum(table.snapshot().manifest.folders.values()) / 8,
        )
        table.upsert(make_batch([1000], 2))
    folders_before = set(table.snapshot().manifest.folders)
    table.upsert(make_batch([2999, 3000], 3))

    assert len(folders_before) == 8
    assert len(folders_before - set(table.snapshot().manifest.folders)) == 1
    expected = dict.fromkeys([None, -5, *range(1000, 3000)], 1) | {
        1000: 2,
        2999: 3,
        3000: 3,
    }
    assert_rows(
        spark.table(table.spec.name).withColumn("id", col("id").cast("bigint")),
        expected.items(),
    )


def test_bare_folder_style_supports_upsert_catalog_registration_and_read(
    spark, make_table, changes, database
):
    table = make_table(
        name=f"{database}.t", partition_by=("day", "ts"), folder_style="bare"
    )
    rows = [
        ("2025-03-01", "a", 1, 1, "c", "old"),
        ("a/b =%+é", "b", None, 2, "c", None),
    ]
    table.upsert(changes(*rows))
    table.upsert(changes(("2025-03-01", "a", 1, 3, "u", "new")))
    assert list(Path(table.spec.path).glob("_data/*/2025-03-01/1/*.parquet"))
    for result_df in (
        Table.open(spark, table.spec.path).read(),
        spark.table(table.spec.name),
    ):
        assert_rows(result_df, [("2025-03-01", "a", 1, 3, "u", "new"), rows[1]])


def test_upsert_with_many_tasks_writes_one_file_per_partition(
    spark, make_table, changes, monkeypatch
):
    monkeypatch.setattr(table_module, "MANY_TASKS", 2)
    table = make_table()
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        table.upsert(
            changes(*[(f"d{n % 20}", str(n), 1, n, "c", None) for n in range(400)])
        )
    assert len(list(Path(table.spec.path).rglob("*.parquet"))) == 20


def test_rejects_missing_columns_and_mismatched_settings(make_table, changes):
    with pytest.raises(ValueError, match="order_by column 'source.pos'"):
        make_table(order_by="source.pos").upsert(changes())
    make_table().create(changes())
    with pytest.raises(ValueError, match="other settings"):
        make_table(key="note").upsert(changes())


@pytest.mark.parametrize(
    "paths",
    [("/a", "/a/b"), ("file:/lake/a", "/lake/x/../a/"), ("s3a://b", "s3a://b/t")],
)
def test_rejects_overlapping_paths(paths):
    check_disjoint(["/lake/a", "/lake/a-b", "s3a://lake/a"])
    with pytest.raises(ValueError, match="overlap"):
        check_disjoint(paths)
