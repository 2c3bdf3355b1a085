"""Tests for catalog sync and for querying tables by their catalog name."""

from itertools import groupby

import pytest

from siltline import Table, TableSpec
from siltline.tables import catalog
from tests.comparing import assert_rows, create_df, collect_rows

COLUMNS = "day string, id string, ts bigint, op string"


@pytest.fixture
def name(database):
    return f"{database}.items"


def test_sync_adds_moves_and_drops_partitions_idempotently(spark, tmp_path, name):
    table = Table(
        spark,
        TableSpec(
            str(tmp_path),
            key="id",
            order_by="ts",
            partition_by="day",
            key_scope="global",
        ),
    )
    table.upsert(
        create_df(
            spark,
            COLUMNS,
            [("d1", "a", 1, "c"), ("it's 50%/x", "b", 1, "c"), ("d3", "c", 1, "c")],
        )
    )
    catalog.sync(table.snapshot(), name)
    table.upsert(
        create_df(spark, COLUMNS, [("it's 50%/x", "a", 2, "u"), ("d4", "d", 2, "c")])
    )

    result = catalog.sync(table.snapshot(), name)
    assert result == catalog.SyncResult(
        added=[("d4",)], moved=[("it's 50%/x",)], dropped=[("d1",)]
    )
    assert catalog.sync(table.snapshot(), name) == catalog.SyncResult()
    assert_rows(
        spark.table(name),
        [("a", "it's 50%/x"), ("b", "it's 50%/x"), ("c", "d3"), ("d", "d4")],
        "id",
        "day",
    )
    assert catalog.partition_names(spark, name) == [
        "day=d3",
        "day=d4",
        "day=it%27s 50%25%2Fx",
    ]


def test_readers_never_see_partial_commits(spark, tmp_path, name, monkeypatch):
    table = Table(spark, TableSpec(str(tmp_path), name, key="id", partition_by="day"))
    states = []
    run_sql = spark.sql

    def upsert(size_type, size, days):
        table.upsert(
            create_df(
                spark,
                f"day string, id string, size {size_type}",
                [(day, "a", size) for day in days],
            )
        )

    def run_and_record_state(statement):
        result = run_sql(statement)
        if not statement.startswith(("SHOW", "DESCRIBE")):
            states.append(
                tuple(
                    size
                    for _, size in sorted(
                        collect_rows(spark.table(name), "day", "size")
                    )
                )
            )
        return result

    upsert("int", 1, "xyz")
    monkeypatch.setattr(spark, "sql", run_and_record_state)
    for commit in [("int", 2, "xyz"), ("int", 3, "xy"), ("string", "XL", "yz")]:
        upsert(*commit)
    expected_states = [(1, 1, 1), (2, 2, 2), (3, 3, 2), ("3", "XL", "XL")]
    assert [state for state, _ in groupby(states)] == expected_states


def test_null_partition_stays_in_sync_across_commits(spark, tmp_path, name):
    table = Table(
        spark, TableSpec(str(tmp_path), name, "id", "ts", "day", key_scope="global")
    )
    for row in [(None, "a", 1, "c"), (None, "a", 2, "u"), ("d1", "a", 3, "u")]:
        table.upsert(create_df(spark, COLUMNS, [row]))
        assert_rows(spark.table(name), [row], "day", "id", "ts", "op")


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_new_and_widened_columns_sync_to_catalog(spark, tmp_path, name, partition_by):
    table = Table(
        spark,
        TableSpec(str(tmp_path / "a table"), name, key="id", partition_by=partition_by),
    )
    table.upsert(create_df(spark, "day string, id string", [("d1", "a")]))
    table.upsert(create_df(spark, "day string, id string, size int", [("d2", "b", 4)]))
    assert_rows(spark.table(name), [("a", None), ("b", 4)], "id", "size")
    table.upsert(
        create_df(spark, "day string, id string, size string", [("d3", "c", "XL")])
    )
    assert_rows(spark.table(name), [("a", None), ("b", "4"), ("c", "XL")], "id", "size")


def test_hard_deleted_rows_are_hidden_and_not_restored_by_stale_updates(
    spark, tmp_path, name
):
    table = Table(
        spark,
        TableSpec(str(tmp_path), name, key="id", order_by="ts", delete_policy="hard"),
    )
    table.upsert(create_df(spark, COLUMNS, [("d1", "a", 5, "d"), ("d1", "b", 5, "d")]))
    table.upsert(create_df(spark, COLUMNS, [("d1", "a", 4, "u"), ("d1", "b", 6, "c")]))
    assert_rows(spark.table(name), [("d1", "b", 6, "c")])


def test_create_rejects_name_used_by_another_table(spark, tmp_path, name):
    empty_df = create_df(spark, COLUMNS, [])
    Table(spark, TableSpec(str(tmp_path / "first"), name)).create(empty_df)
    assert spark.table(name).count() == 0
    with pytest.raises(ValueError, match="belongs to another table"):
        Table(spark, TableSpec(str(tmp_path / "second"), name)).create(empty_df)
