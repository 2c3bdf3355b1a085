"""Tests that batches are staged in splittable files instead of being cached. All rows are synthetic."""

from dataclasses import replace
from operator import methodcaller
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, sha2, spark_partition_id, struct

from siltline import Table, TableSpec
from siltline.jobs.loading import LoadConfig, load_batch
from siltline.plans.ingest import recovery, streams
from siltline.plans.live import views
from siltline.session import temporary_setting
from siltline.tables import table as table_module
from tests.bulky_feeds import DAYS, disable_caching, write_bulky_feeds
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, TableSpec(str(tmp_path / "table"), key="id"))


@pytest.fixture
def bulky_feeds(spark, tmp_path, monkeypatch):
    disable_caching(spark, monkeypatch)
    return write_bulky_feeds(spark, tmp_path)


def staged_folders(table):
    return list(Path(table.spec.path).glob("_staging/*"))


def assert_latest_per_day(df):
    assert_rows(
        df, [(day.date(), "a", "sent") for day in DAYS], "ts_date", "oid", "status"
    )


def test_single_partition_batch_is_split_before_upsert(
    spark, table, tmp_path, monkeypatch
):
    original_upsert = Table.upsert
    partition_row_counts = []

    def upsert_spy(self, changes, **kwargs):
        partition_row_counts.extend(
            count
            for _, count in collect_rows(changes.groupBy(spark_partition_id()).count())
        )
        return original_upsert(self, changes, **kwargs)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    monkeypatch.setattr(table_module, "STAGED_ROW_GROUP_BYTES", 16 << 10, raising=False)
    messages_df = spark.range(8000, numPartitions=1).withColumn(
        "text", sha2(col("id").cast("string"), 512)
    )
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        load_batch(messages_df, LoadConfig(table.spec, str(tmp_path / "quarantine")))
    assert sum(partition_row_counts) == 8000 and max(partition_row_counts) < 2000
    assert_rows(table.read(), collect_rows(messages_df))
    assert not staged_folders(table)


def test_staged_files_are_removed_after_failure(spark, table):
    with pytest.raises(OSError), table.staged(spark.range(3)):
        assert staged_folders(table)
        raise OSError("storage is down")
    with pytest.raises(PySparkException), table.staged(
        spark.range(3).selectExpr("1 DIV id AS id")
    ):
        pass
    assert not staged_folders(table)


def test_staged_files_expire_on_next_commit(spark, table):
    with table.staged(spark.range(3)) as staged_df:
        assert table.expired_paths() == []
        table.upsert(staged_df)
        assert [Path(path).name for path in table.expired_paths()] == [
            path.name for path in staged_folders(table)
        ]


def test_unsupported_parquet_types_are_allowed_before_target_schema_is_applied(
    spark, table, tmp_path
):
    load_config = LoadConfig(
        table.spec, str(tmp_path / "quarantine"), target_schema=spark.range(0).schema
    )
    for column in (lit(None), struct()):
        load_batch(
            spark.range(2),
            replace(
                load_config, transforms=[methodcaller("withColumn", "extra", column)]
            ),
        )
        assert_rows(table.read(), [(0,), (1,)])


def test_multi_table_ingest_resumes_after_failure_without_caching(spark, bulky_feeds):
    assert_rows(
        recovery.multi_table_failure_restart(spark, bulky_feeds),
        [
            (1, "release", "ok", 12, 3, 3),
            (1, "requested", "failed", 8, 2, 2),
            (2, "release", "ok", 0, 3, 3),
            (2, "requested", "ok", 4, 3, 3),
        ],
    )


def test_multiple_tables_are_ingested_without_caching(spark, bulky_feeds):
    expected = [
        (name, day.date(), "a", "sent")
        for name in ("release", "requested")
        for day in DAYS
    ]
    result_df = streams.multi_table_stream_ingest(spark, bulky_feeds)
    assert_rows(result_df, expected, "table_name", "ts_date", "oid", "status")


def test_stream_is_flattened_without_caching(spark, bulky_feeds):
    assert_latest_per_day(streams.release_stream_to_flat(spark, bulky_feeds))


def test_change_log_is_deduplicated_without_caching(spark, bulky_feeds):
    change_log_df = views.stream_dedup_changes(spark, bulky_feeds)
    assert_rows(change_log_df, [(seq,) for seq in (0, 1, 3, 4, 5, 7, 8, 9, 11)], "seq")


def test_progress_is_reported_without_caching(spark, bulky_feeds):
    batches_by_table = streams.live_ingest_progress(spark, bulky_feeds).groupBy(
        "table_name"
    )
    totals_df = batches_by_table.agg(
        F.sum("rows_read"), F.sum("rows_rejected"), max_by("backlog", "batch")
    )
    assert_rows(totals_df, [("release", 12, 3, 0), ("requested", 12, 3, 0)])
