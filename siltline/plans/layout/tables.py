"""Plans covering partition layout, catalog sync, and read consistency."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    make_date,
)

from siltline.frames import materialize, create_report_df, union_all
from siltline.functions.times import millis_to_utc_date
from siltline.jobs.inspection import document_checksums, preview, verify_reads
from siltline.operators.envelopes import with_time_partition
from siltline.plans import feeds
from siltline.plans.workspace import Workspace
from siltline.sources.day_folders import (
    FolderStyle,
    read_day_folders,
    write_day_folders,
)
from siltline.tables import catalog
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table

RANGE_FIRST = date(2025, 2, 20)
RANGE_LAST = date(2025, 2, 26)
LOCAL_PATTERN, LOCAL_ZONE = "yyyy/MM/dd", "+07:00"
LOCAL_LEVELS = ("created_year", "created_month", "created_day")


def read_back_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored releases to a table and verify, per day, that path and catalog reads match the input.

    Returns the row counts and checksums of all three reads, and raises if any of them differ.
    """
    stored_df = feeds.read(spark, data_dir, "release_stored")
    spec = (
        Workspace(spark, "read_back_verify")
        .bronze_from(stored_df, registered=True)
        .spec
    )
    path_df = Table.open(spark, spec.path).read()
    catalog_df = spark.table(spec.name)
    return verify_reads({"input": stored_df, "path": path_df, "catalog": catalog_df})


def partition_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = RANGE_FIRST,
    end_date: date = RANGE_LAST,
) -> DataFrame:
    """Write the releases in both daily partition layouts and read an inclusive date range back from each."""
    workspace = Workspace(spark, "partition_range_read")
    stored_df = feeds.read(spark, data_dir, "release_stored")
    layout_dfs = []
    for style in FolderStyle:
        write_day_folders(stored_df, workspace.path(style), "ts_date", style)
        df = read_day_folders(
            spark,
            workspace.path(style),
            stored_df.schema,
            "ts_date",
            style,
            start_date,
            end_date,
        )
        length = F.length("values").cast("bigint").alias("document_length")
        layout_dfs.append(
            df.select(lit(style.value).alias("layout"), "ts_date", "oid", "ts", length)
        )
    return union_all(layout_dfs)


def _count_rows_per_partition(
    spark: SparkSession, name: str, count_column: str
) -> DataFrame:
    """Count the rows visible through SQL in each partition currently registered in the catalog."""
    partitions = create_report_df(
        spark, list(zip(catalog.partition_names(spark, name))), "partition_name string"
    )
    counts = spark.sql(
        f"SELECT 'ts_date=' || ts_date AS partition_name, count(*) AS n FROM {name} GROUP BY ts_date"
    )
    partition_counts = partitions.join(counts, "partition_name", "left")
    return partition_counts.select(
        "partition_name", coalesce("n", lit(0)).alias(count_column)
    )


def catalog_partition_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert release changes into a registered table and sync the catalog.

    Returns each catalog partition, whether the sync added it, and its row counts via the catalog before and after.
    """
    workspace = Workspace(spark, "catalog_partition_sync")
    table = workspace.bronze_from(feeds.read(spark, data_dir, "release_stored"))
    table_name = workspace.name("release")
    catalog.publish(table.snapshot(), table_name)
    counts_before = materialize(
        _count_rows_per_partition(spark, table_name, "rows_before"), "partitions"
    )
    with workspace.bronze_rows(
        feeds.read(spark, data_dir, "release_changes")
    ) as changes:
        table.upsert(changes)
    catalog.publish(table.snapshot(), table_name)

    counts = _count_rows_per_partition(spark, table_name, "rows_after").join(
        counts_before, "partition_name", "left"
    )
    added = col("rows_before").isNull().alias("added")
    return counts.select(
        "partition_name",
        added,
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
    )


def local_time_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = LOCAL_PATTERN,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Partition current campaigns by the year/month/day of their local creation time and summarize each partition.

    `shifted` counts the campaigns whose UTC date differs from their local date.
    """
    workspace = Workspace(spark, "local_time_partitions")
    campaigns = feeds.get_current_campaigns(
        feeds.read(spark, data_dir, "campaign_changes")
    )
    dated_campaigns = campaigns.select("campaign_key", "after.*").where(
        col("created_on").isNotNull()
    )
    table = Table(
        spark,
        TableSpec(
            workspace.path("campaign"),
            workspace.name("campaign"),
            partition_by=LOCAL_LEVELS,
        ),
    )
    table.overwrite(
        with_time_partition(
            dated_campaigns, "created_on", LOCAL_LEVELS, pattern, time_zone
        )
    )

    date_parts = [col(column).cast("int").alias(column) for column in LOCAL_LEVELS]
    return (
        spark.table(table.spec.name)
        .select(
            concat_ws("/", *LOCAL_LEVELS).alias("partition_path"),
            *date_parts,
            "created_on",
        )
        .groupBy("partition_path", *LOCAL_LEVELS)
        .agg(
            count("*").alias("campaigns"),
            count_if(
                millis_to_utc_date("created_on") != make_date(*LOCAL_LEVELS)
            ).alias("shifted"),
            F.min("created_on").alias("min_created_on"),
            F.max("created_on").alias("max_created_on"),
        )
    )


def preview_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema of the stored releases and return the ten latest rows without truncation."""
    newest_first = [desc("ts"), asc("oid"), asc("ts_date")]
    preview_df = preview(feeds.read(spark, data_dir, "release_stored"), newest_first)
    return preview_df.select(
        "row_no", "oid", "ts_date", "ts", "op", col("values").alias("document")
    )


def reads_during_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshot isolation by polling the release table through the catalog during two successive upserts.

    Returns the row count and checksum per commit and day. `whole_commit` is true if every query that ran
    during the upsert saw exactly that commit's snapshot or the previous one.
    """
    workspace = Workspace(spark, "reads_during_upsert")
    table = workspace.bronze_from(
        feeds.read(spark, data_dir, "release_stored"), registered=True
    )

    def upsert(changes: DataFrame) -> int:
        with workspace.bronze_rows(changes) as staged_df:
            return table.upsert(staged_df)

    def query_daily_stats() -> frozenset[Row]:
        stats_df = (
            spark.table(table.spec.name).groupBy("ts_date").agg(*document_checksums())
        )
        return frozenset(stats_df.select("ts_date", "row_count", "checksum").collect())

    current_stats = query_daily_stats()
    report_rows = [(table.version, *row, True) for row in current_stats]
    with ThreadPoolExecutor(max_workers=1) as executor:
        for changes in feeds.split_by_arrival(
            feeds.read(spark, data_dir, "release_changes"), date(2025, 3, 2)
        ):
            future, observed = executor.submit(upsert, changes), set()
            while not future.done():
                observed.add(query_daily_stats())
            prev_stats, current_stats = current_stats, query_daily_stats()
            report_rows += [
                (future.result(), *row, observed <= {prev_stats, current_stats})
                for row in current_stats
            ]
    schema = "version int, ts_date date, row_count bigint, checksum bigint, whole_commit boolean"
    return create_report_df(spark, sorted(report_rows), schema)
