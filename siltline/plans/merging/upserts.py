"""Upsert plans for each key type, ordering and merge policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    when,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.functions.times import timestamp_to_utc_date
from siltline.jobs.loading import LoadConfig, Loader
from siltline.operators.envelopes import unwrap_documents
from siltline.operators.latest import position
from siltline.operators.rejects import accepted, is_blank
from siltline.operators.updates import rebuild_documents
from siltline.plans import feeds
from siltline.plans.workspace import Workspace
from siltline.sources.landing import (
    day_folder,
    write_to_landing,
    list_landing_days,
    read_parquet_landing,
)
from siltline.tables.spec import KeyScope, MergePolicy, TableSpec
from siltline.tables.table import Table

LOG_POSITION = ("source.ts_ms", "source.ord", "transaction.total_order")


def upsert_into_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert release changes into the stored table, ignoring changes older than the existing row.

    Returns the final table with each row labeled 'inserted', 'updated', 'kept' (an older change was ignored)
    or 'untouched'.
    """
    workspace = Workspace(spark, "upsert_into_stored")
    stored_df = feeds.read(spark, data_dir, "release_stored")
    table = workspace.bronze_from(stored_df)
    join_keys = ["ts_date", "oid"]
    with workspace.bronze_rows(
        feeds.read(spark, data_dir, "release_changes")
    ) as changes:
        table.upsert(changes)
        incoming_keys = materialize(
            changes.select(*join_keys).distinct().withColumn("contested", lit(True)),
            "contested",
        )

    is_from_feed = col("seq").isNotNull()
    outcome = (
        when(col("was_stored").isNull(), "inserted")
        .when(is_from_feed, "updated")
        .when(col("contested"), "kept")
        .otherwise("untouched")
    )
    return (
        js.with_string_fields(
            Table.open(spark, table.spec.path).read(), "values", "status"
        )
        .join(
            stored_df.select(*join_keys, lit(True).alias("was_stored")),
            join_keys,
            "left",
        )
        .join(incoming_keys, join_keys, "left")
        .select(*join_keys, "ts", "op", "status", outcome.alias("outcome"))
    )


def upsert_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redemptions in one batch per arrival date, oldest first, using last-write-wins.

    Returns the final table; `stale` flags rows where a late-arriving record overwrote a newer version.
    """
    workspace = Workspace(spark, "upsert_commit_time")
    redemptions = feeds.read(spark, data_dir, "redeem_rows").where(~is_blank("_id"))
    redemptions = redemptions.select(
        "_id", "seq", "arrived_at", "updatedAt", "status", "amount"
    )
    table = workspace.table(
        "redemption",
        key="_id",
        order_by=feeds.REDEMPTION_ORDER,
        merge_policy=MergePolicy.COMMIT_TIME,
    )
    table.create(redemptions)
    write_to_landing(redemptions, workspace.path("landing"))
    for day in list_landing_days(spark, workspace.path("landing")):
        table.upsert(
            read_parquet_landing(
                spark, day_folder(workspace.path("landing"), day), redemptions.schema
            )
        )

    last_updates = redemptions.groupBy("_id").agg(
        F.max("updatedAt").alias("last_update")
    )
    return (
        table.read()
        .join(last_updates, "_id")
        .select(
            "_id",
            timestamp_to_utc_date("arrived_at").alias("batch_date"),
            "seq",
            "updatedAt",
            "status",
            "amount",
            (~col("updatedAt").eqNullSafe(col("last_update"))).alias("stale"),
        )
    )


def upsert_global_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes into the stored releases by global key, keeping each only in its latest version's partition.

    For a release that changed partition, `moved_from` is the latest date it was previously stored under.
    """
    workspace = Workspace(spark, "upsert_global_key")
    stored_df = feeds.read(spark, data_dir, "release_stored")
    settings = {
        "key_scope": KeyScope.GLOBAL,
        "order_by": ("ts", "seq", "ts_date"),
        "keep_commits": 1,
    }
    table = workspace.bronze_from(stored_df, registered=True, **settings)
    with workspace.bronze_rows(
        feeds.read(spark, data_dir, "release_changes")
    ) as changes:
        table.upsert(changes)

    last_stored_dates = stored_df.groupBy("oid").agg(
        F.max("ts_date").alias("last_stored")
    )
    df = js.with_string_fields(spark.table(table.spec.name), "values", "status").join(
        last_stored_dates, "oid", "left"
    )
    return df.select(
        "oid",
        "ts_date",
        "ts",
        "op",
        "status",
        nullif("last_stored", "ts_date").alias("moved_from"),
    )


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest redemption per coupon code and outlet. Loading week two first must not affect the result."""
    workspace = Workspace(spark, "upsert_composite_key")
    spec = TableSpec(
        workspace.path("use"),
        key=("coupon_code", "outlet"),
        order_by=feeds.REDEMPTION_ORDER,
    )
    loader = Loader(spark, LoadConfig(spec, workspace.path("quarantine")))
    for batch in reversed(
        feeds.split_by_arrival(
            feeds.read(spark, data_dir, "redeem_rows"), date(2025, 3, 8)
        )
    ):
        loader.write(batch)
    return loader.table.read().select(
        "coupon_code", "outlet", "_id", "status", "amount", "updatedAt"
    )


def upsert_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest change per release, ordered by source log position rather than connector timestamp.

    `differs` flags releases where ordering by connector timestamp would have selected an older, redelivered change.
    """
    changes = feeds.read(spark, data_dir, "release_changes")
    table = Workspace(spark, "upsert_source_order").table(
        "release", key="msg_key", order_by=(*LOG_POSITION, "seq")
    )
    table.upsert(
        changes.select("msg_key", "seq", "op", "after", "source", "transaction")
    )

    latest_by_connector_ts = changes.groupBy("msg_key").agg(
        max_by(position(LOG_POSITION), position(feeds.DOCUMENT_ORDER)).alias(
            "clock_pick"
        )
    )
    return (
        js.with_string_fields(table.read(), "after", "status")
        .join(latest_by_connector_ts, "msg_key")
        .select(
            "msg_key",
            "seq",
            "op",
            col("source.ts_ms").alias("source_ts_ms"),
            col("source.ord").alias("source_ord"),
            "status",
            (col("clock_pick") < position(LOG_POSITION)).alias("differs"),
        )
    )


def partial_update_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild current releases by applying subsequent partial updates to their last full image."""
    rebuilt_df = rebuild_documents(feeds.read(spark, data_dir, "release_changes"))
    tags = js.array_elements(js.value_at("_document", "tags"))
    parsed_df = js.with_json_object(
        rebuilt_df,
        "_document",
        "document",
        ["status", "attempts", "note", "last_error", "tags"],
    )
    return parsed_df.select(
        "msg_key",
        js.string_at("_document", "status").alias("status"),
        js.integer_at("_document", "attempts").alias("attempts"),
        js.string_at("_document", "note").alias("note"),
        js.string_at("_document", "last_error").alias("last_error"),
        array_size(tags).alias("tag_count"),
        array_join(tags.cast("array<string>"), ",").alias("tags"),
        "updates_applied",
    )


def upsert_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted, updated and ignored per partition, assuming one release upsert per arrival date.

    All commits are simulated in a single pass, without writing them. After the first aggregation each key has
    at most one row per day, so the window partitions stay small.
    """
    changes = accepted(
        unwrap_documents(feeds.read_for_parsing(spark, data_dir, "release_changes"))
    )
    daily_key_stats = changes.groupBy(
        "ts_date", "oid", timestamp_to_utc_date("arrived_at").alias("batch_date")
    ).agg(count("*").alias("rows"), F.max("ts").alias("ts"))
    batch_window = Window.orderBy("batch_date")
    prior_commits_window = batch_window.partitionBy("ts_date", "oid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ts, stored_ts = col("ts"), col("stored_ts")
    commit_stats = (
        daily_key_stats.withColumn("stored_ts", F.max("ts").over(prior_commits_window))
        .groupBy("batch_date", "ts_date")
        .agg(
            F.sum("rows").alias("incoming_rows"),
            count_if(stored_ts.isNull()).alias("inserted"),
            count_if(ts >= stored_ts).alias("updated"),
            count_if(ts < stored_ts).alias("ignored"),
        )
    )
    return commit_stats.withColumn(
        "partition_rows", F.sum("inserted").over(batch_window.partitionBy("ts_date"))
    )
