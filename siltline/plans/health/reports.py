"""Exact health and data quality reports for the source feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline_outer,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from siltline.functions import json_values as js
from siltline.functions.patching import REMOVE, SET
from siltline.functions.times import (
    MINUTE_MS,
    period_index,
    millis_to_utc_date,
    timestamp_to_utc_date,
)
from siltline.operators.avro_frames import decode_frames
from siltline.operators.envelopes import decode_json, is_delete, unwrap_documents
from siltline.operators.history import Histories, running_max, nearest_non_null
from siltline.operators.latest import get_latest_records, oldest
from siltline.operators.rejects import REJECTED, accepted
from siltline.operators.updates import with_edits
from siltline.plans import feeds
from siltline.sources.avro_schemas import read_schema_file
from siltline.sources.registry import registered_versions

RUN_INTERVAL_MS = 2 * MINUTE_MS


def _count_distinct_with_nulls(*columns: Column | str) -> Column:
    """Count distinct combinations of the columns, including those that contain nulls."""
    return count_distinct(struct(*columns))


def op_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and record keys per feed, change date and operation, with each operation's daily share."""
    ts_date = millis_to_utc_date("ts_ms").alias("ts_date")
    changes = feeds.union_feeds(
        spark, data_dir, feeds.ENVELOPE_FEEDS, ts_date, "op", "seq", "record_key"
    )
    counts = changes.groupBy("feed", "ts_date", "op").agg(
        count_distinct("seq").alias("messages"),
        count_distinct("record_key").alias("record_keys"),
    )
    return counts.withColumn(
        "share",
        col("messages") / F.sum("messages").over(Window.partitionBy("feed", "ts_date")),
    )


def source_metadata_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message count, time range and capture lag per connector version, collection and snapshot phase."""
    source_cols = ["source.connector", "source.version", "source.db", "source_object"]
    snapshot = coalesce("source.snapshot", lit("false")).alias("snapshot")
    timestamp_cols = ["ts_ms", col("source.ts_ms").alias("source_ts_ms")]
    changes = feeds.union_feeds(
        spark,
        data_dir,
        feeds.ENVELOPE_FEEDS,
        *source_cols,
        snapshot,
        "seq",
        *timestamp_cols,
    )
    return (
        changes.distinct()
        .groupBy("connector", "version", "db", "source_object", "snapshot")
        .agg(
            count("*").alias("messages"),
            F.min("source_ts_ms").alias("first_source_ts_ms"),
            F.max("source_ts_ms").alias("last_source_ts_ms"),
            F.max(col("ts_ms") - col("source_ts_ms")).alias("max_capture_lag_ms"),
        )
    )


def update_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and documents in which each field path is set, removed or truncated."""
    changes = feeds.union_feeds(
        spark, data_dir, feeds.DOCUMENT_FEEDS, "seq", "msg_key", "updateDescription"
    )
    updates = changes.where(col("updateDescription").isNotNull())
    # A plain inline would make Catalyst compute the edits a second time to filter out empty arrays.
    edits = (
        with_edits(updates)
        .select("feed", "seq", "msg_key", inline_outer("edits"))
        .dropna(subset="path")
    )
    action = (
        when(col("action") == SET, "set")
        .when(col("action") == REMOVE, "removed")
        .otherwise("truncated")
    )
    return edits.groupBy("feed", action.alias("action"), "path").agg(
        count_distinct("seq").alias("messages"),
        count_distinct("msg_key").alias("documents"),
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group release and request changes by transaction; `gapless` is false when events are missing."""
    transaction_cols = [
        col("transaction.id").alias("transaction_id"),
        "transaction.total_order",
    ]
    events = feeds.union_feeds(
        spark,
        data_dir,
        feeds.DOCUMENT_FEEDS,
        *transaction_cols,
        "msg_key",
        "arrived_at",
    )
    event_count = count_distinct("total_order")
    max_order = F.max("total_order")
    gapless = coalesce(
        (F.min("total_order") == 1) & (max_order == event_count), lit(False)
    )
    return (
        events.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            event_count.alias("event_count"),
            max_order.alias("max_order"),
            gapless.alias("gapless"),
            *[
                count_distinct(when(col("feed") == feed, col("msg_key"))).alias(
                    f"{feed}_documents"
                )
                for feed in feeds.DOCUMENT_FEEDS
            ],
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def cross_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases stored in multiple date partitions, which readers would count more than once."""
    releases = js.with_string_fields(
        feeds.read(spark, data_dir, "release_stored"), "values", "status"
    )
    return (
        releases.groupBy("oid")
        .agg(
            count("*").alias("partition_count"),
            F.min("ts_date").alias("first_date"),
            F.max("ts_date").alias("last_date"),
            min_by("status", "ts_date").alias("first_status"),
            max_by("status", "ts_date").alias("last_status"),
            max_by(is_delete(), "ts_date").alias("ends_deleted"),
        )
        .where(col("partition_count") > 1)
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per feed and change date, broken down by the stage that introduced them.

    A row may be stored twice, a message resent with a new `seq`, or a change reread from the
    database log with a new connector timestamp.
    """
    log_position_cols = [col("source.ts_ms").alias("source_ts_ms"), "source.ord"]
    deliveries = feeds.union_feeds(
        spark,
        data_dir,
        feeds.DOCUMENT_FEEDS,
        "msg_key",
        *log_position_cols,
        "ts_ms",
        "seq",
    )
    change_key = ["msg_key", "source_ts_ms", "ord"]
    change_count = _count_distinct_with_nulls(*change_key)
    emission_count = _count_distinct_with_nulls(*change_key, "ts_ms")
    message_count = count_distinct("seq")
    return deliveries.groupBy(
        "feed", millis_to_utc_date("source_ts_ms").alias("source_date")
    ).agg(
        count("*").alias("row_count"),
        change_count.alias("changes"),
        (count("*") - message_count).alias("repeated_rows"),
        (message_count - emission_count).alias("resent_messages"),
        (emission_count - change_count).alias("reread_changes"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release changes per arrival date that are out of order for their key or target an earlier partition."""
    changes = feeds.read(spark, data_dir, "release_changes")
    messages = changes.select(
        "msg_key",
        "seq",
        "ts_ms",
        timestamp_to_utc_date("arrived_at").alias("arrival_date"),
    ).distinct()
    with_max_ts = (
        Histories.of(messages, ["msg_key"], ["seq"])
        .look_back(newest_ms=running_max(col("ts_ms")))
        .rows()
    )
    lateness_ms = when(col("ts_ms") < col("newest_ms"), col("newest_ms") - col("ts_ms"))
    past_partition_date = when(
        millis_to_utc_date("ts_ms") < col("arrival_date"), millis_to_utc_date("ts_ms")
    )
    return with_max_ts.groupBy("arrival_date").agg(
        count("*").alias("messages"),
        count_if(col("ts_ms").isNull()).alias("no_time"),
        count(lateness_ms).alias("out_of_order"),
        F.max(lateness_ms).alias("max_behind_ms"),
        count(past_partition_date).alias("past_partition"),
        count_distinct(past_partition_date).alias("reopened_partitions"),
    )


def campaign_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign changes inconsistent with the previous change in the database log, a sign of lost events.

    The issue is 'no_start' for an update or delete with no prior event, 'mismatch' if its before image differs from
    the previous after image, and 'created_twice' for a create of a campaign that already exists.
    """
    changes = feeds.read(spark, data_dir, "campaign_changes")
    log_events = changes.select(
        "campaign_key", "source.file", "source.pos", "seq", "op", "before", "after"
    )
    deduplicated = oldest(log_events, ["campaign_key", "file", "pos"], ["seq"])
    histories = Histories.of(deduplicated, ["campaign_key"], ["file", "pos"])
    op, previous = col("op"), col("previous")
    issue = (
        when(op.isin("u", "d") & previous.isNull(), "no_start")
        .when(
            op.isin("u", "d") & ~col("before").eqNullSafe(previous["after"]), "mismatch"
        )
        .when(
            (op == "c") & previous.isNotNull() & ~is_delete(previous["op"]),
            "created_twice",
        )
    )
    return (
        histories.look_back(previous=nearest_non_null(struct("seq", "op", "after")))
        .rows()
        .select(
            "seq",
            "campaign_key",
            "op",
            issue.alias("issue"),
            previous["seq"].alias("previous_seq"),
        )
        .where(col("issue").isNotNull())
    )


def redeem_feeds_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON and flat redemption feeds, returning mismatches with the values from each feed."""
    messages = feeds.read_for_parsing(spark, data_dir, "redeem_messages")
    envelopes = decode_json(
        messages, read_schema_file("document_envelope"), open_payload=False
    )
    changes = accepted(
        unwrap_documents(envelopes.select("seq", "op", "ts_ms", "before", "after"))
    )
    json_redemptions = js.with_json_object(
        get_latest_records(changes, ["oid"], ["ts", "seq"]), "document", "values"
    ).select(
        "oid",
        is_delete().alias("deleted"),
        js.string_at("document", "status").alias("message_status"),
        js.integer_at("document", "amount").alias("message_amount"),
    )
    flat_redemptions = feeds.get_current_redemptions(
        feeds.read(spark, data_dir, "redeem_rows")
    ).select(
        col("_id").alias("oid"),
        lit(True).alias("in_rows"),
        col("status").alias("row_status"),
        col("amount").alias("row_amount"),
    )
    values_match = expr(
        "message_status <=> row_status AND message_amount <=> row_amount"
    )
    finding = (
        when(col("deleted"), when(col("in_rows"), "deleted_but_present"))
        .when(col("in_rows").isNull(), "only_messages")
        .when(col("deleted").isNull(), "only_rows")
        .when(~values_match, "different")
    )
    return (
        json_redemptions.join(flat_redemptions, "oid", "full")
        .select(
            "oid",
            finding.alias("finding"),
            "message_status",
            "row_status",
            "message_amount",
            "row_amount",
        )
        .where(col("finding").isNotNull())
    )


def frame_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and undecodable binary redemption messages per arrival date and writer schema version.

    This shows the adoption of a new schema and when an old one can be retired. Messages that do not reference a
    registered schema have a null `writer_version`.
    """
    versions = registered_versions(
        spark, feeds.path(data_dir, "schema_versions"), "redeem_frames"
    )
    frames = decode_frames(
        feeds.read(spark, data_dir, "redeem_frames").distinct(), versions
    )
    return frames.groupBy(
        timestamp_to_utc_date("arrived_at").alias("arrival_date"), "writer_version"
    ).agg(count("*").alias("messages"), count(REJECTED).alias("unreadable"))


def scheduled_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the release messages each run of a two-minute schedule would read and the partitions it would rewrite."""
    run_at = timestamp_millis(
        (period_index(unix_millis("arrived_at"), RUN_INTERVAL_MS) + 1) * RUN_INTERVAL_MS
    )
    messages = feeds.read(spark, data_dir, "release_changes").select(
        run_at.alias("run_at"),
        "seq",
        "msg_key",
        millis_to_utc_date("ts_ms").alias("ts_date"),
    )
    runs = messages.groupBy("run_at").agg(
        count_distinct("seq").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count_distinct("msg_key").alias("documents"),
        count_distinct("ts_date").alias("partitions_touched"),
        F.min("ts_date").alias("oldest_partition"),
    )
    # An unpartitioned window is safe here: the schedule has 720 runs a day regardless of message volume.
    return runs.withColumn(
        "messages_so_far", F.sum("messages").over(Window.orderBy("run_at"))
    )
