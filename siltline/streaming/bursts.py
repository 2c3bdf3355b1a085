"""Sessionize change events to detect bursts on a single document, such as retry loops."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from siltline.frames import persisted
from siltline.functions.times import DAY_MS, MINUTE_MS, millis_to_utc_date
from siltline.operators.spans import merge_spans
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.merging import match_keys
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table


def start_bursts(
    changes: DataFrame,
    state_dir: str,
    checkpoint: str,
    gap_ms: int = 5 * MINUTE_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Group each key's messages into sessions in which consecutive messages are less than `gap_ms` apart.

    State is stored in two tables under `state_dir`: processed messages, for deduplication, and all sessions,
    partitioned by end date. Late messages can therefore extend or merge sessions at any time. Each
    micro-batch recomputes only the sessions it can affect, by key and time range, and rewrites only their partitions.
    """
    spark = changes.sparkSession
    seen_table = Table(
        spark, TableSpec(f"{state_dir}/seen", key="seq", partition_by="day")
    )
    sessions_table = Table(
        spark, TableSpec(f"{state_dir}/runs", partition_by="last_day")
    )
    messages = changes.select(
        "seq", "msg_key", "ts_ms", "op", millis_to_utc_date("ts_ms").alias("day")
    ).where("day IS NOT NULL")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        version = seen_table.append_unseen(batch_df, batch=batch_id)
        new_messages = seen_table.snapshot().changes(after=version - 1)
        spans = new_messages.select(
            "msg_key",
            col("ts_ms").alias("first_ms"),
            col("ts_ms").alias("last_ms"),
            lit(1).cast("bigint").alias("messages"),
            col("op").eqNullSafe("u").cast("bigint").alias("updates"),
            col("day").alias("last_day"),
        )
        if sessions_table.version:
            _update_sessions(sessions_table, spans, gap_ms, batch_id)
        else:
            sessions_table.append(_merged(spans, gap_ms), batch=batch_id)

    return start_batches(messages, checkpoint, write_batch, interval=interval)


def _merged(spans: DataFrame, gap_ms: int) -> DataFrame:
    return merge_spans(spans, "msg_key", gap_ms, ["messages", "updates"]).withColumn(
        "last_day", millis_to_utc_date("last_ms")
    )


def _update_sessions(
    table: Table, spans: DataFrame, gap_ms: int, batch_id: BatchId
) -> None:
    earliest_ms = spans.agg(F.min("first_ms")).first()[0]
    if earliest_ms is None:
        return
    first_day = str(date(1970, 1, 1) + timedelta(days=(earliest_ms - gap_ms) // DAY_MS))
    bounds_df = spans.groupBy("msg_key").agg(
        F.min("first_ms").alias("from_ms"), F.max("last_ms").alias("to_ms")
    )
    within_gap = (col("last_ms") > col("from_ms") - gap_ms) & (
        col("first_ms") < col("to_ms") + gap_ms
    )
    affected_df = (
        table.read(lambda day: day[0] >= first_day)
        .join(bounds_df, "msg_key")
        .where(within_gap)
        .select(*spans.columns)
    )

    with persisted(affected_df), persisted(
        _merged(spans.unionByName(affected_df), gap_ms)
    ) as merged_df:
        partition_filter = (
            table.snapshot()
            .partitions_of(merged_df.unionByName(affected_df))
            .__contains__
        )
        unaffected_df = match_keys(
            table.read(partition_filter),
            affected_df,
            ["msg_key", "first_ms"],
            "left_anti",
        )
        table.overwrite(
            unaffected_df.unionByName(merged_df),
            partitions=partition_filter,
            batch=batch_id,
        )


def read_bursts(
    spark: SparkSession, state_dir: str, min_messages: int = 4
) -> DataFrame:
    """Return the sessions with at least `min_messages` messages, including those still open."""
    sessions = (
        Table.open(spark, f"{state_dir}/runs")
        .read()
        .where(col("messages") >= min_messages)
    )
    return sessions.select(
        "msg_key",
        col("first_ms").alias("first_ts_ms"),
        col("last_ms").alias("last_ts_ms"),
        "messages",
        "updates",
    )
