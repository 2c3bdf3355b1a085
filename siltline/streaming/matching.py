"""Interval join between a request stream and a response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from siltline.frames import persisted
from siltline.functions.times import DAY_MS, period_index
from siltline.operators.spans import join_following_events
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.merging import match_keys
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table


def start_matching(
    requests: DataFrame,
    responses: DataFrame,
    state_dir: str,
    checkpoint: str,
    within_ms: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of requests left-joined to the responses that follow within `within_ms`.

    Both streams must have `ref` and `at_ms` columns; responses also need `detail`. Identical events are deduplicated.

    Spark's stream-stream outer join requires a watermark, which would drop late events and delay the most
    recent unmatched requests. Instead, events are stored in a table under `state_dir`, partitioned by day. Each
    micro-batch recomputes matches only for the `ref` values it contains and rewrites only the affected partitions.
    """
    if not 0 < within_ms <= DAY_MS:
        raise ValueError("within_ms must be positive and at most a day")
    spark = requests.sparkSession
    spec = TableSpec(
        f"{state_dir}/events",
        key=("is_answer", "ref", "at_ms", "detail"),
        partition_by="day",
    )
    events_table = Table(spark, spec)
    matches_table = Table(spark, TableSpec(f"{state_dir}/matches", partition_by="day"))
    events = requests.select("ref", "at_ms", lit(False).alias("is_answer")).unionByName(
        responses.select("ref", "at_ms", lit(True).alias("is_answer"), "detail"),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        version = events_table.append_unseen(batch_df, batch=batch_id)
        new_df = events_table.snapshot().changes(after=version - 1)
        earliest_request_ms = col("at_ms") - when(
            col("is_answer"), within_ms
        ).otherwise(0)
        days_df = new_df.select(
            explode(array("day", period_index(earliest_request_ms, DAY_MS)))
        )
        affected_days = {row[0] for row in days_df.distinct().collect()}
        candidates = events_table.read(
            lambda day: int(day[0]) in affected_days or int(day[0]) - 1 in affected_days
        )

        with persisted(
            match_keys(candidates, new_df, ["ref"], "left_semi")
            if matches_table.version
            else new_df
        ) as related_df:
            affected_requests = related_df.where(
                ~col("is_answer") & col("day").isin(*affected_days)
            )
            joined_df = join_following_events(
                affected_requests.select(
                    "day", "ref", col("at_ms").alias("requested_ms")
                ),
                related_df.where("is_answer").select(
                    "ref", col("at_ms").alias("answered_ms"), "detail"
                ),
                "ref",
                "requested_ms",
                "answered_ms",
                within_ms,
            )
            if not matches_table.version:
                matches_table.append(joined_df, batch=batch_id)
                return
            partition_filter = (
                matches_table.snapshot().partitions_of(affected_requests).__contains__
            )
            unaffected_df = match_keys(
                matches_table.read(partition_filter),
                affected_requests,
                ["ref"],
                "left_anti",
            )
            matches_table.overwrite(
                unaffected_df.unionByName(joined_df),
                partitions=partition_filter,
                batch=batch_id,
            )

    return start_batches(
        events.withColumn("day", period_index("at_ms", DAY_MS)),
        checkpoint,
        write_batch,
        interval=interval,
    )


def read_matches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the current matches, with columns `ref`, `requested_ms`, `answered_ms`, `detail` and `wait_ms`."""
    matches = Table.open(spark, f"{state_dir}/matches").read().drop("day")
    return matches.withColumn("wait_ms", col("answered_ms") - col("requested_ms"))
