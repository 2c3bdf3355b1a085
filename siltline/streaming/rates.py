"""Count change events over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from siltline.functions.times import millis_to_timestamp
from siltline.session import temporary_setting
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.spec import MergePolicy, TableSpec
from siltline.tables.table import Table

_OPERATIONS = {"creates": "c", "updates": "u", "deletes": "d", "snapshot_reads": "r"}
# Map-side aggregation emits one row per window per task, so a few state store partitions suffice on any cluster.
_STATE_PARTITIONS = 4


def start_change_rates(
    changes: DataFrame,
    path: str,
    checkpoint: str,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of row counts by `feed`, sliding window over `ts_ms` and operation.

    No watermark is set, so late changes update their windows whenever they arrive. The state stays small
    because it has one row per feed and window, regardless of input volume.
    """
    spec = TableSpec(
        path, key=("feed", "window_start"), merge_policy=MergePolicy.COMMIT_TIME
    )
    rates_table = Table(changes.sparkSession, spec)
    op = col("op")
    window_counts = (
        changes.groupBy("feed", window(millis_to_timestamp("ts_ms"), length, slide))
        .agg(
            count("*").alias("row_count"),
            *[count_if(op == code).alias(name) for name, code in _OPERATIONS.items()],
            count_if(op.isNull() | ~op.isin(*_OPERATIONS.values())).alias("other_ops"),
        )
        .select(
            "feed",
            col("window.start").alias("window_start"),
            "row_count",
            *_OPERATIONS,
            "other_ops",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Spark commits its state only if the batch is evaluated, so a replayed batch is rewritten rather than
        # skipped. The upsert is idempotent because the rows hold absolute counts, not increments.
        rates_table.upsert(batch_df)

    with temporary_setting(
        changes.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
    ):
        return start_batches(
            window_counts,
            checkpoint,
            write_batch,
            interval=interval,
            output_mode="update",
        )
