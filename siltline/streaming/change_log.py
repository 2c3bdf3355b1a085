"""An append-only log that stores each source change from an at-least-once stream exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from siltline.functions.times import millis_to_utc_date
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table


def start_change_log(
    changes: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each change, deduplicating on `msg_key` and source log position.

    Changes are deduplicated against the log table itself, so duplicates are detected however late they arrive
    and no watermark drops data. The table is partitioned by change date, and each micro-batch reads only the key
    columns of the partitions it touches. Each key's changes must arrive in `seq` order, as they do from a topic.
    """
    spec = TableSpec(
        path,
        key=("msg_key", "source_ts_ms", "source_ord"),
        order_by="seq",
        partition_by="source_date",
    )
    log_table = Table(changes.sparkSession, spec)
    source = col("source")
    log_entries = changes.withColumns(
        {
            "source_ts_ms": source["ts_ms"],
            "source_ord": source["ord"],
            "source_date": millis_to_utc_date(source["ts_ms"]),
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        log_table.append_unseen(batch_df, batch=batch_id)

    return start_batches(log_entries, checkpoint, write_batch, interval=interval)
