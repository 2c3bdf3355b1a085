"""Helper for starting streaming queries with a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltline.tables.manifest import BatchId


def start_batches(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, BatchId], object],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each micro-batch, resuming from the checkpoint if one exists.

    Without a trigger `interval`, such as '2 minutes', the query processes the available data and stops.
    After a crash, the last batch is replayed with the same ID. The ID includes the checkpoint's query ID,
    so batches from a new checkpoint are not mistaken for replays of an earlier query.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(query_id, batch_number))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
