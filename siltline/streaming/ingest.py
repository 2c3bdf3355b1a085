"""Streaming ingestion from CDC topics into one or more keyed tables."""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from siltline.frames import persisted
from siltline.jobs.flat import refresh_flat
from siltline.jobs.loading import Counts, LoadConfig, Loader
from siltline.operators.flatten import FlatLayout
from siltline.sources.topics import Topic
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.spec import TableSpec, check_disjoint
from siltline.tables.table import Table

log = logging.getLogger(__name__)


class FlatCopy(NamedTuple):
    """A flattened, typed copy of an ingested document table, refreshed after each micro-batch."""

    table: TableSpec
    layout: FlatLayout


@dataclass(frozen=True)
class Ingest:
    """An ingest definition: the source topic, load configuration and checkpoint location.

    `after_batch` is called after a micro-batch is written and before it is committed to the checkpoint.
    If it raises, the query stops and the next run replays the batch.
    """

    name: str
    topic: Topic
    load: LoadConfig
    checkpoint: str
    flat_copy: FlatCopy | None = None
    after_batch: Callable[[BatchId, Counts], None] | None = None

    @property
    def paths(self) -> list[str]:
        """The directories this ingest writes to."""
        return [
            *self.load.paths,
            self.checkpoint,
            *([self.flat_copy.table.path] if self.flat_copy else []),
        ]


class IngestResult(NamedTuple):
    """The result of one table's ingest run: message counts for its committed batches and the error, if any."""

    name: str
    table: Table
    counts: Counts
    error: Exception | None = None


class BatchProgress(NamedTuple):
    """Metrics for a completed micro-batch, including the backlog at reporting time."""

    name: str
    batch: int
    rows: int
    rejected: int
    duration_ms: int
    backlog: int


class Failure(NamedTuple):
    """A failure of one table's streaming query. The other queries keep running."""

    name: str
    error: Exception


class IngestRun:
    """A running ingest. Without a trigger `interval`, it stops once the topic is drained."""

    def __init__(
        self, spark: SparkSession, ingest: Ingest, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.ingest = ingest
        self.loader = Loader(spark, ingest.load)
        self._flat = Table(spark, ingest.flat_copy.table) if ingest.flat_copy else None
        self._unreported: deque[tuple[int, Counts, Counts, int]] = deque()
        stream_df = ingest.topic.stream(spark)
        self._message_schema = stream_df.schema
        self.loader.rehearse(stream_df.schema)
        self._totals_at_start = self.loader.totals
        self.query = start_batches(
            stream_df, ingest.checkpoint, self._write, interval=interval
        )

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        start_time = time.monotonic()
        with persisted(batch_df) if self.ingest.topic.is_remote else nullcontext():
            counts = self.loader.write(batch_df, batch_id)
        if self._flat:
            refresh_flat(self.loader.table, self._flat, self.ingest.flat_copy.layout)
        log.info(
            "%s: batch %d read %d messages and rejected %d",
            self.ingest.name,
            batch_id.number,
            *counts,
        )
        self._unreported.append(
            (
                batch_id.number,
                counts,
                self.loader.totals,
                round(1000 * (time.monotonic() - start_time)),
            )
        )
        if self.ingest.after_batch:
            self.ingest.after_batch(batch_id, counts)

    def finish(self) -> IngestResult:
        """Wait for the query to terminate. Errors are returned, not raised. An empty topic produces an empty table."""
        error = None
        try:
            self.query.awaitTermination()
            self.loader.create(self._message_schema)
        except Exception as exc:
            error = exc
        return IngestResult(
            self.ingest.name,
            self.loader.table,
            self.loader.totals.since(self._totals_at_start),
            error,
        )

    def new_progress(self) -> Iterator[BatchProgress]:
        """Yield progress for each micro-batch completed since the last call."""
        while self._unreported:
            batch_number, counts, totals, duration_ms = self._unreported[0]
            # Spark retains only recent progress reports; if this batch's was evicted, get the backlog from a later one.
            reports = (
                p
                for p in self.query.recentProgress
                if "addBatch" in p.durationMs and p.batchId >= batch_number
            )
            if (progress := next(reports, None)) is None:
                return
            self._unreported.popleft()
            backlog = self.ingest.topic.backlog(
                self.spark, progress.sources[0], totals.read
            )
            yield BatchProgress(
                self.ingest.name, batch_number, *counts, duration_ms, backlog
            )


def drain(spark: SparkSession, ingest: Ingest) -> IngestResult:
    """Ingest all messages available since the checkpoint, then stop. Raises if the query fails."""
    (result,) = drain_all(spark, [ingest])
    if result.error:
        raise result.error
    return result


def drain_all(spark: SparkSession, ingests: Sequence[Ingest]) -> list[IngestResult]:
    """Drain several topics concurrently, each from its own checkpoint.

    A failed table stays readable at its last commit and does not stop the others. Check each result's `error`.
    """
    runs_or_results = _start_all(spark, ingests, None)
    results = [
        run.finish() if isinstance(run, IngestRun) else run for run in runs_or_results
    ]
    for result in results:
        if result.error:
            log.error("%s failed after %d messages", result.name, result.counts.read)
    return results


def run_continuously(
    spark: SparkSession,
    ingests: Sequence[Ingest],
    interval: str | None = "2 minutes",
    *,
    until_caught_up: bool = False,
    poll_seconds: float = 0.1,
) -> Iterator[BatchProgress | Failure]:
    """Run ingests on a processing-time trigger, yielding batch progress and failures as they occur.

    Without an `interval`, micro-batches run back to back until the topics are drained. The generator ends when the
    caller stops iterating or all queries have terminated. With `until_caught_up`, each query is stopped once it has
    no backlog. A failed table does not stop the others; its error is re-raised at the end in an `ExceptionGroup`.
    """
    runs_or_results = _start_all(spark, ingests, interval)
    active_runs = [run for run in runs_or_results if isinstance(run, IngestRun)]
    failures = [
        Failure(run.name, run.error)
        for run in runs_or_results
        if not isinstance(run, IngestRun)
    ]
    try:
        yield from list(failures)
        while active_runs:
            time.sleep(poll_seconds)
            for run in list(active_runs):
                status, is_active = run.query.status, run.query.isActive
                reports = list(run.new_progress())
                yield from reports
                is_idle = (
                    status["message"] == "Waiting for next trigger"
                    and not status["isDataAvailable"]
                )
                is_caught_up = reports[-1].backlog <= 0 if reports else is_idle
                if not is_active or (until_caught_up and is_caught_up):
                    run.query.stop()
                    active_runs.remove(run)
                    if error := run.finish().error:
                        failures.append(Failure(run.ingest.name, error))
                        yield failures[-1]
    finally:
        for run in active_runs:
            run.query.stop()
    if failures:
        raise ExceptionGroup("ingests failed", [failure.error for failure in failures])


def _start_all(
    spark: SparkSession, ingests: Sequence[Ingest], interval: str | None
) -> list[IngestRun | IngestResult]:
    """Start each ingest, returning its `IngestRun`, or an `IngestResult` with the error if it fails to start."""
    check_disjoint(path for ingest in ingests for path in ingest.paths)
    runs_or_results: list[IngestRun | IngestResult] = []
    for ingest in ingests:
        try:
            runs_or_results.append(IngestRun(spark, ingest, interval))
        except Exception as exc:
            runs_or_results.append(
                IngestResult(
                    ingest.name, Table(spark, ingest.load.table), Counts(), exc
                )
            )
    return runs_or_results
