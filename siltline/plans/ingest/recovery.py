"""Recovery scenarios that replay a feed across restarts and failures to show that no change is lost or duplicated."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from siltline.frames import create_report_df
from siltline.functions import json_values as js
from siltline.jobs.loading import Counts
from siltline.plans import feeds
from siltline.plans.ingest.streams import (
    DOCUMENT_INGEST,
    REDEMPTION_INGEST,
    build_document_ingests,
)
from siltline.plans.workspace import Workspace
from siltline.sources.topics import FileTopic, append_to_topic
from siltline.streaming.ingest import drain, drain_all
from siltline.tables.manifest import BatchId
from siltline.tables.table import Table

FAILURE_DAY = date(2025, 3, 8)


class DrillFailure(RuntimeError):
    """A failure raised deliberately by a recovery scenario."""


def _raise_unless_injected(error: Exception | None) -> None:
    """Re-raise any non-injected error. Matches on text because streams embed batch errors in their own message."""
    if error and DrillFailure.__name__ not in str(error):
        raise error


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request ingest four times from one checkpoint, appending new messages before all but the last run.

    Returns the read and rejected message counts and the resulting table state for each run.
    """
    workspace = Workspace(spark, "stream_resume_after_stop")
    requests = feeds.read(spark, data_dir, "request_changes")
    ingest = workspace.ingest(
        "requested", files=workspace.path("topic"), **DOCUMENT_INGEST
    )
    report_rows = []
    for run, messages in enumerate(
        [*feeds.split_by_arrival(requests, *feeds.DELIVERY_CUTOFF_DATES), None], 1
    ):
        if messages is not None:
            append_to_topic(messages, workspace.path("topic"))
        outcome = drain(spark, ingest)
        table_df = js.with_string_fields(outcome.table.read(), "values", "status")
        table_stats = table_df.agg(
            count("*"), count_if(col("status") == "approved"), F.max("ts")
        ).first()
        report_rows.append((run, *outcome.counts, *table_stats))
    schema = "run int, rows_read bigint, rows_rejected bigint, table_rows bigint, approved_rows bigint, max_ts bigint"
    return create_report_df(spark, report_rows, schema)


def stream_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the redemption ingest after its second batch is written but not yet checkpointed, and restart it.

    Returns the final table with the audit log row count for each redemption.
    """
    workspace = Workspace(spark, "stream_crash_replay")
    topic = workspace.path("topic")
    for messages in feeds.split_by_arrival(
        feeds.read(spark, data_dir, "redeem_rows"), *feeds.DELIVERY_CUTOFF_DATES
    ):
        append_to_topic(messages, topic)
    files_per_batch = FileTopic(topic).file_count(spark) // 3
    ingest = workspace.ingest(
        "redemption",
        files=topic,
        max_files_per_batch=files_per_batch,
        audit_log=True,
        **REDEMPTION_INGEST,
    )

    def crash_after_second_batch(batch: BatchId, _: Counts) -> None:
        if batch.number == 1:
            raise DrillFailure("crashed before the batch was checkpointed")

    (failed_run,) = drain_all(
        spark, [replace(ingest, after_batch=crash_after_second_batch)]
    )
    _raise_unless_injected(failed_run.error)
    table = drain(spark, ingest).table

    audit_counts = (
        Table.open(spark, ingest.load.audit_log)
        .read()
        .groupBy("_id")
        .agg(count("*").alias("logged_rows"))
    )
    redemptions = (
        table.read().join(audit_counts, "_id", "left").fillna(0, "logged_rows")
    )
    return redemptions.select(
        "_id", "seq", "status", "amount", "updatedAt", "logged_rows"
    )


def multi_table_failure_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the request ingest after its first week of data while the release ingest completes, then rerun both.

    Returns the outcome and the committed message, row and partition counts for each run and table.
    """
    workspace = Workspace(spark, "multi_table_failure_restart")
    topic = workspace.path("request_topic")
    first_week, remaining = feeds.split_by_arrival(
        feeds.read(spark, data_dir, "request_changes"), FAILURE_DAY
    )
    append_to_topic(first_week, topic)
    release_ingest, request_ingest = build_document_ingests(
        workspace, data_dir, files=topic
    )
    first_batch_written = Event()

    def fail_after_first_batch(messages: DataFrame) -> DataFrame:
        if first_batch_written.is_set():
            raise DrillFailure("failed on the second week")
        return messages

    failing_ingest = replace(
        request_ingest,
        topic=FileTopic(topic, max_files_per_batch=FileTopic(topic).file_count(spark)),
        load=replace(
            request_ingest.load,
            transforms=[fail_after_first_batch, *request_ingest.load.transforms],
        ),
        after_batch=lambda *_: first_batch_written.set(),
    )
    append_to_topic(remaining, topic)
    report_rows = []
    for run, ingests in enumerate(
        [[release_ingest, failing_ingest], [release_ingest, request_ingest]], 1
    ):
        for name, table, counts, error in drain_all(spark, ingests):
            _raise_unless_injected(error)
            table_stats = (
                table.read().count(),
                len(table.snapshot().manifest.partitions),
            )
            report_rows.append(
                (run, name, "failed" if error else "ok", counts.read, *table_stats)
            )
    schema = "run int, table_name string, outcome string, rows_committed bigint, table_rows bigint, partition_count bigint"
    return create_report_df(spark, report_rows, schema)
