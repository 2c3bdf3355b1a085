"""Streaming ingests, one per topic type. Each processes all available messages and returns the final table."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, try_subtract, when

from siltline.frames import create_report_df, union_all
from siltline.functions import json_values as js
from siltline.jobs.flat import flatten_table
from siltline.operators.envelopes import (
    ORIGIN,
    ORIGIN_TIME,
    is_delete,
    unwrap_documents,
    with_time_partition,
)
from siltline.operators.rejects import REJECTED, mark_rejected
from siltline.plans import feeds
from siltline.plans.workspace import Workspace
from siltline.sources.topics import FileTopic, append_to_topic
from siltline.streaming.ingest import Ingest, drain, drain_all, run_continuously
from siltline.streaming.settings import ingests_from_settings
from siltline.tables.spec import DeletePolicy

BRONZE_TABLE = {"key": "oid", "order_by": ("ts", "seq"), "partition_by": "ts_date"}
DOCUMENT_INGEST = {**BRONZE_TABLE, "shape": "document", "target_schema": "bronze_text"}
REDEMPTION_INGEST = {
    "key": "_id",
    "order_by": feeds.REDEMPTION_ORDER,
    "required": ["_id"],
}
CAMPAIGN_INGEST = {
    "shape": "relational",
    "key": "campaign_id",
    "partition_by": "created_date",
    "time_partition": {"column": "created_on", "pattern": "yyyy-MM-dd"},
}
REQUEST_LAYOUT = {
    "drop": [
        "_id",
        "__v",
        "status",
        "campaign_id",
        "phone_number",
        "createdAt",
        "updatedAt",
    ],
    "extracts": {
        "status": {"path": "status"},
        "campaign_id": {"path": "campaign_id", "conversion": "integer"},
        "device_kind": {"path": "device.kind"},
        "user_phone_number": {
            "path": "phone_number",
            "conversion": "whole_number_text",
        },
        "created_at_ts": {"path": "createdAt.$date", "conversion": "epoch_instant"},
        "updated_at_ts": {"path": "updatedAt.$date", "conversion": "epoch_instant"},
    },
}
FLAT_SUMMARY = (
    *(
        "ts_date",
        "oid",
        "ts",
        "status",
        "user_phone_number",
        "created_at_ts",
        "updated_at_ts",
        "release_date",
    ),
    *("message_body", "meta_ads_id"),
)

_DECISION_STRING_FIELDS = ("request_ref", "status", "reason")
_DECISION_TIMESTAMP_FIELDS = ("createdAt.$date", "updatedAt.$date")


def ingest_and_read(workspace: Workspace, table: str, **settings: Any) -> DataFrame:
    """Ingest one topic into the workspace and read the table by its catalog name."""
    drain(workspace.spark, workspace.ingest(table, **settings))
    return workspace.spark.table(workspace.name(table))


def ingest_and_read_all(workspace: Workspace, ingests: list[Ingest]) -> DataFrame:
    """Ingest several topics concurrently and return the union of their catalog tables with a `table_name` column."""
    if errors := [
        outcome.error
        for outcome in drain_all(workspace.spark, ingests)
        if outcome.error
    ]:
        raise ExceptionGroup("ingests failed", errors)
    return union_all(
        workspace.spark.table(workspace.name(i.name)).withColumn(
            "table_name", lit(i.name)
        )
        for i in ingests
    )


def build_document_ingests(
    workspace: Workspace, data_dir: str, **request_overrides: Any
) -> list[Ingest]:
    """Build the ingests for the `release` and `requested` tables, applying any setting overrides to the latter."""
    tables = {
        "release": {"files": feeds.path(data_dir, "release_changes")},
        "requested": {
            "files": feeds.path(data_dir, "request_changes"),
            **request_overrides,
        },
    }
    return ingests_from_settings(
        workspace.spark,
        {"common": workspace.common_settings() | DOCUMENT_INGEST, "tables": tables},
    )


def redeem_json_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a JSON topic with its schema file, unwrap the documents into maps and upsert them into date partitions."""
    redemptions = ingest_and_read(
        Workspace(spark, "redeem_json_stream_ingest"),
        "redemption",
        files=feeds.path(data_dir, "redeem_messages"),
        encoding="json",
        shape="document",
        source_schema="document_envelope",
        target_schema="bronze_map",
        **BRONZE_TABLE,
    )
    return redemptions.select(
        "ts_date",
        "oid",
        "ts",
        "op",
        col("source.ts_ms").alias("source_ts_ms"),
        col("transaction.id").alias("transaction_id"),
        col("updateDescription.updatedFields").alias("updated_fields"),
        *[
            col("values")[name].alias(name)
            for name in ("coupon_code", "status", "amount")
        ],
    )


def redeem_rows_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a topic of flat rows unchanged into an unpartitioned table, keeping the latest update per key."""
    workspace = Workspace(spark, "redeem_rows_stream_ingest")
    redemptions = ingest_and_read(
        workspace,
        "redemption",
        files=feeds.path(data_dir, "redeem_rows"),
        **REDEMPTION_INGEST,
    )
    return redemptions.drop("seq", "arrived_at")


def redeem_avro_registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a binary topic with several registered writer schemas and upsert its records using the latest schema."""
    redemptions = ingest_and_read(
        Workspace(spark, "redeem_avro_registry_ingest"),
        "redemption",
        files=feeds.path(data_dir, "redeem_frames"),
        encoding="avro",
        registry=feeds.path(data_dir, "schema_versions"),
        subject="redeem_frames",
        **REDEMPTION_INGEST,
    )
    return redemptions.select(
        "_id",
        "coupon_code",
        "status",
        "outlet",
        "amount",
        "channel",
        "updatedAt",
        "writer_version",
    )


def campaign_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap relational changes into flat rows and upsert them, partitioned by campaign creation date."""
    campaigns = ingest_and_read(
        Workspace(spark, "campaign_stream_ingest"),
        "campaign",
        files=feeds.path(data_dir, "campaign_changes"),
        order_by=(ORIGIN_TIME, "seq"),
        **CAMPAIGN_INGEST,
    )
    return campaigns.select(
        "created_date", *campaigns.drop("created_date", ORIGIN, "seq").columns
    )


def _extract_campaign_images(changes: DataFrame) -> DataFrame:
    flagged = mark_rejected(
        changes, when(col("after").isNull() & ~is_delete(), "no_image")
    )
    images = flagged.select(
        "campaign_key", "after.*", "op", "source", "seq", REJECTED
    ).drop("campaign_id")
    return with_time_partition(
        images.withColumnRenamed("campaign_key", "campaign_id"),
        "created_on",
        ["created_date"],
    )


def campaign_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source campaign table: one row per campaign, applying changes in log order with hard deletes.

    The table is keyed only by the message key, so deletes need no row image and campaigns need no creation time.
    """
    campaigns = ingest_and_read(
        Workspace(spark, "campaign_mirror"),
        "campaign",
        files=feeds.path(data_dir, "campaign_changes"),
        transforms=[_extract_campaign_images],
        key="campaign_id",
        order_by=("source.file", "source.pos", "source.row", "seq"),
        delete_policy=DeletePolicy.HARD,
    )
    return campaigns.select(
        "campaign_id",
        "created_date",
        "name",
        "merchant",
        "status",
        "discount_pct",
        "quota",
        "budget",
    )


def multi_table_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the release and request topics concurrently with shared settings. Returns the union of both tables."""
    workspace = Workspace(spark, "multi_table_stream_ingest")
    documents = ingest_and_read_all(
        workspace, build_document_ingests(workspace, data_dir)
    )
    return js.with_json_object(documents, "document", "values").select(
        "table_name",
        "ts_date",
        "oid",
        "ts",
        "op",
        "source.collection",
        col("transaction.id").alias("transaction_id"),
        size(js.object_fields(col("document"))).alias("field_count"),
        js.string_at("document", "request_ref").alias("request_ref"),
        js.string_at("document", "status").alias("status"),
    )


def release_stream_to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: stream releases into a bronze table, publish it and flatten it for analysts."""
    workspace = Workspace(spark, "release_stream_to_flat")
    drain(
        spark,
        workspace.ingest(
            "release", files=feeds.path(data_dir, "release_changes"), **DOCUMENT_INGEST
        ),
    )
    flatten_table(
        spark,
        workspace.name("release"),
        workspace.name("flat_release"),
        workspace.path("flat_release"),
    )
    return spark.table(workspace.name("flat_release")).select(*FLAT_SUMMARY)


def request_stream_with_flat_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into bronze and refresh their typed copy after each batch, avoiding a separate job."""
    workspace = Workspace(spark, "request_stream_with_flat_copy")
    flat_settings = {"flat_table": "flat_request", "flat_layout": REQUEST_LAYOUT}
    drain(
        spark,
        workspace.ingest(
            "requested",
            files=feeds.path(data_dir, "request_changes"),
            **DOCUMENT_INGEST,
            **flat_settings,
        ),
    )
    flat_requests = spark.table(workspace.name("flat_request"))
    return flat_requests.select(
        "ts_date", "oid", "ts", "status", "campaign_id", "device_kind", "created_at_ts"
    )


def _unwrap_after(changes: DataFrame) -> DataFrame:
    return unwrap_documents(changes, before_on_delete=False)


def _filter_decided_requests(requests: DataFrame) -> DataFrame:
    parsed = js.with_json_object(
        requests,
        "document",
        "values",
        [*_DECISION_STRING_FIELDS, *_DECISION_TIMESTAMP_FIELDS],
    )
    return parsed.where(js.string_at("document", "status").isin("approved", "rejected"))


def _extract_decision_fields(requests: DataFrame) -> DataFrame:
    created_ms, updated_ms = (
        js.integer_at("document", path) for path in _DECISION_TIMESTAMP_FIELDS
    )
    string_cols = [
        js.string_at("document", name).alias(name) for name in _DECISION_STRING_FIELDS
    ]
    return requests.select(
        "ts_date",
        "oid",
        "ts",
        "seq",
        *string_cols,
        try_subtract(updated_ms, created_ms).alias("decision_ms"),
    )


def transform_chain_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests with three custom transforms: unwrap, filter to decided requests and compute decision latency."""
    decisions = ingest_and_read(
        Workspace(spark, "transform_chain_ingest"),
        "decision",
        files=feeds.path(data_dir, "request_changes"),
        transforms=[_unwrap_after, _filter_decided_requests, _extract_decision_fields],
        **BRONZE_TABLE,
    )
    return decisions.select(
        "ts_date", "oid", "ts", "request_ref", "status", "reason", "decision_ms"
    )


def live_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start both document ingests with a backlog and report per-batch progress until they catch up.

    The ingests process a ten-day backlog in back-to-back batches, then switch to a two-minute trigger for the
    remaining messages. Each row has the batch's read and rejected message counts, its duration and the backlog
    remaining after it.
    """
    workspace = Workspace(spark, "live_ingest_progress")
    backlog_ingests = []
    live_messages = {}
    for ingest in build_document_ingests(workspace, data_dir):
        topic = FileTopic(workspace.path(f"topics/{ingest.name}"))
        *backlog, live_messages[topic] = feeds.split_by_arrival(
            ingest.topic.snapshot(spark), *feeds.DELIVERY_CUTOFF_DATES
        )
        for messages in backlog:
            append_to_topic(messages, topic.path)
        backlog_ingests.append(
            replace(
                ingest,
                topic=replace(topic, max_files_per_batch=topic.file_count(spark) // 2),
            )
        )
    batch_progress = list(run_continuously(spark, backlog_ingests, interval=None))

    for topic, messages in live_messages.items():
        append_to_topic(messages, topic.path)
    live_ingests = [
        replace(ingest, topic=topic)
        for ingest, topic in zip(backlog_ingests, live_messages, strict=True)
    ]
    batch_progress += run_continuously(
        spark, live_ingests, "2 minutes", until_caught_up=True
    )
    schema = "table_name string, batch bigint, rows_read bigint, rows_rejected bigint, duration_ms bigint, backlog bigint"
    return create_report_df(spark, sorted(batch_progress), schema)
