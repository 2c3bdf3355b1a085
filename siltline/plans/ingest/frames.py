"""Ingestion of binary Avro topics using a schema registry, which may lag behind producers or gain new versions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, get, lit, when

from siltline.frames import materialize, create_report_df
from siltline.functions import json_values as js
from siltline.functions.types import quoted
from siltline.jobs.quarantine import replay
from siltline.operators.avro_frames import writer_version
from siltline.operators.envelopes import ORIGIN, ORIGIN_TIME, TEXT_FIELDS
from siltline.operators.rejects import is_blank, mark_rejected
from siltline.operators.skew import skew_aware_lookup
from siltline.plans import feeds
from siltline.plans.ingest.streams import (
    BRONZE_TABLE,
    CAMPAIGN_INGEST,
    REDEMPTION_INGEST,
    ingest_and_read_all,
    ingest_and_read,
)
from siltline.plans.workspace import Workspace
from siltline.sources.avro_schemas import to_spark_type
from siltline.sources.registry import SchemaVersion, registered_versions
from siltline.sources.topics import append_to_topic
from siltline.streaming.ingest import Ingest, IngestRun, drain
from siltline.tables.table import Table

CAMPAIGN_FRAME_INGEST = {
    **CAMPAIGN_INGEST,
    "encoding": "avro",
    "subject": "campaign_frames",
    "order_by": (ORIGIN_TIME, f"{ORIGIN}.file", f"{ORIGIN}.pos", "seq"),
}


def campaign_avro_envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode framed Avro relational envelopes to the latest schema and upsert the row images by creation date."""
    campaigns = ingest_and_read(
        Workspace(spark, "campaign_avro_envelope_ingest"),
        "partner_campaign",
        files=feeds.path(data_dir, "campaign_frames"),
        registry=feeds.path(data_dir, "envelope_schemas"),
        **CAMPAIGN_FRAME_INGEST,
    )
    return campaigns.select(
        *(
            "created_date",
            "campaign_id",
            "name",
            "merchant",
            "status",
            "audience",
            "discount_pct",
            "quota",
            "budget",
        ),
        *("terms", "created_on", "stackable", "op", ORIGIN_TIME, "writer_version"),
    )


def ingest_framed_documents(
    workspace: Workspace, topics: Mapping[str, str], registry: str
) -> DataFrame:
    """Ingest each binary topic of document envelopes into its own table and return selected fields from their union.

    Each table name is also its topic's registry subject. All writer schemas are read using one declared source schema.
    """
    schema_settings = {
        "registry": registry,
        "source_schema": "document_envelope",
        "target_schema": "bronze_map",
    }
    common_settings = {
        "encoding": "avro",
        "shape": "document",
        **schema_settings,
        **BRONZE_TABLE,
    }
    ingests = [
        workspace.ingest(table, files=topic, subject=table, **common_settings)
        for table, topic in topics.items()
    ]
    return ingest_and_read_all(workspace, ingests).select(
        *(
            "table_name",
            "ts_date",
            "oid",
            "ts",
            "op",
            "source.snapshot",
            "transaction.total_order",
        ),
        array_join("updateDescription.removedFields", ",").alias("removed_fields"),
        get("updateDescription.truncatedArrays", 0)["size"].alias("truncated_size"),
        js.string_in_map("values", TEXT_FIELDS, "status").alias("status"),
    )


def _register_schema_versions(
    schemas: DataFrame, versions: list[SchemaVersion], registry: str
) -> None:
    """Copy the given versions from a complete registry table to the registry that an ingest reads."""
    append_to_topic(
        schemas.where(
            col("schema_id").isin([version.schema_id for version in versions])
        ),
        registry,
    )


def _require_id(records: DataFrame) -> DataFrame:
    return mark_rejected(records, when(is_blank("_id"), "bad_record"))


def redeem_frames_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest binary redemptions while the registry lacks their latest schema, register it, and replay the quarantine.

    Returns each quarantined message with its original rejection `reason` and the replay `outcome`: 'applied',
    'superseded' (by the message `stored_seq`), or the reason it is still quarantined.
    """
    workspace = Workspace(spark, "redeem_frames_replay")
    schemas = feeds.read(spark, data_dir, "schema_versions")
    registry = workspace.path("registry")
    *older_versions, latest_version = registered_versions(
        spark, feeds.path(data_dir, "schema_versions"), "redeem_frames"
    )
    source_settings = {
        "files": feeds.path(data_dir, "redeem_frames"),
        "registry": registry,
        "subject": "redeem_frames",
    }
    ingest = workspace.ingest(
        "redemption",
        encoding="avro",
        transforms=[_require_id],
        **source_settings,
        **REDEMPTION_INGEST,
    )

    def read_rejection_reasons(alias: str) -> DataFrame:
        return (
            Table.open(spark, ingest.load.quarantine)
            .read()
            .select("seq", col("rejected_for").alias(alias))
        )

    _register_schema_versions(schemas, older_versions, registry)
    table = drain(spark, ingest).table
    quarantined = materialize(
        read_rejection_reasons("reason").distinct(), "quarantined"
    )
    _register_schema_versions(schemas, [latest_version], registry)
    output_cols = ["_id", "status", "amount", "channel", "updatedAt"]
    recovered = materialize(
        replay(spark, ingest.load).select("seq", *output_cols).distinct(), "recovered"
    )

    with_stored_seq = skew_aware_lookup(
        recovered,
        table.read().select("_id", col("seq").alias("stored_seq")),
        "_id",
        row_id=["seq"],
    )
    outcome = coalesce(
        "remains_for",
        when(col("seq") == col("stored_seq"), "applied").otherwise("superseded"),
    )
    joined = quarantined.join(
        read_rejection_reasons("remains_for").distinct(), "seq", "left"
    ).join(with_stored_seq, "seq", "left")
    return joined.select(
        "seq", "reason", outcome.alias("outcome"), *output_cols, "stored_seq"
    )


def stream_registry_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a single partner campaign stream running while producers upgrade their schema version.

    A `phase` starts at the first message with a higher version, which is registered just beforehand. Returns one row
    per phase and column of its after image, as seen by SQL readers after that phase: the data type, non-null count,
    total row count and cumulative number of rejected messages.
    """
    workspace = Workspace(spark, "stream_registry_upgrade")
    schemas, messages = (
        feeds.read(spark, data_dir, name)
        for name in ("envelope_schemas", "campaign_frames")
    )
    versions = registered_versions(
        spark, feeds.path(data_dir, "envelope_schemas"), "campaign_frames"
    )
    topic = workspace.path("topic")
    registry = workspace.path("registry")
    ingest = workspace.ingest(
        "partner_campaign", files=topic, registry=registry, **CAMPAIGN_FRAME_INGEST
    )
    phase_filters = _build_phase_filters(messages, versions)
    report_rows = []

    _register_schema_versions(schemas, versions[:1], registry)
    append_to_topic(messages.limit(0), topic)
    query = IngestRun(spark, ingest, interval="200 milliseconds").query
    try:
        for schema_version in versions:
            if schema_version is not versions[0]:
                _register_schema_versions(schemas, [schema_version], registry)
            if schema_version.version in phase_filters:
                append_to_topic(
                    messages.where(phase_filters[schema_version.version]), topic
                )
                # The first call can return early if a poll of the topic started before the append finished.
                query.processAllAvailable()
                query.processAllAvailable()
                report_rows += _describe_phase(spark, ingest, schema_version)
    finally:
        query.stop()
    schema = "phase int, column_name string, data_type string, filled_rows bigint, table_rows bigint, rejected bigint"
    return create_report_df(spark, report_rows, schema)


def _build_phase_filters(
    messages: DataFrame, versions: list[SchemaVersion]
) -> dict[int, Column]:
    """Map each version to a filter for the `seq` range in which it is the highest version seen so far, if any."""
    message_version = coalesce(writer_version(versions), lit(versions[0].version))
    first_seq_by_version = dict(
        messages.dropna(subset="msg_value")
        .groupBy(message_version)
        .min("seq")
        .collect()
    )
    phase_filters = {}
    for version, start in first_seq_by_version.items():
        upper_bounds = [
            seq
            for other_version, seq in first_seq_by_version.items()
            if other_version > version
        ]
        if all(start < end for end in upper_bounds):
            phase_filters[version] = reduce(
                and_, [col("seq") < end for end in upper_bounds], col("seq") >= start
            )
    return phase_filters


def _describe_phase(
    spark: SparkSession, ingest: Ingest, phase: SchemaVersion
) -> list[tuple]:
    column_names = to_spark_type(phase.schema)["after"].dataType.names
    table_df = spark.table(ingest.load.table.name)
    row_count, *non_null_counts = table_df.agg(
        F.count("*"), *(F.count(quoted(name)) for name in column_names)
    ).first()
    rejected_count = (
        Table.open(spark, ingest.load.quarantine)
        .read()
        .select("seq")
        .distinct()
        .count()
    )
    dtypes = dict(table_df.dtypes)
    return [
        (phase.version, name, dtypes[name], count, row_count, rejected_count)
        for name, count in zip(column_names, non_null_counts)
    ]
