"""Parse messages with a declared schema, and infer the schema of schemaless documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from siltline.functions.times import millis_to_utc_date
from siltline.operators import inference
from siltline.operators.envelopes import decode_json, is_delete
from siltline.operators.flatten import conform_documents
from siltline.operators.latest import get_latest_records
from siltline.operators.schema_paths import explode_schema_paths
from siltline.plans import feeds
from siltline.sources.avro_schemas import read_schema_file

REQUEST_COLUMNS = "request_ref string, campaign_id bigint, quantity int, opt_in boolean, referrer string, device_build int"
REQUEST_PATHS = {"device_build": "device.build"}


def decode_redemption_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw redemption message, with or without a wrapper, into typed envelope columns."""
    messages = (
        feeds.read(spark, data_dir, "redeem_messages")
        .select("seq", "msg_value")
        .dropDuplicates(["seq"])
    )
    return decode_json(messages, read_schema_file("document_envelope")).select(
        "seq",
        "form",
        "op",
        "ts_ms",
        "before",
        "after",
        *[
            col("source")[name].alias(f"source_{name}")
            for name in ("ts_ms", "ts_ns", "ord")
        ],
        "source.snapshot",
        col("transaction.id").alias("transaction_id"),
    )


def conform_to_target_schema(
    spark: SparkSession, data_dir: str, *, columns: str = REQUEST_COLUMNS
) -> DataFrame:
    """Cast request documents to the DDL schema `columns`, listing for each row the columns that failed to convert."""
    changes = feeds.read_for_parsing(spark, data_dir, "request_changes")
    # Duplicate messages produce identical rows, so deduplicate after projecting the documents to a few columns.
    return conform_documents(
        changes, "after", StructType.fromDDL(columns), ["seq"], REQUEST_PATHS
    ).distinct()


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and its type in the merged schema of the stored releases."""
    return explode_schema_paths(
        feeds.read_for_parsing(spark, data_dir, "release_stored"), "values"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect release fields that appear, disappear or change type from one day of changes to the next."""
    changes = feeds.read_for_parsing(spark, data_dir, "release_changes").where(
        col("ts_ms").isNotNull()
    )
    drift = inference.detect_field_drift(
        changes.withColumn("ts_date", millis_to_utc_date("ts_ms")), "after", "ts_date"
    )
    return drift.withColumnRenamed("previous", "previous_date")


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each top-level field of the current releases and requests, to help choose keys and column types."""
    changes = feeds.union_feeds(
        spark,
        data_dir,
        feeds.DOCUMENT_FEEDS,
        "msg_key",
        *feeds.DOCUMENT_ORDER,
        "op",
        "after",
    )
    current = get_latest_records(
        changes, ["feed", "msg_key"], feeds.DOCUMENT_ORDER
    ).where(~is_delete())
    return inference.profile_fields(current, "after", "feed")


def sampled_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a sample the fraction of release documents with each combination of field and value type."""
    return inference.estimate_field_shares(
        feeds.read(spark, data_dir, "release_changes"), "after", "seq"
    )
