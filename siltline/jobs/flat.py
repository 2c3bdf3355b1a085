"""Batch jobs that flatten a bronze table of JSON documents into a typed analytics table."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltline.frames import spread
from siltline.operators.envelopes import TEXT_FIELDS, values_as_text
from siltline.operators.flatten import Extract, FlatLayout, column_names, flatten
from siltline.operators.inference import DocumentTypes
from siltline.tables.manifest import partition_of
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table

# Columns of the flat release table and their source paths in a release document.
FIRST_REFERRAL = "metadata.metadata.entry[0].changes[0].value.messages[0].referral"
USER_PHONE_NUMBER = Extract("user_phone_number", "phone_number", "whole_number_text")
CREATED_AT = Extract("created_at_ts", "createdAt.$date", "epoch_instant")
UPDATED_AT = Extract("updated_at_ts", "updatedAt.$date", "epoch_instant")
RELEASE_DATE = Extract("release_date", "metadata.receivedAt", "iso_instant")
MESSAGE_BODY = Extract("message_body", f"{FIRST_REFERRAL}.body")
META_ADS_ID = Extract("meta_ads_id", f"{FIRST_REFERRAL}.source_id", "identifier")
REPLACED_FIELDS = ("__v", "phone_number", "_id", "createdAt", "updatedAt")

# Reports use these as join and grouping keys, so a single malformed value must not widen their types.
COUPON_CODE = Extract("coupon_code", "coupon_code")
CAMPAIGN_ID = Extract("campaign_id", "campaign_id", "integer")
PINNED_FIELDS = (COUPON_CODE, CAMPAIGN_ID, Extract("status", "status"))

RELEASE_LAYOUT = FlatLayout(
    extracts=(
        *PINNED_FIELDS,
        USER_PHONE_NUMBER,
        CREATED_AT,
        UPDATED_AT,
        RELEASE_DATE,
        MESSAGE_BODY,
        META_ADS_ID,
    ),
    drop=(*REPLACED_FIELDS, *(extract.path for extract in PINNED_FIELDS)),
)

_DOCUMENT_TYPES = "document_types"
_REFRESHED_TO = "refreshed_to"


def flat_spec(path: str, name: str | None = None) -> TableSpec:
    """Return the spec for a flat table with one row per document per day."""
    return TableSpec(
        path, name, key=("oid",), order_by=("ts",), partition_by=("ts_date",)
    )


class _FlattenResult(NamedTuple):
    """Flattened rows, the table properties to commit with them, and a mapping of existing to new column names."""

    rows: DataFrame
    properties: dict[str, Any]
    redefined: dict[str, str]


def _flatten_documents(
    documents: DataFrame, flat_table: Table, layout: FlatLayout, **properties: Any
) -> _FlattenResult:
    if "ts" in layout.keep and "ts" not in documents.columns:
        documents = documents.withColumnRenamed("ts_ms", "ts")
    required_columns = [
        *layout.keep,
        layout.text,
        *({TEXT_FIELDS} & set(documents.columns)),
    ]
    documents = values_as_text(spread(documents.select(*required_columns)), layout.text)

    existing_types = DocumentTypes(
        *map(StructType.fromJson, flat_table.properties.get(_DOCUMENT_TYPES, ()))
    )
    merged_types = existing_types.merge(DocumentTypes.infer(documents, layout.text))
    new_names = column_names(merged_types.schema, layout)
    return _FlattenResult(
        flatten(documents, merged_types.lossless, layout),
        properties | {_DOCUMENT_TYPES: [schema.jsonValue() for schema in merged_types]},
        {
            column: new_names[field]
            for field, column in column_names(existing_types.schema, layout).items()
        },
    )


def upsert_flattened(
    documents: DataFrame, flat_table: Table, layout: FlatLayout = RELEASE_LAYOUT
) -> int:
    """Infer the schema of all given documents, merge it with the table's, and upsert them as typed columns.

    Documents may be JSON strings or string-to-string maps, with a `ts` or `ts_ms` timestamp. Columns are added but
    never dropped, and conflicting types are widened losslessly, so incremental loads match a single full load.
    """
    flat_df, properties, redefined = _flatten_documents(documents, flat_table, layout)
    return flat_table.upsert(flat_df, properties=properties, redefined=redefined)


def flatten_table(
    spark: SparkSession,
    source_table: str,
    target_name: str,
    target_path: str,
    layout: FlatLayout = RELEASE_LAYOUT,
) -> Table:
    """Flatten all documents in a catalog table into a registered, date-partitioned table."""
    flat_table = Table(spark, flat_spec(target_path, target_name))
    upsert_flattened(spark.table(source_table), flat_table, layout)
    return flat_table


def refresh_flat(
    bronze_table: Table, flat_table: Table, layout: FlatLayout = RELEASE_LAYOUT
) -> int:
    """Incrementally flatten the bronze rows written since the last refresh and return the flat table's version.

    The last processed bronze version is committed atomically with the rows, so a failed refresh is safe to
    retry and a refresh with no changes is a no-op. If rows may have been deleted from bronze since then,
    for example by a purge or backfill, the changed partitions are rebuilt in full.
    """
    source = bronze_table.snapshot()
    target = flat_table.snapshot()
    last_version = target.manifest.properties.get(_REFRESHED_TO, 0)
    checkpoint = {_REFRESHED_TO: source.version}
    if last_version >= source.version:
        return target.version
    if (
        not target.version
        and source.spec.key
        and set(source.spec.identity) <= set(flat_table.spec.identity)
    ):
        # Bronze is already deduplicated, so the initial load needs no shuffle.
        flat_df, properties, _ = _flatten_documents(
            source.read(), flat_table, layout, **checkpoint
        )
        return flat_table.append(flat_df, properties=properties)
    if source.only_advanced(last_version):
        flat_df, properties, redefined = _flatten_documents(
            source.changes(last_version), flat_table, layout, **checkpoint
        )
        return flat_table.upsert(flat_df, properties=properties, redefined=redefined)

    if (
        source.spec.partition_by != flat_table.spec.partition_by
        or not flat_table.spec.partition_by
    ):
        raise ValueError(
            "removals can only be followed between tables that have the same partition columns"
        )
    dropped_partitions = (
        target.manifest.partitions.keys() - source.manifest.partitions.keys()
    )
    is_changed = (
        dropped_partitions | set(map(partition_of, source.folders_since(last_version)))
    ).__contains__
    flat_df, properties, redefined = _flatten_documents(
        source.read(is_changed), flat_table, layout, **checkpoint
    )
    return flat_table.overwrite(
        flat_df, partitions=is_changed, properties=properties, redefined=redefined
    )
