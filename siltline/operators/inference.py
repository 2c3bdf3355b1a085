"""Schema inference, field profiling and schema drift detection for JSON documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    is_variant_null,
    isnull,
    lag,
    least,
    length,
    lit,
    nullif,
    pmod,
    posexplode_outer,
    regexp_replace,
    schema_of_variant_agg,
    try_divide,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.functions.types import widen
from siltline.session import in_own_session

FieldPath = tuple[str, ...]

_QUOTED_NAME_OR_OBJECT = re.compile(r"`(?:[^`]|``)*`|OBJECT<")
# Matches JSON integers long enough that converting them to double may lose precision.
_LONG_INTEGER = r"(?<=[:\[,\s])-?\d{16,}(?=\s*[,\]}])"
_HASH_RANGE = 1 << 53
# Broadcast up to this many sampled IDs so that only the sampled documents are shuffled.
MAX_BROADCAST_IDS = 1_000_000


def infer_schema(rows: DataFrame, text: str) -> StructType:
    """Infer the merged schema of all JSON objects in a column, in one pass with partial aggregation.

    Integers become bigint, other numbers double, and mixed-type fields string. A field that is
    always null keeps the null type so that a later merge can widen it to any type.
    """
    return _infer_document_schemas(rows, text, [col("_document")])[0]


class DocumentTypes(NamedTuple):
    """Type metadata that a table persists so that its schema does not depend on load order.

    Attributes:
        schema: The schema as returned by `infer_schema`.
        long_integers: A schema in which fields that have held an integer of 16 or more digits are non-numeric.
    """

    schema: StructType = StructType()
    long_integers: StructType = StructType()

    @classmethod
    def infer(cls, rows: DataFrame, text: str) -> DocumentTypes:
        """Infer the types of all JSON objects in a column, in one pass with partial aggregation."""
        has_long_number = col("_document").isNotNull() & col(text).rlike(r"\d{16}")
        masked_document = when(
            has_long_number, try_parse_json(regexp_replace(text, _LONG_INTEGER, "true"))
        )
        return cls(
            *_infer_document_schemas(rows, text, [col("_document"), masked_document])
        )

    def merge(self, other: DocumentTypes) -> DocumentTypes:
        """Return types widened to cover both sets of documents."""
        return DocumentTypes(*map(widen, self, other))

    @property
    def lossless(self) -> StructType:
        """The schema with doubles replaced by strings wherever long integers could lose precision."""
        return _lossless_type(self.schema, self.long_integers)


def _lossless_type(inferred: DataType, masked: DataType | None) -> DataType:
    if isinstance(inferred, StructType) and isinstance(masked, StructType):
        masked_types = {f.name: f.dataType for f in masked}
        return StructType(
            [
                StructField(
                    f.name, _lossless_type(f.dataType, masked_types.get(f.name))
                )
                for f in inferred
            ]
        )
    if isinstance(inferred, ArrayType) and isinstance(masked, ArrayType):
        return ArrayType(_lossless_type(inferred.elementType, masked.elementType))
    may_lose_precision = isinstance(inferred, DoubleType) and isinstance(
        masked, BooleanType | StringType
    )
    return StringType() if may_lose_precision else inferred


def _infer_document_schemas(
    rows: DataFrame, text: str, document_cols: Sequence[Column]
) -> list[StructType]:
    if not isinstance(rows.schema[text].dataType, StringType):
        raise ValueError(
            f"{text!r} must hold JSON text, not {rows.schema[text].dataType.simpleString()}"
        )
    merged_types = _infer_merged_types(
        js.with_json_object(rows.select(text), "_document", text), document_cols
    )
    return [
        _json_type(schema) if isinstance(schema, StructType) else StructType()
        for schema in merged_types
    ]


def infer_nested_fields(
    documents_df: DataFrame, document: str
) -> dict[FieldPath, DataType]:
    """Infer the type of every field that holds a non-object value in the parsed documents, at any depth.

    Nested fields are found even if their parent is a scalar or array in some documents. Each level of
    mixed-type fields requires another pass, so the input should be materialized.
    """

    def iter_leaf_fields(
        path: FieldPath, schema: DataType
    ) -> Iterator[tuple[FieldPath, DataType]]:
        for f in _sort_fields_by_name(schema) if isinstance(schema, StructType) else ():
            if isinstance(f.dataType, StructType):
                yield from iter_leaf_fields((*path, f.name), f.dataType)
            else:
                yield (*path, f.name), f.dataType

    field_types: dict[FieldPath, DataType] = {}
    pending_paths: list[FieldPath] = [()]
    while pending_paths:
        values = [js.value_at_fields(document, path) for path in pending_paths]
        schemas = _infer_merged_types(
            documents_df, [when(js.is_object(value), value) for value in values]
        )
        leaf_types = dict(
            field
            for path, schema in zip(pending_paths, schemas)
            for field in iter_leaf_fields(path, schema)
        )
        field_types |= {
            path: _json_type(data_type) for path, data_type in leaf_types.items()
        }
        pending_paths = [
            path
            for path, data_type in leaf_types.items()
            if isinstance(data_type, VariantType)
        ]
    return field_types


def _infer_merged_types(rows: DataFrame, values: Sequence[Column]) -> list[DataType]:
    """Infer the common type of each variant column's values, using the variant type where types conflict."""

    def to_ddl_token(match: re.Match) -> str:
        return "STRUCT<" if match[0] == "OBJECT<" else match[0]

    # Enable case sensitivity so that Spark does not merge fields whose names differ only by case.
    with in_own_session(rows, {"spark.sql.caseSensitive": "true"}) as case_sensitive_df:
        type_strings = case_sensitive_df.agg(
            *map(schema_of_variant_agg, values)
        ).first()
    return [
        DataType.fromDDL(_QUOTED_NAME_OR_OBJECT.sub(to_ddl_token, type_string))
        for type_string in type_strings
    ]


def name_order(name: str) -> tuple[str, str]:
    """Return a sort key that breaks ties lowercase first, so `status` keeps its column name if `Status` appears."""
    return name.lower(), name.swapcase()


def _sort_fields_by_name(schema: StructType) -> list[StructField]:
    return sorted(schema, key=lambda f: name_order(f.name))


def _json_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _json_type(f.dataType))
                for f in _sort_fields_by_name(data_type)
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_json_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType) else data_type


def explode_fields(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """Explode each JSON object into one row per top-level `field` and `value`, retaining the `keep` columns.

    An empty object produces one row with a null field. `is_first` flags one row per object so that
    documents can be counted in the same pass.
    """
    entries = posexplode_outer(js.object_fields(col("_document"))).alias(
        "_position", "field", "value"
    )
    exploded_df = js.filter_json_objects(
        rows.select(*keep, text), "_document", text
    ).select(*keep, entries)
    return exploded_df.select(
        *keep, "field", "value", (coalesce("_position", lit(0)) == 0).alias("is_first")
    )


def profile_fields(rows: DataFrame, text: str, collection_col: str) -> DataFrame:
    """Compute presence counts, null counts and value statistics per collection and top-level field."""
    value = col("value")
    values_df = explode_fields(rows, text, collection_col).select(
        collection_col,
        "field",
        "is_first",
        is_variant_null(value).alias("is_null"),
        js.as_string(value).alias("string"),
        js.as_number(value).alias("number"),
    )
    profile_df = values_df.groupBy(collection_col, "field").agg(
        count("*").alias("present"),
        count_if("is_null").alias("null_values"),
        count_if("is_first").alias("first_fields"),
        count_distinct("string").alias("distinct_strings"),
        F.max(length("string")).cast("bigint").alias("max_length"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    document_count = F.sum("first_fields").over(Window.partitionBy(collection_col))
    return (
        profile_df.withColumn("missing", document_count - col("present"))
        .where(col("field").isNotNull())
        .select(
            collection_col,
            "field",
            "present",
            "null_values",
            "missing",
            *profile_df.columns[-4:],
        )
    )


def detect_field_drift(rows: DataFrame, text: str, period_col: str) -> DataFrame:
    """Detect top-level fields whose JSON types changed since the previous period.

    Returns the period, `field`, `previous`, `drift` ('added', 'removed' or 'retyped'), `old_kinds` and
    `new_kinds`. A field with only nulls is treated as absent; periods without documents are skipped.
    """
    kind = nullif(js.json_kind_of(col("value")), lit("null"))
    joined_kinds = nullif(array_join(array_sort(collect_set("kind")), ","), lit(""))
    kinds_df = materialize(
        explode_fields(rows, text, period_col)
        .select(period_col, "field", kind.alias("kind"))
        .distinct()
        .groupBy(period_col, "field")
        .agg(joined_kinds.alias("kinds")),
        "field-kinds",
    )
    # There is one row per period, so this window and its join stay small regardless of the document count.
    periods_df = (
        kinds_df.select(period_col)
        .distinct()
        .withColumn("previous", lag(period_col).over(Window.orderBy(period_col)))
    )
    periods_df = periods_df.where(col("previous").isNotNull())
    current_df = kinds_df.withColumnRenamed("kinds", "new_kinds").join(
        periods_df, period_col
    )
    previous_df = kinds_df.withColumnsRenamed(
        {"kinds": "old_kinds", period_col: "previous"}
    ).join(periods_df, "previous")
    drift = (
        when(isnull("old_kinds"), "added")
        .when(isnull("new_kinds"), "removed")
        .otherwise("retyped")
    )
    return (
        current_df.join(previous_df, [period_col, "field", "previous"], "full")
        .where(~col("old_kinds").eqNullSafe(col("new_kinds")))
        .select(
            period_col,
            "field",
            "previous",
            drift.alias("drift"),
            "old_kinds",
            "new_kinds",
        )
    )


def _deduplicate_sampled_messages(
    messages: DataFrame, sampled_ids_df: DataFrame, id_col: str
) -> DataFrame:
    if sampled_ids_df.count() <= MAX_BROADCAST_IDS:
        return messages.join(broadcast(sampled_ids_df), id_col).dropDuplicates([id_col])
    return messages.dropDuplicates([id_col]).join(sampled_ids_df, id_col)


def estimate_field_shares(
    rows: DataFrame, text: str, id_col: str, sample_size: int = 20_000
) -> DataFrame:
    """Estimate the fraction of documents containing each top-level `field` and `kind`, parsing only a sample.

    Messages are sampled by a hash of their ID, so the sample does not depend on the physical data layout.
    Each is sampled with probability proportional to its number of copies and weighted by the inverse
    probability, which keeps the error small even for heavily duplicated messages. If few rows are JSON
    objects, the sampling rate is increased until the sample contains enough of them.
    """
    id_counts_df = rows.groupBy(id_col).agg(count("*").alias("copies"))
    normalized_hash = pmod(xxhash64(id_col), lit(_HASH_RANGE)) / _HASH_RANGE
    sample_rate = min(sample_size / max(rows.count(), 1), 1.0)
    while True:
        probability = least(col("copies") * sample_rate, lit(1.0))
        sampled_ids_df = id_counts_df.where(normalized_hash < probability).select(
            id_col, (col("copies") / probability).alias("weight")
        )
        sample_df = _deduplicate_sampled_messages(
            rows.select(id_col, text), materialize(sampled_ids_df, "drawn"), id_col
        )
        weights_df = materialize(
            explode_fields(sample_df, text, "weight")
            .groupBy("field", js.json_kind_of(col("value")).alias("kind"))
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(when(col("is_first"), col("weight"))).alias("documents"),
            ),
            "field-shares",
        )
        estimated_doc_count = weights_df.agg(F.sum("documents")).first()[0] or 0.0
        if sample_rate == 1.0 or estimated_doc_count * sample_rate >= sample_size / 2:
            share = F.round(try_divide(col("weight"), lit(estimated_doc_count)), 6)
            return weights_df.where(col("field").isNotNull()).select(
                "field", "kind", share.alias("estimated_share")
            )
        sample_rate = min(sample_rate * 8, 1.0)
