"""Flatten JSON documents into typed columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.functions.times import millis_to_timestamp, iso_instant
from siltline.operators.inference import infer_nested_fields, name_order

CONVERSIONS: Mapping[str, Callable[[Column], Column]] = {
    "string": js.as_string,
    "integer": js.as_integer,
    "number": js.as_number,
    "boolean": js.as_boolean,
    "identifier": js.as_identifier,
    "whole_number_text": js.as_whole_number_text,
    "epoch_instant": js.as_epoch_instant,
    "iso_instant": js.as_iso_instant,
}

_RESERVED_COLUMNS = (
    "_version",
    "_deleted",
    "_content_order",
    "_write",
    "_range",
    "_rank",
    "_key",
    "_key_hash",
)
_CLASH_PREFIX = "doc_"

# Extended JSON wraps IDs and exact numbers in single-field objects, e.g. {"$oid": "67b7..."}.
# Quotes inside a JSON string are escaped, so these patterns cannot match within a string value.
_WRAPPED_TEXT = r'\{\s*"\$(?:oid|uuid|symbol)"\s*:\s*("[^"\\]*")\s*\}'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_WRAPPED_NUMBER = (
    rf'\{{\s*"\$number(?:Int|Long|Double|Decimal)"\s*:\s*"({_JSON_NUMBER})"\s*\}}'
)
_DATE_WRAPPER = "$date"


@dataclass(frozen=True)
class Extract:
    """A column extracted from a document path using one of `CONVERSIONS`. Failed conversions yield null."""

    name: str
    path: str
    conversion: str = "string"

    def __post_init__(self) -> None:
        if self.conversion not in CONVERSIONS:
            raise ValueError(
                f"unknown conversion {self.conversion!r}; choose from {sorted(CONVERSIONS)}"
            )

    def read(self, document_col: str) -> Column:
        """Return the converted value at this extract's path in `document_col`."""
        return CONVERSIONS[self.conversion](js.value_at(document_col, self.path))


@dataclass(frozen=True)
class FlatLayout:
    """Column layout of a flattened table: passthrough columns, extracts and all top-level fields not in `drop`."""

    keep: Sequence[str] = ("oid", "ts_date", "ts")
    extracts: Sequence[Extract] = ()
    drop: Sequence[str] = ()
    text: str = "values"

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> FlatLayout:
        """Build a layout from settings, where `extracts` maps each column name to its `path` and `conversion`."""
        extracts = [
            Extract(name, **spec) for name, spec in settings.get("extracts", {}).items()
        ]
        return cls(**{**settings, "extracts": extracts})


def extract_columns(
    df: DataFrame, json_col: str, extracts: Sequence[Extract], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns and `extracts` from rows where `json_col` holds a JSON object."""
    documents_df = js.filter_json_objects(
        df, "_document", json_col, [extract.path for extract in extracts]
    )
    return documents_df.select(
        *keep, *[extract.read("_document").alias(extract.name) for extract in extracts]
    )


def to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Convert an inferred type to one that Parquet can store.

    Null types become strings. Structs that are empty, have an empty field name or have names that
    differ only by case are stored as JSON strings.
    """
    if isinstance(data_type, StructType):
        names = {name.lower() for name in data_type.names} - {""}
        if not names or len(names) < len(data_type):
            return StringType()
        return StructType(
            [
                StructField(f.name, to_parquet_compatible_type(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_parquet_compatible_type(data_type.elementType))
    return StringType() if isinstance(data_type, NullType) else data_type


def _disambiguate_names(
    field_names: Iterable[str], existing_names: Iterable[str]
) -> Iterator[str]:
    """Yield a unique column name for each field, adding a prefix to resolve case-insensitive collisions."""
    used_names = {name.lower() for name in (*existing_names, *_RESERVED_COLUMNS, "")}
    for name in field_names:
        while name.lower() in used_names:
            name = _CLASH_PREFIX + name
        used_names.add(name.lower())
        yield name


def column_names(schema: StructType, layout: FlatLayout) -> dict[str, str]:
    """Map each top-level field to its column name. The mapping depends on the set of fields, not their order."""
    fields = sorted(
        (name for name in schema.names if name not in layout.drop), key=name_order
    )
    return dict(
        zip(
            fields,
            _disambiguate_names(
                fields, [*layout.keep, *(extract.name for extract in layout.extracts)]
            ),
        )
    )


def flatten(df: DataFrame, schema: StructType, layout: FlatLayout) -> DataFrame:
    """Flatten each top-level field of the document `schema` into a typed column, keeping one row per input row.

    Documents are parsed once, and malformed content cannot fail the job. A field whose name collides
    with another column is prefixed with `doc_` instead of overwriting it.
    """
    field_schema = StructType(
        [
            StructField(f.name, to_parquet_compatible_type(f.dataType))
            for f in schema
            if f.name not in layout.drop
        ]
    )
    output_names = column_names(schema, layout)
    parsed_df = js.with_json_object(
        df.select(*layout.keep, layout.text), "_document", layout.text, on_demand=True
    )
    # The first cast matches fields by exact name; the second renames them by position.
    renamed_schema = StructType(
        [StructField(output_names[f.name], f.dataType) for f in field_schema]
    )
    typed_df = parsed_df.select(
        *layout.keep,
        col("_document").try_cast(field_schema).cast(renamed_schema).alias("_fields"),
        struct(
            *[
                extract.read("_document").alias(extract.name)
                for extract in layout.extracts
            ]
        ).alias("_extracts"),
    )
    return typed_df.select(*layout.keep, "_fields.*", "_extracts.*")


def flatten_nested(df: DataFrame, json_col: str, keep: Sequence[str]) -> DataFrame:
    """Flatten arbitrarily nested documents into one column per leaf field, named by path, e.g. `device_kind`.

    At any depth, wrapped IDs and numbers become plain values and `$date` wrappers become timestamps. Arrays
    remain typed arrays, so each JSON object produces one row; all other rows are dropped. A field that
    is an object in only some documents also gets a column for its non-object values.
    """
    unwrapped_json = regexp_replace(
        regexp_replace(json_col, _WRAPPED_TEXT, "$1"), _WRAPPED_NUMBER, "$1"
    )
    documents_df = materialize(
        js.filter_json_objects(df, "_document", unwrapped_json).select(
            *keep, "_document"
        ),
        "documents",
    )

    date_cols, other_cols = [], []
    for path, data_type in infer_nested_fields(documents_df, "_document").items():
        value, storage_type = js.value_at_fields(
            "_document", path
        ), to_parquet_compatible_type(data_type)
        if path[-1] == _DATE_WRAPPER:
            date_cols.append(
                (
                    path[:-1],
                    coalesce(js.as_epoch_instant(value), js.as_iso_instant(value)),
                )
            )
        else:
            typed_value = _resolve_dates(value.try_cast(storage_type), storage_type)
            other_cols.append((path, when(~js.is_object(value), typed_value)))
    # Dates come first so that they keep their names when some documents have an unwrapped value at the same path.
    columns = date_cols + other_cols
    output_names = _disambiguate_names(
        [re.sub(r"\W", "_", "_".join(path)) for path, _ in columns], keep
    )
    return documents_df.select(
        *keep, *[value.alias(name) for name, (_, value) in zip(output_names, columns)]
    )


def _resolve_dates(value: Column, data_type: DataType) -> Column:
    if _DATE_WRAPPER not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _resolve_dates(element, data_type.elementType)
        )
    if data_type.names == [_DATE_WRAPPER] and isinstance(
        data_type[0].dataType, AtomicType
    ):
        date_string = value[_DATE_WRAPPER].cast("string")
        return coalesce(
            millis_to_timestamp(value[_DATE_WRAPPER].try_cast("bigint")),
            iso_instant(date_string),
        )
    resolved_fields = [
        _resolve_dates(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return when(value.isNotNull(), struct(*resolved_fields))


def count_conversion_losses(
    df: DataFrame, json_col: str, extracts: Sequence[Extract], group_col: str
) -> DataFrame:
    """Count missing documents, absent values, and successful and failed conversions per group and extract."""
    has_document = col("_document").isNotNull()

    def count_outcomes(extract: Extract) -> Column:
        present_count = count_if(js.is_present(js.value_at("_document", extract.path)))
        converted_count = count(extract.read("_document"))
        return struct(
            lit(extract.name).alias("column_name"),
            count_if(~has_document).alias("no_document"),
            (count_if(has_document) - present_count).alias("absent"),
            converted_count.alias("converted"),
            (present_count - converted_count).alias("lost"),
        )

    parsed_df = js.with_json_object(
        df.select(group_col, json_col), "_document", json_col
    )
    return (
        parsed_df.groupBy(group_col)
        .agg(array(*map(count_outcomes, extracts)).alias("counts"))
        .select(group_col, inline("counts"))
    )


def conform_documents(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    keep: Sequence[str],
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Conform the JSON objects in `json_col` to `schema`, dropping rows that do not hold a JSON object.

    Each column is read from its entry in `paths`, defaulting to the field of the same name. Besides values
    of the matching JSON type, integer columns accept digit strings and boolean columns accept 'true' and
    'false'. Any other value becomes null, and `lost_columns` lists the affected columns.
    """
    source_values = {
        f.name: js.value_at("_document", (paths or {}).get(f.name, f.name))
        for f in schema
    }

    def convert_field(f: StructField) -> Column:
        value = source_values[f.name]
        strict_value = js.as_declared_type(value, f.dataType)
        if isinstance(f.dataType, IntegralType):
            return coalesce(strict_value, js.parse_digit_string(value, f.dataType))
        if isinstance(f.dataType, BooleanType):
            string_value = js.as_string(value)
            return coalesce(
                strict_value,
                when(string_value.isin("true", "false"), string_value == "true"),
            )
        return strict_value

    lost_cols = [
        when(js.is_present(source_values[name]) & col(name).isNull(), name)
        for name in sorted(schema.names)
    ]
    return (
        js.filter_json_objects(df.select(*keep, json_col), "_document", json_col)
        .select(*keep, "_document", *[convert_field(f).alias(f.name) for f in schema])
        .select(*keep, *schema.names, concat_ws(",", *lost_cols).alias("lost_columns"))
    )
