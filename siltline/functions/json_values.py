"""Strict JSON parsing and typed field extraction that run entirely in the JVM.

Each document is parsed once into a variant. Input that is not exactly one JSON object yields no fields.
Missing, null or type-mismatched fields return null. For duplicate keys, the last value is used.
Paths use dot notation and zero-based array indices, such as `entry[0].id` or `_id.$oid`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    explode,
    expr,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from siltline.functions.times import millis_to_timestamp, iso_instant
from siltline.functions.types import sql_literal, quoted
from siltline.session import ALLOW_DUPLICATE_KEYS_CONF

# Spark's parser stops after the first value and would accept `{} junk`. To reject trailing content,
# parse `[text, marker]` and check that the marker is the second element.
_END_MARKER = "end_5b0e7c19"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_JSON_LIKE_PATTERN = (
    r"(?s)^(?:\[.*\]|\{.*\}|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false)\z"
)
_DIGITS_PATTERN = r"^[0-9]+\z"

# Maps the first three letters of a Spark type name to the JSON scalar type.
_SCALAR_KINDS = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "VOI": "null",
}
_NUMBER_TYPES = ("BIG", "DEC", "DOU")


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_col: Column | str,
    paths: Iterable[str] = (),
    *,
    on_demand: bool = False,
) -> DataFrame:
    """Parse `json_col` into the variant column `output_col`, which is null unless the input is a single JSON object.

    Listing the required `paths` halves the cost. The full input is still validated, but other top-level
    fields are pruned and missing fields become indistinguishable from nulls.

    By default, parsing runs in a generator expression, so it is evaluated exactly once per row. With `on_demand`
    it is a plain projection, which Catalyst prunes if unused but inlines into every filter that references a field.
    Spark accepts duplicate keys only when a session config is enabled. `build_session` enables it; for other
    sessions this function does, unless the config is already set.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    fields = dict.fromkeys(re.split(r"[.\[]", path)[0] for path in paths)
    parse_sql, extract_sql = _partial_parse_sql(fields) if fields else _full_parse_sql()
    parsed = expr(f"transform(array({parse_sql}), framed -> {extract_sql})")
    # Select the text column first: a generator binds its input by ordinal, even if Catalyst later
    # replaces a preceding struct with several of its fields.
    text_df = df.select(
        (col(json_col) if isinstance(json_col, str) else json_col).alias("_text"), "*"
    )
    return text_df.withColumn(
        output_col, parsed[0] if on_demand else explode(parsed)
    ).drop("_text")


def _full_parse_sql() -> tuple[str, str]:
    """Return SQL expressions to parse `_text` wrapped with the end marker and to extract the document from `framed`."""
    parse_sql = f"""from_json(concat('[', _text, ',"{_END_MARKER}"]'), 'array<variant>', map({_STRICT_JSON_OPTIONS}))"""
    is_valid = (
        f"size(framed) = 2 AND try_cast(get(framed, 1) AS string) = '{_END_MARKER}'"
    )
    return (
        parse_sql,
        f"if({is_valid} AND isnotnull(try_cast(get(framed, 0) AS struct<>)), get(framed, 0), NULL)",
    )


def _partial_parse_sql(fields: Iterable[str]) -> tuple[str, str]:
    """Like `_full_parse_sql`, but keep only `fields`.

    The struct parser continues after errors, so a corrupt record column is used to detect them.
    """
    fields_ddl = "".join(f"{quoted(field)} variant, " for field in fields)
    schema = f"{_END_MARKER} array<struct<{fields_ddl}{_END_MARKER} boolean>>, malformed string"
    wrapped_json = (
        f"""concat('{{"{_END_MARKER}":[', _text, ',{{"{_END_MARKER}":true}}]}}')"""
    )
    parse_sql = f"from_json({wrapped_json}, {sql_literal(schema)}, map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'malformed'))"
    is_valid = f"isnull(framed.malformed) AND size(framed.{_END_MARKER}) = 2 AND get(framed.{_END_MARKER}, 1).{_END_MARKER}"
    return (
        parse_sql,
        f"if({is_valid}, to_variant_object(get(framed.{_END_MARKER}, 0)), NULL)",
    )


def filter_json_objects(
    df: DataFrame, output_col: str, json_col: Column | str, paths: Iterable[str] = ()
) -> DataFrame:
    """Like `with_json_object`, but drop rows where `json_col` is not a JSON object."""
    return with_json_object(df, output_col, json_col, paths).where(
        col(output_col).isNotNull()
    )


def value_at(document: Column | str, path: str) -> Column:
    """Extract the variant at `path`, or null if the path is missing."""
    return try_variant_get(document, f"$.{path}", "variant")


def value_at_fields(document: str, field_names: Iterable[str]) -> Column:
    """Like `value_at`, but take the path as a sequence of field names, which may contain any character."""
    return reduce(
        lambda value, name: object_fields(value)[name], field_names, col(document)
    )


def object_fields(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Other types return null."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants. Other types return null."""
    return value.try_cast("array<variant>")


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _kind(value: Column, scalar_kinds: dict[str, str]) -> Column:
    map_args = ", ".join(
        f"'{prefix}', '{kind}'" for prefix, kind in scalar_kinds.items()
    )
    scalar_kind = try_element_at(expr(f"map({map_args})"), _type_prefix(value))
    # Check for objects and arrays first, since inferring their schema would traverse all nested values.
    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(scalar_kind)
    )


def kind_of(value: Column) -> Column:
    """Return the value's type: 'string', 'integer' (64-bit), 'double', 'boolean', 'object', 'array' or 'null'."""
    return _kind(value, _SCALAR_KINDS)


def json_kind_of(value: Column) -> Column:
    """Like `kind_of`, but report all numeric types as 'number', following the JSON spec."""
    return _kind(value, _SCALAR_KINDS | dict.fromkeys(_NUMBER_TYPES, "number"))


def is_present(value: Column) -> Column:
    """Check whether a value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return value.try_cast("struct<>").isNotNull()


def is_array(value: Column) -> Column:
    """Check whether a value is a JSON array. Never returns null."""
    return value.try_cast("array<struct<>>").isNotNull()


def _cast_if_type(value: Column, type_name: str, target: str | DataType) -> Column:
    return when(schema_of_variant(value) == type_name, value.try_cast(target))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    # Cast through binary: any variant can be cast to string, but only JSON strings can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_integer(value: Column, target: str | DataType = "bigint") -> Column:
    """Cast a JSON integer (no fraction or exponent) to `target`, returning null on overflow."""
    return _cast_if_type(value, "BIGINT", target)


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    return _cast_if_type(value, "BOOLEAN", "boolean")


def as_number(value: Column, target: str | DataType = "double") -> Column:
    """Cast any JSON number to `target`."""
    return when(_type_prefix(value).isin(*_NUMBER_TYPES), value.try_cast(target))


def as_digits(value: Column) -> Column:
    """Convert a JSON integer (no fraction or exponent) to a string without precision loss, even beyond 64 bits."""
    type_name = schema_of_variant(value)
    # `10.0` is also inferred as a decimal with scale 0, but unlike an oversized integer it fits in a bigint.
    is_oversized_integer = (
        type_name.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    )
    return when(
        (type_name == "BIGINT") | is_oversized_integer, value.try_cast("string")
    )


def as_identifier(value: Column) -> Column:
    """Convert an ID that producers send as either a string or an integer to a string, without precision loss."""
    return coalesce(as_string(value), as_digits(value))


def parse_digit_string(value: Column, target: str | DataType = "bigint") -> Column:
    """Parse a digits-only JSON string as `target`, returning null on overflow."""
    return regexp_substr(as_string(value), lit(_DIGITS_PATTERN)).try_cast(target)


def as_whole_number(value: Column) -> Column:
    """Convert any JSON number or digits-only string to a bigint, truncating the fractional part."""
    return coalesce(as_number(value, "bigint"), parse_digit_string(value))


def as_whole_number_text(value: Column) -> Column:
    """Return `as_whole_number` as a string, normalizing IDs such as `9.99E11` and `"0999"`."""
    return as_whole_number(value).cast("string")


def as_epoch_instant(value: Column) -> Column:
    """Convert a JSON integer in epoch milliseconds to a timestamp."""
    return millis_to_timestamp(as_integer(value))


def as_iso_instant(value: Column) -> Column:
    """Parse an ISO-8601 JSON string as a timestamp, assuming UTC if it has no offset."""
    return iso_instant(as_string(value))


def string_at(document: Column | str, path: str) -> Column:
    """Extract the string at `path`."""
    return as_string(value_at(document, path))


def integer_at(document: Column | str, path: str) -> Column:
    """Extract the 64-bit integer at `path`."""
    return as_integer(value_at(document, path))


def as_declared_type(root: Column, data_type: DataType, path: str = "") -> Column:
    """Convert a variant, or its nested value at `path`, to `data_type`.

    Values with a mismatched JSON type become null without affecting other fields or elements.
    """
    value = value_at(root, path) if path else root
    if isinstance(data_type, StructType):
        # Resolve each field from the root, since extracting a nested object copies it.
        fields = [
            as_declared_type(root, f.dataType, f"{path}.{f.name}".lstrip(".")).alias(
                f.name
            )
            for f in data_type
        ]
        return when(is_object(value), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            array_elements(value),
            lambda element: as_declared_type(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            object_fields(value),
            lambda _, entry: as_declared_type(entry, data_type.valueType),
        )
    if isinstance(data_type, IntegralType):
        return as_integer(value, data_type)
    if isinstance(data_type, NumericType):
        return as_number(value, data_type)
    if isinstance(data_type, BooleanType):
        return as_boolean(value)
    if isinstance(data_type, DateType):
        return date_from_unix_date(as_integer(value, "int"))
    if isinstance(data_type, TimestampType):
        return coalesce(as_epoch_instant(value), as_iso_instant(value))
    if isinstance(data_type, BinaryType):
        return try_to_binary(as_string(value), lit("base64"))
    return as_string(value)


def with_string_map(
    df: DataFrame, output_col: str, json_col: Column | str
) -> DataFrame:
    """Add a valid JSON object's top-level fields as a string-to-string map, with nested values as compact JSON."""
    # from_json preserves duplicate keys. Search the entries in reverse to get the last value for each key.
    last_value_sql = "element_at(reverse(map_values(_entries)), int(array_position(reverse(map_keys(_entries)), name)))"
    keys_sql = "array_distinct(map_keys(_entries))"
    deduplicated_sql = (
        f"map_from_arrays({keys_sql}, transform({keys_sql}, name -> {last_value_sql}))"
    )
    return (
        df.withColumn("_entries", from_json(json_col, "map<string,string>"))
        .withColumn(
            output_col,
            expr(
                f"if(size({keys_sql}) < size(_entries), {deduplicated_sql}, _entries)"
            ),
        )
        .drop("_entries")
    )


def json_like_string_fields(json_col: str) -> Column:
    """Return the names of top-level string fields whose values look like another JSON type."""
    entries = map_entries(from_json(json_col, "map<string,variant>"))
    return F.filter(
        entries, lambda entry: as_string(entry["value"]).rlike(_JSON_LIKE_PATTERN)
    )["key"]


def string_in_map(map_col: str, string_fields: str, key: str) -> Column:
    """Return the value for `key` in a string-to-string map if it was originally a JSON string.

    `string_fields` is the column holding the `json_like_string_fields` result for the source object.
    """
    text = col(map_col)[key]
    return when(
        ~text.rlike(_JSON_LIKE_PATTERN) | array_contains(string_fields, key), text
    )


def string_map_as_json(map_col: Column, string_fields: Column) -> Column:
    """Serialize a string-to-string map as a JSON object.

    Values that are valid non-string JSON are written unquoted, unless their key is in `string_fields`.
    """

    def to_json_string(text: Column) -> Column:
        return regexp_replace(to_json(array(text)), r"^\[|\]\z", "")

    def serialize_entry(entry: Column) -> Column:
        key, text = entry["key"], entry["value"]
        may_be_json = text.rlike(_JSON_LIKE_PATTERN) & ~array_contains(
            string_fields, key
        )
        is_json = may_be_json & try_parse_json(text).isNotNull()
        return concat(
            to_json_string(key),
            lit(":"),
            when(is_json, text).otherwise(to_json_string(text)),
        )

    return concat(
        lit("{"),
        array_join(transform(map_entries(map_col), serialize_entry), ","),
        lit("}"),
    )


def with_string_fields(
    df: DataFrame, json_col: Column | str, *fields: str
) -> DataFrame:
    """Extract the given top-level string fields from `json_col` into columns."""
    parsed_df = with_json_object(df, "_document", json_col, fields)
    return parsed_df.withColumns(
        {name: string_at("_document", name) for name in fields}
    ).drop("_document")
