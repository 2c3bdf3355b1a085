"""Parse Avro schemas and convert them to Spark types."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from siltline.functions.avro import MICROS_PER_UNIT
from siltline.functions.types import DEFAULT_VALUE, sql_literal

AvroType = dict[str, Any]

_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
_LOGICAL_TYPES = {
    "date": DateType(),
    "timestamp-millis": TimestampType(),
    "timestamp-micros": TimestampType(),
}


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema, normalizing every type to a dict with a `type` name and resolving named types.

    Only unions of null and one other type are supported. They become `{"type": "optional", "of": ..., "null_branch": n}`.
    Every field gets a `default`, decoded to its Python value.
    """
    named_types: dict[str, AvroType] = {}

    def resolve(node: Any) -> AvroType:
        if isinstance(node, str):
            if node in _PRIMITIVES:
                return {"type": node}
            if node.rpartition(".")[2] not in named_types:
                raise ValueError(f"unknown or recursive Avro type {node!r}")
            return named_types[node.rpartition(".")[2]]
        if isinstance(node, list):
            if len(node) != 2 or "null" not in node:
                raise ValueError(
                    f"only unions of null and one type are supported, not {node}"
                )
            return {
                "type": "optional",
                "of": resolve(node[1 - node.index("null")]),
                "null_branch": node.index("null"),
            }
        match node["type"]:
            case "record":
                node = {
                    **node,
                    "fields": [
                        _with_default({**f, "type": resolve(f["type"])})
                        for f in node["fields"]
                    ],
                }
            case "array":
                return {**node, "items": resolve(node["items"])}
            case "map":
                return {**node, "values": resolve(node["values"])}
            case "enum" | "fixed":
                pass
            case inner:
                return {**node, **resolve(inner)}
        named_types[node["name"].rpartition(".")[2]] = node
        return node

    return resolve(json.loads(schema_json))


def _with_default(field: AvroType) -> AvroType:
    """Decode a field's default. Avro encodes dates and timestamps as numbers, bytes and decimals as Latin-1 text."""
    value = field.get("default")
    field_type = field["type"].get("of", field["type"])
    logical_type = field_type.get("logicalType")
    if value is not None and field_type["type"] in ("bytes", "fixed"):
        value = value.encode("latin-1")
    if value is not None and logical_type == "decimal":
        value = Decimal(
            f"{int.from_bytes(value, signed=True)}e-{field_type.get('scale', 0)}"
        )
    if value is not None and logical_type == "date":
        value = date(1970, 1, 1) + timedelta(days=value)
    if value is not None and logical_type in MICROS_PER_UNIT:
        value = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            microseconds=value * MICROS_PER_UNIT[logical_type]
        )
    return {**field, "default": value}


def _to_spark_field(field: AvroType) -> StructField:
    value = field["default"]
    sql = (
        f"X'{value.hex()}'"
        if isinstance(value, bytes)
        else f"parse_json({sql_literal(json.dumps(value, default=str))})"
    )
    return StructField(
        field["name"],
        to_spark_type(field["type"]),
        True,
        {} if value is None else {DEFAULT_VALUE: sql},
    )


def to_spark_type(avro_type: AvroType) -> DataType:
    """Convert a parsed Avro type to a Spark type."""
    if avro_type.get("logicalType") == "decimal":
        return DecimalType(avro_type["precision"], avro_type.get("scale", 0))
    if avro_type.get("logicalType") in _LOGICAL_TYPES:
        return _LOGICAL_TYPES[avro_type["logicalType"]]
    match avro_type["type"]:
        case "optional":
            return to_spark_type(avro_type["of"])
        case "record":
            return StructType([_to_spark_field(f) for f in avro_type["fields"]])
        case "array":
            return ArrayType(to_spark_type(avro_type["items"]))
        case "map":
            return MapType(StringType(), to_spark_type(avro_type["values"]))
        case "enum":
            return StringType()
        case "fixed":
            return BinaryType()
        case primitive:
            return _PRIMITIVES[primitive]


def parse_schema_file(name: str) -> AvroType:
    """Parse the record schema in an `.avsc` file, given its local path or its name in `siltline/schemas`."""
    schema_file = (
        Path(name)
        if name.endswith(".avsc")
        else resources.files("siltline") / "schemas" / f"{name}.avsc"
    )
    return parse_schema(schema_file.read_text(encoding="utf-8"))


def read_schema_file(name: str) -> StructType:
    """Load an Avro schema with `parse_schema_file` and convert it to a Spark schema."""
    return to_spark_type(parse_schema_file(name))
