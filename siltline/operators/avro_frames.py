"""Decode messages in the schema registry wire format: magic byte 0, a four-byte schema id, then one Avro record."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    create_map,
    length,
    lit,
    substr,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from siltline.functions.avro import decode_records
from siltline.functions.types import plain
from siltline.operators.rejects import mark_rejected
from siltline.sources.avro_schemas import AvroType, to_spark_type
from siltline.sources.registry import SchemaVersion

# Pickle this module with the UDF so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEADER_BYTES = 5
# Allowed Avro type promotions, from writer type to reader types.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "enum": ("string",),
}


def schema_id(frame_col: str = "msg_value") -> Column:
    """Extract the schema id from the frame header, or return null if there is no valid header."""
    has_header = (length(frame_col) >= _HEADER_BYTES) & (
        substring(frame_col, 1, 1) == lit(b"\x00")
    )
    return when(
        has_header,
        conv(F.hex(substring(frame_col, 2, _HEADER_BYTES - 1)), 16, 10).cast("bigint"),
    )


def writer_version(
    versions: Sequence[SchemaVersion], frame_col: str = "msg_value"
) -> Column:
    """Look up the version number for the frame's schema id, or return null if it is not in `versions`."""
    version_by_id = create_map(
        *[lit(n).cast("bigint") for v in versions for n in (v.schema_id, v.version)]
    )
    return try_element_at(version_by_id, schema_id(frame_col)).cast("int")


def decode_frames(
    df: DataFrame, versions: Sequence[SchemaVersion], reader: AvroType | None = None
) -> DataFrame:
    """Decode the Avro record in `msg_value` into columns of the `reader` schema, which defaults to the last version.

    Each record is decoded with the writer schema identified by its header, whose version is added as
    `writer_version`. A single UDF processes each record once, with no overhead for versions absent from a batch.
    Tombstones are skipped. Messages that are undecodable or incompatible with the reader schema are marked as
    rejected and keep their raw bytes.
    """
    reader = reader or versions[-1].schema
    record_type = to_spark_type(reader)
    arrow_type = to_arrow_type(record_type)
    writer_schemas = {
        v.version: v.schema for v in versions if _can_read(v.schema, reader)
    }

    @arrow_udf(plain(record_type))
    def decode(writer_versions: pa.Array, payloads: pa.Array) -> pa.Array:
        row_versions = writer_versions.fill_null(-1).to_numpy()
        groups = []
        for version in np.unique(row_versions):
            version_payloads = payloads.filter(row_versions == version)
            writer = writer_schemas.get(version)
            records = (
                _resolve_to_reader_schema(
                    decode_records(version_payloads, writer), writer, reader, arrow_type
                )
                if writer
                else None
            )
            groups.append(
                pa.nulls(len(version_payloads), arrow_type)
                if records is None
                else records
            )
        return pa.concat_arrays(groups).take(
            np.argsort(np.argsort(row_versions, kind="stable"))
        )

    decoded_df = (
        df.where(col("msg_value").isNotNull())
        .withColumn("writer_version", writer_version(versions))
        .withColumn(
            "_record",
            decode("writer_version", substr("msg_value", lit(_HEADER_BYTES + 1))),
        )
    )
    reason = (
        when(schema_id().isNull(), "bad_header")
        .when(col("writer_version").isNull(), "unknown_schema")
        .when(col("_record").isNull(), "bad_record")
    )
    # The cast only attaches the field defaults, which a table needs for its existing rows.
    marked_df = mark_rejected(decoded_df, reason, df.columns).withColumn(
        "_record", col("_record").cast(record_type)
    )
    return marked_df.drop(*record_type.names).select("*", "_record.*").drop("_record")


def _find_writer_field(reader_field: AvroType, writer: AvroType) -> AvroType | None:
    """Find the writer field that matches a reader field by name, falling back to the reader field's aliases."""
    fields = {f["name"]: f for f in writer["fields"]}
    return next(
        (
            fields[name]
            for name in (reader_field["name"], *reader_field.get("aliases", ()))
            if name in fields
        ),
        None,
    )


def _can_read(writer: AvroType, reader: AvroType) -> bool:
    writer, reader = writer.get("of", writer), reader.get("of", reader)
    match writer["type"], reader["type"]:
        case "record", "record":
            pairs = (
                (_find_writer_field(reader_field, writer), reader_field)
                for reader_field in reader["fields"]
            )
            return all(
                _can_read(writer_field["type"], reader_field["type"])
                for writer_field, reader_field in pairs
                if writer_field
            )
        case "array", "array":
            return _can_read(writer["items"], reader["items"])
        case "map", "map":
            return _can_read(writer["values"], reader["values"])
    writer_type = to_spark_type(writer)
    reader_type = to_spark_type(reader)
    if writer.get("logicalType") == reader.get("logicalType") == "decimal":
        return (
            0
            <= reader_type.scale - writer_type.scale
            <= reader_type.precision - writer_type.precision
        )
    has_no_logical_type = not (writer.get("logicalType") or reader.get("logicalType"))
    return writer_type == reader_type or (
        has_no_logical_type and reader["type"] in _PROMOTIONS.get(writer["type"], ())
    )


def _resolve_to_reader_schema(
    values: pa.Array, writer: AvroType, reader: AvroType, target_type: pa.DataType
) -> pa.Array:
    """Convert values to the reader schema, matching fields by name and filling missing fields with their defaults."""
    writer, reader, null_mask = (
        writer.get("of", writer),
        reader.get("of", reader),
        values.is_null(),
    )

    def resolve_field(reader_field: AvroType, field_type: pa.DataType) -> pa.Array:
        if writer_field := _find_writer_field(reader_field, writer):
            return _resolve_to_reader_schema(
                values.field(writer_field["name"]),
                writer_field["type"],
                reader_field["type"],
                field_type,
            )
        return pa.array([reader_field["default"]], field_type).take(
            np.zeros(len(values), np.int32)
        )

    match reader["type"]:
        case "record":
            fields = [
                resolve_field(reader_field, f.type)
                for reader_field, f in zip(reader["fields"], target_type, strict=True)
            ]
            return pa.StructArray.from_arrays(
                fields, fields=list(target_type), mask=null_mask
            )
        case "array":
            items = _resolve_to_reader_schema(
                values.values, writer["items"], reader["items"], target_type.value_type
            )
            return pa.ListArray.from_arrays(
                values.offsets, items, target_type, mask=null_mask
            )
        case "map":
            items = _resolve_to_reader_schema(
                values.items, writer["values"], reader["values"], target_type.item_type
            )
            return pa.MapArray.from_arrays(
                values.offsets, values.keys, items, target_type, mask=null_mask
            )
    return values.cast(target_type, safe=False)
