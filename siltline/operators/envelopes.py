"""Decode CDC envelopes from JSON and unwrap them into table rows.

An envelope contains the `before` and `after` images, the `source` struct, `op` ('c' create, 'u' update,
'd' delete, 'r' snapshot read) and `ts_ms`. Document databases send the images as JSON strings;
relational databases send them as structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.types import MapType, StringType, StructType

from siltline.functions import json_values as js
from siltline.functions.times import format_millis, millis_to_utc_date
from siltline.operators.rejects import REJECTED, mark_rejected

OBJECT_ID_PATH = "_id.$oid"
ORIGIN_TIME = "_event_origin_ts_ms"
ORIGIN = "_event_origin"
TEXT_FIELDS = "text_fields"


def is_delete(op: Column | str = "op") -> Column:
    """Return whether the operation is a delete. A null operation evaluates to false."""
    return (col(op) if isinstance(op, str) else op).eqNullSafe("d")


def image() -> Column:
    """Return the row image of a change event: `before` for deletes, otherwise `after`."""
    return when(is_delete(), col("before")).otherwise(col("after"))


def decode_json(
    messages: DataFrame, schema: StructType, *, open_payload: bool = True
) -> DataFrame:
    """Parse the JSON in `msg_value` and add the envelope fields declared in `schema` as typed columns.

    The `form` column is 'tombstone' for a null message, 'invalid' if it is not a JSON object, 'wrapped'
    if the envelope was read from a `payload` object, and 'bare' otherwise. Undeclared fields are ignored.
    """
    payload = js.value_at("_message", "payload")
    message_form = (
        when(col("msg_value").isNull(), "tombstone")
        .when(col("_message").isNull(), "invalid")
        .when(js.is_object(payload) if open_payload else lit(False), "wrapped")
        .otherwise("bare")
    )
    return (
        js.with_json_object(messages, "_message", col("msg_value").cast("string"))
        .withColumn("form", message_form)
        .withColumn(
            "_message",
            when(col("form") == "wrapped", payload).otherwise(col("_message")),
        )
        .withColumns(
            {
                f.name: js.as_declared_type(col("_message"), f.dataType, f.name)
                for f in schema
            }
        )
        .drop("_message")
    )


def unwrap_documents(
    changes: DataFrame, *, before_on_delete: bool = True, plain_ids: bool = False
) -> DataFrame:
    """Unwrap document envelopes into `oid`, `ts`, `ts_date` and `values`, preserving all metadata columns.

    `values` holds the document as a JSON string. Events without a valid timestamp, a parseable document
    or an object ID are marked as rejected. `before_on_delete` reads a delete's document from `before`;
    `plain_ids` also accepts a plain string `_id`.
    """
    document_json = image() if before_on_delete else col("after")
    oid = js.string_at("_document", OBJECT_ID_PATH)
    if plain_ids:
        oid = coalesce(oid, js.string_at("_document", "_id"))
    parsed_df = js.with_json_object(
        changes, "_document", document_json, [OBJECT_ID_PATH]
    )
    keyed_df = parsed_df.withColumns(
        {"oid": oid, "ts_date": millis_to_utc_date("ts_ms")}
    )
    reason = (
        when(col("ts_date").isNull(), "bad_time")
        .when(document_json.isNull(), "no_document")
        .when(col("_document").isNull(), "bad_document")
        .when(col("oid").isNull(), "no_key")
    )
    marked_df = mark_rejected(keyed_df, reason, changes.columns).withColumn(
        "values", document_json
    )
    return marked_df.withColumnRenamed("ts_ms", "ts").drop(
        "before", "after", "_document"
    )


def values_as_map(rows: DataFrame) -> DataFrame:
    """Convert `values` from a JSON string to a string-to-string map, keeping nested values as JSON.

    The map stores `"7"` and `7` identically, so `text_fields` lists the fields holding ambiguous strings.
    """
    if not isinstance(rows.schema["values"].dataType, StringType):
        return rows
    return js.with_string_map(
        rows.withColumn(TEXT_FIELDS, js.json_like_string_fields("values")),
        "values",
        "values",
    )


def values_as_text(rows: DataFrame, column: str = "values") -> DataFrame:
    """Reverse `values_as_map`. Without `text_fields`, any value that looks like JSON is treated as JSON."""
    if not isinstance(rows.schema[column].dataType, MapType):
        return rows
    text_fields = coalesce(
        *([TEXT_FIELDS] if TEXT_FIELDS in rows.columns else []),
        array().cast("array<string>"),
    )
    return rows.withColumn(column, js.string_map_as_json(col(column), text_fields))


def unwrap_json_messages(
    messages: DataFrame, schema: StructType, *, lenient: bool = False
) -> DataFrame:
    """Decode and unwrap raw JSON messages from a document topic, skipping tombstones.

    Rejected messages keep their original text. `lenient` mode unwraps `payload` wrappers, allows a
    missing `source`, falls back to the source database timestamp and accepts plain string IDs. It
    also adds a `was_wrapped` column.
    """
    envelopes_df = decode_json(
        messages.where(col("msg_value").isNotNull()), schema, open_payload=lenient
    )
    reason = when(col("form") == "invalid", "bad_envelope")
    if lenient:
        envelopes_df = envelopes_df.withColumns(
            {
                "ts_ms": coalesce("ts_ms", "source.ts_ms"),
                "was_wrapped": col("form") == "wrapped",
            }
        )
    else:
        reason = reason.when(col("source").isNull(), "no_source")
    marked_df = mark_rejected(envelopes_df, reason, messages.columns)
    return unwrap_documents(marked_df, plain_ids=lenient).drop("msg_value", "form")


def unwrap_rows(changes: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Unwrap relational envelopes into the image columns, `op`, the source time and any `seq` or `writer_version`.

    Source metadata is kept in `_event_origin` so that a table can be ordered by log position.
    Events with no row image, or with a null in a `required` image column, are marked as rejected.
    """
    reason = when(image().isNull(), "no_image")
    for name in required:
        reason = reason.when(image()[name].isNull(), f"no_{name}")
    marked_df = mark_rejected(changes, reason).withColumn("_image", image())
    origin_cols = [col("source.ts_ms").alias(ORIGIN_TIME), col("source").alias(ORIGIN)]
    passthrough_cols = [
        name for name in ("seq", "writer_version") if name in changes.columns
    ]
    return marked_df.select("_image.*", "op", *origin_cols, *passthrough_cols, REJECTED)


def with_time_partition(
    rows: DataFrame,
    epoch_ms: str,
    levels: Sequence[str],
    pattern: str = "yyyy-MM-dd",
    zone: str = "UTC",
) -> DataFrame:
    """Add time partition columns formatted from `epoch_ms`, one per `/`-separated part of `pattern`."""
    parts = pattern.split("/")
    if len(parts) != len(levels):
        raise ValueError(
            f"pattern {pattern!r} has {len(parts)} levels, but {len(levels)} columns are named"
        )
    return rows.withColumns(
        {name: format_millis(epoch_ms, part, zone) for name, part in zip(levels, parts)}
    )
