"""Infer the merged schema of JSON documents as one row per path, to scale to any number of field names."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    explode,
    inline_outer,
    lit,
    schema_of_variant,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.session import in_own_session

# Pickle this module by value with the UDF so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches one token of a Spark type string: an optional field name, a type name and an optional `<`; or a closing `>`.
_TYPE_PART = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<?)|>")
_TYPE_NAMES = {
    "OBJECT": "struct",
    "DECIMAL": "double",
    "VARIANT": "string",
    "VOID": None,
}


def explode_schema_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Return every `path` in the JSON objects of `json_col`, e.g. `entry[].id`, with its `data_type`.

    Types follow `inference.infer_schema`, and paths nested under a mixed-type field are omitted. Per-document
    schemas are deduplicated first, so only distinct schemas are parsed into paths.
    """

    @arrow_udf("array<struct<steps: array<string>, kind: string>>")
    def extract_paths(schema_strings: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            [("steps", pa.list_(pa.string())), ("kind", pa.string())]
        )
        return pa.array(
            [list(_iter_typed_paths(schema)) for schema in schema_strings.to_pylist()],
            pa.list_(entry_type),
        )

    kinds, segments = col("kinds"), col("steps")
    data_type = when(size(kinds) == 1, kinds[0]).when(
        kinds == lit(["bigint", "double"]), "double"
    )
    documents_df = js.filter_json_objects(df.select(json_col), "_document", json_col)
    with in_own_session(
        documents_df, {"spark.sql.caseSensitive": "true"}
    ) as case_sensitive_df:
        schemas_df = case_sensitive_df.select(
            schema_of_variant("_document").alias("shape")
        ).distinct()
        paths_df = schemas_df.select(inline_outer(extract_paths("shape"))).dropna(
            subset="steps"
        )
        merged_df = paths_df.groupBy(segments).agg(
            sort_array(collect_set("kind")).alias("kinds")
        )
        materialized_df = materialize(merged_df, "paths", read_by=df.sparkSession)
    typed_df = materialized_df.select(
        segments, data_type.otherwise("string").alias("data_type")
    )

    leaves_df = typed_df.where(~col("data_type").isin("struct", "array")).select(
        segments.alias("above")
    )
    ancestor = explode(
        transform(segments, lambda _, depth: F.slice(segments, 1, depth))
    ).alias("above")
    excluded_df = (
        typed_df.select(segments, ancestor)
        .where(size("above") > 0)
        .join(leaves_df, "above", "left_semi")
    )
    return typed_df.join(excluded_df, "steps", "left_anti").select(
        substr(array_join(segments, ""), lit(2)).alias("path"), "data_type"
    )


def _iter_typed_paths(schema_string: str) -> Iterator[tuple[list[str], str | None]]:
    """Yield the segments (`.name` or `[]`) and type name of each path in a document's schema string."""
    parent_stack: list[list[str]] = []
    for name, type_name, opens_container in _TYPE_PART.findall(schema_string):
        if not type_name:
            parent_stack.pop()
            continue
        unquoted_name = name[1:-1].replace("``", "`") if name.startswith("`") else name
        segments = (
            [*parent_stack[-1], f".{unquoted_name}" if name else "[]"]
            if parent_stack
            else []
        )
        if segments:
            yield segments, _TYPE_NAMES.get(type_name, type_name.lower())
        if opens_container:
            parent_stack.append(segments)
