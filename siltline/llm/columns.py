"""Helpers for adding computed columns to documents without column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns. The hash distinguishes texts with null or duplicate ids."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def exclude_columns(columns: Sequence[str], excluded: Sequence[str]) -> list[str]:
    """Return the column names not in `excluded`. Matching is case-insensitive, as in SQL."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded_lower]


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct and left-join `results`, which must be unique on `DOCUMENT_KEY`."""
    packed_df = docs.select(struct("*").alias("row"))
    same_id = col("row.doc_id").eqNullSafe(col("doc_id"))
    return packed_df.join(
        results, same_id & (xxhash64("row.text") == col("text_hash")), "left"
    )


def unpack_row_columns(columns: Sequence[str], **overrides: Column) -> list[Column]:
    """Unpack the `row` struct into columns. `overrides` replace fields of the same name or are appended."""
    unpacked = [
        overrides.get(name.lower(), col("row")[name]).alias(name) for name in columns
    ]
    return [
        *unpacked,
        *(
            overrides[name].alias(name)
            for name in exclude_columns(list(overrides), columns)
        ),
    ]
