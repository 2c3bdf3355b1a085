"""Deduplicate rows by key, keeping the latest or earliest record.

Spark plans these operations as a top-1 on both sides of the shuffle. Each map task emits at most
one row per key, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, struct


def _first_row_per_key(
    rows: DataFrame, key: Sequence[str], sort_cols: list[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_cols))
    return rows.withColumn("_rank", row_number).where("_rank = 1").drop("_rank")


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest; fields may be nested."""
    return _first_row_per_key(rows, key, [desc_nulls_last(name) for name in order_by])


def oldest(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key. Nulls sort lowest; fields may be nested."""
    return _first_row_per_key(rows, key, [asc_nulls_first(name) for name in order_by])


def position(order_by: Sequence[str]) -> Column:
    """Combine the `order_by` columns into a struct sort key that compares field by field, with nulls lowest."""
    return struct(*[col(name).alias(name.replace(".", "_")) for name in order_by])
