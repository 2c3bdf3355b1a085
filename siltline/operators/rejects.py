"""Mark invalid rows for quarantine instead of dropping them.

A transformation calls `mark_rejected` to add a struct column with the rejection reason and the original
row. The caller then quarantines the `rejected` rows and continues with the `accepted` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from siltline.functions.types import conformed_columns, quoted

REJECTED = "_rejected"


def mark_rejected(
    df: DataFrame, reason: Column, original_cols: Sequence[str] | None = None
) -> DataFrame:
    """Mark rows with a non-null `reason` as rejected, capturing their `original_cols` (default: all columns).

    Previously rejected rows keep their first reason. If the rejection column already exists, new
    rejections reuse its row schema and capture whichever of those columns are still available.
    """
    has_rejection_col = REJECTED in df.columns
    if has_rejection_col:
        original_row = struct(
            *conformed_columns(df.schema, df.schema[REJECTED].dataType["row"].dataType)
        )
    else:
        original_row = struct(*map(quoted, original_cols or df.columns))
    rejection = when(
        reason.isNotNull(), struct(reason.alias("reason"), original_row.alias("row"))
    )
    return df.withColumn(
        REJECTED, coalesce(REJECTED, rejection) if has_rejection_col else rejection
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that were not rejected, dropping the rejection column."""
    return df.where(col(REJECTED).isNull()).drop(REJECTED)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values and the reason in `rejected_for`."""
    rejected_df = df.where(col(REJECTED).isNotNull())
    return rejected_df.select(
        f"{REJECTED}.row.*", col(f"{REJECTED}.reason").alias("rejected_for")
    )


def is_blank(column: str) -> Column:
    """Return whether a column is null or an empty string. The result is never null."""
    return coalesce(col(column).cast("string") == "", lit(True))


def reject_missing_keys(
    df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    required: Sequence[str] = (),
) -> DataFrame:
    """Mark rows with a missing key, partition value or required value as rejected.

    A row is rejected if all of its key columns are null, or if any partition column or `required`
    column is null or empty.
    """
    reason = when(reduce(and_, [col(name).isNull() for name in key]), "no_key")
    for name in (*required, *partition_by):
        reason = reason.when(is_blank(name), f"no_{name.lstrip('_')}")
    return mark_rejected(df, reason)
