"""Utilities for previewing a table and reconciling it with its source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    row_number,
)

from siltline.frames import materialize, union_all


class VerificationError(RuntimeError):
    """Raised when reads that should return the same rows do not match."""


def preview(df: DataFrame, order_by: Sequence[Column], limit: int = 10) -> DataFrame:
    """Print the schema and return the first `limit` sorted rows, untruncated, with a 1-based `row_no`."""
    df.printSchema()
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def document_checksums() -> list[Column]:
    """Return aggregates for comparing sets of bronze rows, independent of row order and file layout."""
    text = coalesce("values", lit(""))
    # Sum as decimals to avoid 64-bit overflow on billions of rows, then reduce modulo 2**63 to fit a bigint.
    crc_sum = F.sum(crc32(concat("oid", text).cast("binary")).cast("decimal(28,0)"))
    return [
        count("*").alias("row_count"),
        count_if(col("values").isNull()).alias("null_documents"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.sum(octet_length(text)).alias("document_bytes"),
        (crc_sum % expr(str(2**63))).cast("bigint").alias("checksum"),
    ]


def verify_reads(
    reads: Mapping[str, DataFrame], partition_column: str = "ts_date"
) -> DataFrame:
    """Return per-partition metrics for each named read, raising `VerificationError` if any metric differs."""
    columns = (partition_column, "oid", "ts", "values")
    tagged_df = union_all(
        df.select(lit(name).alias("read_by"), *columns) for name, df in reads.items()
    )
    summary = materialize(
        tagged_df.groupBy("read_by", partition_column).agg(*document_checksums()),
        "verification",
    )
    match_counts = summary.groupBy(*summary.columns[1:]).count()
    mismatches = (
        match_counts.where(col("count") < len(reads))
        .select(partition_column)
        .distinct()
        .collect()
    )
    if mismatches:
        raise VerificationError(
            f"{', '.join(reads)} differ in {partition_column} {sorted(str(row[0]) for row in mismatches)}"
        )
    return summary
