"""Detect hot keys by sampling and mitigate join skew with salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_SAMPLE_SIZE = 65_536
SAMPLES_PER_TASK = 8
HOT_KEY_SAMPLES = 3
# A single task can sort this many rows quickly, so inputs up to this size skip hot key detection.
ROWS_FOR_ONE_TASK = 100_000


def skew_sample_size(rows: DataFrame) -> int:
    """Return the sample size needed to detect keys large enough to overload a shuffle task."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(SAMPLES_PER_TASK * num_partitions, MAX_SAMPLE_SIZE)


def sample_keys(
    rows: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> DataFrame | None:
    """Return a uniform, deterministic sample of at most `skew_sample_size` distinct values of `columns`.

    Returns None if the input is too small to have hot keys. The sample only affects how work is
    partitioned, never the results. The input is counted (unless `row_count` is given) and then
    scanned again, so it should be materialized or cached.
    """
    row_count = rows.count() if row_count is None else row_count
    if row_count <= ROWS_FOR_ONE_TASK:
        return None
    sample_size = skew_sample_size(rows)
    stride = max(row_count // (2 * sample_size), 1)
    row_hash = xxhash64(*columns)
    candidates_df = (
        rows.select(*columns).where(pmod(row_hash, lit(stride)) == 0).distinct()
    )
    return candidates_df.orderBy(row_hash, *columns).limit(sample_size)


def salt_hot_keys(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    row_id: Sequence[str],
    sample_df: DataFrame,
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides of a join to distribute the hot keys of `rows` across tasks.

    Each hot key, including null, gets one salt bucket per occurrence in `sample_df`, and its rows are assigned
    by hashing the identifying `row_id` columns. Only `right_df` rows with a hot key are replicated. The hot key
    list is broadcast and has at most `MAX_SAMPLE_SIZE` rows of two numeric columns.
    """
    key_hash = xxhash64(key)
    key_counts_df = sample_df.groupBy(key_hash.alias("_key_hash")).agg(
        count("*").alias("_salts")
    )
    hot_keys_df = broadcast(key_counts_df.where(col("_salts") >= HOT_KEY_SAMPLES))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined_df.select(*df.columns, salt_expr.alias(salt_col))

    right_df = right_df.withColumn(key, col(key).cast(rows.schema[key].dataType))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(rows, pmod(xxhash64(*row_id), num_salts)), with_salt(
        right_df, exploded_salts
    )


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    row_id: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Left-join `rows` to a lookup `table` with one row per key, salting hot keys to mitigate skew."""
    sample_df = sample_keys(rows, [key, *row_id], row_count)
    if sample_df is None:
        return rows.join(table, key, "left")
    salted_df, replicated_df = salt_hot_keys(rows, table, key, row_id, sample_df)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
