"""Merge logic that deduplicates the versions of a record into a single stored row."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from siltline.functions.types import quoted
from siltline.operators.latest import get_latest_records, position
from siltline.tables.spec import DeletePolicy, MergePolicy, TableSpec

VERSION = "_version"
"""The version of the commit that last wrote the row."""
DELETED = "_deleted"
CONTENT_ORDER = "_content_order"
"""For soft deletes, the ordering values of the change that supplied the row's content."""


def add_metadata_columns(
    changes_df: DataFrame, spec: TableSpec, version: int
) -> DataFrame:
    """Add the table's metadata columns to incoming changes and null out the content of hard deletes."""
    df = changes_df.withColumn(VERSION, lit(version).cast("bigint"))
    if spec.delete_policy is DeletePolicy.KEEP:
        return df
    df = df.withColumn(DELETED, coalesce(expr(spec.delete_when), lit(False)))
    not_deleted = ~col(DELETED)
    if spec.delete_policy is DeletePolicy.SOFT:
        return df.withColumn(
            CONTENT_ORDER,
            when(not_deleted & expr(spec.content_when), position(spec.order_by)),
        )
    content_columns = [
        name for name in changes_df.columns if name not in spec.addressing_columns
    ]
    return df.withColumns(
        {name: when(not_deleted, col(quoted(name))) for name in content_columns}
    )


def _ordering_columns(spec: TableSpec, order_by: tuple[str, ...]) -> tuple[str, ...]:
    return (
        (VERSION, *order_by)
        if spec.merge_policy is MergePolicy.COMMIT_TIME
        else (*order_by, VERSION)
    )


def match_keys(
    df: DataFrame, keys_df: DataFrame, columns: Collection[str], how: str
) -> DataFrame:
    """Apply a null-safe semi- or anti-join on `columns`. Join keys are deduplicated map-side."""
    distinct_keys_df = keys_df.select(struct(*columns).alias("_key")).distinct()
    return df.join(distinct_keys_df, struct(*columns) == col("_key"), how)


def precombine_changes(changes_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep a batch's latest change per record. Soft deletes keep all changes, as older ones may supply content."""
    if spec.delete_policy is DeletePolicy.SOFT:
        return changes_df
    return get_latest_records(changes_df, spec.identity, spec.order_by or spec.key)


def merge_versions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge existing and incoming versions into one row per record, using one shuffle with partial aggregation."""
    if spec.delete_policy is not DeletePolicy.SOFT:
        return get_latest_records(
            df, spec.identity, _ordering_columns(spec, spec.order_by)
        )

    # Take the ordering values and delete flag from the latest change, and the rest from the latest one with content.
    header_columns = [
        name
        for name in (*spec.addressing_columns, DELETED)
        if name not in spec.identity
    ]
    content_columns = [
        name
        for name in df.columns
        if name not in (*spec.identity, *header_columns, VERSION)
    ]
    content_rank = when(
        col(CONTENT_ORDER).isNotNull(),
        position(_ordering_columns(spec, (CONTENT_ORDER,))),
    )
    latest_df = df.groupBy(*spec.identity).agg(
        max_by(
            struct(*header_columns, VERSION),
            position(_ordering_columns(spec, spec.order_by)),
        ).alias("_head"),
        max_by(struct(*map(quoted, content_columns), VERSION), content_rank).alias(
            "_content"
        ),
    )
    return latest_df.select(
        *spec.identity,
        *[col("_head")[name].alias(name) for name in header_columns],
        *[col("_content")[name].alias(name) for name in content_columns],
        greatest(f"_head.{VERSION}", f"_content.{VERSION}").alias(VERSION),
    )


def merge_small_batch(
    existing_df: DataFrame, incoming_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge a small batch with `merge_versions`, without shuffling existing rows that match no incoming key.

    One 64-bit hash per incoming row is broadcast, so the caller must check the row count first. A hash
    collision only sends an extra row through the merge.
    """
    key_hash = xxhash64(*spec.identity).alias("_key_hash")
    changed_keys_df = broadcast(incoming_df.select(key_hash).distinct())
    hashed_df = existing_df.select("*", key_hash)
    matched_df = hashed_df.join(changed_keys_df, "_key_hash", "left_semi").drop(
        "_key_hash"
    )
    unmatched_df = hashed_df.join(changed_keys_df, "_key_hash", "left_anti").drop(
        "_key_hash"
    )
    return merge_versions(matched_df.unionByName(incoming_df), spec).unionByName(
        unmatched_df
    )
