"""Enrich micro-batches with columns looked up from an ingested table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from siltline.jobs.loading import Transform
from siltline.operators.skew import skew_aware_lookup
from siltline.tables.table import Table

MAX_BROADCAST_BYTES = 8 << 20


def enrich_from(
    table: Table,
    join_key: str,
    columns: Mapping[str, Column],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Transform:
    """Return a transform that adds `columns` by left-joining `join_key` to the table's key.

    Each micro-batch reads the table's latest commit, and unmatched rows get nulls. The table is broadcast if
    its files total at most `max_broadcast_bytes`; otherwise a shuffle join is used, with hot keys salted.
    """
    if len(table.spec.identity) != 1:
        raise ValueError(
            "enriching needs a table that has one row per value of a single key column"
        )

    def enrich(df: DataFrame) -> DataFrame:
        snapshot = table.snapshot()
        lookup_df = snapshot.read().select(
            col(table.spec.key[0]).alias(join_key),
            *[column.alias(name) for name, column in columns.items()],
        )
        if snapshot.size(snapshot.manifest.folders) <= max_broadcast_bytes:
            return df.join(broadcast(lookup_df), join_key, "left")
        return skew_aware_lookup(df, lookup_df, join_key, row_id=["seq"])

    return enrich
