"""Incrementally maintained totals over records that can be updated after they are aggregated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from siltline.frames import persisted, union_all
from siltline.operators.latest import get_latest_records
from siltline.streaming.batches import start_batches
from siltline.tables.manifest import BatchId
from siltline.tables.merging import match_keys
from siltline.tables.spec import DeletePolicy, KeyScope, MergePolicy, TableSpec
from siltline.tables.table import Table


def start_totals(
    changes: DataFrame,
    records: TableSpec,
    totals_path: str,
    checkpoint: str,
    *,
    counts_if: Column,
    group_by: Mapping[str, Column],
    amount: Column,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest version of each record, plus the per-group count and total `amount` of those matching `counts_if`.

    Each micro-batch retracts its keys' previous contributions and adds their current ones, updating only the
    affected groups. Groups left with no records are deleted. Totals are committed before records, so a
    replayed batch either finds both tables unchanged or skips the totals.
    """
    if (records.merge_policy, records.delete_policy) != (
        MergePolicy.EVENT_TIME,
        DeletePolicy.KEEP,
    ):
        raise ValueError(
            "totals need a table that merges by event time and keeps deletes as versions"
        )
    spark = changes.sparkSession
    policies = {
        "merge_policy": MergePolicy.COMMIT_TIME,
        "delete_policy": DeletePolicy.HARD,
    }
    totals_spec = TableSpec(
        totals_path,
        key=tuple(group_by),
        order_by="records",
        delete_when="records = 0",
        **policies,
    )
    records_table = Table(spark, records)
    totals_table = Table(spark, totals_spec)
    key_cols = list(records.identity)

    def get_contributions(df: DataFrame, sign: int) -> DataFrame:
        return df.where(counts_if).select(
            *[column.alias(name) for name, column in group_by.items()],
            lit(sign).cast("bigint").alias("records"),
            (sign * coalesce(amount, lit(0))).alias("amount"),
        )

    def sum_by_group(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy(*group_by)
            .agg(*[F.sum(name).alias(name) for name in ("records", "amount")])
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with persisted(
            get_latest_records(batch_df, key_cols, records.order_by)
        ) as incoming_df:
            existing_df = _lookup_stored_rows(records_table, incoming_df)
            latest_df = get_latest_records(
                existing_df.unionByName(incoming_df), key_cols, records.order_by
            )
            with persisted(
                sum_by_group(
                    get_contributions(existing_df, -1), get_contributions(latest_df, 1)
                )
            ) as deltas:
                totals_table.upsert(
                    sum_by_group(_lookup_stored_rows(totals_table, deltas), deltas),
                    batch=batch_id,
                )
            records_table.upsert(incoming_df, batch=batch_id)

    return start_batches(changes, checkpoint, write_batch, interval=interval)


def _lookup_stored_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the table rows whose keys appear in `df`, pruning partitions or key ranges that cannot contain them."""
    snapshot = table.snapshot()
    if not snapshot.version:
        return df.limit(0)
    can_change_partition = (
        snapshot.spec.key_scope is KeyScope.GLOBAL and snapshot.spec.partition_by
    )
    candidates = snapshot.read(
        None if can_change_partition else snapshot.partitions_of(df).__contains__
    )
    return match_keys(candidates, df, snapshot.spec.identity, "left_semi")
