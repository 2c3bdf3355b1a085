"""Sessionization and time-range joins that avoid comparing every pair of events for a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from siltline.functions.times import period_index
from siltline.operators.skew import sample_keys, salt_hot_keys


def merge_spans(
    spans: DataFrame, key: str, gap_ms: int, count_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (`first_ms` to `last_ms`) that are less than `gap_ms` apart, summing `count_columns`.

    Spans that start in the same `gap_ms` time bucket always merge, so they are pre-aggregated
    map-side. The window then processes at most one row per key and bucket, even for hot keys.
    """
    bounds = [F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")]
    totals = [F.sum(name).alias(name) for name in count_columns]
    buckets = spans.groupBy(key, period_index("first_ms", gap_ms).alias("_period")).agg(
        *bounds, *totals
    )

    window = Window.partitionBy(key).orderBy("_period")
    previous_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("first_ms") - previous_end_ms >= gap_ms, lit(True))
    return (
        buckets.withColumn("_starts", is_new_span.cast("int"))
        .withColumn(
            "_span",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "_span")
        .agg(*bounds, *totals)
        .drop("_span")
    )


def join_following_events(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    within_ms: int,
) -> DataFrame:
    """Left-join each `left` event to the `right` events with the same key that occur 0 to `within_ms` later, inclusive.

    Joining on key and time bucket distributes a hot key across its buckets, and compares a left event only with
    right events in the same or the next bucket. Buckets that are still skewed on either side are salted.
    Both inputs are read more than once, so they should be materialized or cached.
    """

    def bucket_key(period: Column) -> Column:
        return when(col(key).isNotNull(), struct(key, period.alias("period")))

    right_period = period_index(right_ms, within_ms)
    left_keyed = left.withColumn("_cell", bucket_key(period_index(left_ms, within_ms)))
    right_keyed = right.withColumn(
        "_cell", explode(array(bucket_key(right_period), bucket_key(right_period - 1)))
    ).drop(key)
    right_columns = right.drop(key).columns
    join_keys = ["_cell"]
    left_sample = sample_keys(left_keyed, ["_cell", *left.columns])
    right_sample = sample_keys(right_keyed, ["_cell", *right_columns])
    if left_sample:
        left_keyed, right_keyed = salt_hot_keys(
            left_keyed, right_keyed, "_cell", left.columns, left_sample, "_leader_salt"
        )
        join_keys.append("_leader_salt")
    if right_sample:
        right_keyed, left_keyed = salt_hot_keys(
            right_keyed,
            left_keyed,
            "_cell",
            right_columns,
            right_sample,
            "_follower_salt",
        )
        join_keys.append("_follower_salt")

    is_in_range = (col(right_ms) - col(left_ms)).between(0, within_ms)
    matched = (
        left_keyed.join(right_keyed, join_keys)
        .where(is_in_range)
        .select(*left.columns, *right_columns)
    )
    unmatched = left.join(
        matched.select(key, left_ms).distinct(), [key, left_ms], "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
