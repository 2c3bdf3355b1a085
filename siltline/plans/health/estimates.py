"""Reports based on mergeable sketches. Each takes one pass and shuffles a few kilobytes per task and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    unix_date,
    unix_millis,
    xxhash64,
)

from siltline.functions.times import millis_to_utc_date, timestamp_to_utc_date
from siltline.plans import feeds

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
QUANTILES = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
# Keys with at least 1% of a feed's rows must be reported, and keys under 0.5% must not. This many counters
# keep the estimation error below 0.1% of the rows, so a threshold at the midpoint meets both requirements.
HOT_KEY_COUNTERS = 4_096
HOT_KEY_SHARE = 0.0075


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative counts of distinct changed documents per feed."""
    changes = feeds.union_feeds(
        spark,
        data_dir,
        feeds.DOCUMENT_FEEDS,
        millis_to_utc_date("ts_ms").alias("ts_date"),
        "msg_key",
    )
    sketch = hll_sketch_agg(xxhash64("msg_key"), HLL_LOG_REGISTERS)
    daily_sketches = (
        changes.where(col("ts_date").isNotNull())
        .groupBy("feed", "ts_date")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    window = Window.partitionBy("feed").orderBy(unix_date("ts_date"))
    return daily_sketches.select(
        "feed",
        "ts_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(window.rangeBetween(-6, 0))
        ).alias("week_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("total_keys"),
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag between a source database change and its arrival, per feed and day."""
    lag_ms = (unix_millis("arrived_at") - col("source.ts_ms")).alias("lag_ms")
    lags = feeds.union_feeds(
        spark,
        data_dir,
        feeds.ENVELOPE_FEEDS,
        timestamp_to_utc_date("arrived_at").alias("arrival_date"),
        lag_ms,
    )
    quantiles = percentile_approx("lag_ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lags.where(col("lag_ms").isNotNull())
        .groupBy("feed", "arrival_date")
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record keys that account for roughly 1% or more of a feed's rows and would skew its upserts."""
    top_k = 2 * int(1 / HOT_KEY_SHARE)
    top_keys = expr(f"approx_top_k(record_key, {top_k}, {HOT_KEY_COUNTERS})")
    return (
        feeds.union_feeds(spark, data_dir, feeds.ENVELOPE_FEEDS, "record_key")
        .groupBy("feed")
        .agg(top_keys.alias("frequent"), count("*").alias("feed_rows"))
        .select(
            "feed",
            inline("frequent").alias("record_key", "estimated_rows"),
            "feed_rows",
        )
        .where(col("estimated_rows") >= HOT_KEY_SHARE * col("feed_rows"))
    )
