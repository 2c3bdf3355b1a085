"""Detect possible data loss between the source database and the captured feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lag,
    lit,
    timestamp_millis,
    try_subtract,
    unix_millis,
)

from siltline.frames import spread, union_all
from siltline.functions.times import MINUTE_MS, period_index
from siltline.operators.flatten import Extract, extract_columns
from siltline.plans import feeds


def document_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases and requests with gaps in their version counter `__v`, and count the missing versions.

    A change can carry its version in the `after` image, in its updated fields, or in both.
    """
    payloads = explode(array("after", "updateDescription.updatedFields")).alias("text")
    changes = spread(
        feeds.union_feeds(spark, data_dir, feeds.DOCUMENT_FEEDS, "msg_key", payloads)
    )
    min_version = F.min("version")
    max_version = F.max("version")
    version_count = count_distinct("version")
    return (
        extract_columns(
            changes, "text", [Extract("version", "__v", "integer")], ["feed", "msg_key"]
        )
        .groupBy("feed", "msg_key")
        .agg(
            min_version.alias("first_version"),
            max_version.alias("last_version"),
            (try_subtract(max_version, min_version) - (version_count - 1)).alias(
                "missing_versions"
            ),
        )
        .where(col("missing_versions") > 0)
    )


def connector_idle_periods(
    spark: SparkSession, data_dir: str, *, minutes: int = 30
) -> DataFrame:
    """Find gaps of at least `minutes` between consecutive arrivals in each feed.

    Such a gap cannot fit inside one time bucket of that length, so messages are pre-aggregated to the
    first and last arrival per bucket, and only those rows are sorted.
    """
    min_gap_ms = minutes * MINUTE_MS
    arrival_ms = unix_millis("arrived_at").alias("at_ms")
    other_arrivals = [
        feeds.read(spark, data_dir, feed).select(lit(feed).alias("feed"), arrival_ms)
        for feed in feeds.OTHER_FEEDS
    ]
    arrivals = union_all(
        [
            feeds.union_feeds(spark, data_dir, feeds.ENVELOPE_FEEDS, arrival_ms),
            *other_arrivals,
        ]
    )
    buckets = arrivals.groupBy(
        "feed", period_index("at_ms", min_gap_ms).alias("period")
    ).agg(F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms"))
    previous_ms = lag("last_ms").over(Window.partitionBy("feed").orderBy("period"))
    return buckets.select(
        "feed",
        timestamp_millis(previous_ms).alias("silent_from"),
        timestamp_millis("first_ms").alias("silent_until"),
        (col("first_ms") - previous_ms).alias("silent_ms"),
    ).where(col("silent_ms") >= min_gap_ms)
