"""Forecast each feed's hourly volume to detect stalled connectors and traffic spikes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sqrt,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from siltline.frames import union_all
from siltline.functions.times import HOUR_MS, midnight_ms, period_index
from siltline.plans import feeds

MONITORED_FEEDS = {"request": "request_changes", "redeem": "redeem_rows"}
TRAINING_START = date(2025, 3, 1)
WATCH_START = date(2025, 3, 9)
WATCH_END = date(2025, 3, 15)

ANOMALY_Z_THRESHOLD = 3.5
# On the square-root scale, Poisson counts have a standard deviation of about 0.5 regardless of their mean.
MIN_DEVIATION = 0.5
# 90% of a normal distribution lies within this many standard deviations of its mean.
P90_ABS_Z_SCORE = 1.645
# A high-volume hour with under 10% of its expected volume counts as a stall, however noisy the feed is.
BUSY_HOUR_MESSAGES, STALL_SHARE = 30, 0.1


def hourly_volumes(
    messages: DataFrame, feed_names: list[str], start_date: date, end_date: date
) -> DataFrame:
    """Count distinct `seq` values per `feed` and `hour` in [`start_date`, `end_date`), filling empty hours with 0."""
    start_hour, end_hour = (
        midnight_ms(day) // HOUR_MS for day in (start_date, end_date)
    )
    hour = period_index(unix_millis("arrived_at"), HOUR_MS).alias("hour")
    hourly_counts = messages.groupBy("feed", hour).agg(
        count_distinct("seq").alias("actual")
    )
    hour_spine = messages.sparkSession.range(
        start_hour, end_hour, numPartitions=1
    ).select(
        explode(lit(feed_names)).alias("feed"),
        col("id").alias("hour"),
        lit(0).alias("actual"),
    )
    zero_filled = hourly_counts.where(
        col("hour").between(start_hour, end_hour - 1)
    ).unionByName(hour_spine)
    return zero_filled.groupBy("feed", "hour").agg(F.sum("actual").alias("actual"))


def flag_anomalies(volumes: DataFrame, monitoring_start: date) -> DataFrame:
    """Fit a baseline on the hours before `monitoring_start` and flag anomalous hours from that date onward.

    The expected volume is the trimmed mean of the training volumes for the same hour of day. The minimum and
    maximum are excluded so that a single past incident does not distort the baseline. The width of the normal
    range is estimated from the feed's training residuals. The windows hold one row per hour.
    """
    is_training = col("hour") < midnight_ms(monitoring_start) // HOUR_MS
    training_volume = when(is_training, col("actual"))
    hour_of_day_window = Window.partitionBy("feed", pmod("hour", lit(24)))
    total, num_days, minimum, maximum = (
        aggregate(training_volume).over(hour_of_day_window)
        for aggregate in (F.sum, count, F.min, F.max)
    )
    trimmed_mean = when(
        num_days > 2, (total - minimum - maximum) / (num_days - 2)
    ).otherwise(try_divide(total, num_days))

    expected = col("expected")
    error_p90 = percentile(F.abs(sqrt(training_volume) - sqrt(expected)), 0.9).over(
        Window.partitionBy("feed")
    )
    margin = ANOMALY_Z_THRESHOLD * greatest(
        error_p90 / P90_ABS_Z_SCORE, lit(MIN_DEVIATION)
    )
    stall_threshold = when(expected > BUSY_HOUR_MESSAGES, expected * STALL_SHARE)
    lower_bound = greatest(
        F.pow(greatest(sqrt(expected) - margin, lit(0)), 2), stall_threshold
    )
    return (
        volumes.withColumn("expected", coalesce(trimmed_mean, lit(0.0)))
        .withColumns({"low": lower_bound, "high": F.pow(sqrt(expected) + margin, 2)})
        .where(~is_training)
        .select(
            "feed",
            timestamp_millis(col("hour") * HOUR_MS).alias("hour_start"),
            "actual",
            "expected",
            "low",
            "high",
            (~col("actual").between(col("low"), col("high"))).alias("anomaly"),
        )
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected volume and an anomaly flag for each monitored hour of the request and redemption feeds."""
    messages = union_all(
        feeds.read(spark, data_dir, name).select(
            lit(feed).alias("feed"), "seq", "arrived_at"
        )
        for feed, name in MONITORED_FEEDS.items()
    )
    return flag_anomalies(
        hourly_volumes(messages, list(MONITORED_FEEDS), TRAINING_START, WATCH_END),
        WATCH_START,
    )
