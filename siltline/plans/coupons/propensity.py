"""Redemption propensity model for released coupons."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    rtrim,
    struct,
    when,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.functions.times import midnight_ms
from siltline.jobs.flat import META_ADS_ID
from siltline.operators.latest import oldest
from siltline.operators.skew import skew_aware_lookup
from siltline.plans import feeds

SCORING_START = date(2025, 3, 10)

# Pseudo-count that smooths each channel's redemption rate towards the global rate.
_PRIOR_COUPONS = 2
# L2 regularization strength for the weights of the standardized features.
_RIDGE_PENALTY = 10.0
_MAX_STEPS, _LEAST_STEP = 20, 1e-3


def released_coupons(changes: DataFrame) -> DataFrame:
    """Return the creation time, channel, discount and ad referral flag from each `coupon_code`'s first create event."""
    # Discounts arrive as numbers or as strings like '15%'.
    raw_discount = js.value_at("document", "discount").try_cast("string")
    create_events = js.with_json_object(
        changes.where(col("op") == "c"), "document", "after"
    ).select(
        "seq",
        js.string_at("document", "coupon_code").alias("coupon_code"),
        js.integer_at("document", "createdAt.$date").alias("created_ms"),
        js.string_at("document", "channel").alias("channel"),
        rtrim(raw_discount, lit("% ")).try_cast("double").alias("discount"),
        META_ADS_ID.read("document").isNotNull().alias("from_ad"),
    )
    return oldest(
        create_events.dropna(subset=["coupon_code", "created_ms"]),
        ["coupon_code"],
        ["seq"],
    ).drop("seq")


def score_coupons(coupons: DataFrame, is_training: Column) -> DataFrame:
    """Train on the `is_training` coupons and return the rest with a `score`, their probability of being `redeemed`.

    The model is a logistic regression on discount and ad referral, with the channel's log-odds as an offset,
    so it supports any number of channels. `coupons` is read several times, so it should be materialized.
    """
    keyed = coupons.withColumn("channel_key", struct("channel"))
    count_aggs = [count_if("redeemed").alias("hits"), F.count("*").alias("tries")]
    redeemed_count, training_count = keyed.where(is_training).agg(*count_aggs).first()
    channel_counts = keyed.where(is_training).groupBy("channel_key").agg(*count_aggs)
    enriched = skew_aware_lookup(
        keyed, channel_counts, "channel_key", row_id=["coupon_code"]
    ).fillna(0, ["hits", "tries"])
    rate = (
        col("hits") + _PRIOR_COUPONS * (redeemed_count + 1) / (training_count + 2)
    ) / (col("tries") + _PRIOR_COUPONS)

    # The inverse hyperbolic sine limits the influence of outlier discounts.
    discount = when(F.abs("discount") < float("inf"), asinh("discount"))
    features = array(
        coalesce(discount, lit(0.0)),
        discount.isNull().cast("int"),
        col("from_ad").cast("int"),
    )
    featurized = enriched.select(
        *coupons.columns,
        log(rate / (1 - rate)).alias("offset"),
        features.alias("features"),
    )
    featurized = materialize(featurized, "features")
    return featurized.where(~is_training).select(
        *coupons.columns,
        _fit_logistic_regression(featurized.where(is_training), 3).alias("score"),
    )


def _fit_logistic_regression(training: DataFrame, num_features: int) -> Column:
    """Fit with Newton's method and return the predicted probability. Each iteration is one aggregation over all rows."""
    features = [col("features")[index] for index in range(num_features)]
    count, *sums = _deterministic_sums(
        training, [lit(1), *features, *(x * x for x in features)]
    )
    means, mean_squares = np.reshape(sums, (2, num_features)) / max(count, 1)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 1e-6))
    terms = [
        lit(1.0),
        *(
            (x - mean) / stddev
            for x, mean, stddev in zip(features, means.tolist(), stddevs.tolist())
        ),
    ]

    def predict_probability(weights: np.ndarray) -> Column:
        return 1 / (
            1
            + exp(
                -sum(
                    (x * weight for x, weight in zip(terms, weights.tolist())),
                    col("offset"),
                )
            )
        )

    weights, p = np.zeros(len(terms)), col("p")
    gradient_terms = [(col("redeemed").cast("int") - p) * x for x in terms]
    hessian_terms = [p * (1 - p) * x * y for x in terms for y in terms]
    for _ in range(_MAX_STEPS):
        totals = _deterministic_sums(
            training.withColumn("p", predict_probability(weights)),
            gradient_terms + hessian_terms,
        )
        gradient, *hessian = np.reshape(totals, (-1, len(terms)))
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(terms)),
            gradient - _RIDGE_PENALTY * weights,
        )
        weights = weights + step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < _LEAST_STEP:
            break
    return predict_probability(weights)


def _deterministic_sums(df: DataFrame, columns: list[Column]) -> list[float]:
    """Sum each column as a decimal, because floating-point sums depend on row order."""
    return [
        float(total or 0)
        for total in df.agg(*(F.sum(x.cast("decimal(28,10)")) for x in columns)).first()
    ]


def redemption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict redemption probability for coupons created on or after `SCORING_START`, training on earlier ones."""
    redemptions = feeds.read(spark, data_dir, "redeem_rows").where(
        col("status") == "redeemed"
    )
    redeemed_codes = redemptions.select(
        "coupon_code", lit(True).alias("redeemed")
    ).distinct()
    released = released_coupons(
        feeds.read_for_parsing(spark, data_dir, "release_changes")
    )
    coupons = materialize(
        released.join(redeemed_codes, "coupon_code", "left").fillna(False, "redeemed"),
        "coupons",
    )
    scored = score_coupons(
        coupons, is_training=col("created_ms") < midnight_ms(SCORING_START)
    )
    return scored.select("coupon_code", "redeemed", "score")
