"""Tests that sketches, samples and models stay within their stated error bounds on the largest feeds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col

from siltline.functions.times import midnight_ms
from siltline.plans.coupons import propensity
from siltline.plans.documents.schemas import sampled_schema_inference
from siltline.plans.health import estimates, forecast
from tests.comparing import create_df, collect_rows
from tests.plain import (
    epoch_ms_to_date,
    document,
    group_rows,
    json_kind,
    read_feed,
    value_if_type,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def test_approx_distinct_keys_are_within_five_percent(spark, large_feeds):
    by_day = {}
    for feed in ("release", "request"):
        rows = [
            row
            for row in read_feed(large_feeds, f"{feed}_changes", ["msg_key", "ts_ms"])
            if row["ts_ms"]
        ]
        by_day |= group_rows(
            rows, lambda row, feed=feed: (feed, epoch_ms_to_date(row["ts_ms"]))
        )

    report = collect_rows(estimates.approx_distinct_keys(spark, large_feeds))
    assert {row[:2]: row[2] for row in report} == {
        key: len(rows) for key, rows in by_day.items()
    }
    for feed, day, _, *approx_counts in report:
        for estimate, window_days in zip(approx_counts, (1, 7, 1000)):
            keys = {
                row["msg_key"]
                for i in range(window_days)
                for row in by_day.get((feed, day - timedelta(i)), [])
            }
            assert estimate == pytest.approx(len(keys), rel=0.05, abs=2)


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, large_feeds):
    lags = {}
    for feed in ("release", "request", "campaign"):
        for row in read_feed(
            large_feeds, f"{feed}_changes", ["arrived_at", "source.ts_ms"]
        ):
            if row["ts_ms"] is not None:
                lag_ms = (row["arrived_at"] - EPOCH) // timedelta(milliseconds=1) - row[
                    "ts_ms"
                ]
                lags.setdefault((feed, row["arrived_at"].date()), []).append(lag_ms)

    report = collect_rows(estimates.approx_lag_quantiles(spark, large_feeds))
    assert len(report) == len(lags)
    for feed, day, count, *quantiles, max_lag in report:
        sorted_lags = sorted(lags[feed, day])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            tolerance = 0.005 * count + 1
            assert estimate in sorted_lags
            first_rank = bisect_left(sorted_lags, estimate) + 1
            last_rank = bisect_right(sorted_lags, estimate)
            assert (
                first_rank - tolerance <= probability * count <= last_rank + tolerance
            )


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(
    spark, large_feeds
):
    report = group_rows(
        collect_rows(estimates.approx_hot_keys(spark, large_feeds)), lambda row: row[0]
    )
    for feed, column in {
        "release": "msg_key",
        "request": "msg_key",
        "campaign": "campaign_key",
    }.items():
        counts = Counter(
            str(row[column])
            for row in read_feed(large_feeds, f"{feed}_changes", [column])
        )
        total = counts.total()
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
            row[1] for row in report[feed]
        }
        for _, key, estimate, feed_row_count in report[feed]:
            assert feed_row_count == total
            assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_sampled_field_shares_are_accurate_and_deterministic(spark, large_feeds):
    parsed = (
        document(row["after"])
        for row in read_feed(large_feeds, "release_changes", ["after"])
    )
    documents = [fields for fields in parsed if fields is not None]
    counts = Counter(
        (name, json_kind(value))
        for fields in documents
        for name, value in fields.items()
    )

    shares = {
        row[:2]: row[2]
        for row in collect_rows(sampled_schema_inference(spark, large_feeds))
    }
    assert (
        {pair for pair, count in counts.items() if count >= 0.01 * len(documents)}
        <= shares.keys()
        <= counts.keys()
    )
    assert shares == pytest.approx(
        {pair: counts[pair] / len(documents) for pair in shares}, abs=0.03
    )
    assert shares == {
        row[:2]: row[2]
        for row in collect_rows(sampled_schema_inference(spark, large_feeds))
    }


def area_under_roc(scored):
    negatives = sorted(score for score, label in scored if not label)
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for score, label in scored
        if label
    ]
    return mean(ranks) / len(negatives)


def test_propensity_holdout_auc_meets_channel_baseline(spark, large_feeds):
    redeemed = {
        row["coupon_code"]
        for row in read_feed(large_feeds, "redeem_rows")
        if row["status"] == "redeemed"
    }
    coupons = {}
    for row in sorted(
        read_feed(large_feeds, "release_changes", ["seq", "op", "after"]),
        key=lambda row: row["seq"],
    ):
        fields = document(row["after"]) or {}
        if (
            row["op"] == "c"
            and fields.get("coupon_code")
            and value_if_type(fields.get("createdAt", {}).get("$date"), int)
        ):
            coupons.setdefault(fields["coupon_code"], fields)
    train_codes = [
        c
        for c in coupons
        if coupons[c]["createdAt"]["$date"] < midnight_ms(propensity.SCORING_START)
    ]
    by_channel = group_rows(train_codes, lambda code: coupons[code].get("channel"))
    rates = {
        channel: mean(code in redeemed for code in codes)
        for channel, codes in by_channel.items()
    }

    scores = sorted(collect_rows(propensity.redemption_propensity(spark, large_feeds)))
    assert [row[:2] for row in scores] == [
        (code, code in redeemed) for code in sorted(coupons.keys() - train_codes)
    ]
    assert all(0 <= score <= 1 for *_, score in scores)
    baseline_auc = area_under_roc(
        [
            (rates.get(coupons[code].get("channel"), 0), label)
            for code, label, _ in scores
        ]
    )
    assert (
        area_under_roc([(score, label) for _, label, score in scores]) >= baseline_auc
    )
    assert scores == sorted(
        collect_rows(propensity.redemption_propensity(spark, large_feeds))
    )


@pytest.mark.parametrize("cause", ["channel", "discount"])
def test_propensity_learns_from_high_cardinality_channels_and_fractional_discounts(
    spark, cause
):
    # Generate synthetic coupons whose redemption probability depends on a single feature.
    rng = random.Random(5)
    changes = []
    ground_truth = {}
    for seq in range(6000):
        channel = rng.randrange(120)
        discount = rng.randrange(1, 20) / 20
        fields = {
            "coupon_code": str(seq),
            "channel": f"c{channel}",
            "discount": discount,
        }
        changes.append((seq, "c", json.dumps(fields | {"createdAt": {"$date": seq}})))
        probability = channel / 120 if cause == "channel" else discount
        ground_truth[str(seq)] = (probability, rng.random() < probability)
    labels_df = create_df(
        spark,
        "coupon_code string, redeemed boolean",
        [(c, y) for c, (_, y) in ground_truth.items()],
    )
    coupons_df = propensity.released_coupons(
        create_df(spark, "seq bigint, op string, after string", changes)
    )

    scored_df = propensity.score_coupons(
        coupons_df.join(labels_df, "coupon_code").cache(), col("created_ms") < 5000
    )
    optimal_auc = area_under_roc(list(ground_truth.values())[5000:])
    assert (
        area_under_roc(collect_rows(scored_df, "score", "redeemed"))
        >= optimal_auc - 0.02
    )


def test_volume_forecast_beats_mean_baseline_and_flags_feed_stall(spark, large_feeds):
    report = group_rows(
        collect_rows(forecast.change_volume_anomalies(spark, large_feeds)),
        lambda row: row[0],
    )
    for feed, name in forecast.MONITORED_FEEDS.items():
        arrivals = {
            row["seq"]: row["arrived_at"]
            for row in read_feed(large_feeds, name, ["seq", "arrived_at"])
        }
        volumes = Counter(
            datetime(*arrived_at.timetuple()[:4]) for arrived_at in arrivals.values()
        )
        training_mean = sum(
            count
            for hour, count in volumes.items()
            if hour.date() < forecast.WATCH_START
        ) / (8 * 24)

        by_hour = {row[1]: row[2:] for row in report[feed]}
        assert len(by_hour) == 6 * 24
        for hour, (actual, predicted, lower, upper, is_anomaly) in by_hour.items():
            assert actual == volumes[hour]
            assert 0 <= lower <= predicted <= upper
            assert is_anomaly == (not lower <= actual <= upper)
        mae = mean(
            abs(actual - predicted) for actual, predicted, *_ in by_hour.values()
        )
        assert mae < mean(
            abs(actual - training_mean) for actual, *_ in by_hour.values()
        )
        assert mean(is_anomaly for *_, is_anomaly in by_hour.values()) <= 0.2
        assert by_hour[datetime(2025, 3, 9, 3)][-1]
