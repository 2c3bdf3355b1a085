"""Tests that every plan with a reference SQL query matches the result of running that query in DuckDB."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from siltline.plans import all_plans, sql_of
from siltline.sources.topics import FileTopic
from tests.comparing import FEEDS, assert_matches_sql

PLANS = {name: plan for name, plan in all_plans().items() if sql_of(plan)}
PLANS_THAT_SPLIT_HOT_KEYS = (
    "ad_attribution",
    "campaign_chain_gaps",
    "campaign_history_scd2",
    "coupon_funnel",
    "late_arrival_report",
    "redemption_campaign_as_of",
    "redemption_integrity",
    "release_status_transitions",
)
STREAMS = (
    "campaign_mirror",
    "campaign_stream_ingest",
    "hard_delete_apply",
    "redeem_json_stream_ingest",
    "redeem_rows_stream_ingest",
    "request_stream_with_flat_copy",
    "stream_campaign_totals",
    "stream_change_bursts",
    "stream_change_rates",
    "stream_request_release_match",
)


@pytest.fixture(scope="module")
def feeds_in_parts(small_feeds, tmp_path_factory):
    """Split each feed's rows round-robin across three Parquet files."""
    output_dir = tmp_path_factory.mktemp("parts")
    for feed in FEEDS:
        table = pq.read_table(f"{small_feeds}/{feed}.parquet")
        (output_dir / f"{feed}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], output_dir / f"{feed}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference_sql(spark, odd_feeds, name):
    assert_matches_sql(PLANS[name](spark, odd_feeds), sql_of(PLANS[name]), odd_feeds)


@pytest.mark.parametrize("name", PLANS_THAT_SPLIT_HOT_KEYS)
def test_splitting_hot_keys_does_not_change_results(
    spark, odd_feeds, always_probe, name
):
    assert_matches_sql(PLANS[name](spark, odd_feeds), sql_of(PLANS[name]), odd_feeds)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_boundaries_do_not_change_results(
    spark, feeds_in_parts, monkeypatch, name
):
    original_stream = FileTopic.stream
    monkeypatch.setattr(
        FileTopic,
        "stream",
        lambda topic, spark: original_stream(
            replace(topic, max_files_per_batch=1), spark
        ),
    )
    assert_matches_sql(
        PLANS[name](spark, feeds_in_parts), sql_of(PLANS[name]), feeds_in_parts
    )
