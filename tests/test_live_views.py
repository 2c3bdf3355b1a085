"""Tests that stateful streams produce the same result regardless of how synthetic messages are split across runs."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from siltline import Table, TableSpec
from siltline.functions.times import DAY_MS, MINUTE_MS
from siltline.operators.spans import join_following_events
from siltline.sources.topics import FileTopic, append_to_topic
from siltline.streaming.bursts import read_bursts, start_bursts
from siltline.streaming.change_log import start_change_log
from siltline.streaming.matching import read_matches, start_matching
from siltline.streaming.rates import start_change_rates
from siltline.streaming.totals import start_totals
from siltline.tables.manifest import partition_of
from tests.comparing import assert_rows, create_df
from tests.plain import group_rows, nulls_first_key


@pytest.fixture
def pick():
    return random.Random(3).choice


@pytest.fixture
def run_in_parts(spark, tmp_path):
    """Append each batch and restart the stream. Delete the second run's checkpoint commit to simulate a crash."""
    topic = tmp_path / "topic"
    state = tmp_path / "state"
    checkpoint = tmp_path / "checkpoint"

    def run(start_query, schema, batches):
        for batch_index, batch in enumerate(batches):
            append_to_topic(create_df(spark, schema, batch), str(topic))
            start_query(
                FileTopic(str(topic)).stream(spark), str(state), str(checkpoint)
            ).awaitTermination()
            if batch_index == 1:
                for name in ("1", ".1.crc"):
                    (checkpoint / "commits" / name).unlink()
        return str(state)

    return run


def overlapping_parts(rows):
    third = len(rows) // 3
    return [rows[:third], rows[third - 5 : 2 * third], rows[2 * third :] + rows[:5]]


def timestamps_around_midnight(minutes):
    return [
        day * DAY_MS + minute * MINUTE_MS
        for day in (1, 2)
        for minute in range(-minutes, minutes)
    ]


def match(events_df, state, checkpoint):
    return start_matching(
        events_df.where("NOT answers"),
        events_df.where("answers"),
        state,
        checkpoint,
        10 * MINUTE_MS,
    )


def days_rewritten(spark, path):
    return [
        partition_of(folder)[0]
        for folder in Table.open(spark, path).snapshot().folders_since(1)
    ]


def test_bursts_merge_across_batches_and_days(spark, run_in_parts, pick):
    rows = [
        (
            seq,
            pick("aab"),
            pick([None, *timestamps_around_midnight(30)]),
            pick(["u", "c", None]),
        )
        for seq in range(90)
    ]
    split_burst = [
        (100 + n, "c", 3 * DAY_MS + minute * MINUTE_MS, "u")
        for n, minute in enumerate((-1, 7, 12, 3))
    ]
    batches = [*overlapping_parts(split_burst[:3] + rows), split_burst[3:]]
    state = run_in_parts(
        start_bursts, "seq bigint, msg_key string, ts_ms bigint, op string", batches
    )

    bursts = []
    for key, ts, _, op in sorted(
        (key, ts, seq, op) for seq, key, ts, op in rows + split_burst if ts is not None
    ):
        if not bursts or bursts[-1][0] != key or ts - bursts[-1][2] >= 5 * MINUTE_MS:
            bursts.append([key, ts, ts, 0, 0])
        bursts[-1][2:] = ts, bursts[-1][3] + 1, bursts[-1][4] + (op == "u")
    assert_rows(read_bursts(spark, state, min_messages=1), bursts)


def test_requests_match_responses_regardless_of_arrival_order(
    spark, run_in_parts, pick
):
    rows = [
        (
            pick([True, False]),
            pick("aabcd"),
            pick(timestamps_around_midnight(12)),
            pick(["x", None]),
        )
        for _ in range(60)
    ]
    end_of_day_request = (False, "z", 3 * DAY_MS - 1, None)
    next_day_response = (True, "z", 3 * DAY_MS, "x")
    rows = [end_of_day_request, *rows, next_day_response]
    batches = [*overlapping_parts(rows[:-1]), rows[-1:]]
    state = run_in_parts(
        match, "answers boolean, ref string, at_ms bigint, detail string", batches
    )

    expected = []
    responses = {row[1:] for row in rows if row[0]}
    for ref, request_ts in {row[1:3] for row in rows if not row[0]}:
        candidates = [
            (ts, detail, ts - request_ts)
            for response_ref, ts, detail in responses
            if response_ref == ref
        ]
        matches = [
            response for response in candidates if 0 <= response[2] <= 10 * MINUTE_MS
        ]
        expected += [
            (ref, request_ts, *response) for response in matches or [(None, None, None)]
        ]
    assert_rows(read_matches(spark, state), expected)


def test_late_message_rewrites_only_partitions_of_affected_bursts(spark, run_in_parts):
    rows = [(day, key, day * DAY_MS + 7, "u") for day, key in enumerate("aba", 1)]
    schema = "seq bigint, msg_key string, ts_ms bigint, op string"
    state = run_in_parts(start_bursts, schema, [rows, [(4, "a", DAY_MS + 8, "u")]])
    assert days_rewritten(spark, f"{state}/runs") == ["1970-01-02"]
    assert_rows(
        read_bursts(spark, state, min_messages=1),
        [("a", 2), ("b", 1), ("a", 1)],
        "msg_key",
        "messages",
    )


def test_responses_rewrite_only_partitions_of_matching_requests(spark, run_in_parts):
    requests = [(False, "a", DAY_MS + 7, None), (False, "b", 2 * DAY_MS + 7, None)]
    responses = [(True, "a", DAY_MS + 8, "x"), (True, "unasked", 2 * DAY_MS + 8, "y")]
    state = run_in_parts(
        match,
        "answers boolean, ref string, at_ms bigint, detail string",
        [requests, responses],
    )
    assert days_rewritten(spark, f"{state}/matches") == ["1"]
    assert_rows(read_matches(spark, state), [("a", "x"), ("b", None)], "ref", "detail")


def test_hot_key_is_salted_on_both_join_sides(spark, always_probe):
    requests = [("hot", ts) for ts in range(60)] + [("hot", 500), (None, 1)]
    responses = [("hot", ts) for ts in range(30, 90)] + [(None, 1)]
    join_inputs = create_df(spark, "ref string, asked bigint", requests), create_df(
        spark, "ref string, at bigint", responses
    )
    joined_df = join_following_events(*join_inputs, "ref", "asked", "at", 100)
    pairs = [
        ("hot", start, end) for start in range(60) for end in range(max(start, 30), 90)
    ]
    assert_rows(joined_df, [*pairs, ("hot", 500, None), (None, 1, None)])
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert "_leader_salt" in plan and "_follower_salt" in plan


def test_totals_retract_superseded_records(spark, run_in_parts, pick):
    def start_query(versions_df, state, checkpoint):
        records_spec = TableSpec(f"{state}/records", key="id", order_by=("ts", "seq"))
        measures = {
            "counts_if": col("counts"),
            "group_by": {"shop": col("shop")},
            "amount": col("amount"),
        }
        return start_totals(
            versions_df, records_spec, f"{state}/totals", checkpoint, **measures
        )

    choices = (
        [None, *range(12)],
        [None, 1, 2, 3],
        [True, True, False, None],
        [None, *"abcdef"],
        [None, -5, 20, 300],
    )
    rows = [(seq, *map(pick, choices)) for seq in range(60)]
    rows = [(60, None, 8, True, "a", 1), *rows, (61, None, 9, True, "b", 2)]
    schema = "seq bigint, id int, ts bigint, counts boolean, shop string, amount bigint"
    state = run_in_parts(start_query, schema, overlapping_parts(rows))

    latest_rows = [
        max(group, key=lambda r: nulls_first_key(r[2], r[0]))
        for group in group_rows(rows, lambda r: r[1]).values()
    ]
    rows_by_shop = group_rows(
        (row for row in latest_rows if row[3]), lambda row: row[4]
    )
    expected = [
        (shop, len(group), sum(row[5] or 0 for row in group))
        for shop, group in rows_by_shop.items()
    ]
    assert_rows(Table.open(spark, f"{state}/totals").read(), expected)


def test_change_log_deduplicates_keeping_first_occurrence(spark, run_in_parts, pick):
    rows = [
        (seq, pick("ab"), (pick([None, 1, DAY_MS]), pick([None, *range(5)])))
        for seq in range(60)
    ]
    schema = "seq bigint, msg_key string, source struct<ts_ms: bigint, ord: int>"
    state = run_in_parts(start_change_log, schema, overlapping_parts(rows))
    expected = [
        duplicates[0] for duplicates in group_rows(rows, lambda row: row[1:]).values()
    ]
    assert_rows(Table.open(spark, state).read(), expected, "seq", "msg_key", "source")


def test_rates_are_updated_by_late_arriving_changes(spark, run_in_parts, pick):
    batches = overlapping_parts(
        [
            ("f", pick([None, *timestamps_around_midnight(40)]), pick(["c", "C", None]))
            for _ in range(60)
        ]
    )
    state = run_in_parts(
        start_change_rates, "feed string, ts_ms bigint, op string", batches
    )

    counts = Counter()
    for _, ts, op in (row for batch in batches for row in batch if row[1] is not None):
        for window_offset in range(4):
            counts[
                datetime(1970, 1, 1)
                + timedelta(minutes=15 * (ts // (15 * MINUTE_MS) - window_offset)),
                op == "c",
            ] += 1
    expected = {
        (start, counts[start, True], counts[start, False]) for start, _ in counts
    }
    assert_rows(
        Table.open(spark, state).read(),
        expected,
        "window_start",
        "creates",
        "other_ops",
    )
