"""Tests that operators that split hot keys match naive reference implementations on synthetic skewed data."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siltline.operators.chains import find_chain_roots
from siltline.operators.history import (
    Histories,
    as_of_join,
    running_max,
    nearest_non_null,
    total,
)
from siltline.operators.latest import get_latest_records
from tests.comparing import assert_rows, create_df
from tests.plain import group_rows

pytestmark = pytest.mark.usefixtures("always_probe")

COLUMNS = "key string, at bigint, seq bigint"


@pytest.fixture
def rows():
    choice = random.Random(5).choice
    return [
        (choice(["hot"] * 6 + [None] * 3 + [*"abc"]), choice([None, *range(40)]), seq)
        for seq in range(600)
    ]


def test_histories_match_sequential_scan_per_key(spark, rows):
    at = col("at")
    histories = Histories.of(create_df(spark, COLUMNS, rows), ["key"], ["seq"])
    result = histories.look_back(
        last=nearest_non_null(at), top=running_max(at), sum=total(at)
    ).look_ahead(next=nearest_non_null(at))

    expected = []
    for history in group_rows(rows, lambda row: row[0]).values():
        for i, row in enumerate(history):
            before, after = (
                [r[1] for r in frame if r[1] is not None]
                for frame in (history[:i], history[i + 1 :])
            )
            expected.append(
                (
                    *row,
                    [None, *before][-1],
                    max(before, default=None),
                    sum(before),
                    [*after, None][0],
                )
            )
    assert_rows(result.rows(), expected)
    max_slice_size = (
        histories.sliced.groupBy("_key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < len(rows) / 4


def test_as_of_join_matches_brute_force_lookup(spark, rows):
    events, versions = rows[::2], rows[1::2]
    joined_df = as_of_join(
        create_df(spark, COLUMNS, events),
        create_df(spark, COLUMNS, versions),
        "key",
        "at",
        "seq",
    )

    def find_version_as_of(key, ts):
        candidates = [
            v[1:]
            for v in versions
            if None not in (key, ts, v[1]) and v[0] == key and v[1] <= ts
        ]
        return max(candidates)[1] if candidates else None

    assert_rows(
        joined_df,
        [(seq, find_version_as_of(key, ts)) for key, ts, seq in events],
        "seq",
        "version.seq",
    )


def test_find_chain_roots_handles_fan_out_orphans_and_cycles(spark):
    chain = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(20)]
    fan_out = [(f"f{i}", "c9") for i in range(100)]
    invalid = [
        ("orphan", "lost"),
        ("self", "self"),
        ("x", "y"),
        ("y", "x"),
        ("into", "x"),
    ]
    expected = [(node, "c0", depth, True) for depth, (node, _) in enumerate(chain)]
    expected += [(node, "c0", 10, True) for node, _ in fan_out]
    expected += [("orphan", "lost", 1, False)] + [
        (node, None, None, None) for node, _ in invalid[1:]
    ]
    assert_rows(
        find_chain_roots(
            create_df(spark, "node string, parent string", chain + fan_out + invalid)
        ),
        expected,
    )


def test_get_latest_records_applies_window_group_limit_before_and_after_shuffle(
    spark, rows, capsys
):
    get_latest_records(
        create_df(spark, COLUMNS, rows), ["key"], ["at", "seq"]
    ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert (
        "WindowGroupLimit" in pre_shuffle_plan
        and "WindowGroupLimit" in post_shuffle_plan
    )
