"""Compare plans that cannot be expressed in SQL with pure Python reference implementations on the same feeds."""

import json
import zlib
from collections import Counter, defaultdict

import pytest

from siltline.plans.documents import schemas
from siltline.plans.health import losses
from siltline.plans.ingest import streams
from siltline.plans.layout import tables
from siltline.plans.merging import upserts
from tests.comparing import assert_rows, collect_rows
from tests.plain import document, group_rows, nulls_first_key, read_feed, value_if_type


@pytest.fixture(scope="module")
def stored(odd_feeds):
    return read_feed(odd_feeds, "release_stored")


@pytest.fixture(scope="module")
def stored_documents(stored):
    parsed = {(row["ts_date"], row["oid"]): document(row["values"]) for row in stored}
    return {key: fields for key, fields in parsed.items() if fields is not None}


def scalar_text(value):
    return (
        value
        if isinstance(value, str)
        else json.dumps(value) if isinstance(value, int) else None
    )


def test_infer_document_schema(spark, odd_feeds, stored_documents):
    def infer_path_types(path, values):
        values = [value for value in values if value is not None]
        types = set(map(type, values))
        if types == {dict}:
            yield path, "struct"
            for name in set().union(*values):
                yield from infer_path_types(
                    f"{path}.{name}", [value.get(name) for value in values]
                )
        elif types == {list}:
            yield path, "array"
            yield from infer_path_types(
                f"{path}[]", [element for value in values for element in value]
            )
        elif types and types <= {int, float}:
            yield path, "bigint" if types == {int} else "double"
        else:
            yield path, "boolean" if types == {bool} else "string"

    expected = [
        (path[1:], type_name)
        for path, type_name in infer_path_types("", stored_documents.values())
        if path
    ]
    assert_rows(schemas.infer_document_schema(spark, odd_feeds), expected)


def apply_description(fields, update_description):
    for truncation in update_description["truncatedArrays"] or []:
        if isinstance(fields.get(truncation["field"]), list):
            del fields[truncation["field"]][truncation["size"] :]
    for path, value in (document(update_description["updatedFields"]) or {}).items():
        name, _, index = path.partition(".")
        if index.isdigit():
            array = fields.setdefault(name, [])
            array += [None] * (int(index) + 1 - len(array))
            array[int(index)] = value
        else:
            fields[path] = value
    for name in update_description["removedFields"] or []:
        fields.pop(name, None)


def test_partial_update_apply(spark, odd_feeds, always_probe):
    expected = []
    messages_by_seq = {
        row["seq"]: row for row in read_feed(odd_feeds, "release_changes")
    }
    for key, changes in group_rows(
        messages_by_seq.values(), lambda row: row["msg_key"]
    ).items():
        fields, update_count = None, 0
        for change in sorted(
            changes,
            key=lambda c: nulls_first_key(
                c["source"]["ts_ms"], c["source"]["ord"], c["seq"]
            ),
        ):
            if change["op"] in ("c", "r") and document(change["after"]) is not None:
                fields, update_count = document(change["after"]), 0
            elif change["op"] == "d":
                fields = None
            elif change["op"] == "u" and fields is not None:
                update_count += 1
                apply_description(
                    fields, change["updateDescription"] or defaultdict(list)
                )
        if fields is not None:
            tags = value_if_type(fields.get("tags"), list)
            tag_summary = (
                (None, None)
                if tags is None
                else (len(tags), ",".join(tag for tag in tags if tag is not None))
            )
            string_values = [
                value_if_type(fields.get(name), str)
                for name in ("status", "note", "last_error")
            ]
            expected.append(
                (
                    key,
                    string_values[0],
                    fields.get("attempts"),
                    *string_values[1:],
                    *tag_summary,
                    update_count,
                )
            )
    assert_rows(upserts.partial_update_apply(spark, odd_feeds), expected)


def test_read_back_verify(spark, odd_feeds, stored):
    expected = []
    for day, rows in group_rows(stored, lambda row: row["ts_date"]).items():
        payloads, timestamps = [row["values"] or "" for row in rows], [
            row["ts"] for row in rows
        ]
        checksum = sum(
            zlib.crc32((row["oid"] + payload).encode())
            for row, payload in zip(rows, payloads)
        )
        null_count = sum(row["values"] is None for row in rows)
        metrics = (
            len(rows),
            null_count,
            min(timestamps),
            max(timestamps),
            len("".join(payloads).encode()),
            checksum,
        )
        expected += [
            (read_by, day, *metrics) for read_by in ("input", "path", "catalog")
        ]
    assert_rows(tables.read_back_verify(spark, odd_feeds), expected)


def test_reads_during_upsert_see_consistent_snapshots(spark, odd_feeds, stored):
    reads = collect_rows(
        tables.reads_during_upsert(spark, odd_feeds),
        "version",
        "ts_date",
        "row_count",
        "whole_commit",
    )
    assert {(version, is_consistent) for version, *_, is_consistent in reads} == {
        (1, True),
        (2, True),
        (3, True),
    }
    assert {day: count for version, day, count, _ in reads if version == 1} == Counter(
        row["ts_date"] for row in stored
    )


def test_live_ingest_progress_counts_all_messages_as_backlog_decreases(
    spark, odd_feeds
):
    report = collect_rows(
        streams.live_ingest_progress(spark, odd_feeds),
        "table_name",
        "batch",
        "rows_read",
        "backlog",
    )
    for table, feed in {
        "release": "release_changes",
        "requested": "request_changes",
    }.items():
        _, batch_ids, row_counts, backlogs = zip(
            *sorted(row for row in report if row[0] == table)
        )
        assert (batch_ids, backlogs) == ((0, 1, 2), (row_counts[1], 0, 0))
        assert min(row_counts) > 0 and sum(row_counts) == len(
            read_feed(odd_feeds, feed, ["seq"])
        )


def test_version_gaps_count_only_versions_missing_from_all_changes(spark, large_feeds):
    versions_by_key = defaultdict(set)
    for feed in ("release", "request"):
        for row in read_feed(
            large_feeds, f"{feed}_changes", ["msg_key", "after", "updateDescription"]
        ):
            for text in (
                row["after"],
                (row["updateDescription"] or {}).get("updatedFields"),
            ):
                if (
                    version := value_if_type((document(text) or {}).get("__v"), int)
                ) is not None:
                    versions_by_key[feed, row["msg_key"]].add(version)
    gaps = [
        (*key, min(seen), max(seen), len(set(range(min(seen), max(seen))) - seen))
        for key, seen in versions_by_key.items()
    ]
    assert_rows(
        losses.document_version_gaps(spark, large_feeds),
        [gap for gap in gaps if gap[-1]],
    )


def test_campaign_mirror_matches_change_log_replay(spark, large_feeds):
    campaigns_by_key = {}
    changes = read_feed(large_feeds, "campaign_changes")
    for change in sorted(
        changes,
        key=lambda c: nulls_first_key(
            *map(c["source"].get, ("file", "pos", "row")), c["seq"]
        ),
    ):
        if change["op"] == "d":
            campaigns_by_key.pop(change["campaign_key"], None)
        elif change["after"]:
            campaigns_by_key[change["campaign_key"]] = change["after"]
    assert any(image["created_on"] is None for image in campaigns_by_key.values())
    expected = [
        (key, image["status"], image["budget"])
        for key, image in campaigns_by_key.items()
    ]
    assert_rows(
        streams.campaign_mirror(spark, large_feeds),
        expected,
        "campaign_id",
        "status",
        "budget",
    )
