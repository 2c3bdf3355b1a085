"""Tests for binary feed plans against a pure Python reference that decodes one message at a time."""

import io
import json
from decimal import Decimal

import pytest

from siltline.plans.health import reports
from siltline.plans.ingest import frames, streams
from tests.comparing import assert_rows
from tests.plain import epoch_ms_to_date, group_rows, nulls_first_key, read_feed

NEW_CAMPAIGN_FIELDS = {"audience": "all", "stackable": None}


def read_value(stream, avro_type, named_types):
    """Decode one Avro value, supporting only the types the feeds use. Raise IndexError on malformed input."""
    if isinstance(avro_type, list):
        branch = read_value(stream, "long", named_types)
        return read_value(
            stream, avro_type[branch if branch >= 0 else len(avro_type)], named_types
        )
    if isinstance(avro_type, dict) and avro_type["type"] == "record":
        return {
            f["name"]: read_value(stream, f["type"], named_types)
            for f in avro_type["fields"]
        }
    if isinstance(avro_type, dict):
        value = read_value(stream, avro_type["type"], named_types)
        return (
            Decimal(int.from_bytes(value, signed=True)).scaleb(-2)
            if "scale" in avro_type
            else value
        )
    if avro_type in named_types:
        return read_value(stream, named_types[avro_type], named_types)
    if avro_type in ("null", "boolean"):
        return None if avro_type == "null" else stream.read(1)[0] != 0
    number = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        number, shift = number | (byte & 0x7F) << shift, shift + 7
    number |= byte << shift
    number = (number >> 1) ^ -(number & 1)
    if avro_type in ("int", "long"):
        return number
    data = bytes(stream.read(1)[0] for _ in range(number))
    return data.decode() if avro_type == "string" else data


def read_frames(feeds_dir, feed, registry_name):
    """Decode a feed's binary messages in `seq` order, adding `writer_version`, `fields` and `fault` to each."""
    registry = {
        s["schema_id"]: s
        for s in read_feed(feeds_dir, registry_name)
        if s["subject"] == feed
    }

    def decode(frame):
        header = frame.read(5)
        if len(header) < 5 or header[0]:
            return None, None, "bad_header"
        if not (writer_schema := registry.get(int.from_bytes(header))):
            return None, None, "unknown_schema"
        schema = json.loads(writer_schema["schema_text"])
        branches = [
            branch
            for f in schema["fields"]
            if isinstance(f["type"], list)
            for branch in f["type"]
        ]
        types = {
            branch["name"]: branch
            for branch in branches
            if isinstance(branch, dict) and "name" in branch
        }
        try:
            fields = read_value(
                frame,
                schema,
                types | {f"{schema.get('namespace')}.{n}": t for n, t in types.items()},
            )
        except IndexError:
            fields = None
        return writer_schema["version"], *(
            (fields, None) if fields and not frame.read() else (None, "bad_record")
        )

    messages = {
        m["seq"]: m for m in read_feed(feeds_dir, feed) if m["msg_value"] is not None
    }
    decoded = (
        (m, decode(io.BytesIO(m["msg_value"]))) for _, m in sorted(messages.items())
    )
    return [
        message | dict(zip(("writer_version", "fields", "fault"), result))
        for message, result in decoded
    ]


@pytest.fixture(scope="module")
def redemptions(odd_feeds):
    return read_frames(odd_feeds, "redeem_frames", "schema_versions")


@pytest.fixture(scope="module")
def campaigns(odd_feeds):
    return read_frames(odd_feeds, "campaign_frames", "envelope_schemas")


def get_latest_redemptions(messages):
    records = [
        {"channel": "till"} | m | m["fields"]
        for m in messages
        if m["fields"] and m["fields"]["_id"]
    ]
    by_id = group_rows(records, lambda record: record["_id"])
    return {
        key: max(group, key=lambda r: nulls_first_key(r["updatedAt"], r["seq"]))
        for key, group in by_id.items()
    }


def expected_campaign_table(messages):
    """Return the expected table rows and the number of rejected messages."""
    rows = []
    for message in messages:
        change = message["fields"]
        image = change and change["before" if change["op"] == "d" else "after"]
        if image and image["created_on"] is not None:
            sort_key = (
                *map(change["source"].get, ("ts_ms", "file", "pos")),
                message["seq"],
            )
            derived = {
                "created_date": str(epoch_ms_to_date(image["created_on"])),
                "_event_origin_ts_ms": sort_key[0],
            }
            rows.append(
                NEW_CAMPAIGN_FIELDS
                | message
                | image
                | derived
                | {"op": change["op"], "place": sort_key}
            )
    groups = group_rows(
        rows, lambda row: (row["created_date"], row["campaign_id"])
    ).values()
    return [max(group, key=lambda row: row["place"]) for group in groups], len(
        messages
    ) - len(rows)


def test_frame_version_usage(spark, odd_feeds, redemptions):
    groups = group_rows(
        redemptions, lambda frame: (frame["arrived_at"].date(), frame["writer_version"])
    )
    expected = [
        (*key, len(group), sum(not frame["fields"] for frame in group))
        for key, group in groups.items()
    ]
    assert_rows(reports.frame_version_usage(spark, odd_feeds), expected)


def test_redeem_avro_registry_ingest(spark, odd_feeds, redemptions):
    df = streams.redeem_avro_registry_ingest(spark, odd_feeds)
    latest = get_latest_redemptions(redemptions).values()
    assert {record["writer_version"] for record in latest} == {1, 2, 3}
    assert_rows(df, [tuple(map(record.get, df.columns)) for record in latest])


def test_redeem_frames_replay(spark, odd_feeds, redemptions):
    expected = []
    latest_by_id = get_latest_redemptions(redemptions)
    for message in redemptions:
        seq, fields = message["seq"], message["fields"]
        error = message["fault"] or (None if fields["_id"] else "bad_record")
        reason = "unknown_schema" if message["writer_version"] == 3 else error
        if error:
            expected.append((seq, reason, error, *[None] * 6))
        elif reason:
            stored_seq = latest_by_id[fields["_id"]]["seq"]
            values = map(
                fields.get, ("_id", "status", "amount", "channel", "updatedAt")
            )
            expected.append(
                (
                    seq,
                    reason,
                    "applied" if stored_seq == seq else "superseded",
                    *values,
                    stored_seq,
                )
            )
    assert_rows(frames.redeem_frames_replay(spark, odd_feeds), expected)


def test_campaign_avro_envelope_ingest(spark, odd_feeds, campaigns):
    df = frames.campaign_avro_envelope_ingest(spark, odd_feeds)
    assert_rows(
        df,
        [
            tuple(row[name] for name in df.columns)
            for row in expected_campaign_table(campaigns)[0]
        ],
    )


def test_stream_registry_upgrade(spark, odd_feeds, campaigns):
    types = dict.fromkeys(["name", "merchant", "status", "terms"], "string")
    types |= {
        "campaign_id": "bigint",
        "created_on": "bigint",
        "discount_pct": "int",
        "budget": "decimal(14,2)",
    }
    schema_changes = {
        1: {"quota": "int"},
        2: {"quota": "bigint", "audience": "string"},
        3: {"stackable": "boolean"},
    }
    expected = []
    for phase, changed_types in schema_changes.items():
        end = next(
            (
                i
                for i, message in enumerate(campaigns)
                if (message["writer_version"] or 1) > phase
            ),
            None,
        )
        rows, rejected = expected_campaign_table(campaigns[:end])
        types |= changed_types
        for name, data_type in types.items():
            expected.append(
                (
                    phase,
                    name,
                    data_type,
                    sum(row[name] is not None for row in rows),
                    len(rows),
                    rejected,
                )
            )
    assert_rows(frames.stream_registry_upgrade(spark, odd_feeds), expected)
