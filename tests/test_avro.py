"""Tests for Avro frame decoding, using synthetic records encoded with Spark's bundled Avro library."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from siltline import Table
from siltline.operators.avro_frames import decode_frames
from siltline.operators.rejects import accepted, rejected
from siltline.sources import registry
from siltline.sources.avro_schemas import parse_schema
from siltline.sources.registry import SchemaVersion
from siltline.sources.topics import append_to_topic
from siltline.streaming.ingest import drain
from siltline.streaming.settings import build_ingest
from tests.comparing import assert_rows, create_df


def record(name, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }


ITEM = record("item", sku="string", sizes={"type": "array", "items": "int"})
DECIMAL = {"type": "bytes", "logicalType": "decimal", "precision": 14, "scale": 2}

# Field name -> (Avro type, value in Avro's JSON encoding, expected Spark value).
ALL_TYPE_CASES = {
    "flag": ("boolean", True, True),
    "small": ("int", -(2**31), -(2**31)),
    "large": ("long", 2**63 - 1, 2**63 - 1),
    "single": ("float", 1.5, 1.5),
    "wide": ("double", -0.25, -0.25),
    "text": ("string", "é😀", "é😀"),
    "raw": ("bytes", "\x00\xff", b"\x00\xff"),
    "pair": ({"type": "fixed", "name": "pair", "size": 2}, "ab", b"ab"),
    "state": (
        {"type": "enum", "name": "state", "symbols": ["on", "off"]},
        "off",
        "off",
    ),
    "null_first": (["null", "long"], {"long": 3}, 3),
    "null_last": (["string", "null"], None, None),
    "before": (["null", ITEM], None, None),
    "basket": (
        {"type": "array", "items": "item"},
        [{"sku": "a", "sizes": [1, 2]}] * 2,
        [("a", [1, 2])] * 2,
    ),
    "labels": (
        {"type": "map", "values": ["null", "string"]},
        {"k": None},
        [("k", None)],
    ),
    "budget": (DECIMAL, "\xff\x38", Decimal("-2.00")),
    "day": ({"type": "int", "logicalType": "date"}, 1, date(1970, 1, 2)),
    "at": (
        {"type": "long", "logicalType": "timestamp-millis"},
        1001,
        datetime(1970, 1, 1, 0, 0, 1, 1000),
    ),
}


@pytest.fixture
def frame(spark):
    avro = spark._jvm.org.apache.avro

    def encode(schema_id, schema, value):
        avro_schema = avro.Schema.Parser().parse(json.dumps(schema))
        decoder = avro.io.DecoderFactory.get().jsonDecoder(
            avro_schema, json.dumps(value)
        )
        payload = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = avro.io.EncoderFactory.get().directBinaryEncoder(payload, None)
        datum = avro.generic.GenericDatumReader(avro_schema).read(None, decoder)
        avro.generic.GenericDatumWriter(avro_schema).write(datum, encoder)
        return b"\x00" + schema_id.to_bytes(4) + bytes(payload.toByteArray())

    return encode


def decoded(spark, frames, *schemas):
    versions = [
        SchemaVersion(n, n, parse_schema(json.dumps(schema)))
        for n, schema in enumerate(schemas, 1)
    ]
    return decode_frames(
        create_df(spark, "seq bigint, msg_value binary", enumerate(frames)), versions
    )


def test_decodes_all_types_and_rejects_malformed_frames(spark, frame):
    schema = record("all", **{name: case[0] for name, case in ALL_TYPE_CASES.items()})
    valid = frame(1, schema, {name: case[1] for name, case in ALL_TYPE_CASES.items()})
    malformed = {
        valid[:length]: "bad_header" if length < 5 else "bad_record"
        for length in range(len(valid))
    }
    malformed |= {valid + b"\x00": "bad_record", b"\x01" + valid[1:]: "bad_header"}
    malformed[b"\x00\xff" + valid[2:]] = "unknown_schema"

    df = decoded(spark, [valid, None, *malformed, valid], schema)
    assert_rows(
        accepted(df),
        [tuple(case[2] for case in ALL_TYPE_CASES.values())] * 2,
        *ALL_TYPE_CASES,
    )
    assert_rows(rejected(df), malformed.items(), "msg_value", "rejected_for")


def test_old_records_resolve_to_latest_schema(spark, frame):
    old = record(
        "row",
        dropped="string",
        amount="int",
        shop="string",
        basket={"type": "array", "items": ITEM},
    )
    item = {
        **ITEM,
        "fields": [*ITEM["fields"], {"name": "qty", "type": "int", "default": 1}],
    }
    new = record(
        "row", amount=["null", "long"], basket={"type": "array", "items": item}
    )
    new["fields"] += [
        {"name": "outlet", "type": "string", "aliases": ["shop"]},
        {"name": "channel", "type": "string", "default": "till"},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}, "default": 2},
        {
            "name": "at",
            "type": {"type": "long", "logicalType": "timestamp-millis"},
            "default": 3000,
        },
        {"name": "fee", "type": DECIMAL, "default": "\x00\x96"},
    ]
    encoded = frame(
        1,
        old,
        {
            "dropped": "x",
            "amount": 7,
            "shop": "north",
            "basket": [{"sku": "a", "sizes": []}],
        },
    )
    expected = (
        7,
        [("a", [], 1)],
        "north",
        "till",
        date(1970, 1, 3),
        datetime(1970, 1, 1, 0, 0, 3),
        Decimal("1.50"),
    )
    assert_rows(
        decoded(spark, [encoded], old, new),
        [expected],
        *[f["name"] for f in new["fields"]],
    )


def test_decodes_all_versions_in_one_pass_and_rejects_incompatible_records(
    spark, frame
):
    schemas = [
        record("row", amount="string"),
        record("row", amount="int"),
        record("row", amount="double"),
    ]
    frames = [
        frame(3, schemas[2], {"amount": 0.5}),
        frame(1, schemas[0], {"amount": "x"}),
    ]
    df = decoded(spark, [*frames, frame(2, schemas[1], {"amount": 2})], *schemas)
    assert_rows(
        df,
        [(0, 0.5, None), (1, None, "bad_record"), (2, 2.0, None)],
        "seq",
        "amount",
        "_rejected.reason",
    )
    assert df._jdf.queryExecution().executedPlan().toString().count("decode(") == 1


@pytest.fixture
def ingest_frames(spark, tmp_path, database):
    """Return a function that registers a schema, publishes frames and runs an ingest built once beforehand."""
    paths = {"files": str(tmp_path / "topic"), "registry": str(tmp_path / "registry")}
    ingests = []

    def run_ingest(version, schema, frames, **settings):
        if not ingests:
            common = {
                "base_path": str(tmp_path),
                "database": database,
                "encoding": "avro",
                "subject": "s",
            }
            ingests.append(build_ingest(spark, "t", **common, **paths, **settings))
        ddl = "schema_id bigint, subject string, version int, schema_text string"
        append_to_topic(
            create_df(spark, ddl, [(version, "s", version, json.dumps(schema))]),
            paths["registry"],
        )
        append_to_topic(
            create_df(
                spark, "seq bigint, msg_value binary", enumerate(frames, 10 * version)
            ),
            paths["files"],
        )
        drain(spark, ingests[0])
        return (
            spark.table(f"{database}.t"),
            Table.open(spark, ingests[0].load.quarantine).read(),
        )

    return run_ingest


def test_document_envelopes_use_declared_schema(frame, ingest_frames):
    schema = record(
        "change",
        after="string",
        source=record("origin", ts_ms="long"),
        ts_ms="long",
        extra="int",
    )
    change = {
        "after": '{"_id": {"$oid": "a"}, "n": 1}',
        "source": {"ts_ms": 4},
        "ts_ms": 5,
        "extra": 1,
    }
    frames = [frame(1, schema, change), frame(1, schema, change | {"after": "{}"})]
    settings = {
        "shape": "document",
        "source_schema": "document_envelope",
        "key": "oid",
        "order_by": ("ts", "seq"),
    }
    table_df, quarantine_df = ingest_frames(1, schema, frames, **settings)
    assert "extra" not in table_df.columns
    assert_rows(
        table_df, [("a", 5, "false", None)], "oid", "ts", "source.snapshot", "op"
    )
    assert_rows(quarantine_df, [(11, frames[1], "no_key")])


def test_relational_ingest_evolves_schema_and_applies_defaults_to_existing_rows(
    frame, ingest_frames
):
    def build_envelope(image):
        return record(
            "change",
            before=["null", image],
            after="image",
            source=record("s", ts_ms="long"),
            op="string",
        )

    def encode_insert(version, image, **row):
        return frame(
            version,
            build_envelope(image),
            {"before": None, "after": row, "source": {"ts_ms": 1}, "op": "c"},
        )

    old = record("image", id="long", quota="int")
    new = record("image", id="long", quota="long")
    new["fields"].append(
        {"name": "audience", "type": ["string", "null"], "default": "it's all"}
    )
    settings = {
        "shape": "relational",
        "key": "id",
        "order_by": "seq",
        "partition_by": "id",
    }
    ingest_frames(
        1, build_envelope(old), [encode_insert(1, old, id=1, quota=7)], **settings
    )
    df, quarantine_df = ingest_frames(
        2,
        build_envelope(new),
        [encode_insert(2, new, id=2, quota=2**40, audience=None)],
    )
    assert_rows(
        df,
        [(1, 7, "it's all", 1), (2, 2**40, None, 2)],
        "id",
        "quota",
        "audience",
        "writer_version",
    )
    assert_rows(quarantine_df, [])


@pytest.mark.parametrize(
    "schema",
    [record("node", next=["null", "node"]), record("row", value=["int", "string"])],
)
def test_rejects_schemas_without_spark_equivalent(schema):
    with pytest.raises(ValueError):
        parse_schema(json.dumps(schema))


def test_fetches_all_versions_from_schema_registry(spark, monkeypatch):
    url = "https://registry.example.com/subjects/a%2Fb/versions"
    responses = {url: [2, 1]} | {
        f"{url}/{n}": {"id": n + 40, "version": n, "schema": '"int"'} for n in (1, 2)
    }
    monkeypatch.setattr(registry, "_get_json", responses.__getitem__)
    versions = registry.registered_versions(
        spark, "https://registry.example.com/", "a/b"
    )
    assert [version.schema_id for version in versions] == [41, 42]
