"""Tests for streaming ingestion on small topics. All messages are synthetic, and some are intentionally malformed."""

import json
from contextlib import closing
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, when

from siltline import Table, TableSpec
from siltline.jobs.loading import Counts
from siltline.jobs.quarantine import replay
from siltline.operators.rejects import mark_rejected
from siltline.session import temporary_setting
from siltline.sources.topics import (
    FileTopic,
    KafkaTopic,
    append_to_topic,
    replay_in_order,
    from_kafka_records,
)
from siltline.streaming.enrichment import enrich_from
from siltline.streaming.ingest import Failure, drain, drain_all, run_continuously
from siltline.streaming.settings import build_ingest, ingests_from_settings
from tests.comparing import assert_rows, create_df, collect_rows

ROW_COLUMNS = "seq bigint, id string, ts bigint"
FLAT_SETTINGS = {"key": "id", "order_by": ("ts", "seq"), "required": ["id"]}
JSON_DOCUMENT_SETTINGS = {
    "encoding": "json",
    "shape": "document",
    "source_schema": "document_envelope",
    "target_schema": "bronze_map",
    "key": "oid",
    "order_by": ("ts", "seq"),
    "partition_by": "ts_date",
}


class RemoteTopic(FileTopic):
    is_remote = True


@pytest.fixture
def topic(tmp_path):
    return str(tmp_path / "topic")


@pytest.fixture
def make_ingest(spark, tmp_path, database, topic):
    return partial(
        build_ingest,
        spark,
        "t",
        base_path=str(tmp_path),
        database=database,
        files=topic,
    )


def envelope(document_id, ts_ms, **fields):
    return {
        "source": {"ts_ms": 1},
        "op": "u",
        "ts_ms": ts_ms,
        "after": json.dumps({"_id": document_id, **fields}),
    }


def append_json_to_topic(spark, topic, *messages):
    payloads = [
        json.dumps(message) if isinstance(message, dict) else message
        for message in messages
    ]
    rows = [(seq, payload and payload.encode()) for seq, payload in enumerate(payloads)]
    append_to_topic(create_df(spark, "seq bigint, msg_value binary", rows), topic)


def fail(*_, **__):
    raise OSError("storage is down")


@pytest.mark.parametrize("crash", ["before_the_table", "before_the_checkpoint"])
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, make_ingest, topic, monkeypatch, crash
):
    append_to_topic(
        create_df(
            spark,
            ROW_COLUMNS,
            [(1, "a", 5), (1, "a", 5), (2, "a", 4), (3, "", 1), (4, None, 1)],
        ),
        topic,
    )
    ingest = make_ingest(audit_log=True, **FLAT_SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        if crash == "before_the_table":
            patch.setattr(Table, "upsert", fail)
        drain(spark, replace(ingest, after_batch=fail))

    assert_rows(drain(spark, ingest).table.read(), [(1, "a", 5)])
    assert_rows(
        Table.open(spark, ingest.load.audit_log).read(), [(1,), (1,), (2,)], "seq"
    )
    assert_rows(
        Table.open(spark, ingest.load.quarantine).read(),
        [(3, "no_id"), (4, "no_key")],
        "seq",
        "rejected_for",
    )


def test_ingest_resumes_from_checkpoint_and_new_checkpoint_reprocesses_topic(
    spark, make_ingest, topic
):
    ingest = replace(make_ingest(**FLAT_SETTINGS), topic=RemoteTopic(topic))
    append_to_topic(create_df(spark, ROW_COLUMNS, [(1, "a", 5), (2, None, 5)]), topic)
    assert drain(spark, ingest).counts == Counts(read=2, rejected=1)
    append_to_topic(create_df(spark, ROW_COLUMNS, [(3, "a", 4)]), topic)
    assert drain(spark, ingest).counts == Counts(read=1)
    assert drain(spark, ingest).counts == Counts()
    assert drain(
        spark, make_ingest(checkpoint="afresh", **FLAT_SETTINGS)
    ).counts == Counts(read=3, rejected=1)
    assert_rows(spark.table(ingest.load.table.name), [(1, "a", 5)])


def test_rows_rejected_by_any_transform_skip_later_transforms(
    spark, make_ingest, topic
):
    append_to_topic(
        create_df(
            spark, ROW_COLUMNS, [(1, "a", 0), (2, "b", 1), (3, "c", 50), (4, None, 50)]
        ),
        topic,
    )
    ingest = make_ingest(
        transforms=[
            lambda df: mark_rejected(df, when(col("ts") == 0, "zero")),
            lambda df: mark_rejected(
                df.withColumn("share", 100 / col("ts")),
                when(col("share") > 10, "large"),
            ),
        ],
        **FLAT_SETTINGS,
    )
    assert_rows(drain(spark, ingest).table.read(), [(3, "c", 50, 2.0)])
    expected_rejects = [
        (1, "a", 0, "zero"),
        (2, "b", 1, "large"),
        (4, None, 50, "no_key"),
    ]
    assert_rows(Table.open(spark, ingest.load.quarantine).read(), expected_rejects)


def test_replay_loads_recoverable_rows_without_overwriting_newer_rows(
    spark, make_ingest, topic
):
    append_json_to_topic(
        spark,
        topic,
        envelope({"$oid": "a"}, 9, status="newer", tags=[1]),
        {"payload": envelope({"$oid": "a"}, 8, status="older")},
        envelope("plain", None, status="imported"),
        '{"source": {}, "ts_',
        None,
    )
    ingest = make_ingest(**JSON_DOCUMENT_SETTINGS)
    assert drain(spark, ingest).counts == Counts(read=5, rejected=3)
    assert_rows(
        replay(spark, make_ingest(lenient=True, **JSON_DOCUMENT_SETTINGS).load),
        [(1,), (2,)],
        "seq",
    )

    expected = [("a", "newer", "[1]"), ("plain", "imported", None)]
    assert_rows(
        spark.table(ingest.load.table.name),
        expected,
        "oid",
        "values.status",
        "values.tags",
    )
    assert_rows(
        Table.open(spark, ingest.load.quarantine).read(),
        [(3, b'{"source": {}, "ts_', "bad_envelope")],
    )


def test_failed_replay_can_be_retried_with_different_settings(
    spark, make_ingest, topic, monkeypatch
):
    append_json_to_topic(spark, topic, envelope("plain", 1))
    ingest = make_ingest(audit_log=True, **JSON_DOCUMENT_SETTINGS)
    drain(spark, ingest)
    lenient_ingest = make_ingest(lenient=True, audit_log=True, **JSON_DOCUMENT_SETTINGS)
    for failing_ingest in (ingest, lenient_ingest):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Table, "overwrite", fail)
            replay(spark, failing_ingest.load)
    replay(spark, lenient_ingest.load)
    assert_rows(spark.table(ingest.load.table.name), [("plain",)], "oid")
    assert_rows(Table.open(spark, ingest.load.audit_log).read(), [("plain",)], "oid")


@pytest.mark.parametrize("bronze", ["bronze_text", "bronze_map"])
def test_flat_table_refreshes_each_batch_and_recovers_after_crash(
    spark, make_ingest, topic, monkeypatch, bronze
):
    layout = {"drop": ["_id"], "extracts": {"first_tag": {"path": "tags[0]"}}}
    ingest = make_ingest(
        flat_table="flat",
        flat_layout=layout,
        **JSON_DOCUMENT_SETTINGS | {"target_schema": bronze},
    )
    append_json_to_topic(
        spark,
        topic,
        envelope({"$oid": "a"}, 1, size=1, fee=None),
        envelope({"$oid": "b"}, 1, size=2),
    )
    drain(spark, ingest)
    append_json_to_topic(
        spark, topic, envelope({"$oid": "a"}, 2, size="XL", fee=1.5, tags=["new"])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr("siltline.streaming.ingest.refresh_flat", fail)
        drain(spark, ingest)
    drain(spark, ingest)
    expected = [("a", "XL", 1.5, "new"), ("b", "2", None, None)]
    assert_rows(
        spark.table(ingest.flat_copy.table.name),
        expected,
        "oid",
        "size",
        "fee",
        "first_tag",
    )


def test_relational_json_changes_are_partitioned_by_local_time(
    spark, make_ingest, topic, tmp_path
):
    def build_record_schema(name, **fields):
        return {
            "type": "record",
            "name": name,
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }

    image = build_record_schema("image", id="long", created_on="long")
    source = build_record_schema("source", ts_ms="long")
    schema_file = tmp_path / "envelope.avsc"
    schema_file.write_text(
        json.dumps(
            build_record_schema(
                "envelope", before=image, after="image", source=source, op="string"
            )
        )
    )
    append_json_to_topic(
        spark,
        topic,
        {"op": "d", "before": {"id": 1, "created_on": -1}, "source": {"ts_ms": 2}},
        {"op": "c", "after": {"id": 1, "created_on": -1}, "source": {"ts_ms": 1}},
        {"op": "c", "after": {"id": 2}},
        {"op": "u"},
    )
    ingest = make_ingest(
        encoding="json",
        source_schema=str(schema_file),
        shape="relational",
        key="id",
        order_by=("_event_origin_ts_ms", "seq"),
        partition_by=("year", "month"),
        time_partition={"column": "created_on", "pattern": "yyyy/MM", "zone": "+07:00"},
    )
    assert_rows(
        drain(spark, ingest).table.read(),
        [(1, "d", "1970", "01")],
        "id",
        "op",
        "year",
        "month",
    )
    quarantined_df = (
        Table.open(spark, ingest.load.quarantine).read().where("msg_value IS NOT NULL")
    )
    assert_rows(
        quarantined_df, [(2, "no_created_on"), (3, "no_image")], "seq", "rejected_for"
    )


def test_startup_failure_does_not_stop_other_tables(spark, tmp_path, database, topic):
    append_to_topic(create_df(spark, ROW_COLUMNS, [(1, "a", 1)]), topic)
    common = {
        "base_path": str(tmp_path),
        "database": database,
        "files": topic,
        **FLAT_SETTINGS,
    }
    ingests = ingests_from_settings(
        spark, {"common": common, "tables": {"bad": {"order_by": "absent"}, "good": {}}}
    )
    bad, good = drain_all(spark, ingests)
    assert "order_by column 'absent'" in str(bad.error)
    assert (good.error, good.counts.read, good.table.spec.path) == (
        None,
        1,
        f"{tmp_path}/{database}/good",
    )
    with pytest.raises(ValueError, match="overlap"):
        drain_all(
            spark,
            [
                ingests[1],
                replace(ingests[0], checkpoint=f"{good.table.spec.path}/inside"),
            ],
        )


def test_failure_is_reported_while_other_streams_keep_running(
    spark, tmp_path, database, topic
):
    append_to_topic(create_df(spark, ROW_COLUMNS, [(1, "a", 1)]), topic)
    common = {
        "base_path": str(tmp_path),
        "database": database,
        "files": topic,
        **FLAT_SETTINGS,
    }
    bad, good = ingests_from_settings(
        spark, {"common": common, "tables": {"bad": {}, "good": {}}}
    )
    with closing(
        run_continuously(spark, [replace(bad, after_batch=fail), good], "1 hour")
    ) as events:
        assert (
            next(event for event in events if isinstance(event, Failure)).name == "bad"
        )
        assert len(spark.streams.active) == 1


def test_slow_consumer_receives_all_progress_events_with_decreasing_backlog(
    spark, make_ingest, topic
):
    for seq in range(4):
        append_to_topic(
            create_df(spark, ROW_COLUMNS, [(seq, "a", seq)]).coalesce(1), topic
        )
    with temporary_setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"):
        events = run_continuously(
            spark, [make_ingest(max_files_per_batch=1, **FLAT_SETTINGS)], interval=None
        )
        first_event = next(events)
        for query in spark.streams.active:
            query.awaitTermination()
        assert [(event.batch, event.backlog) for event in (first_event, *events)] == [
            (0, 3),
            (1, 2),
            (2, 1),
            (3, 0),
        ]


def test_empty_topic_creates_empty_table(spark, make_ingest, topic, tmp_path):
    (tmp_path / "topic").mkdir()
    ingest = replace(
        make_ingest(**FLAT_SETTINGS),
        topic=FileTopic(topic, schema=create_df(spark, ROW_COLUMNS, []).schema),
    )
    drain(spark, ingest)
    assert_rows(spark.table(ingest.load.table.name), [])


def test_captured_messages_are_replayed_in_ascending_seq_ranges(spark, topic):
    captured_df = create_df(
        spark, ROW_COLUMNS, [(seq * 7 % 40, "a", 1) for seq in range(40)]
    )
    snapshots = [
        sorted(collect_rows(FileTopic(topic).snapshot(spark), "seq"))
        for _ in replay_in_order(captured_df, topic)
    ]
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 40
    assert all(
        snapshot == [(seq,) for seq in range(len(snapshot))] for snapshot in snapshots
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"keys": "id"}, "unknown settings"),
        ({}, "'key' is missing"),
        (FLAT_SETTINGS | {"encoding": "avro"}, "'registry'"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(make_ingest, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_ingest(**settings)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_enrichment_preserves_all_rows_with_or_without_broadcast(
    spark, tmp_path, always_probe, max_broadcast_bytes
):
    lookup_table = Table(spark, TableSpec(str(tmp_path), key="id"))
    lookup_table.upsert(
        create_df(spark, "id string, name string", [("hot", "Hot"), (None, "Nobody")])
    )
    rows = [(seq, ("hot", "hot", "unknown", None)[seq % 4], 1) for seq in range(80)]
    enrich = enrich_from(lookup_table, "id", {"name": col("name")}, max_broadcast_bytes)
    expected = [(seq, "Hot" if key == "hot" else None) for seq, key, _ in rows]
    assert_rows(enrich(create_df(spark, ROW_COLUMNS, rows)), expected, "seq", "name")


def test_kafka_seq_is_unique_and_increases_within_partition(spark):
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    records = [
        (b"k", None, partition, offset, timestamp)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    first, second, third, fourth = collect_rows(
        from_kafka_records(create_df(spark, schema, records)), "seq"
    )
    assert first < third < second < fourth
    with pytest.raises(PySparkException, match="at most 16384 partitions"):
        from_kafka_records(
            create_df(spark, schema, [(b"k", None, 16384, 0, timestamp)])
        ).collect()


def test_kafka_topic_starts_at_earliest_offset_and_reports_backlog(spark):
    topic = KafkaTopic("kafka.example.com:9092", "t", max_messages_per_batch=5)
    assert {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }.items() <= topic.reader_options().items()
    progress = SimpleNamespace(
        endOffset='{"t": {"0": 5}}', latestOffset='{"t": {"0": 7, "1": 4}}'
    )
    assert topic.backlog(spark, progress, consumed=5) == 6
