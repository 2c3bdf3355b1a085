"""Feeds of large, highly compressible documents. All change events are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tests.comparing import create_df

COLUMNS = """
    seq bigint, arrived_at timestamp, msg_key string, before string, after string,
    updateDescription struct<
        removedFields: array<string>, updatedFields: string, truncatedArrays: array<struct<field: string, size: int>>
    >,
    source struct<
        version: string, connector: string, name: string, db: string,
        ts_ms: bigint, snapshot: string, collection: string, ord: int
    >,
    op string, ts_ms bigint, transaction struct<id: string, total_order: bigint, data_collection_order: bigint>
"""
DAYS = [datetime(2025, 3, day, tzinfo=UTC) for day in (2, 7, 12)]


def write_bulky_feeds(spark: SparkSession, folder: Path) -> str:
    """Write two versions of document `a`, a duplicate of the second, and a malformed event for each day."""
    rows = []
    for day in DAYS:
        for second, status in [(0, "issued"), (1, "sent"), (1, "sent"), (2, None)]:
            ts_ms = int((day + timedelta(seconds=second)).timestamp() * 1000)
            payload = (
                json.dumps(
                    {"_id": {"$oid": "a"}, "status": status, "note": "word " * 20_000}
                )
                if status
                else "{"
            )
            source = dict.fromkeys(
                ["version", "connector", "name", "db", "collection"], "x"
            )
            source |= {"ts_ms": ts_ms, "snapshot": "false", "ord": 1}
            rows.append(
                (
                    len(rows),
                    day,
                    '{"$oid": "a"}',
                    None,
                    payload,
                    None,
                    source,
                    "u",
                    ts_ms,
                    None,
                )
            )
    for feed in ("release_changes", "request_changes"):
        create_df(spark, COLUMNS, rows).coalesce(1).write.parquet(
            f"{folder}/{feed}.parquet"
        )
    return str(folder)


def disable_caching(spark: SparkSession, monkeypatch) -> None:
    """Simulate a cluster without enough memory to cache a batch."""

    def raise_memory_error(*_, **__):
        raise MemoryError("there is no room to cache the batch")

    for method in ("persist", "cache"):
        monkeypatch.setattr(type(spark.range(0)), method, raise_memory_error)
