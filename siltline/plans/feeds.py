"""Readers and shared definitions for the coupon service's captured feeds.

A user requests a coupon from a campaign, the service releases one, and it is redeemed at a point of sale.
Each feed is the Parquet file or directory `NAME.parquet` in the data directory, and has the columns `seq`
(the topic offset; rows with the same `seq` are duplicates) and `arrived_at`.

    request_changes, release_changes   CDC envelopes from two document collections
    campaign_changes                   CDC envelopes from a relational table
    redeem_messages                    redemption envelopes as raw JSON
    redeem_rows                        the same redemptions from a connector that emits flat rows
    redeem_frames, schema_versions     redemptions as framed Avro, and their schema registry
    campaign_frames, envelope_schemas  partner campaigns as framed Avro envelopes, and their schema registry
    release_stored                     the bronze release table written by a legacy loader (not a feed)
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siltline.frames import spread, union_all
from siltline.functions.times import midnight
from siltline.operators.envelopes import is_delete
from siltline.operators.flatten import Extract, extract_columns
from siltline.operators.latest import get_latest_records
from siltline.operators.rejects import is_blank
from siltline.sources.topics import FileTopic

DOCUMENT_FEEDS = ("release", "request")
ENVELOPE_FEEDS = (*DOCUMENT_FEEDS, "campaign")
OTHER_FEEDS = ("redeem_messages", "redeem_rows", "redeem_frames", "campaign_frames")

# Start dates of the second and third batches when a feed is replayed incrementally.
DELIVERY_CUTOFF_DATES = (date(2025, 3, 6), date(2025, 3, 11))

# Ordering columns that determine the latest version of a record.
DOCUMENT_ORDER = ("ts_ms", "seq")
CAMPAIGN_ORDER = ("source.ts_ms", "seq")
REDEMPTION_ORDER = ("updatedAt", "seq")


def path(data_dir: str, name: str) -> str:
    """Return the path to a feed's Parquet data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed as a batch DataFrame."""
    return spark.read.parquet(path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with enough partitions to parse its documents on all cores."""
    return spread(read(spark, data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed in place as a streaming DataFrame."""
    return FileTopic(path(data_dir, name)).stream(spark)


def union_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Union the selected columns of several envelope feeds, tagging each row with its `feed`.

    Two normalized columns can be selected from any feed: `record_key` (the message key as a string) and
    `source_object` (the source collection or table).
    """

    def read_feed(feed: str) -> DataFrame:
        key_column, source_column = (
            ("campaign_key", "source.table")
            if feed == "campaign"
            else ("msg_key", "source.collection")
        )
        normalized = {
            "record_key": col(key_column).cast("string"),
            "source_object": col(source_column),
        }
        return (
            read(spark, data_dir, f"{feed}_changes")
            .withColumns(normalized)
            .select(lit(feed).alias("feed"), *columns)
        )

    return union_all(map(read_feed, feeds))


def split_by_arrival(messages: DataFrame, *cutoff_dates: date) -> list[DataFrame]:
    """Split messages into consecutive batches by `arrived_at`, at 00:00 UTC on each cutoff date."""
    before_cutoffs = [
        lit(False),
        *(col("arrived_at") < midnight(cutoff) for cutoff in cutoff_dates),
        lit(True),
    ]
    return [
        messages.where(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def get_current_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document, excluding deleted documents."""
    return get_latest_records(changes, ["msg_key"], DOCUMENT_ORDER).where(~is_delete())


def get_current_documents(changes: DataFrame, *extracts: Extract) -> DataFrame:
    """Extract columns from the parseable current documents. Superseded and deleted versions are never parsed."""
    latest = get_current_changes(
        changes.select("msg_key", *DOCUMENT_ORDER, "op", "after")
    )
    return extract_columns(latest, "after", extracts)


def get_current_redemptions(redemptions: DataFrame) -> DataFrame:
    """Return the latest version of each redemption in `redeem_rows`, skipping rows with a blank `_id`."""
    return get_latest_records(
        redemptions.where(~is_blank("_id")), ["_id"], REDEMPTION_ORDER
    )


def get_current_campaigns(changes: DataFrame) -> DataFrame:
    """Return the `campaign_key` and latest `after` image of each campaign, excluding deleted campaigns."""
    latest = get_latest_records(changes, ["campaign_key"], CAMPAIGN_ORDER)
    return latest.where(~is_delete() & col("after").isNotNull()).select(
        "campaign_key", "after"
    )
