"""Plans that propagate source deletes to replicated tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.jobs.bronze import purge_deleted
from siltline.jobs.loading import load_batch
from siltline.operators.envelopes import is_delete
from siltline.operators.rejects import mark_rejected
from siltline.plans import feeds
from siltline.plans.ingest.streams import ingest_and_read
from siltline.plans.workspace import Workspace
from siltline.streaming.ingest import drain
from siltline.tables.merging import CONTENT_ORDER, DELETED
from siltline.tables.spec import DeletePolicy

_MIRRORED_COLUMNS = ("msg_key", "seq", "ts_ms", "op", "after")


def hard_delete_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate requests with hard deletes. A late-arriving older change cannot restore a deleted row.

    The table is keyed by the message key because many delete events carry no document.
    """
    active_requests = ingest_and_read(
        Workspace(spark, "hard_delete_apply"),
        "requested",
        files=feeds.path(data_dir, "request_changes"),
        transforms=[lambda changes: changes.select(*_MIRRORED_COLUMNS)],
        key="msg_key",
        order_by=feeds.DOCUMENT_ORDER,
        delete_policy=DeletePolicy.HARD,
    )
    return js.with_string_fields(
        active_requests, "after", "request_ref", "status"
    ).drop("after")


def soft_delete_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate releases with soft deletes. Deleted rows are flagged and keep their last parseable content."""
    table = Workspace(spark, "soft_delete_apply").table(
        "release",
        key="msg_key",
        order_by=feeds.DOCUMENT_ORDER,
        delete_policy=DeletePolicy.SOFT,
        content_when="readable",
    )
    changes = js.with_json_object(
        feeds.read_for_parsing(spark, data_dir, "release_changes"),
        "document",
        "after",
        ["_id"],
    )
    table.upsert(
        changes.select(
            *_MIRRORED_COLUMNS, col("document").isNotNull().alias("readable")
        )
    )
    return js.with_string_fields(table.read(), "after", "coupon_code", "status").select(
        "msg_key",
        "ts_ms",
        col(DELETED).alias("deleted"),
        col(CONTENT_ORDER)["seq"].alias("content_seq"),
        "coupon_code",
        "status",
    )


def purge_deleted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted releases from every partition of the stored table and return daily row counts before and after."""
    stored_df = feeds.read(spark, data_dir, "release_stored")
    table = Workspace(spark, "purge_deleted_documents").bronze_from(
        stored_df, keep_commits=1
    )
    purge_deleted(table, feeds.read(spark, data_dir, "release_changes"))

    counts_before = stored_df.groupBy("ts_date").agg(count("*").alias("rows_before"))
    counts_after = table.read().groupBy("ts_date").agg(count("*").alias("rows_after"))
    removed = col("rows_before") - col("rows_after")
    return (
        counts_before.join(counts_after, "ts_date", "left")
        .fillna(0, "rows_after")
        .select(
            "ts_date",
            "rows_before",
            removed.alias("rows_removed"),
            "rows_after",
            (removed > 0).alias("rewritten"),
        )
    )


def _build_campaign_versions(changes: DataFrame) -> DataFrame:
    flagged_df = mark_rejected(
        changes, when(col("after").isNull() & ~is_delete(), "no_image")
    )
    ordering_cols = {
        "source_ts_ms": col("source.ts_ms"),
        "streamed": ~col("op").eqNullSafe("r"),
    }
    return flagged_df.withColumns(ordering_cols).drop("before", "source")


def snapshot_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the campaign table with a batch load of the connector's snapshot, then stream the remaining changes.

    `origin` is 'snapshot' for unchanged campaigns, 'changed' for updated ones, and 'new' for those not in the snapshot.
    """
    workspace = Workspace(spark, "snapshot_bootstrap")
    is_snapshot = col("op").eqNullSafe("r")
    ingest = workspace.ingest(
        "campaign",
        files=feeds.path(data_dir, "campaign_changes"),
        transforms=[
            lambda changes: changes.where(~is_snapshot),
            _build_campaign_versions,
        ],
        key="campaign_key",
        order_by=("source_ts_ms", "streamed", "seq"),
        delete_policy=DeletePolicy.HARD,
    )
    snapshot = feeds.read(spark, data_dir, "campaign_changes").where(is_snapshot)
    initial_table = load_batch(
        snapshot, replace(ingest.load, transforms=[_build_campaign_versions])
    )
    snapshot_keys = materialize(
        initial_table.read().select("campaign_key", lit(True).alias("in_snapshot")),
        "snapshot-keys",
    )
    table = drain(spark, ingest).table

    origin = (
        when(~col("streamed"), "snapshot")
        .when(col("in_snapshot"), "changed")
        .otherwise("new")
    )
    campaigns = (
        table.read()
        .join(snapshot_keys, "campaign_key", "left")
        .withColumn("origin", origin)
    )
    return campaigns.select(
        "campaign_key",
        "after.name",
        "after.status",
        "after.budget",
        "source_ts_ms",
        "origin",
    )
