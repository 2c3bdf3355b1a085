"""Plans that process all available input with a checkpointed streaming query and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siltline.frames import union_all
from siltline.functions.times import MINUTE_MS, millis_to_utc_date
from siltline.operators.flatten import Extract, extract_columns
from siltline.operators.rejects import is_blank
from siltline.plans import feeds
from siltline.plans.ingest.streams import REDEMPTION_INGEST, ingest_and_read
from siltline.plans.workspace import Workspace
from siltline.sources.topics import FileTopic, replay_in_order
from siltline.streaming.bursts import read_bursts, start_bursts
from siltline.streaming.change_log import start_change_log
from siltline.streaming.enrichment import enrich_from
from siltline.streaming.matching import read_matches, start_matching
from siltline.streaming.rates import start_change_rates
from siltline.streaming.totals import start_totals
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table

SERVICE_TIME_MS = 10 * MINUTE_MS


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate release changes, keeping the first copy however often or late the connector redelivers it."""
    workspace = Workspace(spark, "stream_dedup_changes")
    changes = feeds.read(spark, data_dir, "release_changes")
    topic = FileTopic(workspace.path("topic"), schema=changes.schema)
    # Replay in order: captured files are unordered, whereas a topic delivers originals before duplicates.
    for _ in replay_in_order(changes, topic.path):
        start_change_log(
            topic.stream(spark), workspace.path("log"), workspace.path("checkpoint")
        ).awaitTermination()
    change_log = Table.open(spark, workspace.path("log")).read()
    return change_log.select(
        "msg_key", "source_ts_ms", "source_ord", "seq", "op", "ts_ms", "arrived_at"
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release and request changes by operation in one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, "stream_change_rates")
    changes = union_all(
        feeds.stream(spark, data_dir, f"{feed}_changes").select(
            lit(feed).alias("feed"), "ts_ms", "op"
        )
        for feed in feeds.DOCUMENT_FEEDS
    )
    start_change_rates(
        changes, workspace.path("rates"), workspace.path("checkpoint")
    ).awaitTermination()
    return Table.open(spark, workspace.path("rates")).read()


def _extract_create_events(changes: DataFrame) -> DataFrame:
    event_fields = [
        Extract("ref", "request_ref"),
        Extract("at_ms", "createdAt.$date", "integer"),
        Extract("detail", "coupon_code"),
    ]
    return extract_columns(
        changes.where(col("op") == "c"), "after", event_fields
    ).dropna(subset=["ref", "at_ms"])


def stream_request_release_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the releases that fulfilled it within ten minutes. Unmatched requests get nulls."""
    workspace = Workspace(spark, "stream_request_release_match")
    requests = _extract_create_events(feeds.stream(spark, data_dir, "request_changes"))
    releases = _extract_create_events(feeds.stream(spark, data_dir, "release_changes"))
    start_matching(
        requests,
        releases,
        workspace.path("state"),
        workspace.path("checkpoint"),
        SERVICE_TIME_MS,
    ).awaitTermination()
    column_mapping = {
        "ref": "request_ref",
        "answered_ms": "released_ms",
        "detail": "coupon_code",
    }
    return read_matches(spark, workspace.path("state")).withColumnsRenamed(
        column_mapping
    )


def stream_enrich_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign table, then ingest redemptions enriched with campaign name, merchant and discount."""
    workspace = Workspace(spark, "stream_enrich_redemptions")
    campaign_table = workspace.table("campaign", key="campaign_key")
    current_campaigns = feeds.get_current_campaigns(
        feeds.read(spark, data_dir, "campaign_changes")
    )
    campaign_table.append(current_campaigns.select("campaign_key", "after.*"))
    lookup_cols = {
        "campaign_found": lit(True),
        "campaign_name": col("name"),
        "merchant": col("merchant"),
        "discount_pct": col("discount_pct"),
    }
    enriched_df = ingest_and_read(
        workspace,
        "redemption",
        files=feeds.path(data_dir, "redeem_rows"),
        transforms=[
            enrich_from(campaign_table, "campaign_id", lookup_cols),
            lambda df: df.fillna(False, "campaign_found"),
        ],
        **REDEMPTION_INGEST,
    )
    return enriched_df.select("_id", "campaign_id", "status", "amount", *lookup_cols)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of four or more changes to one release, with gaps of less than five minutes between them."""
    workspace = Workspace(spark, "stream_change_bursts")
    changes = feeds.stream(spark, data_dir, "release_changes")
    start_bursts(
        changes, workspace.path("state"), workspace.path("checkpoint")
    ).awaitTermination()
    return read_bursts(spark, workspace.path("state"))


def stream_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redemption counts and amounts per campaign and day, retracting corrected and reversed values."""
    workspace = Workspace(spark, "stream_campaign_totals")
    start_totals(
        feeds.stream(spark, data_dir, "redeem_rows").where(~is_blank("_id")),
        TableSpec(
            workspace.path("redemption"), key="_id", order_by=feeds.REDEMPTION_ORDER
        ),
        workspace.path("totals"),
        workspace.path("checkpoint"),
        counts_if=col("status") == "redeemed",
        group_by={
            "campaign_id": col("campaign_id"),
            "redeem_date": millis_to_utc_date("createdAt"),
        },
        amount=col("amount"),
    ).awaitTermination()
    totals = Table.open(spark, workspace.path("totals")).read()
    return totals.withColumnsRenamed(
        {"records": "redemptions", "amount": "total_amount"}
    )
