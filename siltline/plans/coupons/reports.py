"""Reports that join requests, releases, redemptions and campaigns.

Where possible, each side is pre-aggregated to one row per join key. Joins that may still have hot
keys are salted with `skew_aware_lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from siltline.frames import materialize
from siltline.jobs.flat import CAMPAIGN_ID, COUPON_CODE, META_ADS_ID, USER_PHONE_NUMBER
from siltline.operators.chains import find_chain_roots
from siltline.operators.envelopes import is_delete
from siltline.operators.flatten import Extract, extract_columns
from siltline.operators.history import as_of_join
from siltline.operators.latest import get_latest_records
from siltline.operators.skew import skew_aware_lookup
from siltline.plans import feeds


def _read_completed_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the redemptions whose latest version has the status `redeemed`."""
    return feeds.get_current_redemptions(
        feeds.read(spark, data_dir, "redeem_rows")
    ).where(col("status") == "redeemed")


def coupon_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's current requests, and how many of them led to a release and to a redemption."""
    request_ref = Extract("request_ref", "request_ref")
    releases = feeds.get_current_documents(
        feeds.read(spark, data_dir, "release_changes"), request_ref, COUPON_CODE
    )
    redeemed_codes = (
        _read_completed_redemptions(spark, data_dir)
        .select("coupon_code", lit(True).alias("used"))
        .distinct()
    )
    releases = skew_aware_lookup(
        materialize(releases.distinct(), "releases"),
        redeemed_codes,
        "coupon_code",
        row_id=["request_ref"],
    )
    fulfilled_requests = releases.groupBy("request_ref").agg(
        bool_or(col("used").isNotNull()).alias("was_redeemed")
    )

    requests = feeds.get_current_documents(
        feeds.read(spark, data_dir, "request_changes"), CAMPAIGN_ID, request_ref
    )
    requests = materialize(
        requests.groupBy("campaign_id", "request_ref").count(), "requests"
    )
    requests = skew_aware_lookup(
        requests, fulfilled_requests, "request_ref", row_id=["campaign_id"]
    )
    funnel = requests.groupBy("campaign_id").agg(
        F.sum("count").alias("requests"),
        F.sum(when(col("was_redeemed").isNotNull(), col("count")).otherwise(0)).alias(
            "released"
        ),
        F.sum(when(col("was_redeemed"), col("count")).otherwise(0)).alias("redeemed"),
    )
    campaign_names = feeds.get_current_campaigns(
        feeds.read(spark, data_dir, "campaign_changes")
    ).select(
        col("campaign_key").alias("campaign_id"),
        col("after.name").alias("campaign_name"),
    )
    enriched = funnel.join(campaign_names, "campaign_id", "left")
    return enriched.select(
        "campaign_id", "campaign_name", "requests", "released", "redeemed"
    )


def ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report releases, distinct users, redemptions and redeemed amount for each ad that led to a release."""
    changes = feeds.read(spark, data_dir, "release_changes")
    releases = materialize(
        feeds.get_current_documents(
            changes, META_ADS_ID, USER_PHONE_NUMBER, COUPON_CODE
        ),
        "releases",
    )
    reach = releases.groupBy("meta_ads_id").agg(
        count("*").alias("releases"),
        count_distinct("user_phone_number").alias("people"),
    )
    redemptions_by_code = _read_completed_redemptions(spark, data_dir).groupBy(
        "coupon_code"
    )
    code_totals = redemptions_by_code.agg(
        count("*").alias("redemptions"), F.sum("amount").alias("redeemed_amount")
    )
    ad_codes = releases.select("meta_ads_id", "coupon_code").distinct()
    revenue = skew_aware_lookup(
        ad_codes, code_totals, "coupon_code", row_id=["meta_ads_id"]
    ).drop("coupon_code")
    # Union and sum instead of joining, which also keeps releases with a null ad ID in one group.
    measures = ("releases", "people", "redemptions", "redeemed_amount")
    return (
        reach.unionByName(revenue, allowMissingColumns=True)
        .groupBy("meta_ads_id")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in measures])
    )


def redemption_campaign_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each redemption to the campaign version in effect when the redemption was created."""
    redemptions = feeds.get_current_redemptions(
        feeds.read(spark, data_dir, "redeem_rows")
    )
    redemptions = redemptions.select("_id", "campaign_id", "createdAt", "seq")
    changes = feeds.read(spark, data_dir, "campaign_changes").where(
        is_delete() | col("after").isNotNull()
    )
    campaign_versions = changes.select(
        col("campaign_key").alias("campaign_id"),
        col("source.ts_ms").alias("createdAt"),
        "seq",
        is_delete().alias("deleted"),
        "after.status",
        "after.discount_pct",
    )
    version = col("version")
    state = (
        when(version.isNull(), "unknown")
        .when(version["deleted"], "deleted")
        .otherwise("found")
    )
    return as_of_join(
        redemptions, campaign_versions.distinct(), "campaign_id", "createdAt", "seq"
    ).select(
        "_id",
        "campaign_id",
        "createdAt",
        state.alias("campaign_state"),
        version["createdAt"].alias("version_ts_ms"),
        when(~version["deleted"], version["status"]).alias("campaign_status"),
        when(~version["deleted"], version["discount_pct"]).alias("discount_pct"),
    )


def redemption_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redemptions whose code was never released, not yet released, or already redeemed."""
    sort_key = struct(col("createdAt").isNull().alias("undated"), "createdAt", "_id")
    redemptions = materialize(
        _read_completed_redemptions(spark, data_dir).select(
            "_id", "coupon_code", "createdAt"
        ),
        "redeemed",
    )
    changes = feeds.read_for_parsing(spark, data_dir, "release_changes")
    released_ms = Extract("released_ms", "createdAt.$date", "integer")
    releases = extract_columns(changes, "after", [COUPON_CODE, released_ms]).withColumn(
        "known", lit(True)
    )
    code_summary = (
        releases.unionByName(
            redemptions.select("coupon_code", sort_key.alias("turn")),
            allowMissingColumns=True,
        )
        .groupBy("coupon_code")
        .agg(
            F.min("released_ms").alias("released_ms"),
            bool_or("known").alias("known"),
            F.min("turn").alias("first_turn"),
        )
        .where(col("first_turn").isNotNull())
    )
    flags = {
        "unknown_code": col("known").isNull(),
        "before_release": coalesce(col("createdAt") < col("released_ms"), lit(False)),
        "repeated_use": coalesce(col("first_turn._id") != col("_id"), lit(False)),
    }
    return (
        skew_aware_lookup(redemptions, code_summary, "coupon_code", row_id=["_id"])
        .withColumns(flags)
        .where(" OR ".join(flags))
        .select("_id", "coupon_code", "released_ms", *flags)
    )


def resolve_reissue_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each coupon to the root of its `replaces` chain, so that reissues can be counted as one coupon."""
    changes = feeds.read_for_parsing(spark, data_dir, "release_changes")
    coupons = extract_columns(
        changes,
        "after",
        [COUPON_CODE, Extract("replaces", "replaces")],
        feeds.DOCUMENT_ORDER,
    )
    edges = get_latest_records(
        coupons.where(col("coupon_code").isNotNull()),
        ["coupon_code"],
        feeds.DOCUMENT_ORDER,
    )
    roots = find_chain_roots(
        edges.select(col("coupon_code").alias("node"), col("replaces").alias("parent"))
    )
    chain_sizes = roots.groupBy("root").agg(count("*").alias("chain_size"))
    return skew_aware_lookup(roots, chain_sizes, "root", row_id=["node"]).select(
        col("node").alias("coupon_code"),
        col("root").alias("root_code"),
        "depth",
        "root_known",
        "chain_size",
    )
