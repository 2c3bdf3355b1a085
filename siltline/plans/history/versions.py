"""Validity intervals, status transitions and point-in-time snapshots of a collection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from siltline.functions import json_values as js
from siltline.functions.times import midnight, midnight_ms
from siltline.operators.envelopes import is_delete
from siltline.operators.history import (
    Histories,
    nearest_non_null,
    versions_with_validity,
)
from siltline.operators.latest import get_latest_records, position
from siltline.plans import feeds
from siltline.plans.workspace import Workspace

TRACKED_CAMPAIGN_FIELDS = ("name", "status", "discount_pct", "quota", "budget")
AS_OF_DAY = date(2025, 3, 8)
OLD_STATE_DAY = date(2025, 3, 5)
NEW_STATE_DAY = date(2025, 3, 10)


def campaign_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each campaign. Changes to untracked fields do not create a new version."""
    changes = feeds.read(spark, data_dir, "campaign_changes")
    state = when(
        ~is_delete(), struct(*[f"after.{name}" for name in TRACKED_CAMPAIGN_FIELDS])
    )
    valid_changes = changes.where(
        col("source.ts_ms").isNotNull() & (is_delete() | col("after").isNotNull())
    )
    states = valid_changes.select(
        "campaign_key", "source.ts_ms", "seq", state.alias("state")
    )
    latest_per_timestamp = get_latest_records(
        states, ["campaign_key", "ts_ms"], ["seq"]
    )
    versions = versions_with_validity(
        latest_per_timestamp, "campaign_key", "ts_ms", "state"
    )

    history = Workspace(spark, "campaign_history_scd2").table("campaign_history")
    history.overwrite(
        versions.select(
            "campaign_key",
            "version_no",
            col("valid_from").alias("valid_from_ms"),
            col("valid_to").alias("valid_to_ms"),
            col("valid_to").isNull().alias("is_current"),
            "state.*",
        )
    )
    return history.read()


def release_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release status transitions, with the mean and maximum time spent in the previous status."""
    changes = feeds.read_for_parsing(spark, data_dir, "release_changes").where(
        col("source.ts_ms").isNotNull()
    )
    state = when(is_delete(), "deleted").otherwise(col("status")).alias("state")
    states = js.with_string_fields(changes, "after", "status").select(
        "msg_key", "source.ts_ms", "source.ord", "seq", state
    )
    status_changes = (
        Histories.of(
            states.where(col("state").isNotNull()).distinct(),
            ["msg_key"],
            ["ts_ms", "ord", "seq"],
        )
        .look_back(state_before=nearest_non_null(col("state")))
        .where(~col("state").eqNullSafe(col("state_before")))
        .look_back(start_before=nearest_non_null(col("ts_ms")))
        .rows()
    )
    duration_ms = col("ts_ms") - col("start_before")
    return (
        status_changes.where(col("state_before").isNotNull())
        .groupBy(
            col("state_before").alias("from_status"), col("state").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("msg_key").alias("documents"),
            avg(duration_ms).alias("mean_ms"),
            F.max(duration_ms).alias("max_ms"),
        )
    )


def table_as_of(
    spark: SparkSession, data_dir: str, *, day: date = AS_OF_DAY
) -> DataFrame:
    """Return the releases as of the start of `day`; `arrived_later` flags changes that had not arrived by then."""
    changes = feeds.read(spark, data_dir, "release_changes").where(
        col("ts_ms") < midnight_ms(day)
    )
    releases = js.with_string_fields(
        feeds.get_current_changes(changes), "after", "coupon_code", "status"
    )
    arrived_later = (col("arrived_at") >= midnight(day)).alias("arrived_later")
    return releases.select(
        "msg_key", "seq", "ts_ms", "coupon_code", "status", arrived_later
    )


def net_changes_between(
    spark: SparkSession,
    data_dir: str,
    *,
    old_day: date = OLD_STATE_DAY,
    new_day: date = NEW_STATE_DAY,
) -> DataFrame:
    """Return the net inserts, updates and deletes to the release mirror between `old_day` and `new_day`.

    Both states are computed in a single aggregation, and only the documents that differ are parsed.
    """
    changes = feeds.read(spark, data_dir, "release_changes").where(
        col("arrived_at") < midnight(new_day)
    )
    state = when(~is_delete(), struct("ts_ms", "after"))

    def state_before(day: date) -> Column:
        return max_by(
            state,
            when(col("arrived_at") < midnight(day), position(feeds.DOCUMENT_ORDER)),
        )

    states = changes.groupBy("msg_key").agg(
        state_before(old_day).alias("old"), state_before(new_day).alias("new")
    )
    old, new = col("old"), col("new")
    net_change = (
        when(old.isNull(), when(new.isNotNull(), "insert"))
        .when(new.isNull(), "delete")
        .when(~old["after"].eqNullSafe(new["after"]), "update")
    )
    changed = states.withColumn("net_change", net_change).where(
        col("net_change").isNotNull()
    )
    parsed = js.with_json_object(
        js.with_json_object(changed, "old_document", old["after"]),
        "new_document",
        new["after"],
    )
    return parsed.select(
        "msg_key",
        "net_change",
        old["ts_ms"].alias("old_ts_ms"),
        new["ts_ms"].alias("new_ts_ms"),
        js.string_at("old_document", "status").alias("old_status"),
        js.string_at("new_document", "status").alias("new_status"),
    )


def campaign_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with one row per column changed by a campaign update, with values cast to strings."""
    changes = feeds.read(spark, data_dir, "campaign_changes")
    updates = changes.where(
        (col("op") == "u") & col("before").isNotNull() & col("after").isNotNull()
    )
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col("before")[name].cast("string").alias("old_value"),
            col("after")[name].cast("string").alias("new_value"),
        )
        for name in changes.schema["after"].dataType.names
    ]
    return (
        updates.select(
            "seq",
            "campaign_key",
            col("source.ts_ms").alias("source_ts_ms"),
            inline(array(*value_pairs)),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "seq",
            "column_name",
            "campaign_key",
            "source_ts_ms",
            "old_value",
            "new_value",
        )
        .distinct()
    )
