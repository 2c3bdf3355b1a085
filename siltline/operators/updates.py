"""Parse and apply CDC update descriptions: the paths that an update set, removed or truncated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    flatten,
    lit,
    map_entries,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    transform,
)

from siltline.frames import materialize
from siltline.functions import json_values as js
from siltline.functions.patching import REMOVE, SET, TRUNCATE, patch_in_order
from siltline.operators.envelopes import is_delete
from siltline.operators.latest import get_latest_records, position
from siltline.operators.skew import skew_aware_lookup

_LOG_ORDER = ("source.ts_ms", "source.ord", "seq")


def with_edits(changes: DataFrame) -> DataFrame:
    """Replace `updateDescription` with `edits`, an array of structs of `action`, `path`, `size` and variant `value`."""

    def build_edit(
        action: int,
        path: Column,
        size: Column | None = None,
        value: Column | None = None,
    ) -> Column:
        return struct(
            lit(action).alias("action"),
            path.alias("path"),
            (lit(None) if size is None else size).cast("int").alias("size"),
            (lit(None).cast("variant") if value is None else value).alias("value"),
        )

    updated_fields = map_entries(js.object_fields(col("_set")))
    edit_arrays = [
        transform(
            "updateDescription.truncatedArrays",
            lambda entry: build_edit(TRUNCATE, entry["field"], size=entry["size"]),
        ),
        transform(
            updated_fields,
            lambda entry: build_edit(SET, entry["key"], value=entry["value"]),
        ),
        transform(
            "updateDescription.removedFields", lambda path: build_edit(REMOVE, path)
        ),
    ]
    edits = F.filter(
        flatten(array_compact(array(*edit_arrays))), lambda e: e["path"].isNotNull()
    )
    parsed = js.with_json_object(changes, "_set", "updateDescription.updatedFields")
    return parsed.withColumn("edits", edits).drop("_set", "updateDescription")


def rebuild_documents(changes: DataFrame, key: str = "msg_key") -> DataFrame:
    """Rebuild each key's current `document` by applying subsequent updates to its latest full image.

    Keys that have no parseable create or snapshot image, or were deleted after it, are omitted.
    `updates_applied` counts the subsequent updates.

    An edit overrides all earlier edits with the same action and path, so a partial aggregation keeps only
    the latest. The remaining edits are sorted and applied as a stream, so a document's edits are never all
    in memory at once. The key must be a string column.
    """
    positioned = changes.withColumn("position", position(_LOG_ORDER))
    images = js.with_json_object(
        positioned.where(col("op").isin("c", "r", "d")), "_image", "after", ["_id"]
    )
    base_rows = images.where(is_delete() | col("_image").isNotNull()).select(
        key, "position", "op", "after"
    )
    base_images = materialize(
        get_latest_records(base_rows, [key], ["position"]).where(~is_delete()),
        "base-images",
    )

    updates = positioned.where(col("op") == "u").select(
        key, "seq", "position", "updateDescription"
    )
    updates = materialize(updates.dropDuplicates(["seq"]), "updates")
    updates_with_base = skew_aware_lookup(
        updates,
        base_images.select(key, col("position").alias("base")),
        key,
        row_id=["seq"],
    )
    edits = (
        with_edits(updates_with_base.where(col("position") > col("base")))
        .select(key, "position", posexplode_outer("edits").alias("number", "edit"))
        .groupBy(key, "edit.action", "edit.path", "edit.size")
        .agg(
            F.max("position").alias("position"),
            max_by("edit.value", "position").alias("value"),
            count_if(coalesce("number", lit(0)) == 0).alias("updates"),
        )
    )
    edits = materialize(edits.withColumn("value", to_json("value")), "edits")
    valid_edits = edits.where(
        col("action").isin(SET, REMOVE) | (col("size") >= 0)
    ).drop("updates")
    base_rows = base_images.select(key, "position", col("after").alias("value"))
    base_rows = base_rows.join(valid_edits.select(key).distinct(), key, "left_semi")
    ordered = (
        valid_edits.unionByName(base_rows, allowMissingColumns=True)
        .withColumnRenamed(key, "key")
        .repartition("key")
    )
    ordered = ordered.sortWithinPartitions(
        "key", "position", "action", "path", "size"
    ).drop("position")
    patched = ordered.mapInArrow(
        patch_in_order, "key string, document string"
    ).withColumnRenamed("key", key)

    update_counts = edits.groupBy(key).agg(F.sum("updates").alias("updates"))
    document = coalesce("document", "after")
    updates_applied = coalesce("updates", lit(0))
    rebuilt = base_images.join(update_counts, key, "left").join(patched, key, "left")
    return rebuilt.select(
        key, document.alias("document"), updates_applied.alias("updates_applied")
    )
