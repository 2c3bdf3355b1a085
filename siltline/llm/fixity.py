"""Audit the integrity of WARC file replicas by comparing their Merkle trees.

A file's leaves are its records and any unparseable bytes between them. Leaves that start in the same byte range
are hashed, in order, into one node, and adjacent nodes are hashed into their parent up to a single root. A node
covers the same byte range in every replica, regardless of corruption elsewhere. The audit compares the roots
first and descends only into nodes that differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    map_from_entries,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from siltline.frames import materialize
from siltline.llm.scratch import Materializer, scratch_tables
from siltline.llm.warc import read_segments

_FINDING_COLUMNS = (
    "file",
    "replica",
    "status",
    "offset",
    "length",
    "record_id",
    "target_uri",
    "good_replica",
    "root",
)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for every file in every replica.

    Attributes:
        levels: One DataFrame per level, from the leaf segments up to the roots. Each row has a `replica`, `file`,
            `node` index (the offset, for a segment), `parent` index and `hash`.
    """

    levels: list[DataFrame]

    @classmethod
    def build(
        cls, segments: DataFrame, range_bytes: int, fan_out: int, store: Materializer
    ) -> MerkleTrees:
        """Build trees by grouping segments into ranges of `range_bytes`, then up to `fan_out` nodes per parent."""
        if range_bytes < 1 or fan_out < 2:
            raise ValueError("ranges must hold a byte, and nodes two children")
        leaf_hash = _hash("leaf", concat_ws(":", "offset", "length", F.hex("digest")))
        leaf_cols = {
            "node": col("offset"),
            "parent": expr(f"`offset` div {range_bytes}"),
            "hash": leaf_hash,
        }
        levels = [store(segments.withColumns(leaf_cols))]
        max_node_index = levels[0].agg(F.max("parent")).first()[0] or 0

        child_hashes = sort_array(
            collect_list(struct("node", F.hex("hash").alias("hash")))
        )["hash"]
        # Propagate a file's root hash unchanged so that it does not depend on the height of other files' trees.
        node_hash = when(F.max("node") == 0, F.min("hash")).otherwise(
            _hash("node", array_join(child_hashes, ""))
        )
        aggs = [node_hash.alias("hash"), F.sum("length").alias("length")]
        while True:
            nodes = (
                levels[-1]
                .groupBy("replica", "file", "parent")
                .agg(*aggs)
                .withColumnRenamed("parent", "node")
            )
            levels.append(
                store(nodes.withColumn("parent", expr(f"node div {fan_out}")))
            )
            if max_node_index == 0:
                return cls(levels)
            max_node_index //= fan_out

    @property
    def roots(self) -> DataFrame:
        """The root node of each file in each replica."""
        return self.levels[-1]

    def suspect_segments(self) -> DataFrame:
        """Return the segments under the lowest-level nodes that differ across the replicas containing the file."""
        file_replicas = collect_set("replica").over(Window.partitionBy("file"))
        frontier = self.roots.withColumn("holders", sort_array(file_replicas))
        for level in reversed(self.levels[:-1]):
            differs = (F.min("hash") != F.max("hash")) | (count("*") < size("holders"))
            diffs = (
                frontier.groupBy("file", "node", "holders")
                .agg(differs.alias("differs"))
                .where("differs")
            )
            frontier = level.join(
                diffs.select("file", col("node").alias("parent"), "holders"),
                ["file", "parent"],
            )
        return frontier


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    *,
    range_bytes: int = 64 << 10,
    fan_out: int = 32,
) -> DataFrame:
    """Compare WARC files across named replica directories and report findings by `file` and `replica`.

    Each file has one summary row per replica with its `length` and Merkle `root`. The `status` is `agrees` if
    all of the file's roots match, `differs` if they do not, or `absent` if the file is missing or empty in that
    replica. When roots differ, detail rows give an `offset` and a `length`, and for records also the
    `record_id`, `target_uri` and a `good_replica` to repair from:

    - `corrupt`: bytes that do not form a complete record.
    - `lost`: a record that is readable only in other replicas. The location refers to the good replica.
    - `altered`: a readable record whose bytes differ from the majority. Ties go to the replica listed first.
    - `moved`: the correct bytes at a different offset, for example after an insertion or a deletion.

    Records with duplicate ids are matched in file order. Records may be empty or of any length. Corruption
    shared by all replicas can only be detected by comparing with the roots of an earlier audit: for the same
    `range_bytes` and `fan_out`, a root depends only on the file's bytes. Empty directories produce no rows.
    """
    with scratch_tables(spark, "fixity") as store:
        trees = MerkleTrees.build(
            read_segments(spark, replicas), range_bytes, fan_out, store
        )
        suspect_df = store(trees.suspect_segments())
        corrupt_df = suspect_df.where(~col("readable")).withColumn(
            "status", lit("corrupt")
        )
        findings = _compare_files(trees.roots, list(replicas))
        for detail_df in (
            corrupt_df,
            _compare_records(suspect_df.where("readable"), list(replicas)),
        ):
            findings = findings.unionByName(detail_df, allowMissingColumns=True)
        return materialize(findings.select(*_FINDING_COLUMNS), "findings")


def _hash(node_type: str, content: Column) -> Column:
    return unhex(sha2(concat(lit(f"{node_type}:"), content), 256))


def _compare_files(roots: DataFrame, replicas: Sequence[str]) -> DataFrame:
    by_replica = map_from_entries(
        collect_list(struct("replica", struct("hash", "length")))
    )
    files = roots.groupBy("file").agg(
        by_replica.alias("roots"), (F.min("hash") == F.max("hash")).alias("agree")
    )
    root = col("roots")[col("replica")]
    status = (
        when(root.isNull(), "absent").when(col("agree"), "agrees").otherwise("differs")
    )
    summary_cols = [
        status.alias("status"),
        root["length"].alias("length"),
        lower(F.hex(root["hash"])).alias("root"),
    ]
    return files.withColumn("replica", explode(lit(replicas))).select(
        "file", "replica", *summary_cols
    )


def _compare_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Find each replica's lost, altered and moved records within the mismatched subtrees."""
    keyed = records.withColumn("name", coalesce("record_id", F.hex("digest")))
    occurrence = row_number().over(
        Window.partitionBy("file", "name", "replica").orderBy("offset")
    )
    precedence = array_position(lit(replicas), col("replica")).alias("precedence")
    version = struct(
        precedence, "replica", "digest", "offset", "length", "record_id", "target_uri"
    )
    grouped = keyed.withColumn("repeat", occurrence).groupBy(
        "file", "name", "repeat", "holders"
    )
    versions = grouped.agg(collect_list(version).alias("versions"))

    def with_mismatch_counts(candidate: Column) -> Column:
        def count_mismatches(field: str) -> Column:
            return size(
                F.filter("versions", lambda other: other[field] != candidate[field])
            ).alias(field)

        return struct(
            count_mismatches("digest"),
            count_mismatches("offset"),
            candidate.alias("version"),
        )

    compared = versions.withColumn(
        "good", array_min(transform("versions", with_mismatch_counts))["version"]
    )
    compared = compared.withColumn("replica", explode("holders"))
    compared = compared.withColumn(
        "own", get(F.filter("versions", lambda v: v["replica"] == col("replica")), 0)
    )
    status = (
        when(col("own").isNull(), "lost")
        .when(col("own.digest") != col("good.digest"), "altered")
        .when(col("own.offset") != col("good.offset"), "moved")
    )
    details = [
        coalesce("own", "good")[name].alias(name)
        for name in ("offset", "length", "record_id", "target_uri")
    ]
    good_replica = col("good.replica").alias("good_replica")
    return compared.select(
        "file", "replica", status.alias("status"), *details, good_replica
    ).dropna(subset="status")
