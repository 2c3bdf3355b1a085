"""Resolve the roots of parent-child record chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from siltline.frames import materialize, union_all
from siltline.operators.skew import skew_aware_lookup


def find_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's `root`, `depth` and `root_known`, given one row per `node` with its `parent`.

    A node without a parent is its own root. A parent missing from the `node` column is also a root, but with
    `root_known` set to false. Nodes whose path reaches a cycle get nulls.

    Uses pointer jumping: each iteration follows the ancestor's pointer, doubling the distance covered, so a
    chain of length n takes about log2(n) iterations. Only unresolved nodes are materialized again.
    """
    edges_df = materialize(edges_df, "links")
    is_root = col("parent").isNull()
    roots_df = edges_df.where(is_root).select(
        "node",
        col("node").alias("root"),
        lit(0).alias("depth"),
        lit(True).alias("root_known"),
    )
    parents_df = edges_df.select(
        col("node").alias("root"), is_root.alias("parent_is_root")
    )
    children_df = edges_df.where(~is_root).select("node", col("parent").alias("root"))
    # `root_known` is null while `root` is only the furthest ancestor found so far.
    root_known = when(col("parent_is_root").isNull(), False).when(
        col("parent_is_root"), True
    )
    state_df = skew_aware_lookup(
        children_df, parents_df, "root", row_id=["node"]
    ).select("node", "root", lit(1).alias("depth"), root_known.alias("root_known"))

    resolved_dfs: list[DataFrame] = []
    while True:
        state_df = materialize(state_df, "chains")
        num_rows, num_resolved = state_df.agg(count("*"), count("root_known")).first()
        pending_df = state_df.where(col("root_known").isNull())
        resolved_dfs.append(state_df.where(col("root_known").isNotNull()))
        # The pending node closest to a root always resolves next, so no progress means the rest lead into cycles.
        if num_resolved in (0, num_rows):
            break
        ancestors_df = union_all([pending_df, *resolved_dfs]).toDF(
            "root", "next_root", "next_depth", "next_known"
        )
        state_df = skew_aware_lookup(
            pending_df,
            ancestors_df,
            "root",
            row_id=["node"],
            row_count=num_rows - num_resolved,
        ).select(
            "node",
            col("next_root").alias("root"),
            (col("depth") + col("next_depth")).alias("depth"),
            col("next_known").alias("root_known"),
        )
    return union_all([roots_df, *resolved_dfs]).unionByName(
        pending_df.select("node"), allowMissingColumns=True
    )
