"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from siltline.llm.scratch import Materializer
from siltline.operators.skew import skew_aware_lookup


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    Component roots have no output row of their own. Large-star and small-star steps alternate until only stars remain
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of iterations is roughly
    logarithmic in the longest path length. A node's neighbours are only ever aggregated to their minimum, and the
    joins are salted, so no component has to fit in a single task.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_smaller"), count("*").alias("degree")
    )
    return degrees.where((col("has_smaller") == 1) & (col("degree") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined_df = skew_aware_lookup(edges, min_neighbours, "root", row_id=["node"])
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = skew_aware_lookup(
        edges, min_neighbours, "node", row_id=["root"]
    ).select(explode(array("node", "root")), "least")
    return new_edges.toDF("node", "root").where(col("node") != col("root")).distinct()
