"""Distributed top-k vector search where neither the vectors nor the queries need to fit on a single node."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from siltline.llm.shipping import ship_library

# Approximate maximum number of components per row or query block: 16,384 vectors of dimension 64.
BLOCK_COMPONENTS = 1 << 20
_MAX_TASKS = 100_000


class Block(NamedTuple):
    """A matrix with one vector per row, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray


class Hits(NamedTuple):
    """Search results for one query within a block: row indices and their scores."""

    rows: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> Hits:
        """Return the top `k` hits by descending score, breaking ties by lowest row index."""
        candidates = np.arange(len(self.rows))
        if len(candidates) > k:
            candidates = np.flatnonzero(
                self.scores >= np.partition(self.scores, -k)[-k]
            )
        order = candidates[
            np.lexsort((self.rows[candidates], -self.scores[candidates]))[:k]
        ]
        return Hits(self.rows[order], self.scores[order])


BlockSearch = Callable[[Block, Block], Iterable[Hits]]


def squared_length(vector: Column | str) -> Column:
    """Return the squared L2 norm as a double. Null vectors and null, NaN or infinite components propagate."""
    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def search_in_tiles(
    rows_df: DataFrame,
    queries_df: DataFrame,
    search_fn: BlockSearch,
    k: int,
    block_components: int,
) -> DataFrame:
    """Return each query's top `k` hits across all blocks, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` and are hash-partitioned into blocks by id, so duplicate vectors
    cannot cause skew. Each (row block, query block) pair forms a tile, for which `search_fn(row_block,
    query_block)` returns the hits in query order. Only vectors of the same dimension are compared. Rows with a null
    id are dropped, and repeated ids are deduplicated by keeping the lexicographically smallest vector.
    """
    ship_library(rows_df.sparkSession)
    rows_df, queries_df = (
        df.select(col("vec_id").cast("bigint"), "embedding").dropna()
        for df in (rows_df, queries_df)
    )
    num_row_blocks, num_query_blocks = (
        _block_count(df, block_components) for df in (rows_df, queries_df)
    )
    # Tiles are compute-intensive for their data size, so derive the task count from the number of tiles.
    num_tasks = min(3 * num_row_blocks * num_query_blocks, _MAX_TASKS)
    tile_keys = ["length", "row_block", "query_block"]

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        deduped_df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        blocked_df = deduped_df.withColumns(
            {
                "length": size("embedding"),
                block_col: pmod(F.hash("vec_id"), lit(num_blocks)),
            }
        )
        replicated_df = blocked_df.withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return replicated_df.repartition(num_tasks, *tile_keys)

    def search_tile(row_table: pa.Table, query_table: pa.Table) -> pa.Table:
        score_type = row_table.schema.field("embedding").type.value_type
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )
        if not (len(row_table) and len(query_table)):
            return schema.empty_table()
        row_block = _table_to_block(row_table)
        query_block = _table_to_block(query_table)
        hit_indices, scores = zip(*search_fn(row_block, query_block), strict=True)
        query_ids = np.repeat(
            query_block.ids, [len(indices) for indices in hit_indices]
        )
        return pa.table(
            [
                query_ids,
                row_block.ids[np.concatenate(hit_indices)],
                np.concatenate(scores),
            ],
            schema,
        )

    row_tiles = assign_tiles(
        rows_df, "row_block", num_row_blocks, "query_block", num_query_blocks
    ).groupBy(*tile_keys)
    query_tiles = assign_tiles(
        queries_df, "query_block", num_query_blocks, "row_block", num_row_blocks
    ).groupBy(*tile_keys)
    output_schema = f"query_id bigint, vec_id bigint, score {rows_df.schema['embedding'].dataType.elementType.simpleString()}"
    hits_df = row_tiles.cogroup(query_tiles).applyInArrow(search_tile, output_schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _block_count(df: DataFrame, block_components: int) -> int:
    total_components = df.agg(F.sum(greatest(size("embedding"), lit(1)))).first()[0]
    return math.ceil((total_components or 1) / block_components)


def _table_to_block(table: pa.Table) -> Block:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return Block(
        table["vec_id"].to_numpy(),
        components.reshape(len(table), len(components) // len(table)),
    )
