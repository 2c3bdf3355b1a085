"""Exact maximum inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each component is quantized to a cell index. Scanning the quantized vectors gives bounds on every row's distance
from the query, where distance is the negated inner product. Candidates are then scored exactly in ascending
order of their distance lower bound, until no remaining row can enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, transform

from siltline.llm.vectors import (
    BLOCK_COMPONENTS,
    Block,
    Hits,
    search_in_tiles,
    squared_length,
)

# Inner products of integer vectors below this squared norm fit in 64 bits, with headroom for rounding error.
_MAX_SQUARED_LENGTH = 9e18
_BOUNDS_PER_BATCH = 1 << 20
_ROUNDING_MARGIN = 1e-12


def to_fixed_point(vectors: DataFrame, scale: float) -> DataFrame:
    """Convert each component x of `embedding` to the fixed-point value floor(scale * x).

    Drops rows whose vector is null, has a null or non-finite component, or could overflow a 64-bit score.
    """
    valid_df = vectors.where(
        squared_length("embedding") < _MAX_SQUARED_LENGTH / scale**2
    )
    return valid_df.withColumn(
        "embedding", transform("embedding", lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    cells: int = 64,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` corpus rows for each query, ranked by inner product of the integer `embedding`.

    The output has `query_id`, `rank` (1-based), `vec_id` and `score`. All rows are returned if there are fewer
    than `k`, ties are broken by the smaller id, and the row with the query's own id is excluded. Vectors that
    are null, contain a null, or could overflow a 64-bit score are ignored. `cells` is the number of quantization
    cells per dimension, at most 256. See `vectors.search_in_tiles` for duplicate ids and mismatched dimensions.
    """
    if k < 1 or not 1 <= cells <= 256:
        raise ValueError("k must be positive, and cells between 1 and 256")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.where(squared_length("embedding") < _MAX_SQUARED_LENGTH)
        return valid_df.select("vec_id", col("embedding").cast("array<bigint>"))

    def search_block(block: Block, query_block: Block) -> Iterator[Hits]:
        return ApproximationFile(block, cells).search(query_block, k)

    return search_in_tiles(
        select_valid_vectors(corpus),
        select_valid_vectors(queries),
        search_block,
        k,
        block_components,
    )


class ApproximationFile:
    """VA-file index over a block of vectors, using roughly equal-frequency cells in each dimension."""

    def __init__(self, block: Block, cells: int) -> None:
        self._block = block
        self.vectors_read = 0
        sorted_values = np.sort(block.vectors, axis=0)
        self._marks = np.vstack(
            [
                sorted_values[np.arange(cells) * len(sorted_values) // cells],
                sorted_values[-1:] + 1,
            ]
        )
        self._cells = np.empty(block.vectors.shape, np.uint8)
        for dimension, values in enumerate(block.vectors.T):
            self._cells[:, dimension] = np.searchsorted(
                self._marks[1:-1, dimension], values, side="right"
            )

    def search(self, queries: Block, k: int) -> Iterator[Hits]:
        """Yield the top `k` hits for each query."""
        for query_id, query, (lower_bounds, upper_bounds) in zip(
            *queries, self._bounds(queries.vectors), strict=True
        ):
            eligible = np.flatnonzero(self._block.ids != query_id)
            threshold = (
                np.partition(lower_bounds[eligible], -k)[-k]
                if len(eligible) > k
                else -np.inf
            )
            candidates = eligible[upper_bounds[eligible] >= threshold]
            yield self._read_until_certain(
                query,
                candidates[np.argsort(-upper_bounds[candidates])],
                upper_bounds,
                k,
            )

    def _bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on every row's score for each query, based on the row's cells."""
        low = np.take_along_axis(self._marks[:-1], self._cells, axis=0)
        high = np.take_along_axis(self._marks[1:] - 1, self._cells, axis=0)
        centres = (low + high) / 2
        radii = (high - low) / 2 + _ROUNDING_MARGIN * np.maximum(
            np.abs(low), np.abs(high)
        )
        batch_size = max(_BOUNDS_PER_BATCH // len(centres), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            estimates = batch @ centres.T
            max_error = np.abs(batch) @ radii.T
            yield from zip(estimates - max_error, estimates + max_error, strict=True)

    def _read_until_certain(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> Hits:
        hits = Hits(candidates[:0], np.empty(0, np.int64))
        batch_size = k
        while len(candidates) and (
            len(hits.rows) < k or upper_bounds[candidates[0]] >= hits.scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.vectors_read += len(batch)
            scores = self._block.vectors[batch] @ query
            hits = Hits(
                np.concatenate([hits.rows, batch]),
                np.concatenate([hits.scores, scores]),
            ).best(k)
        return hits
