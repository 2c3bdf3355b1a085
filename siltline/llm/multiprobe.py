"""Approximate maximum inner product search using multi-probe LSH (Lv et al., 2007).

Each hash function quantises a Gaussian projection into equal-width slots (Datar et al., 2004), and a table's bucket
is a combination of slots. A neighbour outside the query's bucket is most likely just across the slot boundaries
closest to the query. Buckets from all tables are therefore probed in order of squared distance to the boundaries
crossed. The candidates they contain are merged and reranked by exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from siltline.llm.batches import lengths_to_offsets, ranges
from siltline.llm.vectors import (
    BLOCK_COMPONENTS,
    Block,
    Hits,
    search_in_tiles,
    squared_length,
)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index built on each block of rows.

    Attributes:
        tables: Number of hash tables.
        slot_width: Slot width for unit vectors.
        perturbations: Maximum number of buckets to probe per table.
        target_recall: Required recall against brute-force search on a sample of `tuning_queries` queries. Each index
            tunes its probe count to reach it, and widens its slots if the maximum probe count is not enough.
        seed: Random seed for the projections.
    """

    tables: int = 32
    slot_width: float = 3.0
    perturbations: int = 256
    target_recall: float = 0.96
    tuning_queries: int = 32
    seed: int = 0


def approximate_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    *,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the approximate top `k` rows for each query by `embedding` inner product.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `score`. If there are fewer than
    `k` rows, all are returned. Ties go to the smaller id, and the row with the query's own id is excluded. The whole
    corpus is indexed. Vectors that are null or zero, contain a null, or have a non-finite norm are ignored. See
    `vectors.search_in_tiles` for how duplicate ids and mismatched dimensions are handled.
    """
    if k < 1 or not 0 < config.target_recall <= 1:
        raise ValueError(
            "k must be positive, and the target recall above 0 and at most 1"
        )

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        valid_df = df.where(
            (squared_length("embedding") < math.inf)
            & exists("embedding", lambda x: x != 0)
        )
        return valid_df.select("vec_id", col("embedding").cast("array<double>"))

    def search_block(block: Block, query_block: Block) -> Iterator[Hits]:
        index, n_probes = build_tuned_index(block, query_block, k, config)
        for query_id, query in zip(*query_block, strict=True):
            non_self_mask = block.ids != query_id
            candidate_mask = index.candidates(query, n_probes) & non_self_mask
            yield _rerank(
                block,
                np.flatnonzero(
                    candidate_mask if candidate_mask.sum() >= k else non_self_mask
                ),
                query,
                k,
            )

    return search_in_tiles(
        filter_valid_vectors(corpus),
        filter_valid_vectors(queries),
        search_block,
        k,
        block_components,
    )


def _rerank(
    block: Block, candidate_rows: np.ndarray, query: np.ndarray, k: int
) -> Hits:
    # Unlike a matrix product, these sums round the same way regardless of row position, so identical vectors tie.
    top_rows = (
        Hits(
            candidate_rows,
            np.einsum("ij,j->i", block.vectors.take(candidate_rows, axis=0), query),
        )
        .best(k)
        .rows
    )
    return Hits(top_rows, np.cumsum(block.vectors[top_rows] * query, axis=1)[:, -1])


def build_tuned_index(
    block: Block, queries: Block, k: int, config: LshConfig
) -> tuple[HashIndex, int]:
    """Return an index of the block and the probe count needed to reach the target recall on a sample of queries."""
    sample_indices = np.random.default_rng(config.seed).permutation(len(queries.ids))[
        : config.tuning_queries
    ]
    ground_truth = [
        (query, _rerank(block, np.flatnonzero(block.ids != query_id), query, k).rows)
        for query_id, query in zip(
            queries.ids[sample_indices], queries.vectors[sample_indices], strict=True
        )
    ]
    slot_width = config.slot_width
    while True:
        index = HashIndex(block.vectors, slot_width, config)
        required_probes = np.concatenate(
            [
                index.probes_needed(query)[neighbours]
                for query, neighbours in ground_truth
            ]
        )
        n_probes = (
            np.quantile(required_probes, config.target_recall, method="higher")
            if len(required_probes)
            else 1
        )
        if math.isfinite(n_probes):
            return index, max(int(n_probes), config.tables // 4)
        slot_width *= 1.5


@cache
def perturbation_sets(n_hashes: int, n_sets: int) -> np.ndarray:
    """Return the `n_sets` lowest-cost sets of boundaries to cross, as the columns of a 0/1 matrix.

    Row j represents the j-th closest of a bucket's 2 * `n_hashes` boundaries, whose distance from the query is
    roughly proportional to j + 1. A set never contains both boundaries of the same slot.
    """
    n_boundaries = 2 * n_hashes
    valid_sets: list[tuple[int, ...]] = [()]
    heap = [(1, (0,))]
    while heap and len(valid_sets) < n_sets:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            valid_sets.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [
            [boundary in perturbation for perturbation in valid_sets]
            for boundary in range(n_boundaries)
        ],
        np.float64,
    )


class HashIndex:
    """A multi-probe LSH index over the rows of a matrix.

    Rows are scaled by a common factor and augmented with one extra dimension so they lie on the unit sphere. The
    nearest neighbour of a normalised query is then the row with the highest inner product.
    """

    def __init__(
        self, vectors: np.ndarray, slot_width: float, config: LshConfig
    ) -> None:
        self._count = len(vectors)
        scaled = vectors / np.abs(vectors).max()
        norms = np.linalg.norm(scaled, axis=1, keepdims=True)
        augmented = np.hstack(
            [scaled / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        )

        rng = np.random.default_rng(config.seed)
        n_hashes = max(self._count.bit_length() - 1, 1)
        self._addresses = 4 << self._count.bit_length()
        self._projections = (
            rng.normal(size=(config.tables, n_hashes, augmented.shape[1])) / slot_width
        )
        self._shifts = rng.random((config.tables, n_hashes))
        # A bucket's address is linear in its slots, so crossing a boundary adds or subtracts one weight.
        self._weights = rng.integers(1, self._addresses, (config.tables, n_hashes))
        self._crossings = perturbation_sets(n_hashes, config.perturbations)

        tables = zip(self._projections, self._shifts, self._weights, strict=True)
        slot_sums = np.array(
            [
                np.floor(augmented @ projection.T + shift) @ weights
                for projection, shift, weights in tables
            ]
        )
        buckets = self._buckets(slot_sums)
        self._rows = (np.argsort(buckets, kind="stable") % self._count).astype(np.int32)
        self._offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=config.tables * self._addresses)
        ).astype(np.int32)

    def _buckets(self, slot_sums: np.ndarray) -> np.ndarray:
        """Convert weighted slot sums (one row per table) to a flat array of bucket addresses."""
        return (
            slot_sums.astype(np.int64) % self._addresses
            + self._addresses * np.arange(len(slot_sums))[:, None]
        ).ravel()

    def _probe_order(self, query: np.ndarray) -> np.ndarray:
        """Return the buckets to probe across all tables, lowest cost first."""
        scaled_query = query / np.abs(query).max()
        positions = (
            self._projections[:, :, :-1] @ (scaled_query / np.linalg.norm(scaled_query))
            + self._shifts
        )
        slots = np.floor(positions)
        boundary_distances = np.hstack([positions - slots, 1 - positions + slots])
        boundary_order = np.argsort(boundary_distances, axis=1)
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ self._crossings
        )
        address_deltas = (
            np.take_along_axis(
                np.hstack([-self._weights, self._weights]), boundary_order, axis=1
            )
            @ self._crossings
        )
        return self._buckets(
            (slots * self._weights).sum(axis=1, keepdims=True) + address_deltas
        )[np.argsort(costs, axis=None)]

    def _contents(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._offsets[buckets + 1] - self._offsets[buckets]
        return self._rows[ranges(self._offsets[buckets], sizes)], sizes

    def candidates(self, query: np.ndarray, n_probes: int) -> np.ndarray:
        """Return a boolean mask of the rows in the query's first `n_probes` buckets."""
        candidate_mask = np.zeros(self._count, bool)
        candidate_mask[self._contents(self._probe_order(query)[:n_probes])[0]] = True
        return candidate_mask

    def probes_needed(self, query: np.ndarray) -> np.ndarray:
        """Return the number of probes the query needs to retrieve each row, or infinity if it is never retrieved."""
        rows, sizes = self._contents(self._probe_order(query))
        required_probes = np.full(self._count, np.inf)
        np.minimum.at(
            required_probes, rows, np.repeat(np.arange(1.0, len(sizes) + 1), sizes)
        )
        return required_probes
