"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

1. Exact duplicates are collapsed, and MinHash LSH banding hashes similar texts into the same buckets.
2. The lowest id in a bucket is its anchor. Buckets with the same anchor form one group, so a text is shuffled to
   a few groups rather than once per band. A pair is a candidate only in the group of its lowest common anchor.
3. Large groups are split into slices, and each pair of slices is compared in a tile of bounded size.
4. Within a tile, MinHash values are compared incrementally, and a pair is pruned once it is almost certain to
   miss the threshold (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012). The remaining
   pairs are verified against their full shingle sets.
5. Pairs are never shuffled. A tile emits each text's link count and one edge that preserves connectivity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from siltline.frames import materialize
from siltline.llm.batches import (
    to_list_array,
    map_column,
    lengths_to_offsets,
    text_or_empty,
)
from siltline.llm.components import connected_components
from siltline.llm.id_filter import bloom_filter_by_ids
from siltline.llm.scratch import Materializer, scratch_tables
from siltline.llm.shingles import chain_hash, min_hashes, overlap_counts, shingle_hashes
from siltline.operators.skew import skew_aware_lookup

_BAND_SEED, _EVIDENCE_SEED = 1, 2
_VALUES_PER_STEP = 32
_STEPS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for linking near-duplicate texts.

    Attributes:
        threshold: The minimum Jaccard similarity for two texts to be linked.
        words_per_shingle: The n-gram size, in words.
        tolerance: The allowed LSH false negative rate for a pair exactly at the threshold. Also the posterior
            probability of reaching the threshold below which a candidate is pruned.
        slice_texts, slice_shingles: The approximate maximum number of texts and shingles per slice of a group.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    tolerance: float = 1e-6
    slice_texts: int = 512
    slice_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band. A pair at the threshold collides in about one band in three."""
        band_size = min(max(round(math.log(1 / 3, self.threshold)), 1), 16)
        return (
            math.ceil(math.log(self.tolerance, 1 - self.threshold**band_size)),
            band_size,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of MinHash matches a pair needs at each step to remain a candidate."""
        step_posteriors = [
            self.posteriors(_VALUES_PER_STEP * step) for step in range(1, _STEPS + 1)
        ]
        return [
            sum(p < self.tolerance for p in posteriors)
            for posteriors in step_posteriors
        ]

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability that a pair reaches the threshold, indexed by matches out of `n_compared` values.

        Under a uniform prior the similarity has a beta posterior, whose upper tail is a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )


def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` and `n_links`, the number of other documents with similar `text`.

    A class is a connected component of the similarity graph, identified by its lowest `doc_id`. The threshold is
    inclusive. See `shingles.shingle_hashes` for tokenization and short texts; long texts are not truncated. Null
    and blank texts have no links. Rows with a null id are ignored. Rows with the same id count as one document;
    if their texts differ, the one with the lowest digest is used.
    """
    docs = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    docs = docs.withColumn("digest", _text_digest())
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        sketches = _compute_sketches(docs, config)
        min_sketch = F.min(struct("digest", "n_shingles", "buckets")).alias("sketch")
        sketches = store(
            sketches.groupBy("doc_id").agg(min_sketch).select("doc_id", "sketch.*")
        )
        texts = store(_collapse_exact_duplicates(sketches))
        links = store(
            _link_similar_texts(
                docs, store(_assign_groups(texts, config, store)), config
            )
        )
        roots = connected_components(
            links.select("node", "root").where(col("node") != col("root")), store
        )

        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        classes = texts.join(link_counts, "node", "left").join(roots, "node", "left")
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        classes = classes.select(
            "digest",
            coalesce("root", "node").alias("class_id"),
            n_links.alias("n_links"),
        )
        members = skew_aware_lookup(
            sketches.select("doc_id", "digest"),
            classes.where("n_links > 0"),
            "digest",
            row_id=["doc_id"],
        )
        class_id, n_links = coalesce("class_id", "doc_id"), coalesce("n_links", lit(0))
        return materialize(
            members.select(
                "doc_id", class_id.alias("class_id"), n_links.alias("n_links")
            ),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest `doc_id` in each of the `similarity_classes`.

    Rows with a null id are dropped. For duplicate ids, one row with the text used in the comparison is kept.
    All columns are preserved.
    """
    canonical_ids = (
        similarity_classes(docs, config)
        .where(col("doc_id") == col("class_id"))
        .select("doc_id")
    )
    canonical_docs = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )
    versions = canonical_docs.select(
        "doc_id", struct("*").alias("row"), _text_digest().alias("digest")
    )
    return (
        versions.groupBy("doc_id")
        .agg(min_by("row", "digest").alias("row"))
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with `n_shingles` and its LSH bucket in each band."""
    n_bands, band_size = config.banding

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_hashes(texts, config.words_per_shingle)
        signatures = min_hashes(
            shingles, offsets, n_bands * band_size, _BAND_SEED
        ).reshape(len(texts), band_size, n_bands)
        buckets = np.arange(n_bands, dtype=np.uint64) << np.uint64(32)
        for row in range(band_size):
            buckets = chain_hash(buckets, signatures[:, row])
        return [
            pa.array(np.diff(offsets)),
            to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(offsets)) * n_bands
            ),
        ]

    return map_column(
        docs,
        col("text"),
        sketch_batch,
        "n_shingles bigint, buckets array<bigint>",
        drops=["text"],
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct text that has shingles, with its lowest id (`node`) and count (`copies`)."""
    grouped = sketches.where(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "buckets"
    )
    return grouped.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))


def _assign_groups(
    texts: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Assign `groups` of (anchor, slices) to each text that shares a bucket, at most one group per band."""
    entries = texts.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    anchored = skew_aware_lookup(
        entries, buckets.where(col("size") > 1), "bucket", row_id=["node"]
    ).dropna(subset="anchor")
    anchors = (
        anchored.groupBy("node")
        .agg(collect_set("anchor").alias("anchors"))
        .join(texts, "node")
    )
    members = store(
        anchors.select(
            "node", "digest", "copies", "n_shingles", explode("anchors").alias("anchor")
        )
    )

    slices_by_texts = ceil(count("*") / config.slice_texts)
    slices_by_shingles = ceil(F.sum("n_shingles") / config.slice_shingles)
    large_groups = (
        members.groupBy("anchor")
        .agg(greatest(slices_by_texts, slices_by_shingles).alias("slices"))
        .where("slices > 1")
    )
    group = struct("anchor", coalesce("slices", lit(1)).alias("slices"))
    with_slices = skew_aware_lookup(members, large_groups, "anchor", row_id=["node"])
    return with_slices.groupBy("node", "digest", "copies").agg(
        collect_list(group).alias("groups")
    )


def _link_similar_texts(
    docs: DataFrame, grouped: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return, per tile, each linked text's link count (`links`) and the lowest id in its component (`root`)."""

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_hashes(texts, config.words_per_shingle)
        signatures = min_hashes(
            shingles, offsets, _STEPS * _VALUES_PER_STEP, _EVIDENCE_SEED
        ).astype(np.int16)
        shingle_sets = [
            pc.unique(part).to_numpy()
            for part in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        return [
            to_list_array(
                np.concatenate(shingle_sets),
                lengths_to_offsets(np.array([len(s) for s in shingle_sets])),
            ),
            to_list_array(
                signatures.ravel(), np.arange(len(offsets)) * signatures.shape[1]
            ),
        ]

    def is_lower_anchor(anchor: Column) -> Column:
        return anchor < col("anchor")

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, config)

    join_keys = ["node", "digest"]
    candidate_docs = bloom_filter_by_ids(docs, grouped.select("node"))
    texts = (
        candidate_docs.withColumnRenamed("doc_id", "node")
        .join(grouped, join_keys)
        .dropDuplicates(join_keys)
    )
    feature_schema = "shingles array<bigint>, evidence array<smallint>"
    members = map_column(
        texts, col("text"), compute_features, feature_schema, drops=["text", "digest"]
    ).select("*", inline("groups"))
    tiles = members.select(
        *["node", "copies", "shingles", "evidence", "anchor"],
        F.filter("groups.anchor", is_lower_anchor).alias("lower_anchors"),
        pmod(xxhash64("node"), col("slices")).alias("slice"),
        explode(sequence(lit(0), col("slices") - 1)).alias("other"),
    )
    tiles = tiles.withColumns(
        {"low": least("slice", "other"), "high": greatest("slice", "other")}
    )
    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        link_tile, "node bigint, root bigint, links bigint"
    )


def _link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes, copies, slices, other_slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice", "other")
    )
    candidate_mask = (slices[:, None] == other_slices) & (
        overlap_counts(tile["lower_anchors"]) == 0
    )
    left, right = np.nonzero(np.triu(candidate_mask, 1))

    signatures = (
        tile["evidence"]
        .flatten()
        .to_numpy()
        .reshape(len(nodes), _STEPS, _VALUES_PER_STEP)
    )
    left, right = prune_candidate_pairs(left, right, signatures, config)
    left, right = _verify_candidate_pairs(
        left, right, tile["shingles"], config.threshold
    )

    links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[_label_components(left, right, len(nodes))]
    return pa.table(
        {"node": nodes, "root": roots, "links": links.astype(np.int64)}
    ).filter(links > 0)


def prune_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    signatures: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may reach the threshold, given MinHash `signatures` of shape (texts, steps, values)."""
    matches = np.zeros(len(left), np.int64)
    for step, min_matches in enumerate(config.least_matches):
        matches += (signatures[left, step] == signatures[right, step]).sum(axis=1)
        candidate_mask = matches >= min_matches
        left = left[candidate_mask]
        right = right[candidate_mask]
        matches = matches[candidate_mask]
    return left, right


def _verify_candidate_pairs(
    left: np.ndarray, right: np.ndarray, shingle_sets: pa.ListArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    candidate_mask = np.zeros(len(shingle_sets), bool)
    candidate_mask[left] = candidate_mask[right] = True
    filtered_index = np.cumsum(candidate_mask) - 1
    sizes = pc.list_value_length(shingle_sets).to_numpy()
    intersection = overlap_counts(shingle_sets.filter(candidate_mask))[
        filtered_index[left], filtered_index[right]
    ]
    is_similar = intersection / (sizes[left] + sizes[right] - intersection) >= threshold
    return left[is_similar], right[is_similar]


def _label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    labels = np.arange(n_nodes)
    while np.any(labels[left] != labels[right]):
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while np.any(labels[labels] != labels):
            labels = labels[labels]
    return labels
