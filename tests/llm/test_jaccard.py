"""Test the Jaccard similarity join against an all-pairs reference implementation, using synthetic texts."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from siltline.llm import queries
from siltline.llm.components import connected_components
from siltline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    prune_candidate_pairs,
    similarity_classes,
)
from siltline.llm.scratch import scratch_tables
from siltline.llm.shingles import min_hashes, shingle_hashes
from tests.comparing import assert_rows, create_df
from tests.llm.helpers import (
    random_text,
    create_texts_df,
    with_conflicting_columns,
    words,
)


def reference_clusters(texts):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            degrees.update([left, right])
            low, high = sorted([clusters[left], clusters[right]])
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [(doc_id, clusters[doc_id], degrees[doc_id]) for doc_id in texts]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def test_sliced_groups_count_each_similar_pair_exactly_once(spark, always_probe):
    rng = random.Random(8)
    base, stream = words(rng, 150), words(rng, 400)
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(60)]
    texts += [texts[0]] * 40 + [texts[1].upper()]
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 100, 10)]
    texts += [" ".join(base[:length]) for length in (24, 20, 19)] + [
        random_text(rng, 50) for _ in range(10)
    ]
    rng.shuffle(texts)
    clusters_df = similarity_classes(
        create_texts_df(spark, texts), SimilarityConfig(slice_texts=16)
    )
    assert_rows(clusters_df, reference_clusters(dict(enumerate(texts))))


def test_deduplication_handles_edge_case_rows(spark):
    long_words = words(random.Random(1), 300_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "two words",
        "Two  words",
        "two",
        " ".join(long_words),
    ]
    texts += [" ".join(long_words[20_000:]), " ".join(long_words[:200_000])]
    rows = [*enumerate(texts), (4, "two words"), (None, "two words")]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "class_id digest node"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [(doc_id, "extra") for doc_id in (0, 1, 2, 3, 4, 6, 7, 9)],
        "doc_id",
        "class_id",
    )


def test_duplicate_id_keeps_the_compared_text(spark):
    compared, other = sorted(
        ["one text", "another text"],
        key=lambda text: hashlib.md5(text.encode()).digest(),
    )
    rows = [(1, other), (1, compared), (1, other), (2, other)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "row digest"
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(1, compared, "extra"), (2, other, "extra")],
        "doc_id",
        "text",
        "row",
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows(similarity_classes(create_texts_df(spark, [])), [])


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches in (16, 25, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert SimilarityConfig().posteriors(32)[matches] == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), 1e-3
        )


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 300), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    bases = [words(random.Random(seed), 104) for seed in range(300)]
    texts = [
        " ".join(base[:length]) for base in bases for length in (104, shared_words)
    ]
    signatures = min_hashes(*shingle_hashes(pa.array(texts), 5), 128, seed=2).reshape(
        600, 4, 32
    )
    assert (
        len(
            prune_candidate_pairs(
                np.arange(0, 600, 2),
                np.arange(1, 600, 2),
                signatures,
                SimilarityConfig(),
            )[0]
        )
        == survivors
    )


def test_connected_components_maps_long_paths_to_their_minimum_node(spark):
    nodes = random.Random(3).sample(range(40), 40)
    paths = [nodes[:25], nodes[25:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    with scratch_tables(spark, "test") as store:
        roots_df = connected_components(
            create_df(spark, "node bigint, root bigint", edges), store
        )
        assert_rows(
            roots_df,
            [(node, min(path)) for path in paths for node in path if node != min(path)],
        )


def test_corpus_clusters_match_reference(spark, corpus, corpus_documents):
    expected = reference_clusters(
        {row["doc_id"]: row["text"] for row in corpus_documents}
    )
    assert_rows(queries.jaccard_join(spark, corpus), expected)
