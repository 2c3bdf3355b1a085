"""Test exact and approximate vector search against brute force, using synthetic vectors."""

import math
from importlib import resources

import duckdb
import numpy as np
import pytest

from siltline.llm import queries
from siltline.llm.exact_search import (
    ApproximationFile,
    to_fixed_point,
    top_inner_products,
)
from siltline.llm.multiprobe import (
    LshConfig,
    approximate_neighbours,
    perturbation_sets,
    build_tuned_index,
)
from siltline.llm.vectors import Block
from tests.comparing import assert_rows, collect_rows
from tests.llm.helpers import (
    brute_force_top_k,
    create_vectors_df,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]
CONFLICTING_COLUMNS = "rank score query_id length row_block"


def recall(actual, exact):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


@pytest.mark.parametrize(("cells", "spread"), [(1, 3), (4, 3), (256, 3), (64, 10**9)])
def test_bound_pruning_preserves_top_k_results_and_ties(cells, spread):
    matrix = np.random.default_rng(cells).integers(-spread, spread, (200, 6))
    block = Block(np.arange(200), matrix)
    hits = ApproximationFile(block, cells).search(Block(block.ids[:20], matrix[:20]), 7)
    actual = [
        (n, rank, *hit)
        for n, query_hits in enumerate(hits)
        for rank, hit in enumerate(zip(*query_hits), 1)
    ]
    assert actual == brute_force_top_k(dict(enumerate(matrix)), range(20), 7)


def test_exact_search_reads_few_full_vectors():
    matrix = np.floor(32 * np.random.default_rng(0).normal(size=(5000, 64))).astype(
        np.int64
    )
    va_file = ApproximationFile(Block(np.arange(5000), matrix), 64)
    assert len(list(va_file.search(Block(np.arange(50), matrix[:50]), 5))) == 50
    assert va_file.vectors_read < 0.02 * 50 * 5000


def test_exact_search_merges_tiles_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).integers(-50, 50, (300, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, vectors.items(), "bigint")
    top_k_df = top_inner_products(
        df, df.where("vec_id < 150"), 5, block_components=1000
    )
    assert_rows(top_k_df, brute_force_top_k(vectors, range(150), 5))


def test_exact_search_handles_edge_case_rows(spark):
    valid = [
        (-1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, [1.0, 1.0]),
        (4, [1.0]),
        (5, []),
        (6, []),
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, [*valid, *INVALID_VECTORS, (94, [1e30, 1.0])]),
        CONFLICTING_COLUMNS,
    )
    fixed_point_df = to_fixed_point(df, 256)
    expected = [
        (-1, 1, 3, 32512),
        (-1, 2, 2, 0),
        (2, 1, -1, 0),
        (2, 2, 3, 0),
        (3, 1, -1, 32512),
        (3, 2, 2, 0),
    ]
    assert_rows(
        top_inner_products(fixed_point_df, fixed_point_df, 5),
        [*expected, (5, 1, 6, 0), (6, 1, 5, 0)],
    )
    assert_rows(top_inner_products(fixed_point_df.limit(0), fixed_point_df, 5), [])


def test_corpus_exact_search_matches_reference_sql(spark, corpus):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{corpus}/embeddings.parquet'"
        )
        expected = conn.execute(
            (resources.files("siltline.llm") / "exact_top_k.sql").read_text()
        ).fetchall()
    assert_rows(queries.exact_top_k(spark, corpus), expected)


def test_perturbations_are_sorted_by_cost_and_never_cross_both_slot_boundaries():
    perturbations = perturbation_sets(3, 100)
    costs = np.arange(1, 7) ** 2 @ perturbations
    assert (
        len({tuple(column) for column in perturbations.T})
        == perturbations.shape[1]
        == 3**3
    )
    assert list(costs) == sorted(costs)
    assert not np.any(perturbations * perturbations[::-1])


def test_multiprobe_scans_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + 0.2 * rng.normal(
        size=(5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index, probes = build_tuned_index(
        Block(np.arange(5000), matrix),
        Block(np.arange(0, 5000, 50), matrix[::50]),
        10,
        LshConfig(),
    )
    held_out = matrix[27::50]
    candidates = [index.candidates(query, probes) for query in held_out]
    assert np.mean(candidates) < 0.05
    assert (
        np.mean(
            [
                mask[np.argsort(-matrix @ query)[1:11]]
                for mask, query in zip(candidates, held_out)
            ]
        )
        >= 0.9
    )


def test_recall_meets_target_with_many_tiles_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    vectors = dict(
        enumerate(
            (rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))).tolist()
        )
    )
    df = create_vectors_df(spark, vectors.items())
    actual = collect_rows(
        approximate_neighbours(df, df.where("vec_id < 80"), 10, block_components=8000)
    )
    assert len(actual) == 800
    assert recall(actual, brute_force_top_k(vectors, range(80), 10)) >= 0.9


def test_approximate_search_handles_edge_case_rows(spark):
    vectors = {
        1: [0.1, 0.7],
        2: [0.1, 0.7],
        3: [0.1, 0.7],
        -4: [-1e-30, -3e-30],
        5: [2.0],
        6: [1e30, 0.0],
    }
    df = create_vectors_df(
        spark,
        [
            *vectors.items(),
            (1, vectors[1]),
            (7, [0.0, -0.0]),
            (8, []),
            *INVALID_VECTORS,
        ],
    )
    df = with_conflicting_columns(df, CONFLICTING_COLUMNS)
    assert_rows(
        approximate_neighbours(df, df, 20), brute_force_top_k(vectors, vectors, 20)
    )
    assert_rows(approximate_neighbours(df.limit(0), df.limit(0), 20), [])


def test_corpus_neighbours_meet_recall_target_with_exact_scores(
    spark, corpus, corpus_vectors
):
    actual = collect_rows(queries.multiprobe_neighbours(spark, corpus))
    exact = brute_force_top_k(
        corpus_vectors, [key for key in corpus_vectors if key % 20 == 0], 20
    )
    assert len(actual) == len(exact)
    assert recall(actual, exact) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(corpus_vectors[query_id], corpus_vectors[vec_id]), rel=1e-10
        )
