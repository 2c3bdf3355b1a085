"""Synthetic texts and vectors for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra ru shi".split(),
    "bb": "sch ung ver ein be ge keit lich pf ü".split(),
    "cc": "жи ло ва ну ст ой ра ше ты ко".split(),
}


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its `doc_id`."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "a.b c"]}
    )


def create_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return create_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)


def brute_force_top_k(
    vectors: dict[int, list], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top-k same-dimension neighbours by inner product."""
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id, vec in vectors.items()
            if vec_id != query_id and len(vec) == len(query)
        ]
        scores = [
            np.cumsum(np.multiply(vectors[vec_id], query))[-1].item()
            for vec_id in candidate_ids
        ]
        top_k = sorted(zip(candidate_ids, scores), key=lambda hit: (-hit[1], hit[0]))[
            :k
        ]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return results


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
