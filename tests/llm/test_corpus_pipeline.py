"""Tests for the corpus pipeline stages, using synthetic documents."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from siltline.llm.queries import WORD_TOKENIZER
from siltline.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows, create_df, collect_rows
from tests.llm.helpers import random_text, with_conflicting_columns

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "kaki tato nani mora"


@pytest.fixture
def make_corpus(spark, tmp_path):
    def write_corpus(documents, labels):
        docs_df = with_conflicting_columns(
            create_df(spark, COLUMNS, documents), "lang_pred row rate ids"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_corpus


@pytest.fixture
def inputs_seen(monkeypatch):
    """Capture each stage's input rows, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def capture_input(spark, docs_df, data_dir):
            assert (
                not stage_inputs or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            )
            stage_inputs[name] = collect_rows(
                docs_df, *corpus_pipeline.DOCUMENT_COLUMNS
            )
            return stage(spark, docs_df, data_dir)

        return name, capture_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_processes_output_of_previous_stage(spark, make_corpus, inputs_seen):
    rng = random.Random(9)
    clean = {n: random_text(rng, 60) for n in range(80)}
    toxic = {n: f"{random_text(rng, 60)} insult" for n in range(100, 120)}
    texts = {n: f"{text}\n{FOOTER}" for n, text in clean.items()} | toxic
    texts |= {200: None, 201: "", 202: "1234", 203: "你好世界 " * 9, 204: FOOTER}
    texts |= {205: clean[1], 206: clean[2] + " kaka"}
    rows = [
        (n, text, "aa" if n < 70 else None, None, None) for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in [*clean, *toxic] if n % 5] + [
        (None, None, None)
    ]
    result_df = corpus_pipeline.run(
        spark,
        make_corpus([*rows, rows[3], (None, random_text(rng, 9), *[None] * 3)], labels),
    )

    ids = {
        name: Counter(row[0] for row in input_rows)
        for name, input_rows in inputs_seen.items()
    }
    assert ids["language_id"] - ids["line_dedup"] == Counter([200, 201, 202, 203])
    assert ids["line_dedup"] - ids["near_duplicates"] == Counter([204])
    assert ids["near_duplicates"] - ids["mixing"] == Counter([3, 205, 206, None])
    assert set(ids["bpe"]) == set(clean)

    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    expected_texts = clean | {0: texts[0]}
    expected = [
        (n, "aa", len(expected_texts[n]), tokenizer.encode(expected_texts[n]).ids)
        for n in ids["bpe"].elements()
    ]
    assert_rows(result_df, expected, "doc_id", "lang", "n_chars", "ids")


def test_empty_corpus_produces_no_tokens(spark, make_corpus):
    assert_rows(corpus_pipeline.run(spark, make_corpus([], [])), [])
