"""Test language identification, using synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siltline.llm import queries
from siltline.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    fit_languages,
    normalize_texts,
    identify_languages,
)
from tests.comparing import assert_rows, create_df, collect_rows
from tests.llm.helpers import (
    SYLLABLES,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)

LABELLED_COLUMNS = "doc_id bigint, text string, lang string"


def reference_phrases(text, sample):
    phrase_count = 0
    while text:
        length = max(
            length for length in range(len(text) + 1) if text[:length] in sample
        )
        text, phrase_count = text[max(length, 1) :], phrase_count + 1
    return phrase_count


@settings(max_examples=300, deadline=None, database=None)
@given(
    sample=st.text("abc", max_size=40), text=st.text("abcd", min_size=1, max_size=40)
)
def test_suffix_automaton_finds_longest_matches(sample, text):
    padded = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    assert SuffixAutomaton(sample.encode()).count_phrases(padded)[
        0
    ] == reference_phrases(text, sample)


def test_normalization_preserves_text_boundaries():
    assert normalize_texts(pa.array(["A,  É1.", "", "?b", ""])) == [
        "a é ".encode(),
        b"",
        b" b",
        b"",
    ]


def test_tie_resolves_to_first_language():
    language, score, _ = LanguageModel({"aa": b"same", "bb": b"same"}).predict(
        pa.array(["same"])
    )
    assert (language.to_pylist(), score.to_pylist()) == (["aa"], [0.0])


def test_fit_and_predict_handle_edge_case_rows_and_score_full_text(spark):
    rng = random.Random(6)
    rows = [
        (n, random_text(rng, 30, language), language)
        for n, language in enumerate([*SYLLABLES] * 40)
    ]
    rows += [(n, "copy " * 30, "aa") for n in range(200, 260)] + [
        (None, None, "xx"),
        (1, "12", "yy"),
        (2, "a", None),
    ]
    labelled_df = create_df(spark, LABELLED_COLUMNS, rows)
    model = fit_languages(labelled_df, sample_documents=20, sample_bytes=2000)
    assert model == fit_languages(
        labelled_df.repartition(3), sample_documents=20, sample_bytes=2000
    )
    assert {
        language: len(sample) for language, sample in model.samples.items()
    } == dict.fromkeys(SYLLABLES, 2000)

    cases = {
        None: "und",
        "": "und",
        "12 + 3 … €": "und",
        random_text(rng, 4, "cc").upper(): "cc",
    }
    cases[random_text(rng, 5000, "aa") + " " + random_text(rng, 300_000, "bb")] = "bb"
    docs = with_conflicting_columns(
        create_texts_df(spark, [*cases, *cases]), "lang lang_pred SCORE"
    )
    predictions_df = identify_languages(docs, model)
    assert_rows(
        predictions_df.where("score BETWEEN 0 AND 1"),
        enumerate([*cases.values()] * 2),
        "doc_id",
        "lang_pred",
    )
    assert_rows(identify_languages(docs.limit(0), model), [])


def test_empty_model_predicts_undetermined(spark):
    model = fit_languages(create_df(spark, LABELLED_COLUMNS, []))
    assert_rows(
        identify_languages(create_texts_df(spark, ["word"]), model),
        [("und", 0.0)],
        "lang_pred",
        "score",
    )


def test_corpus_held_out_accuracy_meets_threshold(spark, corpus, corpus_documents):
    predicted = {
        row[0]: row[1:] for row in collect_rows(queries.language_id(spark, corpus))
    }
    held_out = [
        row
        for row in corpus_documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert len(predicted) == len(corpus_documents)
    assert {key for key, (is_held_out, *_) in predicted.items() if is_held_out} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        predicted[row["doc_id"]][1] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
