"""Tests for BPE encoding and decoding, with the `tokenizers` library as reference. Edge-case texts are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siltline.llm import bpe, queries
from siltline.llm.batches import lengths_to_offsets
from siltline.llm.merges import MergeTable
from siltline.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.comparing import assert_rows, create_df
from tests.llm.helpers import (
    physical_plan,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\x85\xa0 ",
    "It's ''s WE'LL 1234 ½² a\x1cb\x00c",
    "ΟΔΟΣ İstanbul é ́x 한글 한 👩‍👩‍👧 \U0001e900",
    "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext| </w>",
    "a" * 5000 + " " + "ab" * 3000 + "!" * 777,
    "same",
    "same",
]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.WordTokenizer(read_vocabulary(path))


def round_trip_with_library(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(rules, symbols):
    ranks = {rule[:2]: (rank, rule[2]) for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(symbols))
        if pair in ranks
    ]:
        (_, merged_id), pos = min(candidates)
        symbols = [*symbols[:pos], merged_id, *symbols[pos + 2 :]]
    return list(symbols)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_bpe_for_random_merge_rules(seed):
    rng, rules = random.Random(seed), []
    while len(rules) < 14:
        pair = tuple(rng.randrange(2 + rng.randint(0, len(rules))) for _ in range(2))
        if pair not in [rule[:2] for rule in rules]:
            rules.append((*pair, 2 + len(rules)))
    words = [
        word
        for length in range(1, 9)
        for word in itertools.product((0, 1), repeat=length)
    ]
    words += [rng.choices((0, 1), k=150)]
    ids, offsets = MergeTable(rules, 16).encode(
        np.concatenate(words), lengths_to_offsets(np.array(list(map(len, words))))
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_bpe_merge(rules, w) for w in words
    ]


def test_falls_back_to_exact_merge_only_for_incorrect_proposals(
    tokenizer, library, monkeypatch
):
    words = [
        "the",
        "tokenization",
        "unbelievable",
        *random_text(random.Random(1), 200, "bb").split(),
    ]
    proposals = [
        tokenizer.merges.propose(*tokenizer.symbols(pa.array([word])))[1].tolist()
        for word in words
    ]
    num_incorrect = sum(
        ids != round_trip_with_library(library, word)[0]
        for word, ids in zip(words, proposals)
    )
    merged, merge = [], tokenizer.merges.merge
    monkeypatch.setattr(
        tokenizer.merges,
        "merge",
        lambda symbols, sizes: merged.extend(sizes) or merge(symbols, sizes),
    )
    tokenizer.merges.encode(*tokenizer.symbols(pa.array(words)))
    assert 0 < len(merged) == num_incorrect < len(words)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text(st.characters(max_codepoint=255)), min_size=1)
)
def test_round_trip_matches_library_for_arbitrary_text(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    results = zip(
        np.split(ids, offsets[1:-1]), tokenizer.decode(ids, offsets).to_pylist()
    )
    assert [(part.tolist(), text) for part, text in results] == [
        round_trip_with_library(library, text) for text in texts
    ]


def test_preprocessing_matches_library_for_all_plain_characters(tokenizer, library):
    plain_chars = re.findall(
        f"[{bpe.PLAIN_CHARACTERS}]", "".join(map(chr, range(0xD800)))
    )
    text = " ".join(
        f"a{character}!{character}1{character}" for character in plain_chars
    )
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == round_trip_with_library(library, text)[0]
    )


def test_edge_case_rows_round_trip_without_truncation(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, "a long text " * 200_000]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, texts).coalesce(1), "ids N_TOKENS decoded c0"
    )
    encoded_df = bpe.encode(docs_df, path)
    decoded_df = bpe.decode(encoded_df.withColumn("kept_ids", encoded_df["ids"]), path)
    expected = [
        (n, len(ids), ids, text)
        for n, (ids, text) in enumerate(
            round_trip_with_library(library, t) for t in texts
        )
    ]
    assert_rows(decoded_df, expected, "doc_id", "n_tokens", "kept_ids", "decoded")
    assert decoded_df.columns == [
        "doc_id",
        "c0",
        "a.b c",
        "n_tokens",
        "kept_ids",
        "decoded",
    ]
    assert "Exchange" not in physical_plan(decoded_df)


def test_null_and_unknown_ids_are_skipped(spark, path):
    df = create_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(None, None), (1, [-1, 320, None, 10**6, 49407])],
    )
    assert_rows(
        bpe.decode(df.coalesce(1), path), [(None, ""), (1, "a</w> <|endoftext|>")]
    )
    assert_rows(bpe.round_trip(create_texts_df(spark, []), path), [])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word-end marks"):
        bpe.WordTokenizer(read_vocabulary(vocabulary_path("byte_bpe_50k.json")))


def test_corpus_digests_match_library(spark, corpus, corpus_documents, library):
    def build_expected_row(row):
        ids, text = round_trip_with_library(library, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), text.encode())
        )
        return row["doc_id"], len(ids), *digests

    assert_rows(
        queries.bpe_round_trip(spark, corpus), map(build_expected_row, corpus_documents)
    )
