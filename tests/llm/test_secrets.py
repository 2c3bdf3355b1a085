"""Test secret detection. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string

import pytest

from siltline.llm import queries
from siltline.llm.secrets import find_secrets
from siltline.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows, create_df, collect_rows
from tests.llm.helpers import create_texts_df, with_conflicting_columns

RANDOM_STRING = "q7ZxK2vN9pLw4RtY8bHc3JmD"


@pytest.fixture
def scan(spark):
    def find_spans(texts):
        secrets_df = find_secrets(
            create_texts_df(spark, texts), vocabulary_path(queries.SECRET_SCAN_RANKS)
        )
        return [list(spans) for _, spans in sorted(collect_rows(secrets_df))]

    return find_spans


def known_forms_by_hand(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    by_kind = {
        "assign": [
            m
            for m in re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    return sorted(
        ((kind, *m.span()) for kind, matches in by_kind.items() for m in matches),
        key=lambda span: span[1],
    )


def test_known_patterns_are_reported_with_code_point_offsets(scan):
    texts = [
        "é😀 API_KEY': 'abcdefghijkl' token=abcdefghijk",
        "password=0123456789abcdef AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM 0123456789abcde",
        "token=token: abcdefghijklmnop",
        "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop secret\t=abcdefghijklmnop",
    ]
    expected = [
        [("assign", 3, 26)],
        [("assign", 0, 25), ("hex", 9, 25), ("access", 26, 44)],
        [],
        [],
    ]
    assert scan(texts) == expected == list(map(known_forms_by_hand, texts))


def test_detects_random_strings_by_tokenization(scan):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    keys += [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    results = scan([f"use {key} here" for key in keys])
    assert (
        sum(("random", 4, 4 + len(key)) in spans for key, spans in zip(keys, results))
        >= 190
    )


@pytest.mark.parametrize("size", [16, 64])
def test_padded_base64_keys_are_not_mistaken_for_variable_names(scan, size):
    rng = random.Random(3)
    keys = [base64.b64encode(rng.randbytes(size)).decode() for _ in range(3000)]
    keys = [key for key in keys if re.fullmatch(r"\w+==", key)][:100]
    results = scan([f"use {key} here" for key in keys])
    assert (
        sum(("random", 4, 4 + len(key)) in spans for key, spans in zip(keys, results))
        >= 95
    )


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(scan):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "id=123E4567-E89B-12D3-A456-426614174000",
        hashlib.sha1(b"").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"").digest()).decode(),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "DE89370400440532013000",
        "AbstractSingletonProxyFactoryBean Donaudampfschifffahrtsgesellschaft",
        "/usr/lib/jvm/java-17-openjdk MAX_SQL_XML_BUFFER_SIZE "
        + "=" * 40
        + " "
        + "qz" * 20,
    ]
    assert not [
        span for spans in scan(non_secrets) for span in spans if span[0] == "random"
    ]


def test_known_pattern_match_is_not_also_reported_as_random(scan):
    assert scan([f"secret={RANDOM_STRING} {RANDOM_STRING}"]) == [
        [("assign", 0, 31), ("random", 32, 56)]
    ]


def test_secret_scan_handles_edge_case_rows(spark):
    long_text = "word " * 600_000 + RANDOM_STRING + " " + "f" * 300_000
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, RANDOM_STRING),
        (3, RANDOM_STRING),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "secrets c1"
    )
    trailing_spans = [("random", 3_000_000, 3_000_024), ("hex", 3_000_025, 3_300_025)]
    expected = [
        (None, []),
        (1, []),
        (2, trailing_spans),
        *[(3, [("random", 0, 24)])] * 2,
    ]
    ranks_path = vocabulary_path(queries.SECRET_SCAN_RANKS)
    assert_rows(find_secrets(docs, ranks_path), expected, "doc_id", "secrets")
    assert_rows(find_secrets(docs.limit(0), ranks_path), [])


def test_corpus_secret_spans_match_reference(spark, corpus, corpus_documents):
    def build_expected_row(row):
        spans = known_forms_by_hand(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_rows(
        queries.secret_scan(spark, corpus), map(build_expected_row, corpus_documents)
    )
