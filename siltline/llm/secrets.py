"""Detect credentials in text using known patterns and the characters-per-token ratio.

A tokenizer trained on real text encodes words and names as a few long tokens, but splits a random string into
tokens of one or two characters. Digests and identifiers are equally random but not secret, so an allowlist pattern
excludes them first. The scan requires no shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from siltline.llm.batches import map_column, text_or_empty
from siltline.llm.vocabularies import read_vocabulary

# Maps each known secret kind to (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)

_ALLOWLIST_PATTERN = re.compile(
    r"""(?:\w+=(?![+/_=-]*+$))?                                       # a name, if a value follows and not just padding
    (?:
          (?:0x)?(?:[0-9a-f]+|[0-9A-F]+)                              # checksums, commit and object ids
        | (?:md5|sha1|sha256|sha384|sha512)[-=][\w+/=-]+              # digests that name their algorithm
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})            # UUIDs
        | [0-7][0-9A-HJKMNP-TV-Z]{25}                                 # ULIDs
        | [A-Za-z]{0,4}[0-9TZ+/_=-]+                                  # times, phone, account and serial numbers
        | [+/_=-]*+(?:(?:[A-Z]?[a-z]{1,12}+|[A-Z]{1,12}+|[0-9]++)(?:[+/_=-]++|$))++   # words joined into names, paths
        | [+/_=-]+                                                    # rules and underlines
    )""",
    re.VERBOSE | re.ASCII,
)
# Pre-tokenization regex for the BPE rank files used by this scan.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Strings with fewer distinct characters are repetitive rather than random, regardless of their token count.
_MIN_DISTINCT_CHARACTERS = 12
# Tokenize longer strings in chunks because BPE merging takes superlinear time.
_CHUNK_SIZE = 1024
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    docs_df: DataFrame,
    ranks_path: str,
    *,
    min_length: int = 20,
    max_characters_per_token: float = 1.7,
) -> DataFrame:
    """Replace `text` with `secrets`, an array of (kind, start, end) spans in code points, with `end` exclusive.

    Spans for `SECRET_PATTERNS` cover the full match, are found left to right, and do not overlap within a kind.
    A `random` span is a run of at least `min_length` base64 characters that is not contained in a pattern span, is
    not a digest or identifier, and has at most `max_characters_per_token` under the tiktoken rank file `ranks_path`.

    Spans are sorted by start, then by their order in `KINDS`. Null and empty texts have no spans, long texts are
    scanned in full, and each input row produces one output row.
    """
    scanner = _SecretScanner(
        read_vocabulary(ranks_path), min_length, max_characters_per_token
    )
    scanner_bc = docs_df.sparkSession.sparkContext.broadcast(scanner)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_column(
        docs_df,
        text_or_empty(),
        lambda texts: [scanner_bc.value.scan(texts)],
        schema,
        drops=["text"],
    )


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches) per matching text. Prefilter with Arrow, which rejects most texts faster than `re`."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


def _matches_outside_spans(
    matches: Iterator[re.Match], spans: list[tuple[str, int, int]]
) -> list[re.Match]:
    """Return the matches that are not fully contained in any span."""
    starts, ends = np.array([(-1, -1), *sorted(span[1:] for span in spans)]).T.copy()
    max_ends = np.maximum.accumulate(ends)
    return [
        match
        for match in matches
        if max_ends[starts.searchsorted(match.start(), "right") - 1] < match.end()
    ]


class _SecretScanner:
    def __init__(
        self, ranks_text: str, min_length: int, max_characters_per_token: float
    ) -> None:
        self._ranks_text = ranks_text
        self._candidate = rf"[A-Za-z0-9+/_=-]{{{min_length},}}"
        self._max_characters_per_token = max_characters_per_token

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(str.split, self._ranks_text.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(texts, pattern):
                spans[row] += [
                    (kind, *match.span())
                    for match in matches
                    if len(match[group]) >= min_length
                ]
        for row, matches in _find_matches(texts, self._candidate):
            candidates = _matches_outside_spans(matches, spans[row])
            spans[row] += [
                (RANDOM, *match.span())
                for match in candidates
                if self._is_random(match[0])
            ]
        return pa.array(
            [
                sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
                for row_spans in spans
            ],
            _SPANS_TYPE,
        )

    def _is_random(self, candidate: str) -> bool:
        if len(
            set(candidate)
        ) < _MIN_DISTINCT_CHARACTERS or _ALLOWLIST_PATTERN.fullmatch(candidate):
            return False
        chunks = (
            candidate[start : start + _CHUNK_SIZE]
            for start in range(0, len(candidate), _CHUNK_SIZE)
        )
        num_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) <= self._max_characters_per_token * num_tokens
