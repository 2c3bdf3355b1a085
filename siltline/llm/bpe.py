"""BPE encoding and decoding that matches the output of the `tokenizers` library.

No shuffle is needed. Each task splits its texts on whitespace, encodes each distinct word once (see `merges`), and
gathers the token ids for all texts with vectorised operations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from siltline.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    map_column,
    lengths_to_offsets,
    text_or_empty,
)
from siltline.llm.merges import TOKEN_ID_DTYPE, MergeTable
from siltline.llm.vocabularies import read_vocabulary

# The normalizer sequence that a supported tokenizer file must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek, Cyrillic, Arabic, punctuation, kana, Han and Hangul characters that are stable under normalization and
# have the same category and lowercase form in all Unicode tables. Segments with others fall back to `tokenizers`.
PLAIN_CHARACTERS = "\x00-\x84¡-įı-ɏΈ-ώЀ-џء-ي‐-‧、-〃ぁ-ゖァ-ー一-龥가-힣"


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` with its token `ids` and the token count, `n_tokens`.

    Special tokens are not added, but are recognised if present in the text. Null and blank texts have no tokens, long
    texts are not truncated, and each input row yields one output row. See `WordTokenizer` for supported files.
    """
    tokenizer = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.value.encode(texts)
        return [
            to_list_array(ids.astype(np.int32), offsets),
            pa.array(np.diff(offsets)),
        ]

    return map_column(
        docs,
        text_or_empty(),
        encode_batch,
        "ids array<int>, n_tokens bigint",
        drops=["text"],
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with `decoded`, the corresponding vocabulary tokens joined by spaces.

    Special tokens are kept. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    tokenizer = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return [
            tokenizer.value.decode(
                ids, lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
            )
        ]

    return map_column(
        encoded_df,
        coalesce("ids", array()),
        decode_batch,
        "decoded string",
        drops=["ids"],
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, replacing `text` with `packed_ids`, `n_tokens` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    """
    tokenizer = _broadcast_tokenizer(docs, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.value.encode(texts)
        packed = pa.array(
            [text_ids.tobytes() for text_ids in np.split(ids, offsets[1:-1])],
            pa.binary(),
        )
        return [
            packed,
            pa.array(np.diff(offsets)),
            tokenizer.value.decode(ids, offsets),
        ]

    added_ddl = "packed_ids binary, n_tokens bigint, decoded string"
    return map_column(
        docs, text_or_empty(), round_trip_batch, added_ddl, drops=["text"]
    )


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast[WordTokenizer]:
    return df.sparkSession.sparkContext.broadcast(WordTokenizer(read_vocabulary(path)))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: printable non-space bytes to themselves, the rest to code points from 256 up."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


def _map_distinct_strings(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Split texts on whitespace, map the distinct segments to bytes with `func`, and concatenate the bytes per text."""
    segments = pc.ascii_split_whitespace(texts)
    encoded = segments.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            segments.offsets, func(encoded.dictionary).take(encoded.indices)
        ),
        b"",
    )


class WordTokenizer:
    """A byte-level BPE tokenizer that uses an end-of-word suffix, lowercases text and drops whitespace.

    It is loaded from a `tokenizers` JSON file. Any other tokenizer configuration is rejected.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._require_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token_text
            for token_text, token_id in (vocabulary | special_tokens).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]

        self.merges = MergeTable(rules, len(id_to_token))
        self._spellings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        self._inner_symbol = np.array(
            [vocabulary[byte] for byte in _bytes_to_unicode()]
        )
        self._last_symbol = np.array(
            [
                vocabulary[byte + model["end_of_word_suffix"]]
                for byte in _bytes_to_unicode()
            ]
        )
        self._special = pa.array(["", *special_tokens], pa.string())
        self._special_ids = pa.array(
            [
                b"",
                *(
                    np.array(token_id, TOKEN_ID_DTYPE).tobytes()
                    for token_id in special_tokens.values()
                ),
            ]
        )
        self._special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"\n"
        )
        self._normalizer = tokenizers.Tokenizer.from_str(tokenizer_json).normalizer
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_WORD_PATTERN), "removed", invert=True
        )

    @staticmethod
    def _require_supported(config: dict) -> None:
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        token_options = ("single_word", "lstrip", "rstrip", "normalized")
        if not (
            model.get("end_of_word_suffix")
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
            and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
            and not any(
                token[option]
                for token in config["added_tokens"]
                for option in token_options
            )
            and config["decoder"] is None
        ):
            raise ValueError(
                "only lower-casing byte-level BPE with word-end marks and no decoder is supported"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        packed, offsets = get_bytes_and_offsets(
            _map_distinct_strings(self._encode_runs, texts)
        )
        return packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive offsets into a string."""
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        tokens = self._spellings.take(np.delete(ids, unknown_indices))
        return pc.binary_join(
            to_list_array(tokens, offsets - np.searchsorted(unknown_indices, offsets)),
            " ",
        )

    def _encode_runs(self, segments: pa.Array) -> pa.Array:
        pre_tokenized = pc.replace_substring_regex(
            pc.utf8_lower(segments), _WORD_PATTERN, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(
            segments, f"[^{PLAIN_CHARACTERS}]|{self._special_pattern}"
        )
        fallback = pa.array(
            map(self._spaced_words, segments.filter(needs_fallback).to_pylist()),
            pa.string(),
        )
        return _map_distinct_strings(
            self._encode_words,
            pc.replace_with_mask(pre_tokenized, needs_fallback, fallback),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        special_ids = self._special_ids.take(pc.index_in(words, self._special))
        ids, offsets = self.merges.encode(
            *self.symbols(words.filter(special_ids.is_null()))
        )
        buffers = [
            (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32),
            ids.astype(TOKEN_ID_DTYPE),
        ]
        packed = pa.Array.from_buffers(
            pa.binary(), special_ids.null_count, [None, *map(pa.py_buffer, buffers)]
        )
        return pc.replace_with_mask(special_ids, special_ids.is_null(), packed)

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated single-byte token ids of all words and the offsets that delimit each word."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._inner_symbol[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbol[data[last_indices]]
        return symbols, offsets

    def _spaced_words(self, segment: str) -> str:
        """Pre-tokenize a segment into space-separated special tokens and normalized words."""
        parts = re.split(f"({self._special_pattern})", segment)
        for i in range(0, len(parts), 2):
            words = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(parts[i])
            )
            parts[i] = " ".join(word for word, _ in words)
        return " ".join(parts)
