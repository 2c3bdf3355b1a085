"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample. Fewer phrases mean
a lower cross-entropy under that language. A suffix automaton built from the sample finds the phrases with one
table lookup per byte, vectorized over thousands of text chunks.
Prediction requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    xxhash64,
)

from siltline.llm.batches import map_column, lengths_to_offsets, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Cap on the total size of the broadcast training samples. Their automata use about 200 times as much memory.
MAX_MODEL_BYTES = 768_000
# Texts are parsed in chunks of this many bytes. Each chunk starts a new phrase.
CHUNK_SIZE = 256

_LETTER = r"\p{L}"
_MIN_EXCERPT_LENGTH = 160
_SPACE = ord(" ")
# Pads the last chunk of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class SuffixAutomaton:
    """Automaton that matches substrings of a sample. On a mismatch, the same transition starts the next phrase."""

    def __init__(self, sample: bytes) -> None:
        transitions = self._moves(sample)
        alphabet = sorted(set(sample))
        unknown_col = len(alphabet)
        padding_col = len(alphabet) + 1
        self._width = len(alphabet) + 2
        self._column = np.full(256, unknown_col, np.uint8)
        self._column[alphabet], self._column[_PADDING] = (
            range(len(alphabet)),
            padding_col,
        )

        # Row c < root is the state reached when column c starts a new phrase, so entering such a row marks a
        # phrase boundary. The remaining rows are the automaton's own states, starting with the root.
        self._root = self._width
        table = np.tile(
            np.arange(self._width, dtype=np.int32), (self._root + len(transitions), 1)
        )
        edges = [
            (state, byte, target)
            for state, out in enumerate(transitions)
            for byte, target in out.items()
        ]
        states, symbols, targets = np.array(edges, np.int64).reshape(-1, 3).T
        table[self._root + states, self._column[symbols]] = self._root + targets
        table[:unknown_col] = table[table[self._root, :unknown_col]]
        table[self._root] = np.arange(self._width)
        table[:, padding_col] = self._root
        self._next_row = (table * self._width).ravel()

    @staticmethod
    def _moves(sample: bytes) -> list[dict[int, int]]:
        """Build each state's transitions one byte at a time (Blumer et al., 1985). State 0 is the root."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                depths.append(depths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte], state = clone, suffix_links[state]
        return transitions

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `chunks`. A byte not seen in the sample counts as its own phrase."""
        root_offset = self._root * self._width
        row_offsets = np.full(chunks.shape[1], root_offset, np.int32)
        n_phrases = np.zeros(chunks.shape[1], np.int32)
        for symbols in chunks:
            row_offsets = self._next_row.take(row_offsets + self._column.take(symbols))
            n_phrases += row_offsets < root_offset
        return n_phrases


@dataclass(frozen=True)
class LanguageModel:
    """Normalized training samples by language. Executors build the automata from them, once per process."""

    samples: dict[str, bytes]

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(sample) for sample in self.samples.values()]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the language, score and phrase length of each text; see `identify_languages`."""
        normalized = normalize_texts(texts)
        lengths = np.array([max(len(text), 1) for text in normalized])
        chunk_counts = -(-lengths // CHUNK_SIZE)
        padded = (
            text.ljust(count * CHUNK_SIZE, bytes([_PADDING]))
            for text, count in zip(normalized, chunk_counts)
        )
        chunks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_SIZE).T.copy()
        )
        offsets = lengths_to_offsets(chunk_counts)[:-1]

        n_phrases = np.array(
            [
                np.add.reduceat(automaton.count_phrases(chunks), offsets)
                for automaton in self._automata
            ]
        )
        n_phrases = np.maximum(n_phrases, 1)
        bits_per_phrase = np.log2(
            [max(len(sample), 256) for sample in self.samples.values()]
        )
        entropies = n_phrases * bits_per_phrase[:, None] / lengths
        best_indices = entropies.argmin(axis=0)
        # Add a baseline parse that matches nothing, so that even a single-language model has a runner-up.
        best, second = np.sort(
            np.vstack([entropies, np.full(len(texts), bits_per_phrase.max())]), axis=0
        )[:2]

        has_letter = pc.match_substring_regex(texts, _LETTER)
        return [
            pc.if_else(
                has_letter,
                pa.array(list(self.samples)).take(best_indices),
                UNDETERMINED,
            ),
            pc.if_else(has_letter, 1 - best / second, 0.0),
            pc.if_else(
                has_letter,
                lengths / n_phrases[best_indices, np.arange(len(texts))],
                0.0,
            ),
        ]


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return the texts as lowercase UTF-8, collapsing each run of non-letter ASCII characters into one space."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    offsets = lengths_to_offsets(np.array([len(text) for text in lowered], np.int64))
    data = _BYTE_NORMALIZATION_TABLE.take(np.frombuffer(b"".join(lowered), np.uint8))
    follows_space = np.concatenate([[False], data == _SPACE])
    follows_space[offsets] = False
    repeated_spaces = np.flatnonzero(follows_space[:-1] & (data == _SPACE))
    new_offsets = offsets - np.searchsorted(repeated_spaces, offsets)
    return [
        part.tobytes()
        for part in np.split(np.delete(data, repeated_spaces), new_offsets[1:-1])
    ]


def fit_languages(
    train_df: DataFrame, *, sample_documents: int = 1000, sample_bytes: int = 48_000
) -> LanguageModel:
    """Fit a model on up to `sample_bytes` of `text` per `lang`, excerpted from up to `sample_documents` rows each.

    Rows and excerpts are sampled by hash, so the model does not depend on the input's partitioning. Rows with no
    language label or no letters are ignored, and duplicate texts are used once.
    """
    valid_df = train_df.where(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER)
    )
    counts = dict(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel({})
    sample_bytes = min(sample_bytes, MAX_MODEL_BYTES // len(counts))

    # Downsample each language to a few times its quota first, so that a frequent language does not skew one task.
    # Languages with few documents use longer excerpts instead.
    n_docs = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[col("lang")]
    stride = greatest(floor(n_docs / (2 * sample_documents)), lit(1))
    length = greatest(
        ceil(2 * sample_bytes / least(n_docs, lit(sample_documents))),
        lit(_MIN_EXCERPT_LENGTH),
    )
    start = pmod(F.hash("text"), greatest(F.length("text") - length, lit(1))) + 1
    excerpt = col("text").substr(start.cast("int"), length.cast("int")).alias("excerpt")
    downsampled = (
        valid_df.where(pmod(xxhash64("doc_id", "text"), stride) == 0)
        .select("lang", excerpt)
        .distinct()
    )
    row_num = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    )
    sampled = downsampled.select("lang", row_num.alias("place"), "excerpt").where(
        col("place") <= sample_documents
    )

    excerpts: dict[str, list[str]] = {}
    for language, _, text in sorted(sampled.collect()):
        excerpts.setdefault(language, []).append(text)
    samples = normalize_texts(
        pa.array([" ".join(texts) for texts in excerpts.values()], pa.string())
    )
    return LanguageModel(
        {language: sample[:sample_bytes] for language, sample in zip(excerpts, samples)}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, keep_text: bool = True
) -> DataFrame:
    """Add the predicted language `lang_pred`, a `score` and the `phrase_length`, computed from the full `text`.

    The prediction is the language with the lowest cross-entropy, with ties broken by name. The score, from 0 to
    1, is the relative reduction in cross-entropy compared with the runner-up. The phrase length is the mean match
    length in bytes for the predicted language; it is about 1 or 2 for text in an unknown language.

    Null texts, texts with no letters, and all texts under an empty model get `und` and zeros. Each input row
    produces one output row, and the result depends only on its text.
    """
    drop_cols = [] if keep_text else ["text"]
    if not model.samples:
        defaults = {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "phrase_length": lit(0.0),
        }
        return docs.drop(*drop_cols, *defaults).withColumns(defaults)
    model_bc = docs.sparkSession.sparkContext.broadcast(LanguageModel(model.samples))
    prediction_schema = "lang_pred string, score double, phrase_length double"
    return map_column(
        docs,
        text_or_empty(),
        lambda texts: model_bc.value.predict(texts),
        prediction_schema,
        drops=drop_cols,
    )
