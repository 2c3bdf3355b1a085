"""64-bit word shingle hashes, MinHash signatures, and exact intersection sizes of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from siltline.llm.batches import lengths_to_offsets, ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 2048


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running 64-bit hash with the corresponding value."""
    mixed = (state + values) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def shingle_hashes(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, including duplicates, and the offsets that delimit each text.

    Texts are lowercased and split on whitespace. A text shorter than `words_per_shingle` produces a single shingle
    of all its words, and a text with no words produces none.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    padding = words_per_shingle - 1
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * padding] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words_per_shingle):
        hashes = chain_hash(hashes, padded[shift : shift + len(hashes)])
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
    return hashes[ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def min_hashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` 32-bit values per text. Texts without shingles get zeros."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = offsets[nonempty_rows]
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint32)
    permuted = np.empty_like(values)
    for i in range(num_hashes):
        multiplier = np.uint32(xxhash.xxh32_intdigest(i.to_bytes(4), seed) | 1)
        signatures[nonempty_rows, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return signatures


def overlap_counts(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful."""
    elements = sets.flatten().to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(elements)
    _, frequencies = np.unique(elements[order], return_counts=True)
    set_ids = set_ids[order][np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    offsets = lengths_to_offsets(frequencies)

    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(frequencies), _COLUMNS_PER_BATCH):
        chunk = frequencies[start : start + _COLUMNS_PER_BATCH]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps
