"""Vectorised byte-pair encoding (BPE) using speculation and verification.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent pair encodes
to that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap candidate encoding can
therefore be verified pairwise, and only words that fail verification need to be merged step by step.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

from siltline.llm.batches import lengths_to_offsets, ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
# Long words are matched in parallel chunks of this many symbols. Pairs across chunk boundaries are also verified.
_CHUNK_SIZE = 64
_NO_MERGE = np.iinfo(np.int64).max


class _IntegerMap:
    """An immutable integer-to-integer map with vectorised lookups."""

    def __init__(self, entries: dict[int, int], default: int) -> None:
        self._keys, self._values = np.array(
            [*sorted(entries.items()), (_NO_MERGE, default)], np.int64
        ).T.copy()
        self._missing = default

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )


class MergeTable:
    """BPE merge rules (left, right, merged token) in priority order, for a vocabulary of `size` ids."""

    def __init__(self, rules: list[tuple[int, int, int]], size: int) -> None:
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        self._size = size
        self._rules = rules
        self._merged = merged
        self._made_at = np.full(size, -1)
        self._left = np.arange(size)
        self._right = np.arange(size)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        max_input_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if np.any((self._made_at[merged] != ranks) | (max_input_ranks >= ranks)):
            raise ValueError(
                "each token must come from one merge of tokens that were made before it"
            )
        self._rank_of = dict(
            zip((left * size + right).tolist(), ranks.tolist(), strict=True)
        )
        self._ranks = _IntegerMap(self._rank_of, _NO_MERGE)
        self._children, self._token_at = self._build_trie(
            self.compatible(left, right, before=ranks)
        )

    def _build_trie(
        self, rule_is_reachable: np.ndarray
    ) -> tuple[_IntegerMap, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Return its edges and the token ending at each node."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        for (left, right, merged), is_reachable in zip(
            self._rules, rule_is_reachable.tolist(), strict=True
        ):
            if is_reachable and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        token_by_node = np.full(len(edges) + 1, -1)
        token_by_node[terminal_nodes] = list(token_symbols)
        return _IntegerMap(edges, -1), token_by_node

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets` and return tokens and per-word offsets. Words must be non-empty."""
        positions, tokens = self.propose(symbols, offsets)
        word_indices = np.searchsorted(offsets, positions, side="right") - 1
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed_words = np.unique(
            word_indices[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )

        token_by_start = np.full(len(symbols), -1)
        token_by_start[positions] = tokens
        lengths = np.diff(offsets)[failed_words]
        fallback_positions = ranges(offsets[failed_words], lengths)
        token_by_start[fallback_positions] = self.merge(
            symbols[fallback_positions], lengths
        )
        return (
            token_by_start[token_by_start >= 0],
            lengths_to_offsets(token_by_start >= 0)[offsets],
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize all words by greedy longest match. Return the start positions and the tokens."""
        boundaries = np.union1d(offsets, self._cuts_in_long_words(offsets))
        starts, ends = boundaries[:-1], boundaries[1:]
        token_by_start = np.full(len(symbols), -1)
        while len(starts):
            match_ends = starts.copy()
            active_chunks = np.arange(len(starts))
            nodes = np.zeros_like(starts)
            cursors = starts
            while len(active_chunks):
                nodes = self._children[nodes * self._size + symbols[cursors]]
                active_chunks = active_chunks[nodes >= 0]
                cursors = cursors[nodes >= 0] + 1
                nodes = nodes[nodes >= 0]
                is_terminal = self._token_at[nodes] >= 0
                (
                    token_by_start[starts[active_chunks[is_terminal]]],
                    match_ends[active_chunks[is_terminal]],
                ) = (self._token_at[nodes[is_terminal]], cursors[is_terminal])
                has_more = cursors < ends[active_chunks]
                active_chunks = active_chunks[has_more]
                cursors = cursors[has_more]
                nodes = nodes[has_more]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        positions = np.flatnonzero(token_by_start >= 0)
        return positions, token_by_start[positions]

    @staticmethod
    def _cuts_in_long_words(offsets: np.ndarray) -> np.ndarray:
        position_in_word = np.arange(offsets[-1]) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        return np.flatnonzero(position_in_word % _CHUNK_SIZE == 0)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Return whether each token pair encodes to itself under the rules with rank less than `before`.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible if, at any step,
        a rule for the two parts at the boundary would have applied before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        rank_limit = before
        while len(active_pairs):
            has_boundary_merge = self._ranks[left * self._size + right] < rank_limit
            is_compatible[active_pairs[has_boundary_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            # Merges of equal rank apply left to right, so a tie only invalidates the right token.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            is_pending = ~has_boundary_merge & (np.maximum(left_rank, right_rank) >= 0)
            active_pairs = active_pairs[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            rank_limit = rank_limit[is_pending]
        return is_compatible

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run exact BPE on words of the given lengths. Return the token starting at each symbol, or -1 if none does.

        Each pass applies the highest-priority merge in every short word. Long words would need too many passes, so
        each uses its own priority queue.
        """
        tokens = symbols.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        is_long = lengths > _CHUNK_SIZE
        for start, end in zip(
            starts[is_long], (starts + lengths)[is_long], strict=True
        ):
            tokens[start:end] = self._merge_long(symbols[start:end].tolist())

        lengths = lengths[~is_long]
        positions = ranges(starts[~is_long], lengths)
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            active_tokens = tokens[positions]
            ranks = np.minimum(
                self._ranks[active_tokens * self._size + np.roll(active_tokens, -1)],
                len(self._rules),
            )
            ranks[offsets[1:] - 1] = len(self._rules)
            sort_keys = ranks * len(ranks) + np.arange(len(ranks))
            best_ranks, best_indices = np.divmod(
                np.minimum.reduceat(sort_keys, offsets[:-1]), len(ranks)
            )
            can_merge = best_ranks < len(self._rules)
            (
                tokens[positions[best_indices[can_merge]]],
                tokens[positions[best_indices[can_merge] + 1]],
            ) = (self._merged[best_ranks[can_merge]], -1)
            positions = positions[
                np.repeat(can_merge, lengths) & (tokens[positions] >= 0)
            ]
            lengths = lengths[can_merge] - 1
        return tokens

    def _merge_long(self, symbols: list[int]) -> list[int]:
        tokens = list(symbols)
        end = len(symbols)
        size = self._size
        get_rank = self._rank_of.get
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        ranks = (get_rank(left * size + right) for left, right in pairwise(tokens))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = self._rules[rank]
            right_pos = next_links[pos]
            if tokens[pos] != left or right_pos == end or tokens[right_pos] != right:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            tokens[pos], tokens[right_pos], next_links[pos], prev_links[next_pos] = (
                merged,
                -1,
                next_pos,
                pos,
            )
            if (
                prev_pos >= 0
                and (rank := get_rank(tokens[prev_pos] * size + merged)) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := get_rank(merged * size + tokens[next_pos])) is not None
            ):
                heapq.heappush(heap, (rank, pos))
        return tokens
