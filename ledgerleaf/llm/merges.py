"""Vectorized BPE merging over batches of words, using contiguous rank arrays.

Each word is an array with one entry per token boundary: the token that starts there and the rank
of merging it with the next. Each step finds the lowest rank, deletes the following boundary and
updates the two adjacent ranks. Words with the same token count are processed together as a matrix.
After a merge they are one token shorter and are batched with the words of that length.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ledgerleaf.llm.batches import lengths_to_offsets, concat_ranges

# Scanning is quadratic in word length, so longer words keep their ranks in a heap instead.
SHORT_WORD_BYTES = 256

_NO_MERGE = np.iinfo(np.int32).max
_NO_TOKEN = np.iinfo(np.int32).max - 1


class MergeTable:
    """Lookup table of BPE merges, built from (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pairs), _NO_MERGE], np.int32)
        self._merged = np.array([merged for _, _, merged in merges], np.int32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges to byte-level token ids and return the tokens of each word."""
        tokens = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = self._merge_short_words(tokens, starts, lengths)
        for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            merged = self._merge_long_word(symbols[offsets[i] : offsets[i + 1]])
            tokens[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), tokens[concat_ranges(starts, counts)]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short words in place, writing from each start offset, and return token counts."""
        counts = np.zeros(len(lengths), np.int64)
        max_length = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        # The last column is a sentinel that never merges. As index -1, it also precedes column 0.
        word_ids, parts, ranks = starts[:0], *np.empty((2, 0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            columns = np.arange(width + 1)
            new_parts = np.full((len(new_word_ids), width + 1), _NO_TOKEN, np.int32)
            new_parts[:, :-1] = tokens[starts[new_word_ids, None] + columns[:-1]]
            new_ranks = np.full_like(new_parts, _NO_MERGE)
            new_ranks[:, :-2] = self._rank(new_parts[:, :-2], new_parts[:, 1:-1])
            word_ids = np.concatenate([word_ids, new_word_ids])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_ids)), pos]
            done = min_ranks == _NO_MERGE
            tokens[starts[word_ids[done], None] + columns[:-1]] = parts[done, :-1]
            counts[word_ids[done]] = width

            keep_mask = ~done[:, None] & (columns != pos[:, None] + 1)
            parts = parts[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            word_ids = word_ids[~done]
            pos = pos[~done]
            rows = np.arange(len(parts))
            parts[rows, pos] = merged = self._merged[min_ranks[~done]]
            ranks[rows, pos - 1] = self._rank(parts[rows, pos - 1], merged)
            ranks[rows, pos] = self._rank(merged, parts[rows, pos + 1])
        return counts

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        parts = [*symbols.tolist(), _NO_TOKEN]
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE, _NO_MERGE]
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts) + 1))
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            parts[pos], parts[removed], ranks[removed] = (
                int(self._merged[rank]),
                _NO_TOKEN,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = self._rank_of.get(
                    parts[left] << 32 | parts[right], _NO_MERGE
                )
                if ranks[left] != _NO_MERGE:
                    heapq.heappush(heap, ranks[left] << 32 | left)
        return [part for part in parts if part != _NO_TOKEN]
