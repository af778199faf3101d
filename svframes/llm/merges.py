"""Vectorized byte-pair encoding (BPE) merges for the tokenizers."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

from svframes.llm import ragged

# Batched merging takes one round per merge, so longer words use a heap instead, with identical results.
MAX_BATCHED_WORD_LENGTH = 256

_SYMBOL_BITS = 31
_BOUNDARY = (1 << _SYMBOL_BITS) - 1
_NO_RANK = (1 << 31) - 1
_TOMBSTONE = -1


class MergeTable:
    """BPE merge rules, sorted by symbol pair for binary search. The last entry is a sentinel for pairs with no rule."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        """``merges`` holds (left symbol, right symbol, rank, merged symbol). Lower ranks merge first."""
        entries = sorted(
            (left << _SYMBOL_BITS | right, rank, merged)
            for left, right, rank, merged in merges
        )
        entries.append((np.iinfo(np.int64).max, _NO_RANK, _TOMBSTONE))
        self.keys, self.ranks, self.merged = np.array(entries, np.int64).T.copy()

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or the sentinel index if it has no merge rule."""
        keys = left << _SYMBOL_BITS | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, len(self.keys) - 1)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's lowest-ranked pair, leftmost first on ties, until no merge applies.

        Both input and output are a flat array of symbols and the word offsets into it.
        """
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_batched = (lengths > 1) & (lengths <= MAX_BATCHED_WORD_LENGTH)
        self._merge_in_rounds(symbols, offsets[:-1][is_batched], lengths[is_batched])
        if len(long_words := np.flatnonzero(lengths > MAX_BATCHED_WORD_LENGTH)):
            merges = dict(
                zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
            )
            for start, end in zip(offsets[long_words], offsets[long_words + 1]):
                symbols[start:end] = _merge_by_heap(symbols[start:end].tolist(), merges)
        live_indices = np.flatnonzero(symbols != _TOMBSTONE)
        return symbols[live_indices], np.searchsorted(live_indices, offsets)

    def _merge_in_rounds(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, one pair per unfinished word per round, looking up only the two pairs each merge creates."""
        lengths = lengths + 1
        result_idx = ragged.expand_ranges(starts, lengths)
        symbols = result.take(result_idx, mode="clip")
        symbols[np.cumsum(lengths) - 1] = _BOUNDARY
        entries = self.find(symbols, np.roll(symbols, -1))
        while len(lengths):
            priority = self.ranks[entries] << 32 | np.arange(len(entries))
            best = np.minimum.reduceat(priority, np.cumsum(lengths) - lengths)
            has_merge = best >> 32 != _NO_RANK
            pos = best[has_merge] & 0xFFFFFFFF
            result[result_idx[pos]] = symbols[pos] = self.merged[entries[pos]]
            result[result_idx[pos + 1]] = _TOMBSTONE
            entries[pos - 1] = self.find(symbols[pos - 1], symbols[pos])
            entries[pos] = self.find(symbols[pos], symbols[pos + 2])
            active_mask = np.repeat(has_merge, lengths)
            active_mask[pos + 1] = False
            active = np.flatnonzero(active_mask)
            symbols = symbols[active]
            entries = entries[active]
            result_idx = result_idx[active]
            lengths = lengths[has_merge] - 1


def _merge_by_heap(word: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Merge one long word in O(n log n) time, replacing each removed symbol with a tombstone."""
    symbols = [_BOUNDARY, *word, _BOUNDARY]
    prev_pos = list(range(-1, len(word) + 1))
    next_pos = list(range(1, len(word) + 3))
    heap: list[tuple[int, int, int]] = []

    def get_pair_key(pos: int) -> int:
        return symbols[pos] << _SYMBOL_BITS | symbols[next_pos[pos]]

    def push_candidate(pos: int) -> None:
        if (pair := get_pair_key(pos)) in merges:
            heapq.heappush(heap, (merges[pair][0], pos, pair))

    for pos in range(1, len(word)):
        push_candidate(pos)
    while heap:
        _, pos, pair = heapq.heappop(heap)
        if get_pair_key(pos) == pair:
            symbols[pos], symbols[next_pos[pos]] = merges[pair][1], _TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return symbols[1:-1]
