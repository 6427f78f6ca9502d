"""Suffix array for matching test suffixes against one shard of training text."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffix array over a sequence of non-negative symbols. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Find prefix matches for the suffixes of ``query`` that begin at ``starts``.

        Returns rows (start, low, high, length) in ascending order of length, where the suffixes
        ``order[low:high]`` share a prefix of exactly ``length`` symbols with that query suffix.
        Lengths below ``min_lengths[start]`` are omitted. ``query`` must end with a negative symbol.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        results = [np.empty((0, 4), np.int64)]
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._bisect(low, high, length, targets)
            next_high = self._bisect(next_low, high, length, targets + 1)
            meets_min_length = min_lengths[starts] <= length
            for begin, end in ((low, next_low), (next_high, high)):
                completed = np.stack(
                    [starts, begin, end, np.full_like(starts, length)], axis=1
                )
                results.append(completed[meets_min_length & (begin < end)])
            is_active = next_low < next_high
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1
        return np.concatenate(results)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        active_ranges = np.flatnonzero(low < high)
        while len(active_ranges):
            middle = (low[active_ranges] + high[active_ranges]) >> 1
            is_less = self.symbols[self.order[middle] + depth] < targets[active_ranges]
            low[active_ranges[is_less]] = middle[is_less] + 1
            high[active_ranges[~is_less]] = middle[~is_less]
            active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
