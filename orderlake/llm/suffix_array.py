"""A suffix array over word ids, built and searched with vectorized operations."""

from collections.abc import Iterator

import numpy as np

from orderlake.llm.arrays import changes

# Terminates a sequence. It sorts before every word and never matches, even against itself.
SENTINEL = 0


class SuffixArray:
    """Suffix array of ``SENTINEL``-terminated ``tokens``.

    ``order`` holds the start offsets of the suffixes in lexicographic order.
    """

    def __init__(self, tokens: np.ndarray):
        """Sort by prefix doubling; each pass processes only the suffixes that are still tied."""
        size = len(tokens)
        self.tokens = tokens
        self.order = (
            np.sort(tokens.astype(np.int64) << 32 | np.arange(size)) & 0xFFFFFFFF
        )
        indices = np.arange(size)
        starts = self.order
        rank = np.empty(size, np.int64)
        is_group_start = changes(tokens[starts]) | (tokens[starts] == SENTINEL)
        prefix_length = 1
        while len(indices):
            rank[starts] = np.maximum.accumulate(indices * is_group_start)
            tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            indices, starts = indices[tied], starts[tied]
            keys = rank[starts] << 32 | rank[starts + prefix_length]
            sort_order = np.argsort(keys)
            starts = starts[sort_order]
            is_group_start = changes(keys[sort_order])
            self.order[indices] = starts
            prefix_length *= 2

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of the ``SENTINEL``-terminated ``query``, one word at a time.

        Yields ``(length, starts, low, high)`` for each match length from 1. ``starts`` holds the
        offsets of the query suffixes that match at least that many words, and ``[low, high)`` is
        the range of each one's occurrences in ``order``.
        """
        starts = np.flatnonzero(query != SENTINEL)
        first_tokens = self.tokens[self.order]
        low, high = (
            np.searchsorted(first_tokens, query[starts], side)
            for side in ("left", "right")
        )
        length, found = 1, low < high
        while found.any():
            starts, low, high = starts[found], low[found], high[found]
            yield length, starts, low, high
            targets = query[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            length = length + 1
            found = (low < high) & (targets != SENTINEL)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low
