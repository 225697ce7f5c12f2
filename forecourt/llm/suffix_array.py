"""Suffix array for matching test suffixes against one shard of training words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from forecourt.llm.words import is_run_start

# Sentinel that matches no symbol, including itself, so no match can span it.
STOP = -1


class SuffixArray:
    """The sorted suffixes of `training`, indexed for looking up suffixes of `test`.

    Both are symbol arrays terminated by `STOP`. Positions index their concatenation, so the first
    test symbol is at `len(training)`. Suffixes are sorted by prefix doubling (Manber and Myers).
    Test suffixes are ranked in the same pass, so a search can compare two suffixes in logarithmic
    time, however long and repetitive they are.
    """

    def __init__(self, training: np.ndarray, test: np.ndarray):
        sorted_suffixes, self._ranks = _sort_suffixes(np.concatenate([training, test]))
        in_training = sorted_suffixes < len(training)
        self.suffixes = sorted_suffixes[in_training]
        self._test_suffixes = sorted_suffixes[~in_training]

    def longest_in_training(
        self, test_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest training match for each test position."""
        return self._longest(test_positions, self.suffixes)

    def longest_in_test(
        self, training_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest test match for each training position."""
        return self._longest(training_positions, self._test_suffixes)

    def occurrences(
        self, test_positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of `suffixes` starting with the `lengths` symbols at each position."""

        def matches(active: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return (
                self._common_prefix(test_positions[active], self.suffixes[indices])
                >= lengths[active]
            )

        insert_idx = self._search(test_positions, self.suffixes)
        start = _bisect(np.zeros_like(insert_idx), insert_idx, matches)
        end = _bisect(
            insert_idx,
            np.full_like(insert_idx, len(self.suffixes)),
            lambda *args: ~matches(*args),
        )
        return start, end

    def _search(self, positions: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Binary-search sorted `suffixes` for the insertion index of each suffix at `positions`."""
        rank = self._ranks[-1]
        return rank[suffixes].searchsorted(rank[positions])

    def _longest(self, positions: np.ndarray, suffixes: np.ndarray):
        if not len(suffixes):
            return np.zeros_like(positions), np.zeros_like(positions)
        insert_idx = self._search(positions, suffixes)
        left = suffixes.take(insert_idx - 1, mode="clip")
        right = suffixes.take(insert_idx, mode="clip")
        left_lcp = self._common_prefix(positions, left)
        right_lcp = self._common_prefix(positions, right)
        best_match = np.where(left_lcp >= right_lcp, left, right)
        return np.maximum(left_lcp, right_lcp), best_match

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._ranks))):
            lengths[rank[left + lengths] == rank[right + lengths]] += 2**level
        return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted suffixes and their ranks by prefixes of 1, 2, 4, ... symbols.

    Suffixes starting with `STOP` are excluded. Each step sorts only those that are still tied.
    """
    rank = np.arange(-len(symbols), 0, dtype=np.int32)
    sorted_suffixes = np.flatnonzero(symbols != STOP)
    tied = np.arange(len(sorted_suffixes))
    key = symbols[sorted_suffixes].astype(np.int64)
    ranks = []
    while True:
        sort_order = key.argsort()
        sorted_suffixes[tied] = suffixes = sorted_suffixes[tied][sort_order]
        is_group_start = is_run_start(key[sort_order])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        ranks.append(rank)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        if not len(tied):
            return sorted_suffixes, ranks
        key = (rank[suffixes].astype(np.int64) << 32) + rank[
            suffixes + 2 ** (len(ranks) - 1)
        ]


def _bisect(
    low: np.ndarray,
    high: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary-search each [low, high) for the first index satisfying `predicate`, else `high`."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        found = predicate(active, middle)
        high[active[found]] = middle[found]
        low[active[~found]] = middle[~found] + 1
    return low
