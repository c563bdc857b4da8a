"""A suffix array over integer symbols with vectorized multi-pattern search."""

from typing import NamedTuple

import numpy as np

from bordereau.llm.ragged import concat_ranges, run_offsets

# Terminates a suffix and never matches any symbol, including itself.
SENTINEL = 0


class Matches(NamedTuple):
    """Suffix array ranges ``[low, high)`` that match the first ``length`` symbols of a pattern.

    ``start`` is the pattern's offset in the search input. Each field has one entry per range.
    """

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Matches":
        """Return the ranges selected by a mask, index array or slice."""
        return Matches(*(field[indexer] for field in self))


class SuffixArray:
    """Sorted suffixes of ``symbols``, which must be positive and terminated by a sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, patterns: np.ndarray) -> Matches:
        """Binary-search every suffix of ``patterns`` up to its next sentinel.

        A pattern's row range narrows as more symbols are matched. Each intermediate range is
        returned with its maximum match length, shortest first, so the last one is the pattern's
        longest match.
        """
        query_symbols = np.where(patterns == SENTINEL, SENTINEL - 1, patterns)
        start = (
            np.flatnonzero(patterns != SENTINEL)
            if len(self.order)
            else np.zeros(0, np.int64)
        )
        low = np.zeros_like(start)
        high = np.full_like(start, len(self.order))
        matches, depth = [np.zeros((4, 0), np.int64)], 0
        while len(start):
            targets = query_symbols[start + depth]
            first = self._symbols_at(low, depth)
            last = self._symbols_at(high - 1, depth)
            to_narrow = np.flatnonzero((first != targets) | (last != targets))
            old_low = low[to_narrow]
            old_high = high[to_narrow]
            if depth:
                matches.append(
                    [
                        start[to_narrow],
                        np.full(len(to_narrow), depth),
                        old_low,
                        old_high,
                    ]
                )
            low[to_narrow] = self._bisect(targets[to_narrow], depth, old_low, old_high)
            high[to_narrow] = self._bisect(
                targets[to_narrow] + 1, depth, low[to_narrow], old_high
            )
            active = low < high
            start = start[active]
            low = low[active]
            high = high[active]
            depth = depth + 1
        return Matches(*np.concatenate(matches, axis=1))

    def positions(self, matches: Matches) -> np.ndarray:
        """Return the offsets in ``symbols`` of all matched suffixes, concatenated by range."""
        return self.order[concat_ranges(matches.low, matches.high - matches.low)]

    def _symbols_at(self, rows: np.ndarray, depth: int) -> np.ndarray:
        return self.symbols[self.order[rows] + depth]

    def _bisect(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the first row of each range whose symbol at ``depth`` is at least its target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self._symbols_at(middle, depth) < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied after each pass.

    Each sentinel has a unique rank below all symbols, so ties never extend past a sentinel.
    """
    size = len(symbols)
    rank = np.arange(size)
    order = np.flatnonzero(symbols != SENTINEL)
    rows = np.arange(len(order))
    keys = symbols[order]
    depth = 1
    while len(rows):
        sort_indices = np.argsort(keys)
        positions = order[rows][sort_indices]
        order[rows] = positions
        offsets = run_offsets(keys[sort_indices])
        run_sizes = np.diff(offsets)
        rank[positions] = size + np.repeat(rows[offsets[:-1]], run_sizes)
        tied = np.repeat(run_sizes > 1, run_sizes)
        rows, positions = rows[tied], positions[tied]
        keys = rank[positions] * (2 * size) + rank[positions + depth]
        depth *= 2
    return order
