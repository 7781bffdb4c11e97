"""Sorting of many short suffixes by hashes of their prefixes.

Hashes of all prefixes of the data tell in a few steps how far two suffixes agree, by binary
search, and the next byte tells their order. The order comes from a mergesort whose merges
run for all groups of suffixes at once.
"""

from __future__ import annotations

import numpy as np

from loanflow.llm.words import BYTE_MULTIPLIER, BYTE_VALUES


class Suffixes:
    """Suffixes of ``data`` from ``starts``, each cut off after its length."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, lengths
        powers = np.full((2, len(data) + 1), BYTE_MULTIPLIER, np.uint64)
        powers[1] = pow(BYTE_MULTIPLIER, -1, 1 << 64)
        powers[:, 0] = 1
        powers, self.inverses = np.multiply.accumulate(powers, 1)
        self.sums = np.append(np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[:-1]))

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Bytes that suffixes ``left`` and ``right`` have in common from their starts on."""
        a, b = self.starts[left], self.starts[right]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.lengths[left], self.lengths[right])
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = ((self.sums[a + middle] - self.sums[a]) * self.inverses[a]
                     == (self.sums[b + middle] - self.sums[b]) * self.inverses[b])
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def _next(self, which: np.ndarray, after: np.ndarray) -> np.ndarray:
        inside = after < self.lengths[which]
        return np.where(inside, self.data[np.where(inside, self.starts[which] + after, 0)].astype(int), -1)

    def merge_sort(self, groups: np.ndarray) -> np.ndarray:
        """Suffixes in order within their groups; equal ``groups`` stand together."""
        order, edges = np.arange(len(groups)), np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(edges, len(groups)))
        first, stop = np.repeat(edges, sizes), np.repeat(edges + sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            slots = np.flatnonzero(stop - first > width)
            own = slots - first[slots]
            run = own // width
            begin = np.minimum(first[slots] + (run ^ 1) * width, stop[slots])
            low, high = begin.copy(), np.minimum(begin + width, stop[slots])
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                other, mine = order[middle], order[slots[todo]]
                common = self.agree(other, mine)
                apart = self._next(other, common) - self._next(mine, common)
                before = (apart < 0) | (apart == 0) & (run[todo] % 2 == 1)
                low[todo], high[todo] = np.where(before, middle + 1, low[todo]), np.where(before, high[todo], middle)
            merged = order.copy()
            merged[first[slots] + run // 2 * 2 * width + own % width + low - begin] = order[slots]
            order, width = merged, width * 2
        return order

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted suffixes, and how many bytes each has in common with the one before it in its group (-1: the first).

        What the hashes call equal is compared byte by byte. If that ever fails, the suffixes
        are sorted by their bytes instead.
        """
        order = self.merge_sort(groups)
        common = self.agree(order[:-1], order[1:])
        ends = np.append(0, np.cumsum(common))
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], common)
        a, b = (np.repeat(self.starts[x], common) + within for x in (order[:-1], order[1:]))
        if (self.data[a] != self.data[b]).any():
            text = [self.data[s: s + n].tobytes() for s, n in zip(self.starts, self.lengths)]
            order = np.array(sorted(range(len(groups)), key=lambda i: (np.searchsorted(groups, groups[i]), text[i])))
            common = np.array([next((k for k, (x, y) in enumerate(zip(text[i], text[j])) if x != y), min(len(text[i]), len(text[j])))
                               for i, j in zip(order[:-1], order[1:])], np.int64)
        common = np.where(groups[order[1:]] == groups[order[:-1]], common, -1)
        return order, np.append(-1, common)[: len(groups)]
