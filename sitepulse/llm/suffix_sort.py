"""Suffix sort that compares by hashes.

Prefix polynomial hashes give the hash of any substring in constant time, so a
binary search over lengths finds how far two suffixes agree, and a comparison
takes logarithmic time.  A bottom-up mergesort uses it on all groups at once.
"""

from __future__ import annotations

import numpy as np

from sitepulse.llm.text_blocks import PrefixHash


class Suffixes:
    """Suffixes ``data[starts[i]:ends[i]]`` of a byte buffer."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._data, self._starts, self._ends = data, starts, ends
        self.hash = PrefixHash(data)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Number of bytes on which suffixes x and y agree from their start."""
        a, b = self._starts[x], self._starts[y]
        low = np.zeros(len(x), dtype=np.int64)
        high = np.minimum(self._ends[x] - a, self._ends[y] - b)
        while len(x) and (high > low).any():
            middle = (low + high + 1) // 2
            equal = self.hash.of(a, a + middle) == self.hash.of(b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def verified(self, x: np.ndarray, y: np.ndarray, size: np.ndarray) -> np.ndarray:
        """``size`` where the bytes agree so far, else the true common length."""
        size = size.copy()
        for i in range(int(size.max(initial=0))):
            live = np.flatnonzero(size > i)
            wrong = self._data[self._starts[x[live]] + i] != self._data[self._starts[y[live]] + i]
            size[live[wrong]] = i
        return size

    def less(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether suffix x comes before suffix y; ties by number."""
        size = self.common(x, y)
        a, b = self._starts[x] + size, self._starts[y] + size
        a_over, b_over = a >= self._ends[x], b >= self._ends[y]
        last = len(self._data) - 1
        p, q = self._data[np.minimum(a, last)].astype(np.int16), self._data[np.minimum(b, last)].astype(np.int16)
        p, q = np.where(a_over, -1, p), np.where(b_over, -1, q)
        return (p < q) | ((p == q) & (x < y))

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each group; ``groups`` is ascending."""
        count = len(groups)
        order = np.arange(count)
        first = np.searchsorted(groups, groups, side="left")
        end = np.searchsorted(groups, groups, side="right")
        run = 1
        while count and run < (end - first).max():
            place = np.arange(count)
            own = (place - first) // run
            other = first + (own ^ 1) * run
            low, stop = np.minimum(other, end), np.minimum(other + run, end)
            start = low.copy()
            live = np.flatnonzero(low < stop)
            while len(live):
                middle = (low[live] + stop[live]) // 2
                before = self.less(order[middle], order[live])
                low[live] = np.where(before, middle + 1, low[live])
                stop[live] = np.where(before, stop[live], middle)
                live = live[low[live] < stop[live]]
            merged = np.minimum(first + own * run, other) + (place - first - own * run) + (low - start)
            after = np.empty_like(order)
            after[merged] = order
            order = after
            run *= 2
        return order
