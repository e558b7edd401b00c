"""A compressed full-text index over word numbers: Burrows-Wheeler transform and wavelet matrix."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Finds word sequences of up to ``depth`` words by backward search, many at a time.

    Suffixes are sorted by their first ``depth`` words only, which is as deep as
    searches go. ``text`` holds numbers from 1; it ends with a 0.
    """

    def __init__(self, text: np.ndarray, depth: int):
        order, done = text.astype(np.int64), 1
        while done < depth:  # doubling: the order by n words gives the order by 2n
            pair = order * (int(order.max()) + 1)
            pair[:-done] += order[done:]
            order = np.unique(pair, return_inverse=True)[1]
            done *= 2
        self.suffixes = np.argsort(order, kind="stable")
        last = text[self.suffixes - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text))]  # of each number, how many suffixes start with less
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            rank = np.zeros(len(last) + 1, np.int32)
            np.cumsum(ones, out=rank[1:])
            zeros = len(last) - int(rank[-1])
            self.levels.append((bit, rank, zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.first_at = self._starts()

    def _starts(self) -> np.ndarray:
        """Where each number's run begins below the last level of the wavelet matrix."""
        return self._down(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _down(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, rank, zeros in self.levels:
            ones = rank[place]
            place = np.where((number >> bit) & 1, zeros + ones, place - ones)
        return place

    def extend(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after one more word is put in front of what was searched."""
        base = self.before[number] - self.first_at[number]
        return base + self._down(number, low), base + self._down(number, high)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``patterns``, which all occur in the text.

        Once a single suffix is left, the search for that pattern ends: its only
        place is its own, and the suffix is one that begins within it.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.suffixes), np.int64)
        live = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            low[live], high[live] = self.extend(column[live], low[live], high[live])
            live = live[high[live] - low[live] > 1]
        return low, high
