"""An FM-index over a sequence of small integers: counts and locates many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks and symbols of a sequence, one bit vector per binary digit of its symbols."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            rank = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(ones, out=rank[1:])
            self.levels.append((bit, rank, len(symbols) - int(rank[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.begin = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, rank, zeros in self.levels:
            one = rank[place]
            place = np.where((symbol >> bit) & 1, zeros + one, place - one)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        return self._descend(symbol, place) - self.begin[symbol]

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before it."""
        symbol = np.zeros(len(place), np.int64)
        for bit, rank, zeros in self.levels:
            before = rank[place]
            one = rank[place + 1] - before
            symbol |= one << bit
            place = np.where(one, zeros + before, place - before)
        return symbol, place - self.begin[symbol]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; symbol 0 parts the text, each one unlike any other."""
    n = len(text)
    parts = text == 0
    rank = text.astype(np.int64) + int(parts.sum())
    rank[parts] = np.arange(int(parts.sum()))
    length = 1
    order = np.argsort(rank, kind="stable")
    while True:
        key = rank[order]
        new = np.ones(n, bool)
        new[1:] = key[1:] != key[:-1]
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        rank = rank * (n + 1) + after
        length *= 2
        order = np.argsort(rank, kind="stable")


class FMIndex:
    """Backward search over text, whose symbols are 1 to top; 0 parts it and no match crosses it.

    Suffix positions are kept for every step-th place and wherever a part begins, so that locating an
    occurrence takes at most step moves and never leaves its part.
    """

    def __init__(self, text: np.ndarray, top: int, step: int = 8):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.n = len(text)
        self.last = WaveletMatrix(text[order - 1], top)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        kept = (order % step == 0) | (text[order - 1] == 0)
        self.sampled = np.where(kept, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern (a row, filled up with 0)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n, np.int64)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = patterns[live, lengths[live] - back]
            low[live] = self.smaller[symbol] + self.last.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.last.rank(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the range, and the text position, of every suffix in the ranges."""
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(low)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
        found, moved = self.sampled[row], np.zeros(len(row), np.int64)
        while len(open_ := np.flatnonzero(found < 0)):
            symbol, before = self.last.at(row[open_])
            row[open_] = self.smaller[symbol] + before
            moved[open_] += 1
            found[open_] = self.sampled[row[open_]]
        return which, found + moved
