"""An R-tree over count vectors that finds the points that may share enough with another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Children of a node, and pairs whose bounds are worked out at a time.
FANOUT, AT_ONCE = 16, 1 << 13


def packed(counts: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The rows in an order that puts like ones side by side: halved at the median of the coordinate that varies most."""
    waiting = [rows]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= FANOUT:
            yield rows
            continue
        part = counts[rows]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        half = np.argpartition(part[:, widest], len(rows) // 2)
        waiting += [rows[half[len(rows) // 2 :]], rows[half[: len(rows) // 2]]]


class CountTree:
    """Sets as points, whose coordinates count their members by group.

    Two sets can't share more than the sum of the smaller counts of each group. A node keeps the largest counts of its
    points and the size of its smallest set, which bound what any of them shares with another set.
    """

    def __init__(self, counts: np.ndarray, classes: np.ndarray, percent: int):
        order = np.concatenate([*packed(counts, np.arange(len(counts))), np.zeros(0, np.int64)])
        self.percent, self.order = percent, order
        self.levels = [(counts[order], counts[order].sum(axis=1), classes[order], classes[order])]
        while len(self.levels[-1][0]) > FANOUT:
            most, sizes, low, high = self.levels[-1]
            heads = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, heads), np.minimum.reduceat(sizes, heads), np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)))

    def search(self, counts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given set and a point of another class that may share percent of their union."""
        sizes = counts.sum(axis=1)
        given = np.repeat(np.arange(len(counts)), len(self.levels[-1][0]))
        nodes = np.tile(np.arange(len(self.levels[-1][0])), len(counts))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least, low, high = self.levels[depth]
            other = (low[nodes] != high[nodes]) | (low[nodes] != classes[given])
            given, nodes = given[other], nodes[other]
            shared = np.empty(len(given), np.int64)
            for start in range(0, len(given), AT_ONCE):
                part = slice(start, start + AT_ONCE)
                shared[part] = np.minimum(counts[given[part]], most[nodes[part]]).sum(axis=1)
            enough = (100 + self.percent) * shared >= self.percent * (sizes[given] + least[nodes])
            given, nodes = given[enough], nodes[enough]
            if depth:
                children = nodes[:, None] * FANOUT + np.arange(FANOUT)
                real = children < len(self.levels[depth - 1][0])
                given, nodes = np.repeat(given, FANOUT)[real.ravel()], children[real]
        return given, self.order[nodes]
