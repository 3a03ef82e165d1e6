"""Suffix trees, and the longest common extension of any two places of a sequence in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 up; an end mark, 0, follows the sequence.

    Leaves are made in order of their suffixes. Edges are kept in one dictionary, by node and first number.
    """

    def __init__(self, sequence: list[int]):
        self.numbers = [*sequence, 0]
        self.width = max(self.numbers) + 1
        self.edges: dict[int, int] = {}
        self.start, self.end, self.leaves = [0], [0], []
        self._build()

    def _node(self, start: int, end: int) -> int:
        self.start.append(start)
        self.end.append(end)
        return len(self.start) - 1

    def _build(self) -> None:
        numbers, width, edges, start, end = self.numbers, self.width, self.edges, self.start, self.end
        total, links = len(numbers), {0: 0}
        node = edge = length = waiting = 0
        for i, number in enumerate(numbers):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + numbers[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = leaf = self._node(i, total)
                    self.leaves.append(leaf)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    span = end[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = start[child] + length
                    if numbers[middle] == number:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    edges[key] = split = self._node(start[child], middle)
                    leaf = self._node(i, total)
                    self.leaves.append(leaf)
                    edges[split * width + number] = leaf
                    edges[split * width + numbers[middle]] = child
                    start[child] = middle
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = links.get(node, 0)
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.keys = np.array(sorted(edges), np.int64)
        self.children = np.array([edges[k] for k in self.keys.tolist()], np.int64)

    def tour(self, downward: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's rank, and for each rank the depth of the shallowest node on the way from the leaf before it.

        Children are visited by their first number, the end mark first; downward reverses the order of the others.
        """
        owners, firsts = self.keys // self.width, self.keys % self.width
        order = np.lexsort((np.where(firsts > 0, -firsts if downward else firsts, -self.width), owners))
        children = self.children[order].tolist()
        bounds = np.searchsorted(owners, np.arange(len(self.start) + 1)).tolist()
        start, end = self.start, self.end
        visited, shallowest = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, least = stack.pop()
            first, last = bounds[node], bounds[node + 1]
            if first == last:
                visited.append(node)
                shallowest.append(least)
                continue
            depth = above + end[node] - start[node]
            stack += [(child, depth, depth) for child in children[last - 1 : first : -1]]
            stack.append((children[first], depth, least))
        suffix_of = np.zeros(len(start), np.int64)
        suffix_of[self.leaves] = np.arange(len(self.leaves))
        ranks = np.empty(len(visited), np.int64)
        ranks[suffix_of[visited]] = np.arange(len(visited))
        return ranks, np.array(shallowest, np.int64)


class Extensions:
    """How far a sequence reads the same from two places on: the depth of the lowest common ancestor of their leaves.

    The depths met on the tour are kept as minima over 1, 2, 4... successive leaves, so that two of them answer a query.
    """

    def __init__(self, ranks: np.ndarray, shallowest: np.ndarray):
        self.ranks, self.least = ranks, [shallowest]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            step, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common beginnings of the suffixes at a and b, which must differ."""
        first, last = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] + 1 - (1 << k)])
        return found


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place but the last the next one with a smaller rank; the last must hold the smallest."""
    found, waiting = [0] * len(ranks), []
    for place, rank in enumerate(ranks.tolist()):
        while waiting and waiting[-1][1] > rank:
            found[waiting.pop()[0]] = place
        waiting.append((place, rank))
    return np.array(found[:-1], np.int64)


def runs(sequence: list[int], shortest: int = 2, times: int = 2) -> np.ndarray:
    """Start, length and smallest period of every run of at least `shortest` numbers and `times` (2 or more) periods.

    A run repeats with its period and can't be made longer on either side. Each one holds, past its first number, a Lyndon
    word as long as its period that is the longest Lyndon word from its place on, in the order of the numbers or
    in the reverse order. So the longest Lyndon words of both orders are extended to both sides.
    """
    n = len(sequence)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree, back = SuffixTree(sequence), SuffixTree(sequence[::-1])
    forward, backward = Extensions(*tree.tour()), Extensions(*back.tour())
    places, found = np.arange(n), []
    for ranks in (forward.ranks, tree.tour(downward=True)[0]):
        after = next_smaller(ranks)
        start = places - backward.common(n - places, n - after)
        end = after + forward.common(places, after)
        found.append(np.stack([start, end - start, after - places], axis=1))
    every = np.unique(np.concatenate(found), axis=0)
    return every[every[:, 1] >= np.maximum(shortest, times * every[:, 2])]
