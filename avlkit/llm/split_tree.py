"""A search tree for the nearest of some hundred vectors of whole numbers (GNAT).

A node has split points, and every other entry belongs to the nearest of them. For each pair
of a split point and a subtree it stores the range of the distances between them. By the
triangle inequality, the distance of a query from one split point can rule out whole
subtrees of others. Distances are rounded so that the ranges only get wider, and a subtree
goes only if all of it is strictly further than the best entry so far; what is left is
compared by whole squared distances. So ties are found and settled exactly.
"""

from __future__ import annotations

import numpy as np

SPLITS = 16
# Squares and their sums stay exact in double precision up to here.
LARGEST, MOST_DIMENSIONS = 2**20, 1024


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class SplitTree:
    """entries are rows of whole numbers as doubles, numbers their positions in the whole list."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None) -> None:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        # Split points far from one another: each is the entry furthest from those before it.
        chosen = [0]
        distance = _squared(entries, entries[:1])[:, 0]
        while len(chosen) < min(SPLITS, len(entries)) and distance.max() > 0:
            chosen.append(int(distance.argmax()))
            distance = np.minimum(distance, _squared(entries, entries[chosen[-1:]])[:, 0])
        self.points, self.numbers = entries[chosen], numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        exact = _squared(entries[rest], self.points)
        owner = exact.argmin(1) if len(rest) else np.zeros(0, int)
        self.children = []
        for point in np.unique(owner):
            own = owner == point
            near, far = np.floor(np.sqrt(exact[own].min(0))), np.ceil(np.sqrt(exact[own].max(0)))
            members = rest[own]
            # Copies of one entry cannot be split further: the first stands for all, as it wins every tie.
            if not exact[own, point].any():
                members = members[:1]
            self.children.append((near, far, SplitTree(entries[members], numbers[members])))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the number of its nearest entry, the lowest of equally near ones, and the squared distance."""
        number, distance = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), np.inf)
        self._search(queries, np.arange(len(queries)), number, distance)
        return number, distance

    def _search(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, distance: np.ndarray) -> None:
        exact = _squared(queries[rows], self.points)
        least = exact.min(1)
        first = np.where(exact == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < distance[rows]) | (least == distance[rows]) & (first < number[rows])
        distance[rows[better]], number[rows[better]] = least[better], first[better]
        root = np.sqrt(exact)
        low, high = np.floor(root), np.ceil(root)
        for near, far, child in self.children:
            reach = np.ceil(np.sqrt(distance[rows]))[:, None]
            possible = ((low - reach <= far) & (high + reach >= near)).all(1)
            if possible.any():
                child._search(queries, rows[possible], number, distance)
