"""A cover tree that finds the greatest inner products within a window.

Every vector gets one more component that brings it to the length of the
longest one.  Among vectors of one length, a greater inner product with a query
means a smaller distance to it, so the bounds of a tree over distances hold for
inner products too.

The tree's levels halve their radius.  A node's children are centres further
apart than the next radius, the node's own centre first, and each of its vectors
belongs to the first centre within that radius.  A vector that is alone hangs
from the node itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 64
# Inner products of so many queries are held at once.
QUERY_ROWS = 256


@dataclass
class Node:
    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """The tree over some vectors with an id and a label each, in order of their ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = (self.vectors**2).sum(1)
        self.square = squares.max(initial=0.0)
        self.height = np.sqrt(self.square - squares)
        every = np.arange(len(ids))
        self.root = self._grow(0, every, self._distances(0, every)) if len(ids) else Node(0, 0.0, every)

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        products = (self.vectors[rows] @ self.vectors[centre]
                    + self.height[rows] * self.height[centre])
        return np.sqrt(np.maximum(0.0, 2 * (self.square - products)))

    def _grow(self, centre: int, rows: np.ndarray, distances: np.ndarray) -> Node:
        """The node of some rows, whose distances from the centre are given."""
        root = Node(centre, float(distances.max()), rows)
        todo = [root]
        while todo:
            node = todo.pop()
            # Equal vectors, up to rounding, have no smaller radius to split by.
            if len(node.rows) <= LEAF_ROWS or node.radius**2 <= 1e-12 * self.square:
                continue
            rest, alone, centre = node.rows, [], node.centre
            while len(rest):
                distances = self._distances(centre, rest)
                near = distances <= node.radius / 2
                near[rest == centre] = True
                if near.sum() == 1:
                    alone.append(centre)
                else:
                    node.children.append(Node(centre, float(distances[near].max()), rest[near]))
                rest = rest[~near]
                centre = rest[0] if len(rest) else centre
            node.rows = np.sort(np.array(alone, np.int64))
            todo += node.children
        return root

    def search(self, found: Best) -> None:
        """Add the vectors of this tree to the best of each query."""
        for start in range(0, len(found.queries.low), QUERY_ROWS):
            block = np.arange(start, min(start + QUERY_ROWS, len(found.queries.low)))
            todo = [(self.root, block)]
            while todo:
                node, asked = todo.pop()
                asked = asked[self._may_hold([node], asked, found)[1][:, 0]]
                if len(asked):
                    self._verify(node.rows, asked, found)
                    if node.children:
                        upper, hopeful = self._may_hold(node.children, asked, found)
                        best_last = np.argsort(np.where(hopeful, upper, -np.inf).max(0), kind="stable")
                        todo += [(node.children[i], asked[hopeful[:, i]]) for i in best_last
                                 if hopeful[:, i].any()]

    def _may_hold(self, nodes: list[Node], asked: np.ndarray, found: Best) -> tuple[np.ndarray, np.ndarray]:
        """An upper bound of each query's inner products within each node, and
        whether the node can hold any that the query still wants."""
        queries = found.queries
        centres, radii = [n.centre for n in nodes], np.array([n.radius for n in nodes])
        vectors, owner = queries.distinct(asked)
        sums = (self.square + (vectors**2).sum(1))[:, None]
        apart = np.sqrt(np.maximum(0.0, sums - 2 * vectors @ self.vectors[centres].T))
        slack = 1e-9 * sums  # for rounding
        upper = ((sums - np.maximum(0.0, apart - radii)**2) / 2 + slack)[owner]
        lower = ((sums - (apart + radii)**2) / 2 - slack)[owner]
        return upper, (upper >= found.least(asked)[:, None]) & (lower <= queries.high[asked][:, None])

    def _verify(self, rows: np.ndarray, asked: np.ndarray, found: Best) -> None:
        """Take the wanted ones of some vectors by their exact inner products."""
        if not len(rows):
            return
        queries, k = found.queries, found.k
        vectors, owner = queries.distinct(asked)
        products = (vectors @ self.vectors[rows].T)[owner]
        same = queries.label[asked][:, None] == self.labels[rows]
        wanted = ((products >= found.least(asked)[:, None]) & (products <= queries.high[asked][:, None])
                  & (same == queries.same_label) & (queries.id[asked][:, None] != self.ids[rows]))
        many = np.flatnonzero(wanted.sum(1) > k)
        if len(many):
            scores = np.where(wanted[many], products[many], -np.inf)
            last = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
            above, level = scores > last, scores == last
            # Rows are in order of their ids, so the first of equal ones stay.
            level &= np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True)
            wanted[many] = above | level
        query, row = np.nonzero(wanted)
        found.add(asked[query], self.ids[rows[row]], products[query, row])


@dataclass(frozen=True)
class Queries:
    """What is searched for: each query has a vector (by its number, as several
    queries may share one), an id that is not to be found, a label that the
    found ones must have or must not have, and a window for the inner product."""

    vectors: np.ndarray
    vector: np.ndarray
    id: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def distinct(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of some queries, each once, and which of them each query has."""
        numbers, owner = np.unique(self.vector[asked], return_inverse=True)
        return self.vectors[numbers], owner


class Best:
    """The ``k`` best found so far for each query: the greatest inner products,
    equal ones by the smaller id."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        n = len(queries.low)
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.zeros((n, k), np.int64)

    def least(self, asked: np.ndarray) -> np.ndarray:
        """The smallest inner product that each query can still use."""
        return np.maximum(self.queries.low[asked], self.scores[asked, -1])

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, self.k), query])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = order[place < self.k], query[place < self.k], place[place < self.k]
        self.ids[query, place], self.scores[query, place] = ids[order], scores[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and inner product of everything found."""
        query, place = np.nonzero(self.scores > -np.inf)
        return query, self.ids[query, place], self.scores[query, place]
