"""A multiway tree over vectors that rules out subtrees by distance ranges.

Every node has a few split points, and a vector belongs to the child of the
nearest one.  For each split point and each child the node keeps the least and
greatest distance from the point to the vectors in that child; the origin
counts as one more point.  A search knows how far from its anchor a vector may
lie to reach the wanted scores.  If no distance in a child's range fits that
ring, the whole subtree is left out.
"""

from __future__ import annotations

import numpy as np

#: Children of a node, and sample rows from which on a node is split.
CHILDREN, SPLIT = 8, 256
_ROUNDING = 1e-6


class Node:
    """Split points (the last one is the origin) with child nodes or numbers of leaves."""

    def __init__(self, number: int, points: np.ndarray):
        self.number, self.points = number, np.vstack([points, np.zeros(points.shape[1])])
        self.children: list[Node | int] = []
        shape = (len(self.points), len(points))
        self.least, self.most = np.full(shape, np.inf), np.full(shape, -np.inf)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * vectors @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def _far_apart(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to ``CHILDREN`` different vectors, each as far as possible from those before it."""
    candidates = sample[rng.permutation(len(sample))[: 3 * CHILDREN]]
    chosen, nearest = [0], ((candidates - candidates[0]) ** 2).sum(1)
    while len(chosen) < CHILDREN and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((candidates - candidates[chosen[-1]]) ** 2).sum(1))
    return candidates[chosen]


class VectorTree:
    """Built from a sample; :meth:`place` then takes vectors in and widens the ranges."""

    def __init__(self, sample: np.ndarray):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._build(sample.astype(float), np.random.default_rng(1))

    def _build(self, sample: np.ndarray, rng: np.random.Generator) -> Node | int:
        points = _far_apart(sample, rng) if len(sample) > SPLIT else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        node = Node(len(self.nodes), points)
        self.nodes.append(node)
        nearest = node.distances(sample)[:, :-1].argmin(1)
        node.children = [self._build(sample[nearest == j], rng) for j in range(len(points))]
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector; the ranges on the way there now include it."""
        leaf, todo = np.zeros(len(vectors), dtype=np.int32), [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            distances = node.distances(vectors[rows])
            nearest = distances[:, :-1].argmin(1)
            for j in np.unique(nearest):
                inside = nearest == j
                node.least[:, j] = np.minimum(node.least[:, j], distances[inside].min(0))
                node.most[:, j] = np.maximum(node.most[:, j], distances[inside].max(0))
                todo.append((node.children[j], rows[inside]))
        return leaf

    def ranges(self) -> list[tuple[int, int, int, float, float]]:
        """All ranges that hold a vector: node, point, child, least and greatest distance."""
        return [
            (node.number, int(i), int(j), float(node.least[i, j]), float(node.most[i, j]))
            for node in self.nodes
            for i, j in np.argwhere(node.most >= 0)
        ]

    def widen(self, ranges: list[tuple[int, int, int, float, float]]) -> None:
        """Take in the ranges of another copy of this tree."""
        for number, i, j, least, most in ranges:
            node = self.nodes[number]
            node.least[i, j], node.most[i, j] = min(node.least[i, j], least), max(node.most[i, j], most)

    def reach(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor and leaf, whether the leaf may hold a vector whose inner product lies from ``least`` to ``most``."""
        found = np.zeros((len(anchors), self.leaves), dtype=bool)
        todo = [(self.root, np.flatnonzero(least <= most))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                found[rows, node] = True
                continue
            distances = node.distances(anchors[rows])
            squares = distances[:, -1] ** 2
            for j, child in enumerate(node.children):
                shortest, longest = node.least[-1, j], node.most[-1, j]
                if longest < 0:  # nothing was placed there
                    continue
                outer = squares + longest**2 - 2 * least[rows]
                inner = np.sqrt(np.maximum(squares + shortest**2 - 2 * most[rows], 0))[:, None] - _ROUNDING
                ring = np.sqrt(np.maximum(outer, 0))[:, None] + _ROUNDING
                fits = (distances + ring >= node.least[:, j]) & (np.maximum(distances - ring, inner - distances) <= node.most[:, j])
                todo.append((child, rows[fits.all(1) & (outer >= -_ROUNDING)]))
        return found
