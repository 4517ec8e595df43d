"""Vantage-point trees (Yianilos, 1993) for vectorized range search over 64-bit fingerprints."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
_LEAF_SIZE = 128
_QUERY_BLOCK = 8192
_CANDIDATES = 3


class HammingMetric(NamedTuple):
    """Hamming distance over the bit mask ``bits``. Searches must find all neighbours within distance ``reach``."""

    bits: int
    reach: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count(
            (points ^ np.uint64(vantage)) & np.uint64(self.bits)
        ).astype(np.int16)


class VantagePointSplit(NamedTuple):
    """A vantage point and radius that partition a node's points into inner and outer branches."""

    metric: HammingMetric
    vantage: int
    radius: int

    def inside(self, points: np.ndarray) -> np.ndarray:
        return self.metric.distances(points, self.vantage) <= self.radius

    def branches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (inner, outer) masks of queries that may have neighbours in each branch (triangle inequality)."""
        margin = self.metric.distances(queries, self.vantage) - self.radius
        return margin <= self.metric.reach, margin > -self.metric.reach


def choose_split(
    points: np.ndarray, metrics: Sequence[HammingMetric]
) -> VantagePointSplit:
    """Return the most balanced candidate split of distinct points, using the first metric that separates them."""
    for metric in metrics:
        candidates = []
        for vantage in points[:: -(-len(points) // _CANDIDATES)].tolist():
            imbalance = np.abs(
                2 * np.cumsum(np.bincount(metric.distances(points, vantage)))
                - len(points)
            )
            candidates.append(
                (
                    imbalance.min(),
                    VantagePointSplit(metric, vantage, int(imbalance.argmin())),
                )
            )
        imbalance, split = min(candidates)
        if imbalance < len(points):
            return split
    raise ValueError("No metric tells these points apart")


def fit_tree(
    sample: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
) -> dict[int, tuple[VantagePointSplit, int]]:
    """Build a binary tree as a mapping from internal node id to (split, first child id). The root is node 0."""
    tree, stack = {}, [(0, sample)]
    while stack:
        node, points = stack.pop()
        if len(points) > leaf_size:
            tree[node] = split, child = choose_split(points, metrics), 2 * len(tree) + 1
            inside = split.inside(points)
            stack += [(child, points[inside]), (child + 1, points[~inside])]
    return tree


def route_to_leaves(
    tree: dict[int, tuple[VantagePointSplit, int]], points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf's id, its assigned points, and the points replicated to it for neighbour search.

    Each pair only needs to be compared once, so when a split separates two neighbours, only the outer point is
    replicated to the inner branch.
    """
    stack = [(0, points, points[:0])]
    while stack:
        node, assigned, replicas = stack.pop()
        if not len(assigned) + len(replicas):
            continue
        if node not in tree:
            yield node, assigned, replicas
            continue
        split, child = tree[node]
        inside = split.inside(assigned)
        near_boundary = split.branches(assigned)[0] & ~inside
        inner_mask, outer_mask = split.branches(replicas)
        stack.append(
            (
                child,
                assigned[inside],
                np.concatenate([replicas[inner_mask], assigned[near_boundary]]),
            )
        )
        stack.append((child + 1, assigned[~inside], replicas[outer_mask]))


def search(
    points: np.ndarray,
    queries: np.ndarray,
    metrics: Sequence[HammingMetric],
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield blocks of (query, point) pairs whose full 64-bit Hamming distance is between 1 and ``max_distance``.

    The tree is built lazily during traversal. Every pair within the metrics' ``reach`` is guaranteed to be found.
    """
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > _LEAF_SIZE and len(queries):
            split = choose_split(points, metrics)
            inside, (inner_mask, outer_mask) = split.inside(points), split.branches(
                queries
            )
            stack += [
                (points[inside], queries[inner_mask]),
                (points[~inside], queries[outer_mask]),
            ]
            continue
        for start in range(0, len(queries), _QUERY_BLOCK):
            block = queries[start : start + _QUERY_BLOCK]
            distances = np.bitwise_count(block[:, None] ^ points)
            query_indices, point_indices = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            yield np.stack([block[query_indices], points[point_indices]])
