"""Reduce a task's edges to a spanning forest, so it never emits all pairs of a large near-duplicate cluster."""

from collections.abc import Iterable

import numpy as np

_MAX_PENDING_LINKS = 1 << 20


def spanning_links(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce edge blocks of shape (2, n) to at most one edge per node, preserving the connected components."""
    pending = [np.empty((2, 0), np.int64)]
    num_added = 0
    for block in blocks:
        pending.append(block)
        num_added += block.shape[1]
        if num_added > _MAX_PENDING_LINKS:
            pending = [_to_star_edges(np.hstack(pending))]
            num_added = 0
    return _to_star_edges(np.hstack(pending))


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest over nodes numbered from 0.

    Both ``roots`` and the result map each node to the smallest node in its component.
    """
    roots, endpoints = roots.copy(), roots[edges]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[
        union_components(np.arange(len(nodes)), endpoints.reshape(edges.shape))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]
