"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

Histograms and patterns are arrays of counts indexed by length, up to the capacity. The running time depends only on
the capacity, not on the number of pieces.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EPSILON = 1e-9


def plan_patterns(
    demand: np.ndarray, max_columns: int = 1000, gap: float = 1e-4
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that meet the demand exactly, with every pattern within the capacity.

    The LP relaxation is rounded down, and the small residual demand is packed greedily, longest piece first.
    """
    remaining, plan = demand.astype(np.int64), []
    for pattern, count in solve_lp_relaxation(demand, max_columns, gap):
        in_pattern = pattern > 0
        if rounded_count := min(
            int(count + 1e-6), int((remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            plan.append((pattern, rounded_count))
            remaining -= rounded_count * pattern
    while remaining.any():
        pattern = _build_greedy_pattern(remaining)
        count = int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, count))
        remaining -= count * pattern
    return plan


def solve_lp_relaxation(
    demand: np.ndarray, max_columns: int, gap: float
) -> list[tuple[np.ndarray, float]]:
    """Minimise the fractional number of sequences by the revised simplex method.

    Each iteration solves the knapsack pricing problem over the dual values and pivots the best pattern into the
    basis. The solver stops within a relative ``gap`` of a proven lower bound, or after ``max_columns`` iterations.
    Every intermediate solution is feasible, so stopping early only adds padding.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    basis = np.array(list(_build_initial_basis(demand)))
    basis_inv = np.linalg.inv(basis[:, lengths].T)
    primal, duals = np.maximum(basis_inv @ demand[lengths], 0), basis_inv.sum(axis=0)
    lower_bound = demand[lengths] @ lengths / capacity
    for _ in range(max_columns):
        pattern = find_best_pattern(lengths, duals, capacity)
        pattern_value = duals @ pattern[lengths]
        lower_bound = max(lower_bound, primal.sum() / max(pattern_value, 1))
        if primal.sum() <= lower_bound * (1 + gap + _EPSILON):
            break
        nonzero_idx = np.flatnonzero(pattern[lengths])
        direction = basis_inv[:, nonzero_idx] @ pattern[lengths[nonzero_idx]]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin((primal[candidate_rows] + _EPSILON) / direction[candidate_rows])
        ]
        step = primal[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        primal = np.maximum(primal - step * direction, 0)
        duals -= (pattern_value - 1) * pivot_row
        basis[leaving], basis_inv[leaving], primal[leaving] = pattern, pivot_row, step
    return [
        (pattern, float(count))
        for pattern, count in zip(basis, primal)
        if count > _EPSILON
    ]


def find_best_pattern(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the pattern with the highest total price by solving an unbounded knapsack with dynamic programming.

    Once all capacities below n are solved, any capacity up to 1.5n splits into a solved one plus either another solved
    one or a single long piece. Each such block of capacities can therefore be solved in one vectorized step.
    """
    best_values = np.zeros(capacity + 1)
    splits = np.zeros(capacity + 1, np.int64)
    best_values[lengths] = np.maximum(prices, 0)
    start = 1
    while start <= capacity:
        end = min((3 * start + 1) // 2, capacity + 1)
        split_values = (
            sliding_window_view(best_values[1:end], start)[:, ::-1]
            + best_values[:start]
        )
        splits[start:end], best_values[start:end] = split_values.argmax(
            axis=1
        ), split_values.max(axis=1)
        start = end
    pattern = np.zeros(capacity + 1, np.int64)
    stack = [capacity]
    while stack:
        size = stack.pop()
        if splits[size]:
            stack += [splits[size], size - splits[size]]
        elif best_values[size] > 0:
            pattern[size] += 1
    return pattern


def _build_initial_basis(demand: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one pattern per length. Each exhausts a length no later pattern uses, so they are linearly independent."""
    remaining = demand.astype(float)
    is_active = demand > 0
    while is_active.any():
        pattern = _build_greedy_pattern(
            np.where(is_active, np.maximum(np.ceil(remaining), 1), 0)
        )
        used_lengths = np.flatnonzero(pattern)
        max_counts = remaining[used_lengths] / pattern[used_lengths]
        remaining = np.maximum(remaining - max_counts.min() * pattern, 0)
        is_active[used_lengths[max_counts.argmin()]] = False
        yield pattern


def _build_greedy_pattern(available: np.ndarray) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest available piece that still fits."""
    pattern = np.zeros(len(available), np.int64)
    remaining_capacity = len(available) - 1
    lengths = np.flatnonzero(available)
    while len(lengths := lengths[lengths <= remaining_capacity]):
        lengths, length = lengths[:-1], lengths[-1]
        pattern[length] = min(remaining_capacity // length, available[length])
        remaining_capacity -= pattern[length] * length
    return pattern
