"""Tests comparing connected components and nearest targets with a reference breadth-first search."""

import random
from itertools import pairwise

import pytest

from stayfill.operators.graphs import connected_components, nearest_targets
from tests.support import collect_sorted_tuples

EDGE_SCHEMA = "node BIGINT, neighbour BIGINT"


def compute_hop_distances(start, edges):
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    distances, frontier = {start: 0}, {start}
    while frontier:
        distance = max(distances.values()) + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances.update(dict.fromkeys(frontier, distance))
    return distances


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_connected_components_handles_long_chains_and_hubs(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(2)
    chain_edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    hub_edges = [(2**63 - 1, leaf) for leaf in range(200, 260)]
    sparse_edges = [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    edges = chain_edges + hub_edges + sparse_edges + hub_edges[:5] + [(500, 500)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {}
    for node in sorted({src for src, _ in undirected_edges}):
        if node not in expected:
            expected.update(
                dict.fromkeys(compute_hop_distances(node, undirected_edges), node)
            )

    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], EDGE_SCHEMA)
    )

    assert collect_sorted_tuples(components_df) == sorted(
        (node, component) for node, component in expected.items() if node != component
    )


def test_nearest_targets_handles_cycles_ties_and_long_paths(spark):
    rng = random.Random(4)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(110)]
    edges += [*pairwise(range(100, 120)), (200, 201), (201, 200), (300, 2), (300, 1)]
    targets = [1, 2, 3, 3, 119]
    expected = []
    for node in sorted({src for src, _ in edges} - set(targets)):
        reachable_targets = [
            (hops, dst)
            for dst, hops in compute_hop_distances(node, edges).items()
            if dst in targets
        ]
        expected.append((node, *min(reachable_targets, default=(None, None))[::-1]))

    targets_df = spark.createDataFrame(
        [(target,) for target in targets], "target BIGINT"
    )
    assert (
        collect_sorted_tuples(
            nearest_targets(spark.createDataFrame(edges, EDGE_SCHEMA), targets_df)
        )
        == expected
    )
