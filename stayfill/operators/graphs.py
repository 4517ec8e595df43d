"""Connected components and shortest paths over edge lists with the columns ``node`` and ``neighbour``.

Neighbours are aggregated with ``min`` and never collected, so high-degree nodes add no cost beyond their edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from stayfill.operators.tables import union_batches, join_lookup
from stayfill.runtime import checkpoint, runs_on_executors

# The search unions and checkpoints its per-hop results at this interval to keep the final query plan small.
_HOPS_PER_FOLD = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``group_id``, the smallest node in its connected component.

    These root nodes get no row of their own. Node ids are integers. Edges are rewired until each component is
    a star, using the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which halve long paths on every iteration. Each batch of edges is also contracted locally.
    """
    edges = edges.filter(col("node") != col("neighbour"))
    while True:
        edges = checkpoint(
            edges.mapInArrow(
                _contract_batch_edges, "node BIGINT, neighbour BIGINT"
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbour", "group_id")
        edges = _small_star(_large_star(edges))


@runs_on_executors
def _contract_batch_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch and emit an edge from every non-root node to its component's smallest node."""
    for batch in batches:
        endpoints = np.concatenate(
            [batch["node"].to_numpy(), batch["neighbour"].to_numpy()]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(indexes, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        is_non_root = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "neighbour": nodes[root[is_non_root]]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "neighbour"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("end") == "node").alias("points"), count("*").alias("n")
    )
    return degrees.filter(col("points") & (col("n") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = join_lookup(edges, min_neighbours, ["neighbour"])
    return joined.select("node", coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source.alias("node"), col("lowest").alias("neighbour")
    ).distinct()


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest ``target`` and its distance in ``hops`` for each non-target ``node`` with an outgoing edge.

    Ties go to the smallest target, and both columns are null if no target is reachable. This is a multi-source
    breadth-first search backwards from the targets, which prunes a node's outgoing edges once it is visited.
    """
    frontier = targets.distinct().select(col("target").alias("node"), "target")
    remaining_edges = edges.distinct()
    visited = []
    hops = 0
    while True:
        hops += 1
        remaining_edges = checkpoint(
            join_lookup(remaining_edges, frontier, ["node"], "left_anti")
        )
        frontier = checkpoint(
            join_lookup(
                remaining_edges,
                frontier.withColumnRenamed("node", "neighbour"),
                ["neighbour"],
                "inner",
            )
            .groupBy("node")
            .agg(F.min("target").alias("target"))
        )
        visited.append(frontier.withColumn("hops", lit(hops).cast("long")))
        if frontier.isEmpty():
            unreachable = remaining_edges.select("node").distinct()
            return union_batches(visited).unionByName(
                unreachable, allowMissingColumns=True
            )
        if hops % _HOPS_PER_FOLD == 0:
            visited = [checkpoint(union_batches(visited))]
