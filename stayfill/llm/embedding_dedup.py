"""Find near-duplicate vectors with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008; Téllez et al., 2011).

A vector's *signature* lists its nearest pivots in order, and the vector is added to the posting lists of the first
few. Two vectors in the same list are a candidate pair if their signatures share enough pivots, and are linked if their
exact cosine similarity meets the threshold. Each pair is verified once, in the shared list with the lowest pivot ID.

Identical vectors are indexed once. Long posting lists are split into blocks, and each pair of blocks forms a *tile*.
A tile emits per-vector link counts and a spanning forest, so the pairs of a large cluster are never emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stayfill.llm.links import union_components
from stayfill.llm.tables import null_safe_join
from stayfill.operators.graphs import connected_components
from stayfill.runtime import spread, checkpoint_to_parquet

# Vectors per chunk when a task computes signatures and pairwise similarities, respectively.
_SIGNATURE_ROWS, _COMPARED_ROWS = 256, 512


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Pivots are chosen from a sample of ``8 * sqrt(n)`` vectors, capped at ``max_pivots``."""

    max_pivots: int = 1 << 16
    signature_length: int = 24
    posted_lists: int = 8
    min_shared: int = 4
    max_block: int = 8192


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    There are no false positives, but the index may miss a few pairs near the threshold. Returns one row per input row:
    ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest ID in the connected component)
    and ``kept`` (whether the row has that ID). Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different dimensions. Duplicate rows link to each other. A component's
    ID is null only if all its IDs are null. Other columns are ignored.
    """
    cleaned = vectors.select(
        "vec_id",
        when(_is_finite_nonzero(col("embedding")), col("embedding")).alias("vector"),
    )
    distinct_vectors = checkpoint_to_parquet(
        cleaned.filter(col("vector").isNotNull())
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = checkpoint_to_parquet(
        _search_index(distinct_vectors.drop("first_id"), threshold, index)
    )
    components = connected_components(edges.select("node", "neighbour"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = checkpoint_to_parquet(
        null_safe_join(
            null_safe_join(distinct_vectors.drop("vector"), components, ["node"]),
            link_counts,
            ["node"],
        ).select(
            "node",
            "first_id",
            coalesce("group_id", "node").alias("group_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    labeled_nodes = null_safe_join(
        nodes,
        nodes.groupBy("group_id").agg(F.min("first_id").alias("smallest")),
        ["group_id"],
    )
    results = null_safe_join(
        distinct_vectors.select("node", "vector"), labeled_nodes, ["node"]
    ).select("vector", "n_links", "smallest")
    component_id = coalesce("smallest", "vec_id")
    return null_safe_join(cleaned, results, ["vector"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _search_index(
    distinct_vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count and component root (``neighbour``)."""
    spark = distinct_vectors.sparkSession
    num_vectors = distinct_vectors.count()
    pivots = spark.sparkContext.broadcast(
        _choose_pivots(distinct_vectors, num_vectors, threshold, index)
    )
    schema = distinct_vectors.withColumn(
        "signature", lit(None).cast("array<int>")
    ).schema
    with_signatures = checkpoint_to_parquet(
        spread(distinct_vectors).mapInArrow(
            partial(_compute_signature_batches, pivots=pivots, index=index), schema
        )
    )
    postings = with_signatures.withColumn(
        "pivot", explode(F.slice("signature", 1, index.posted_lists))
    )
    postings_per_partition = (
        num_vectors
        * index.posted_lists
        // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    block_size = min(max(postings_per_partition, _SIGNATURE_ROWS), index.max_block)
    # There is one row per pivot, so this broadcast is bounded by max_pivots.
    block_counts = postings.groupBy("pivot").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiles = (
        postings.join(broadcast(block_counts), "pivot")
        .withColumn("block", pmod(xxhash64("node", "pivot"), "blocks"))
        .withColumn("other", explode(sequence(lit(0).cast("long"), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold, index)

    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        verify, "node BIGINT, neighbour BIGINT, links BIGINT"
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"])
    for dim in sorted(dims.unique().to_pylist()):
        yield dim, rows.filter(pc.equal(dims, dim))


def _choose_pivots(
    distinct_vectors: DataFrame, num_vectors: int, threshold: float, index: PivotIndex
) -> dict[int, tuple[int, np.ndarray]]:
    """Choose pivots from a sample, and return a mapping from vector dimension to (first pivot ID, pivot matrix).

    Pivots are separated by at least twice the threshold angle. Otherwise a large cluster would contribute many
    pivots, and their ranking would be noise for the other vectors in that cluster.
    """
    sample_size = min(8 * isqrt(num_vectors), index.max_pivots)
    vector_hash = xxhash64("vector")
    oversampled = distinct_vectors.select("vector").filter(
        pmod(vector_hash, lit(max(num_vectors, 1))) < 2 * sample_size
    )
    sample = oversampled.orderBy(vector_hash).limit(sample_size).toArrow()
    max_similarity = np.cos(min(2 * np.arccos(threshold), np.pi))
    pivots, first_pivot_id = {}, 0
    for dim, rows in _group_by_dimension(sample):
        unit_vectors = _l2_normalize(rows["vector"]).astype(np.float32)
        num_pivots = 0
        for vector in unit_vectors:
            if not (unit_vectors[:num_pivots] @ vector > max_similarity).any():
                unit_vectors[num_pivots], num_pivots = vector, num_pivots + 1
        pivots[dim], first_pivot_id = (
            first_pivot_id,
            unit_vectors[:num_pivots].copy(),
        ), first_pivot_id + num_pivots
    return pivots


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, index: PivotIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, rows in _group_by_dimension(batch):
            # Vectors of a dimension too rare to be sampled share one posting list, where all pairs are verified.
            first_pivot_id, pivot_vectors = pivots.value.get(
                dim, (-dim, np.zeros((1, dim), np.float32))
            )
            signature_length = min(index.signature_length, len(pivot_vectors))
            for start in range(0, len(rows), _SIGNATURE_ROWS):
                chunk = rows[start : start + _SIGNATURE_ROWS]
                distances = (
                    -_l2_normalize(chunk["vector"]).astype(np.float32) @ pivot_vectors.T
                )
                nearest = np.argpartition(distances, signature_length - 1)[
                    :, :signature_length
                ]
                ranked = np.take_along_axis(
                    nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
                )
                signatures = pa.FixedSizeListArray.from_arrays(
                    (ranked.ravel() + first_pivot_id).astype(np.int32), signature_length
                )
                yield chunk.append_column(
                    "signature", signatures.cast(pa.list_(pa.int32()))
                )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count the pivots shared by each left/right signature pair. If ``below`` is set, only smaller pivot IDs count."""
    pivots, inverse_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[inverse_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    if below is not None:
        membership[pivots >= below] = 0
    return sum(membership[pivot_idx] for pivot_idx in inverse_idx[: len(left)].T)


def _verify_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    pivot, low_block, high_block = (
        tile[name][0].as_py() for name in ("pivot", "low", "high")
    )
    signatures = _to_matrix(tile["signature"])
    unit_vectors = _l2_normalize(tile["vector"])
    posted_pivots = signatures[:, : index.posted_lists]
    min_shared = min(index.min_shared, signatures.shape[1])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    block_rows = (np.flatnonzero(blocks == block) for block in (low_block, high_block))
    for left, right in product(
        *(np.array_split(rows, len(rows) // _COMPARED_ROWS + 1) for rows in block_rows)
    ):
        if (
            not len(left)
            or not len(right)
            or low_block == high_block
            and left[0] > right[0]
        ):
            continue
        candidates = (
            _count_shared_pivots(signatures[left], signatures[right]) >= min_shared
        )
        candidates &= (
            _count_shared_pivots(posted_pivots[left], posted_pivots[right], below=pivot)
            == 0
        )
        if low_block == high_block:
            candidates &= left[:, None] < right
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        adjacency = candidates[left_mask][:, right_mask] & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        row_idx, col_idx = np.nonzero(adjacency & (roots[left, None] != roots[right]))
        roots = union_components(roots, np.stack([left[row_idx], right[col_idx]]))
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
