"""Tests comparing the pivot index with brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from stayfill.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from stayfill.llm.tables import CORPUS_TABLES
from tests.llm import brute_force
from tests.llm.support import table
from tests.support import collect_sorted_tuples


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_at_cosine_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * unit(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )


def search(spark, vectors: np.ndarray, **options):
    """Return the near-duplicate results in input order and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = table(
        spark, enumerate(vectors.tolist()), CORPUS_TABLES["embeddings"]
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return (
        find_near_duplicate_vectors(embeddings_df, **options)
        .toArrow()
        .sort_by("vec_id"),
        adjacency,
    )


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(1500, 64)))
    result, adjacency = search(
        spark,
        np.vstack(
            [
                vectors,
                sample_at_cosine_similarity(vectors, 0.9001, rng),
                sample_at_cosine_similarity(vectors, 0.8999, rng),
            ]
        ),
    )

    assert (result["n_links"].to_numpy() <= adjacency.sum(axis=1)).all()
    assert result["n_links"].to_numpy().sum() >= 0.97 * adjacency.sum() >= 2900


@pytest.mark.parametrize("max_block", [200, 8192])
def test_large_cluster_and_chain_match_brute_force_across_blocks(spark, max_block):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(400, 32)))
    chain = [base_vectors[1]]
    for _ in range(30):
        chain.append(sample_at_cosine_similarity(chain[-1], 0.94, rng))
    cluster = sample_at_cosine_similarity(
        np.repeat(base_vectors[:1], 600, axis=0), 0.99, rng
    )
    result, adjacency = search(
        spark,
        np.vstack([base_vectors, chain, 5 * cluster, cluster[:20]]),
        index=PivotIndex(max_block=max_block),
    )

    component_ids = [
        min(component)
        for component in brute_force.find_connected_components(
            len(adjacency), lambda left, right: adjacency[left, right]
        )
    ]
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == component_ids
    assert result["kept"].to_pylist() == [
        vec_id == component_id for vec_id, component_id in enumerate(component_ids)
    ]


def test_handles_invalid_vectors_duplicates_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *[(3, [1.0, 0.0])] * 2,
        (None, [3e38, 1.0]),
        (4, [1e-40, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (7, [2.0, 0.1, 0.0]),
    ]
    expected = [
        *[(3, 3, 3, True)] * 2,
        (4, 3, 3, False),
        (5, 0, 5, True),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 17)],
        (None, 3, 3, False),
    ]
    embeddings_df = table(spark, rows, CORPUS_TABLES["embeddings"])
    # Sampling a single vector leaves either the 2D or the 3D vectors without a pivot.
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(embeddings_df, index=PivotIndex(max_pivots=1))
        )
        == expected
    )
