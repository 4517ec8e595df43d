"""Tests for SimHash, vantage-point tree search and near-duplicate grouping, validated against all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from stayfill.llm import vantage_tree
from stayfill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm import brute_force
from tests.llm.support import make_documents, generate_text, table
from tests.support import to_multiset, collect_sorted_tuples


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate fingerprints from random walks flipping 1-4 bits per step. One long walk uses only the upper 32 bits."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for num_steps, lowest_bit in [(600, 32), *[(6, 0)] * 300]:
        fingerprint = rng.getrandbits(64)
        for _ in range(num_steps):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(lowest_bit, 64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("max_distance", [3, 4])
def test_near_duplicate_pairs_match_brute_force_across_shards(spark, max_distance):
    fingerprints = generate_clustered_fingerprints(max_distance)
    signed = fingerprints.view(np.int64).tolist()
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    expected = [
        (signed[a], signed[b], distances[a, b])
        for a, b in np.argwhere(distances <= max_distance)
    ]
    fingerprints_df = table(
        spark, zip([*signed, *signed[:5], None]), "fingerprint BIGINT"
    )

    assert collect_sorted_tuples(
        find_near_duplicate_pairs(fingerprints_df, max_distance, shard_size=200)
    ) == sorted(pair for pair in expected if pair[0] < pair[1])


def test_fingerprint_routing_has_low_shard_fanout():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = vantage_tree.fit_tree(
        fingerprints[:4096], [vantage_tree.HammingMetric(2**32 - 1, 1)], 16
    )
    shards = list(vantage_tree.route_to_leaves(tree, fingerprints))

    assert len(shards) > 256 and sum(len(members) for _, members, _ in shards) == len(
        fingerprints
    )
    assert sum(len(probes) for _, _, probes in shards) < 5 * len(fingerprints)


def test_group_near_duplicates_handles_edge_cases(spark):
    words = generate_text(1, 1500).split()
    variants = [
        " ".join([*words[: 1500 - 4 * step], f"end{step}"]) for step in range(30)
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a b",
        "a\tb ",
        "a b c d",
        generate_text(2, 30_000),
        *variants,
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "One"),
        (None, "only null ids"),
        (5, "an id used twice"),
        (50, "x"),
        (50, "x"),
    ]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = brute_force.find_connected_components(
        len(rows),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]

    actual = group_near_duplicates(make_documents(spark, rows)).collect()

    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 3
        for group in groups
        for a in group
        for b in group
    )
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(zip((doc_id for doc_id, _ in rows), fingerprints, component_ids))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c", "en"),
        (1, "A b c", "fr"),
        (1, "A b c", "de"),
        (None, "a b c"),
        (None, "d"),
        (3, None),
        (4, ""),
    ]
    expected = [(1, "A b c", "de"), (None, "d"), (3, None)]
    assert to_multiset(
        drop_near_duplicates(make_documents(spark, rows + rows))
    ) == to_multiset(make_documents(spark, expected))
