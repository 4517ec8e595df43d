"""Tests for the FM-index and substring deduplication, validated against brute-force counting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayfill.llm.arrays import counts_to_offsets
from stayfill.llm.fm_index import FMIndex, WaveletTree
from stayfill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.support import make_documents, generate_text
from tests.support import to_multiset

SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5)


def assert_matches_brute_force(spark, rows, window, **options):
    expected = remove_duplicate_spans([text for _, text in rows], window)
    result_df = remove_duplicate_substrings(
        make_documents(spark, rows), window, **options
    ).drop("removed")
    assert to_multiset(result_df) == Counter(
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    )


@given(st.lists(st.integers(0, 8), max_size=80), st.integers(0, 8))
def test_wavelet_tree_ranks(symbols, symbol):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols, np.int64), 9).sorted_rank(
        np.full(len(positions), symbol), positions
    )
    assert ranks.tolist() == [
        sum(x < symbol for x in symbols) + symbols[:i].count(symbol) for i in positions
    ]


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics(indexed_seqs, query_seqs, min_count):
    def flatten(sequences):
        return np.array(sum(sequences, []), np.int64), counts_to_offsets(
            np.array(list(map(len, sequences)))
        )

    def get_longest_match_length(suffix):
        def count_occurrences(length):
            return sum(
                seq[i : i + length] == suffix[:length]
                for seq in indexed_seqs
                for i in range(len(seq))
            )

        return max(
            (
                length
                for length in range(1, len(suffix) + 1)
                if count_occurrences(length) >= min_count
            ),
            default=0,
        )

    statistics = FMIndex(*flatten(indexed_seqs), 3).matching_statistics(
        *flatten(query_seqs), np.full(len(query_seqs), min_count)
    )
    assert statistics.tolist() == [
        get_longest_match_length(seq[i:]) for seq in query_seqs for i in range(len(seq))
    ]


def test_removes_all_occurrences_and_reports_removed_spans(spark):
    rows = [(1, "a b c d x\ty\nb c d e"), (2, "q  a b c"), (3, "A b c"), (4, "c d")]
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.removed])
        for row in remove_duplicate_substrings(make_documents(spark, rows), 3).collect()
    }
    assert actual == {
        1: ("x y e", [(0, 4), (6, 9)]),
        2: ("q", [(1, 4)]),
        3: ("A b c", []),
        4: ("c d", []),
    }


def test_remove_duplicate_substrings_handles_edge_cases(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (None, f"{generate_text(3, 50)} {passage}"),
        (None, f"{passage} {generate_text(4, 30_000)} {short_passage}"),
        (5, f"x {short_passage} y"),
        (5, passage.replace(" ", " ", 1) + " z"),
        *[(6, generate_text(5, 40))] * 3,
        *[(7, generate_text(6, 10))] * 2,
        (8, "la " * 500),
        (9, "lo " * 35),
        (10, "li " * 36),
        (11, "星" * 100_000),
    ]
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize(
    "window, options", [(12, {"crowd": 2, "shard_words": 100}), (1, {})]
)
def test_skewed_anchors_and_small_shards_do_not_affect_results(spark, window, options):
    rng = random.Random(window)
    footer = generate_text(0, 20)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(60)]
    rows += [
        (i, f"{generate_text(i, 15)} {footer} {generate_text(-i, 3)}")
        for i in range(100, 160)
    ]
    assert_matches_brute_force(spark, rows, window, **options)
