"""Tests for detecting verbatim and re-parameterised benchmark items in documents. All questions are synthetic."""

import re

import pytest

from stayfill.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from stayfill.llm.tables import CORPUS_TABLES
from tests.llm.support import make_documents, get_executed_plan, generate_text, table
from tests.support import to_multiset, collect_sorted_tuples

QUESTION_TEMPLATE = (
    "{} walks {} {} every day to see a friend, and then {} takes a bus for 12 minutes to the lake. "
    "How far does {} walk if the trip of {} {} is made twice?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", 5, "miles", "Tom", "Tom", 5, "miles")),
    (2, generate_text(1, 60)),
    (3, "what is the capital of the moon"),
    (4, "too short"),
    (5, "Anna 1 Bert 2 Carl 3 Dora 4 Emil 5 Fay 6 Gus 7"),
    (6, None),
    (7, ""),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], CORPUS_TABLES["benchmark"]
    )


def test_flags_verbatim_and_reparameterised_benchmark_items(spark, benchmark):
    verbatim = BENCHMARK_ITEMS[0][1]
    words = BENCHMARK_ITEMS[1][1].split()
    cases = {
        verbatim: (1, 0),
        verbatim.lower(): (1, 0),
        verbatim.upper().replace(" ", " -\n"): (1, 0),
        verbatim.title(): (1, 0),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Zoë", "Zoë", "1,200.5", "km"
        ): (1, 7),
        QUESTION_TEMPLATE.format(
            "Tom", "seven", "miles", "Tom", "Tom", "seven", "miles"
        ): (1, 2),
        QUESTION_TEMPLATE.format("Ann", 7, "km", "Bob", "Cem", 9, "feet").replace(
            "12", "3"
        ): None,
        " ".join(words[20:33]): (2, 0),
        " ".join(words[20:32]): None,
        " ".join([*words[:30], "edited", *words[31:]]): (2, 0),
        "what is the capital of the moon?": (3, 0),
        "What is the capital of the moon?": (3, 0),
        "too short": None,
        BENCHMARK_ITEMS[4][1]: (5, 0),
        "Uma 9 Vic 8 Wim 7 Xia 6 Yan 5 Zed 4 Abe 3": None,
    }
    rows = [
        (i, f"{generate_text(i + 10, 50)} {text} {generate_text(i + 100, 50)}")
        for i, text in enumerate(cases)
    ]
    result_df = flag_contamination(make_documents(spark, rows), benchmark)

    actual = [
        (row.item_id, row.changed_slots) if row.contaminated else None
        for row in sorted(result_df.collect())
    ]
    assert dict(zip(cases, actual)) == cases
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_slot_consistency_is_evaluated_per_occurrence(spark, benchmark):
    text = " ".join(
        QUESTION_TEMPLATE.format(name, i, "km", name, name, i, "km")
        for i, name in enumerate(["Ann", "Bob"])
    )
    matches_df = find_benchmark_matches(make_documents(spark, [(1, text)]), benchmark)
    assert collect_sorted_tuples(
        matches_df.select("item_id", "slot_consistency", "contaminated")
    ) == [(1, 1.0, True)]


def test_drop_contaminated_handles_nulls_duplicates_and_long_documents(
    spark, benchmark
):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(5, 20)),
        *[(3, generate_text(6, 20))] * 2,
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[1][1]),
        (3, f"{generate_text(7, 30_000)} {BENCHMARK_ITEMS[1][1]}"),
        *[(4, BENCHMARK_ITEMS[0][1])] * 2,
    ]
    assert to_multiset(
        drop_contaminated(
            make_documents(spark, clean_rows + contaminated_rows), benchmark
        )
    ) == to_multiset(make_documents(spark, clean_rows))
