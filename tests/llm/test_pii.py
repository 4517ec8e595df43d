"""Tests for detecting and redacting PII and terms that reveal it. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from stayfill.llm.pii import (
    DisclosureRule,
    find_revealing_terms,
    sanitise,
    sanitise_documents,
)
from stayfill.llm.tables import possible_matches
from tests.llm import brute_force
from tests.llm.support import make_documents, get_executed_plan, generate_text
from tests.support import to_multiset, collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def corpus():
    """Return rows with a username that always co-occurs with one email, a town that usually does, and a common word."""
    rows = [
        (
            i,
            f"{generate_text(i, 30)} write Quixote of Zembla at q7@example.com {generate_text(-i, 30)}",
        )
        for i in range(1, 21)
    ]
    rows += [
        (21, "Zembla is cold."),
        *(
            (i, f"write of at com example {generate_text(i, 30)}")
            for i in range(22, 201)
        ),
    ]
    return rows + [
        (i, f"Xanadu +1 555 010 9999 {generate_text(0, 60)}") for i in range(201, 211)
    ]


def test_pii_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"ab0129 .-+@_()é🌴\n",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "+1 (555) 010-",
        CARD_NUMBER,
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1" * 3000,
        "a" * 3000,
        "x@y" + ".z" * 20_000,
        "🌴 1.2.3.4," * 20_000,
    ]

    result_df = sanitise(make_documents(spark, enumerate(texts))).select(
        "row.doc_id", "base"
    )

    actual = [[span[:3] for span in row.base] for row in sorted(result_df.collect())]
    assert actual == list(map(brute_force.personal_spans, texts))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_disclosure_is_fraction_of_entity_information_content(spark, corpus):
    information_content = math.log(210 / 20)
    assert collect_sorted_tuples(
        find_revealing_terms(make_documents(spark, corpus))
    ) == [
        ("q7", 1.0, "revealing"),
        ("quixote", 1.0, "revealing"),
        (
            "zembla",
            pytest.approx(
                (information_content + math.log(20 / 21)) / information_content
            ),
            "email_related",
        ),
    ]
    assert find_revealing_terms(
        make_documents(spark, corpus), DisclosureRule(min_support=21)
    ).isEmpty()


def test_skips_corpus_lookup_for_terms_cooccurring_with_many_entities(
    spark, monkeypatch
):
    lookup_terms = set()

    def spy_possible_matches(rows, wanted, key):
        lookup_terms.update(row[key] for row in wanted.collect())
        return possible_matches(rows, wanted, key)

    monkeypatch.setattr("stayfill.llm.pii.possible_matches", spy_possible_matches)
    fillers = [" ".join(f"w{i}x{j}" for j in range(300)) for i in range(50)]
    rows = [
        (i, f"{filler} the user{i % 5}@example.com") for i, filler in enumerate(fillers)
    ]
    actual = {
        row.term for row in find_revealing_terms(make_documents(spark, rows)).collect()
    }

    assert actual == lookup_terms == {f"user{i}" for i in range(5)}


def test_removes_or_generalises_terms_and_preserves_clean_text(spark, corpus):
    edge_cases = {
        None: None,
        "": "",
        f"🌴 {CARD_NUMBER}, 10.0.0.1 and 10.0.0.256": "🌴 [CARD], [IP] and 10.0.0.256",
        "root@10.0.0.1 twice root@10.0.0.1": "[EMAIL] twice [EMAIL]",
        "z" * 300_000 + " 7": "z" * 300_000 + " 7",
    }
    replacements = {
        "Quixote": "",
        "Zembla": "[EMAIL_RELATED]",
        "q7@example.com": "[EMAIL]",
        "+1 555 010 9999": "[PHONE]",
    }

    def make_expected_row(doc_id, text):
        redacted = (
            edge_cases[text]
            if text in edge_cases
            else re.sub(
                "|".join(map(re.escape, replacements)),
                lambda match: replacements[match[0]],
                text,
            )
        )
        return doc_id, redacted, None, None, None if redacted == text else len(redacted)

    rows = corpus + [(doc_id, text) for doc_id in (None, 1, 1) for text in edge_cases]
    assert to_multiset(sanitise_documents(make_documents(spark, rows))) == to_multiset(
        make_documents(spark, [make_expected_row(*row) for row in rows])
    )
