"""Tests for licence detection, validated against brute-force comparison with every template."""

import random
import re

import pytest

from stayfill.llm.license_templates import TEMPLATES
from stayfill.llm.licenses import scan_licenses
from tests.llm.support import make_documents, get_executed_plan, generate_text


def bigram_set(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower().replace("https:", "http:"))
    return set(zip(words, words[1:]))


def test_detects_license_notices_and_full_texts_at_any_position(spark):
    mit_header = "\n".join(
        f" * {line}"
        for line in f"Copyright (c) 2020 Some Body\n\n{TEMPLATES['MIT'][0]}".split("\n")
    )
    cases = {
        f"{generate_text(1, 40)}\nRELEASED  under the MIT licence!\n{generate_text(2, 30_000)}": [
            "MIT"
        ],
        f"/*\n{mit_header}\n */\n{generate_text(3, 900)}": ["MIT"],
        f"{generate_text(4, 9)}. Licensed under CC BY-NC 4.0. Go on.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Copyright 2020 Some Body. All rights reserved.\nLicensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "We talked at length about whether the MIT License suits a university.": [],
        "": [],
        None: [],
    }
    rows = [*enumerate(cases), *[(None, "Released under the ISC License.")] * 2]
    result_df = scan_licenses(make_documents(spark, rows))

    actual = sorted(
        result_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    assert [row.licenses for row in actual] == [*cases.values(), ["ISC"], ["ISC"]]
    assert [(row.license, row.dice) for row in actual[4:6]] == [
        ("Apache-2.0", 1.0),
        (None, None),
    ]
    assert not re.search("Python|Arrow|Join|Exchange", get_executed_plan(result_df))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    # Perturb each template with random word deletions and insertions, and flatten it to a single sentence.
    texts = [
        " ".join(
            rng.choices([word, "", f"{word} other"], [9, drop_weight, 1])[0]
            for word in re.findall(r"\w+", template)
        )
        for _, template in templates
        for drop_weight in (0.5, 2)
    ]
    texts = [text.replace("https", "http") for text in texts]

    def find_best_match(text):
        bigrams = bigram_set(text)
        neg_dice, name = min(
            (
                -2
                * len(bigrams & bigram_set(template))
                / (len(bigrams) + len(bigram_set(template))),
                name,
            )
            for name, template in templates
        )
        return (name, -neg_dice) if -neg_dice >= threshold else (None, None)

    actual = sorted(
        scan_licenses(
            make_documents(spark, enumerate(texts)), threshold=threshold
        ).collect()
    )
    assert [(row.license, row.dice) for row in actual] == list(
        map(find_best_match, texts)
    )
