"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

The scan is a single pass with no shuffle. Templates are embedded in the query plan as literals.
"""

import json
from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_sort,
    arrays_overlap,
    col,
    concat,
    flatten,
    from_json,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayfill.llm.expressions import TERM_PATTERN, bigrams, find_all, let
from stayfill.llm.license_templates import TEMPLATES
from stayfill.operators.tables import with_column_evaluated_once

# A notice may be a paragraph, a line, a sentence or the entire document.
_SEPARATOR_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s")
# The copyright holder and year vary between copies of a license.
_COPYRIGHT_PATTERN = (
    r"copyright\s++(?:\(c\)|©|[0-9]{4})(?:(?!all rights reserved)[^\n.])*+"
)
# The score is negated so that the best match sorts first.
_MATCHES_SCHEMA = "array<struct<minus_dice: double, license: string>>"


def normalized_words(text: Column) -> Column:
    """Return lowercase words with normalized spelling, dropping punctuation, comment markers and copyright holders."""
    cleaned_text = regexp_replace(lower(text), _COPYRIGHT_PATTERN, " ")
    return find_all(_normalize_spelling(cleaned_text), TERM_PATTERN)


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match every text, and each of its paragraphs, lines and sentences, against the license templates.

    Returns one row per input row: ``doc_id``, ``licenses`` (the best match of each passage that meets the threshold,
    sorted), and the best overall match as ``license`` with its ``dice`` score. Ties are broken by license name. If
    nothing matches, as with null and empty texts, ``licenses`` is empty and ``license`` and ``dice`` are null.
    Duplicate rows are preserved, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_rows = _collect_template_bigrams(docs_df.sparkSession, templates)
    templates_col = from_json(
        lit(json.dumps(template_rows)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    keywords = sorted(
        {
            word
            for row in template_rows
            for word in _select_prefilter_words(row["bigrams"], threshold)
        }
    )

    def may_match(passage: Column) -> Column:
        return arrays_overlap(
            find_all(_normalize_spelling(lower(passage)), TERM_PATTERN),
            split(lit(" ".join(keywords)), " "),
        )

    text = col("text")
    passages = array_distinct(
        concat(
            array(text), *(split(text, separator) for separator in _SEPARATOR_PATTERNS)
        )
    )
    matches = flatten(
        transform(
            F.filter(passages, may_match),
            lambda x: _match_passage(x, templates_col, threshold),
        )
    )
    doc_matches = when(may_match(text), matches).otherwise(
        array().cast(_MATCHES_SCHEMA)
    )
    best_match = array_min("found")
    return with_column_evaluated_once(
        docs_df.select("doc_id", "text"), "found", doc_matches
    ).select(
        "doc_id",
        best_match.license.alias("license"),
        (-best_match.minus_dice).alias("dice"),
        array_sort(array_distinct("found.license")).alias("licenses"),
    )


def _normalize_spelling(text: Column) -> Column:
    return replace(
        replace(text, lit("licenc"), lit("licens")), lit("https:"), lit("http:")
    )


def _bigram_set(text: Column) -> Column:
    return array_distinct(bigrams(normalized_words(text)))


def _collect_template_bigrams(
    spark: SparkSession, templates: Mapping[str, tuple[str, ...]]
) -> list[dict]:
    """Collect each template's bigrams, normalized with the same expression that is applied to documents."""
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    templates_df = spark.range(1).select(
        inline(
            from_json(
                lit(json.dumps(records)), "array<struct<license: string, text: string>>"
            )
        )
    )
    rows = templates_df.select(
        "license", _bigram_set(col("text")).alias("bigrams")
    ).collect()
    return [row.asDict() for row in rows if row.bigrams]


def _select_prefilter_words(template_bigrams: list[str], threshold: float) -> list[str]:
    """Select long words from a template such that any text meeting the threshold contains at least one of them."""
    min_overlap = ceil(len(template_bigrams) * threshold / (2 - threshold) - 1e-9)
    pairs, words = [bigram.split(" ") for bigram in template_bigrams], []
    while len(pairs) >= min_overlap:
        words.append(max((word for pair in pairs for word in pair), key=len))
        pairs = [pair for pair in pairs if words[-1] not in pair]
    return words


def _match_passage(passage: Column, templates: Column, threshold: float) -> Column:
    """Return a passage's best match, if any. A size filter skips templates that cannot reach the threshold."""

    def find_best_match(passage_bigrams: Column) -> Column:
        def dice(overlap: Column, template: Column) -> Column:
            return 2 * overlap / (size(passage_bigrams) + size(template.bigrams))

        candidates = F.filter(
            templates,
            lambda x: dice(least(size(passage_bigrams), size(x.bigrams)), x)
            >= threshold,
        )
        scored = transform(
            candidates,
            lambda template: struct(
                (
                    -dice(
                        size(array_intersect(passage_bigrams, template.bigrams)),
                        template,
                    )
                ).alias("minus_dice"),
                template.license.alias("license"),
            ),
        )
        return F.slice(
            sort_array(F.filter(scored, lambda match: -match.minus_dice >= threshold)),
            1,
            1,
        )

    return let(_bigram_set(passage), find_best_match)
