"""Array column expressions that run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A term is a sequence of Unicode letters, marks and digits.
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def bigrams(words: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""

    def build_bigrams(bound_words: Column) -> Column:
        next_words = F.slice(bound_words, 2, size(bound_words))
        return transform(
            next_words, lambda word, index: concat_ws(" ", bound_words[index], word)
        )

    return let(words, build_bigrams)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes. ``combine`` must be associative."""

    def apply_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def scan(bound_values: Column) -> Column:
        exponents = sequence(
            lit(0), log2(greatest(size(bound_values), lit(1))).cast("int")
        )
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            bound_values,
            apply_pass,
        )

    return let(values, scan)
