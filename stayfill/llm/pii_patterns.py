"""Column expressions for detecting and replacing PII in text.

A *span* is a struct of ``kind``, ``start``, ``end`` and ``value``. Offsets are zero-based code point positions, and
``end`` is exclusive. Every expression runs in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    forall,
    greatest,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from stayfill.llm.expressions import find_all, let, prefix_scan

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string>>"

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent stack overflows and
# quadratic rescanning on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans of a pattern's leftmost matches. ``classify`` returns a match's kind, or null to drop it."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            classify(value).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)), add
        )
        spans = zip_with(matches, ends, build_span)
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span.kind.isNotNull())
        ).otherwise(empty_spans())

    return let(find_all(text, pattern), matches_to_spans)


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def may_contain_pii(text: Column) -> Column:
    """Check for a digit or ``@``, as a cheap prefilter that passes every text with a PII span."""
    return text.rlike("[0-9@]")


def find_pii_spans(text: Column) -> Column:
    """Return email, IPv4 address, card number and phone number spans, in that order and then by position.

    IPv4 octets must be at most 255, card numbers must have 13 to 19 digits and pass the Luhn check, and phone numbers
    must have 9 to 15 digits. A match that fails validation is dropped entirely. Spans of different kinds may overlap.
    """
    validators = {
        "email": lambda value: lit(True),
        "ip": _is_ip,
        "card": _is_card,
        "phone": _is_phone,
    }

    def find_spans_of_kind(kind: str) -> Column:
        return find_spans(
            text, PATTERNS[kind], lambda value: when(validators[kind](value), kind)
        )

    return when(
        may_contain_pii(text), concat(*map(find_spans_of_kind, PATTERNS))
    ).otherwise(empty_spans())


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(kind, length)``, skipping any part that overlaps an earlier span."""

    def sort_key(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("minus_end"),
            span.kind.alias("kind"),
        )

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        def build_segment(span: Column, index: Column) -> Column:
            uncovered_length = max_ends[index + 1] - greatest(
                max_ends[index], span.start
            )
            replacement_text = when(
                uncovered_length > 0, replacement(span.kind, uncovered_length)
            )
            return concat_ws(
                "", slice_text(max_ends[index], span.start), replacement_text
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            array_prepend(transform(sorted_spans, lambda span: -span.minus_end), 0),
            greatest,
        )
        return let(
            split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: rebuild_text(chars, sorted_spans, ends)
            ),
        )

    return when(
        size(spans) > 0, let(sort_array(transform(spans, sort_key)), replace_sorted)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    # Luhn checksum: double every second digit from the right and sum the digits of the result.
    addends = transform(
        split(reverse(extract_digits(value)), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = aggregate(addends, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return length(extract_digits(value)).between(13, 19) & (checksum % 10 == 0)
