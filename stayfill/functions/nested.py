"""Strict JSON parsing and helpers for nested columns."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt_text",
}
# Randomly generated per process so that input text cannot spoof the end marker.
_END_MARKER = secrets.token_hex(16)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it only once even if it is referenced repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return flatten(array_compact(arrays))


def parse_json_object(text: Column, fields: str = "") -> Column:
    """Parse exactly one JSON object into a struct of ``fields`` (a DDL string); null for any other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an
    array ending with a marker: the marker is the second element only if the text is a single value.
    """
    wrapped = concat(
        lit('{"framed_text":['), text, lit(f',{{"end_of_text":"{_END_MARKER}"}}]}}')
    )
    element_ddl = ", ".join(filter(None, [fields, "end_of_text STRING"]))
    parsed = from_json(
        wrapped,
        f"framed_text ARRAY<STRUCT<{element_ddl}>>, corrupt_text STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(wrapper: Column) -> Column:
        values = wrapper["framed_text"]
        ends_at_marker = (size(values) == 2) & (
            get(values, 1)["end_of_text"] == _END_MARKER
        )
        return when(wrapper["corrupt_text"].isNull() & ends_at_marker, get(values, 0))

    return evaluate_once(parsed, extract_single_value)
