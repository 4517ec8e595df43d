"""Conversions between the bed type representations used by the order database, the scraper and the vendor."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    expr,
    isnan,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

# Maps flag columns to bed types, ordered from smallest to largest.
BED_FLAGS = {
    "studio": "Studio",
    "bed1": "Bed1",
    "bed2": "Bed2",
    "bed3": "Bed3",
    "bed4": "Bed4",
}
BED_TYPES = list(BED_FLAGS.values())

# Display labels used in alerts.
BED_LABELS = {
    "Studio": "Studio",
    "Bed1": "1 Bedroom",
    "Bed2": "2 Bedroom",
    "Bed3": "3 Bedroom",
    "Bed4": "4 Bedroom",
}

# Maps vendor unit type codes to bed types.
VENDOR_UNIT_TYPES = {
    "STU": "Studio",
    "1BR": "Bed1",
    "2BR": "Bed2",
    "3BR": "Bed3",
    "4BR": "Bed4",
}


def _map_values(column: Column, mapping: Mapping[str, str | int]) -> Column:
    pairs = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return try_element_at(expr(f"map({pairs})"), column)


def coerce_flag(flag: Column) -> Column:
    """Cast a boolean, numeric or string flag (e.g. ``True``, ``1.0``) to boolean; null if NaN or invalid."""
    number = flag.try_cast("double")
    return coalesce(flag.try_cast("boolean"), when(~isnan(number), number != 0))


def bed_type() -> Column:
    """Return the smallest bed type whose flag is set, or null if none is set."""
    when_clauses = " ".join(
        f"WHEN {flag} THEN '{name}'" for flag, name in BED_FLAGS.items()
    )
    return expr(f"CASE {when_clauses} END")


def bedroom_count(bed: Column) -> Column:
    """Return the number of bedrooms for a bed type (0 for a studio)."""
    return _map_values(bed, {name: bedrooms for bedrooms, name in enumerate(BED_TYPES)})


def bed_label(bed: Column) -> Column:
    """Return the display label for a bed type. Unrecognized types are trimmed and passed through."""
    trimmed = regexp_replace(bed, r"\A\s+|\s+\z", "")
    return coalesce(_map_values(trimmed, BED_LABELS), trimmed, lit("Unknown"))


def bed_type_of_unit(unit_type: Column) -> Column:
    """Map a vendor unit type code to a bed type, or null if the code is unrecognized."""
    return _map_values(unit_type, VENDOR_UNIT_TYPES)


def count_bed_types(bed: Column) -> Column:
    """Return an aggregate expression that counts distinct bed types.

    Uses a bitmask because a second distinct count in the same aggregation makes Spark duplicate every input row.
    """
    bitmask = bit_or(
        _map_values(bed, {name: 1 << index for index, name in enumerate(BED_TYPES)})
    )
    return coalesce(bit_count(bitmask), lit(0)).cast("long")
