"""Numeric parsing and the rounding helpers shared by all reports."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, greatest, lit, rint, try_divide, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 64-bit integer; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction and exponent; null for non-numeric text such as ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling it and rounding half to even.

    This matches NumPy and pandas. Spark's ``bround`` uses the decimal representation and can differ on ties.
    """
    scale = 10**places
    return rint(value * scale) / scale


def rounded_mean(column: str, places: int = 2) -> Column:
    """Return an aggregate expression for the mean, rounded for reporting."""
    return round_half_even(avg(column), places)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place; null if ``total`` is 0."""
    return round_half_even(try_divide(part, total) * 100, 1)


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))
