"""Strict date parsing and formatting, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    lit,
    regexp_replace,
    rpad,
    sequence,
    substring_index,
    translate,
    trim,
    trunc,
    weekday,
    when,
)

# Spark casts accept partial dates and trailing text, so validate the format before casting.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "[ T]([01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS_PATTERN = ":[0-5][0-9]"
_TIME_PATTERN = _HOUR_MINUTE_PATTERN + _SECONDS_PATTERN
_US_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})\z"

# Friday and Saturday (Monday = 0).
WEEKEND_NIGHTS = (4, 5)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone and optional seconds and fractional seconds; null if invalid."""
    return when(
        text.rlike(
            rf"\A{_ISO_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}({_SECONDS_PATTERN}(\.[0-9]+)?)?\z"
        ),
        text.try_cast("timestamp_ntz"),
    )


def normalize_date(text: Column) -> Column:
    """Parse a manually entered date in ISO (time optional) or month/day/year format; null if invalid."""
    trimmed = trim(text)
    return (
        when(
            trimmed.rlike(rf"\A{_ISO_DATE_PATTERN}({_TIME_PATTERN})?\z"),
            regexp_replace(trimmed, _TIME_PATTERN, ""),
        )
        .when(
            trimmed.rlike(_US_DATE_PATTERN),
            regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal. Dates are treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string, padding any fractional seconds to six digits."""
    text = translate(timestamp.cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``. Avoids ``date_format``, which shifts times in a DST gap."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def week_start(value: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(value.cast("date"), "week")


def is_weekend_night(night: Column) -> Column:
    """Check whether a night falls on a Friday or Saturday."""
    return weekday(night).isin(*WEEKEND_NIGHTS)


def nights_between(arrival: Column, departure: Column) -> Column:
    """Return the dates from arrival (inclusive) to departure (exclusive), or null if there are none."""
    return when(departure > arrival, sequence(arrival, date_sub(departure, 1)))
