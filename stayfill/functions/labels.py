"""Display labels and text formatting for names and availability metrics in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

AVAILABLE = "Available"
NOT_AVAILABLE = "Not Available"
RISK_LEVELS = ["Critical", "High Risk", "Medium Risk", "Low Risk"]

# Placeholders for a missing property type, as found in manual input, spreadsheets and exports.
PLACEHOLDER_NAMES = [
    "",
    " ",
    "N/A",
    "n/a",
    "NA",
    "na",
    "nan",
    "NaN",
    "null",
    "NULL",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# HTML special characters. The ampersand must come first to avoid double-escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def coalesce_text(value: Column, default: str = "") -> Column:
    """Replace null with a default string."""
    return coalesce(value, lit(default))


def clean_property_type(name: Column) -> Column:
    """Normalize null and placeholder property types to the string ``None``. Matching is exact."""
    return when(name.isNull() | name.isin(PLACEHOLDER_NAMES), "None").otherwise(name)


def availability_status(units: Column) -> Column:
    """Return a status label indicating whether any units are available."""
    return when(units > 0, AVAILABLE).otherwise(NOT_AVAILABLE)


def risk_level(units: Column) -> Column:
    """Map minimum nightly availability to a risk level. Negative counts are high risk, not critical (sold out)."""
    critical, high, medium, low = RISK_LEVELS
    return (
        when(units == 0, critical)
        .when(units <= 1, high)
        .when(units <= 3, medium)
        .otherwise(low)
    )


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
