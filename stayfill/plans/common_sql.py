"""SQL fragments shared across queries. All statements assume the default settings."""

from stayfill.settings import DEFAULT_SETTINGS

TODAY = f"DATE '{DEFAULT_SETTINGS.as_of}'"
RUN_TIME = f"TIMESTAMP '{DEFAULT_SETTINGS.run_time}'"
OPEN_STATUS = DEFAULT_SETTINGS.status_id
VENDOR = DEFAULT_SETTINGS.vendor_id

POOL_KEYS = "resort_id, property_type_id, bed_type"
CELL_KEYS = f"{POOL_KEYS}, stay_date"
STAY_KEYS = f"order_id, {POOL_KEYS}"

BED_TYPES = "['Studio', 'Bed1', 'Bed2', 'Bed3', 'Bed4']"
# Explode a stay into one row per night, from arrival (inclusive) to departure (exclusive).
UNNEST_STAY_NIGHTS = "arrival + unnest(range(departure - arrival))::INT"


def rounded(expr: str, decimals: int) -> str:
    """Build SQL that rounds a metric as the reports do: scale the double, round half to even, and scale back."""
    return f"round_even(({expr}) * {10**decimals}, 0) / {10**decimals}"


def bed_type_flag(bed_type_expr: str, inventory_alias: str) -> str:
    """Build SQL that selects the flag for a bed type from the inventory row aliased as ``inventory_alias``."""
    flag_cols = ", ".join(
        f"{inventory_alias}.{flag}"
        for flag in ["studio", "bed1", "bed2", "bed3", "bed4"]
    )
    return f"([{flag_cols}])[list_position({BED_TYPES}, {bed_type_expr})]"
