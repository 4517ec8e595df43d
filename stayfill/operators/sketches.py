"""Approximate aggregations using mergeable sketches, where an exact result would shuffle every key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    substring_index,
    trunc,
    xxhash64,
)

from stayfill.operators.inventory import with_scrape_date
from stayfill.operators.orders import explode_stay_nights

UNIT_NIGHT_KEYS = ["resort_id", "property_type_id", "room_type_id", "stay_date"]

# 2**15 buckets give a standard error of about 0.6% and use 32 KiB per day.
_COVERAGE_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch that tracks m items has a count error of at most this factor * total / m.
_FREQUENT_ITEMS_ERROR = 3.5


def coverage_sketches(inventory: DataFrame) -> DataFrame:
    """Return the live row count and a HyperLogLog sketch of unit nights for each scrape date."""
    # xxhash64 skips nulls, so hash a null indicator alongside each column.
    key_hash = xxhash64(
        *(expr for name in UNIT_NIGHT_KEYS for expr in (isnull(name), col(name)))
    )
    sketch = hll_sketch_agg(key_hash, _COVERAGE_PRECISION)
    return (
        with_scrape_date(
            inventory.filter("is_deleted = false AND creation_date IS NOT NULL")
        )
        .groupBy("scrape_date")
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )


def coverage_estimate(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into a single-row estimate of distinct unit nights."""
    return sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unit_nights")
    )


def coverage_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct unit nights. The unpartitioned window sees only one row per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("scrape_date"))
    return sketches.select(
        "scrape_date",
        "records",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
    )


def points_quantiles(units: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of points per night by unit type and check-in month."""
    nights = datediff("check_out", "check_in")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    prices = percentile_approx(
        col("current_points") / nights, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        units.filter((col("current_points") > 0) & (nights > 0))
        .groupBy("unit_type", trunc("check_in", "month").alias("check_in_month"))
        .agg(
            count("*").alias("offers"),
            *(prices[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def hot_nights(extract: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy-hitter resort nights by demand, in a single pass with no shuffle by key.

    Every night with at least ``min_share`` of the demand is reported, and none with less than half of that. The
    sketch is sized for a maximum error of ``min_share / 4``, and the threshold is midway between the two bounds.
    """
    threshold = min_share * 0.75
    max_error = min_share * 0.25
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    k = math.ceil(1 / (threshold - max_error))
    night_key = concat_ws(" ", "resort_id", "stay_date")
    frequent_items = call_function("approx_top_k", night_key, lit(k), lit(max_tracked))
    return (
        explode_stay_nights(extract)
        .agg(frequent_items.alias("frequent"), count("*").alias("total_demands"))
        .select(inline("frequent"), "total_demands")
        .filter(col("count") >= threshold * col("total_demands"))
        .select(
            substring_index("item", " ", 1).cast("long").alias("resort_id"),
            substring_index("item", " ", -1).cast("date").alias("stay_date"),
            col("count").alias("demand_estimate"),
            "total_demands",
        )
    )
