"""Historical replay of availability matching at earlier points in time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
)

from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.inventory import RUN_KEYS, live_inventory
from stayfill.operators.ordering import running_max, running_sum
from stayfill.operators.orders import explode_stay_nights
from stayfill.operators.stays import available_nights, stay_length
from stayfill.operators.supply import sum_supply, unpivot_supply
from stayfill.operators.tables import all_not_null, collect_distinct_dates, join_lookup
from stayfill.runtime import broadcast_if_small, checkpoint
from stayfill.schemas import POOL_KEY, STAY_KEY

# Inventory rows have a null order id and nulls sort first, so an order sees rows with the same timestamp.
_TIMELINE_ORDER = ["moment", "order_id"]


def fill_rate_backfill(stays: DataFrame, daily_supply: DataFrame) -> DataFrame:
    """Compute the fill rate by scrape date and bed type for stays that were ordered but had not yet started.

    Stays that differ only by order are matched once and weighted by their count.
    """
    group_keys = [*POOL_KEY, "ordered", "arrival", "departure"]
    stay_groups = (
        stays.withColumn("ordered", col("dated").cast("date"))
        .filter(col("ordered") <= col("arrival"))
        .groupBy(*group_keys)
        .agg(count("*").alias("stays"))
    )
    scrape_dates = lit(
        collect_distinct_dates(unpivot_supply(daily_supply), "as_of")
    ).cast("array<date>")

    def is_pending(as_of: Column) -> Column:
        return as_of.between(col("ordered"), col("arrival"))

    pending_counts = (
        stay_groups.groupBy("bed_type", "ordered", "arrival")
        .agg(F.sum("stays").alias("stays"))
        .withColumn("as_of", explode(F.filter(scrape_dates, is_pending)))
        .groupBy("as_of", "bed_type")
        .agg(F.sum("stays").alias("stays"))
    )
    fillable_counts = (
        available_nights(stay_groups, daily_supply)
        .filter(is_pending(col("as_of")))
        .groupBy(*group_keys, "stays", "as_of")
        .agg(count("*").alias("open_nights"))
        .filter(col("open_nights") == stay_length())
        .groupBy("as_of", "bed_type")
        .agg(F.sum("stays").alias("fillable"))
    )
    return (
        pending_counts.join(fillable_counts, ["as_of", "bed_type"], "left")
        .withColumn("fillable", coalesce_zero(col("fillable")))
        .withColumn("fill_rate", col("fillable") / col("stays"))
    )


def fillable_windows(
    stays: DataFrame, inventory: DataFrame, null_flag: bool = True
) -> DataFrame:
    """Find the ranges of consecutive scrape runs at each stay's resort in which the stay was fillable.

    Each run is evaluated independently. Stays that differ only by order are matched once, and every window
    partition holds at most one row per run.
    """
    live_rows = live_inventory(inventory)
    run_window = Window.partitionBy("resort_id").orderBy("scrape_date", "run_count")
    runs = (
        live_rows.groupBy(*RUN_KEYS)
        .agg(F.max("creation_date").alias("run_time"))
        .withColumns(
            {
                "run_no": row_number().over(run_window),
                "next_time": lead("run_time").over(run_window),
            }
        )
    )
    group_keys = [*POOL_KEY, "arrival", "departure"]
    supply_by_run = sum_supply(live_rows, null_flag, by=["scrape_date", "run_count"])
    fillable_runs = (
        available_nights(stays.select(*group_keys).distinct(), supply_by_run)
        .groupBy(*group_keys, "scrape_date", "run_count")
        .agg(F.min("units").alias("units"), count("*").alias("open_nights"))
        .filter(col("open_nights") == stay_length())
    )
    group_window = Window.partitionBy(*group_keys)
    run_ranges = (
        join_lookup(fillable_runs, runs, RUN_KEYS, "inner")
        # Gaps and islands: run number minus row number is constant across consecutive runs.
        .withColumn(
            "series", col("run_no") - row_number().over(group_window.orderBy("run_no"))
        )
        .groupBy(*group_keys, "series")
        .agg(
            count("*").alias("runs"),
            F.min("units").alias("least_units"),
            min_by("run_time", "run_no").alias("opened_at"),
            max_by("next_time", "run_no").alias("closed_at"),
        )
        .withColumn(
            "window_no", row_number().over(group_window.orderBy("series")).cast("long")
        )
    )
    matched = join_lookup(stays, run_ranges, group_keys, "inner")
    return matched.select(
        *STAY_KEY, "window_no", "runs", "least_units", "opened_at", "closed_at"
    )


def availability_at_order_time(
    bottlenecks: DataFrame, inventory: DataFrame, null_flag: bool = True
) -> DataFrame:
    """Return each stay's minimum availability at order time, from that day's scrapes, alongside today's minimum.

    An in-progress run contributes the rows stored so far. Joining each order to all earlier inventory rows
    would fan out at high-volume resorts. Instead, both are unioned into one timeline, and each order reads
    running aggregates from it: first the highest run number, then that run's units for each night.
    """
    live_rows = live_inventory(inventory).withColumnRenamed("creation_date", "moment")
    stays_with_run = checkpoint(_with_run_at_order_time(bottlenecks, live_rows))

    join_keys = [*RUN_KEYS, "property_type_id", "stay_date"]
    nights = explode_stay_nights(stays_with_run).drop("arrival", "departure")
    matched = join_lookup(
        live_rows,
        broadcast_if_small(nights.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    supply_events = unpivot_supply(
        sum_supply(matched, null_flag, by=["scrape_date", "run_count", "moment"])
    )
    timeline = supply_events.unionByName(nights, allowMissingColumns=True)
    return (
        running_sum(
            timeline,
            "units_then",
            col("units"),
            _TIMELINE_ORDER,
            within=[*join_keys, "bed_type"],
        )
        .filter(col("order_id").isNotNull())
        .groupBy(*STAY_KEY, "run_count", "min_today")
        .agg(F.min("units_then").alias("min_then"))
        .select(*STAY_KEY, "run_count", "min_then", "min_today")
    )


def _with_run_at_order_time(bottlenecks: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Add the highest same-day run started at each stay's resort by order time, dropping stays without one."""
    starts = (
        live_rows.groupBy(*RUN_KEYS)
        .agg(F.min("moment").alias("moment"))
        .withColumnRenamed("run_count", "begun_run")
    )
    order_events = bottlenecks.filter(col("dated").isNotNull()).select(
        *STAY_KEY,
        "arrival",
        "departure",
        col("min_available").alias("min_today"),
        col("dated").alias("moment"),
        col("dated").cast("date").alias("scrape_date"),
    )
    timeline = starts.unionByName(order_events, allowMissingColumns=True)
    return (
        running_max(
            timeline,
            "run_count",
            col("begun_run"),
            _TIMELINE_ORDER,
            within=["resort_id", "scrape_date"],
        )
        .filter(all_not_null(["order_id", "run_count"]))
        .drop("begun_run")
    )
