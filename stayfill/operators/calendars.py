"""Find availability patterns in each pool's calendar, given the output of ``unpivot_supply``.

Cells are pre-aggregated to one row per night, so each pool's window partition holds at most one calendar,
regardless of the resort's inventory row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, unix_date, when

from stayfill.functions.numbers import clamp_non_negative
from stayfill.schemas import POOL_KEY


def sold_out_spans(cells: DataFrame) -> DataFrame:
    """Return spans of consecutive sold-out nights. An unscraped night has unknown availability and ends a span."""
    # Gaps and islands: date minus row number is constant across consecutive nights.
    span_id = unix_date("stay_date") - row_number().over(
        Window.partitionBy(*POOL_KEY).orderBy("stay_date")
    )
    return (
        cells.filter(col("units") <= 0)
        .withColumn("span", span_id)
        .groupBy(*POOL_KEY, "span")
        .agg(
            F.min("stay_date").alias("first_night"),
            F.max("stay_date").alias("last_night"),
            count("*").alias("nights"),
        )
        .drop("span")
    )


def length_of_stay_calendar(cells: DataFrame) -> DataFrame:
    """Return the units available for 3- and 7-night stays and the maximum length of stay for each arrival date."""
    day = col("day")
    is_available = col("units") > 0
    # Descending date order lets all metrics be computed with one sort and one pass.
    descending_window = Window.partitionBy(*POOL_KEY).orderBy(day.desc())

    def min_units_over(nights: int) -> Column:
        stay_window = descending_window.rangeBetween(1 - nights, Window.currentRow)
        min_units = when(
            count("*").over(stay_window) == nights, F.min("units").over(stay_window)
        )
        return clamp_non_negative(min_units).alias(f"units_{nights}_nights")

    next_night_available = (
        lag(when(is_available, day)).over(descending_window).eqNullSafe(day + 1)
    )
    last_available_day = F.min(when(~col("next_night_open"), day)).over(
        descending_window
    )
    return (
        cells.withColumn("day", unix_date("stay_date").cast("long"))
        .withColumn("next_night_open", next_night_available)
        .select(
            *POOL_KEY,
            col("stay_date").alias("arrival"),
            min_units_over(3),
            min_units_over(7),
            when(is_available, last_available_day - day + 1)
            .otherwise(0)
            .alias("max_nights"),
        )
    )
