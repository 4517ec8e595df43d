"""Summary reports of the match results by order, by resort, and by resort and bed type.

Inputs come from these operators: ``nights`` from ``nightly_availability``, ``stay_metrics`` from
``aggregate_stay_metrics``, ``per_order`` from ``minimum_availability_per_order`` and ``overall`` from
``overall_minimum_availability``. Reports that group by resort name merge resorts that share a name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
)

from stayfill.functions.beds import count_bed_types
from stayfill.functions.labels import RISK_LEVELS, availability_status, risk_level
from stayfill.functions.numbers import (
    clamp_non_negative,
    coalesce_zero,
    percent,
    round_half_even,
    rounded_mean,
)
from stayfill.operators.matching import reportable_nights
from stayfill.operators.ordering import preview, top_rows

COMBINATION_KEYS = ["resort", "bed_type"]
NIGHTLY_REPORT_ORDER = [*COMBINATION_KEYS, "stay_date", "order_id", "available_count"]
PER_ORDER_REPORT_ORDER = [
    *COMBINATION_KEYS,
    "min_available",
    "arrival",
    "departure",
    "room_type",
    "property_type",
    "vendor",
]


def split_by_availability(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into available and sold-out DataFrames. Negative counts are excluded from both."""
    return df.filter(col(column) > 0), df.filter(col(column) == 0)


def _total() -> Column:
    return coalesce_zero(F.sum("units")).alias("total_available")


def _mean() -> Column:
    return round_half_even(F.sum("units") / F.sum("nights"), 2).alias("avg_available")


def _nights() -> Column:
    return coalesce_zero(F.sum("nights"))


def _orders() -> Column:
    return count_distinct("order_id").alias("unique_orders")


def _date_range() -> list[Column]:
    return [
        F.min("arrival").alias("earliest_date"),
        date_sub(F.max("departure"), 1).alias("latest_date"),
    ]


def _distinct_nights() -> Column:
    """Count the distinct nights covered by a group's stays. Collects only distinct date ranges, not every order."""

    def merge_interval(acc: Column, stay: Column) -> Column:
        new_nights = clamp_non_negative(
            datediff(stay.departure, greatest(stay.arrival, acc.until))
        )
        return struct(
            (acc.nights + new_nights).alias("nights"),
            greatest(acc.until, stay.departure).alias("until"),
        )

    initial = struct(
        lit(0).cast("long").alias("nights"), lit(None).cast("date").alias("until")
    )
    return aggregate(
        sort_array(collect_set(struct("arrival", "departure"))), initial, merge_interval
    )["nights"]


def nightly_totals(stay_metrics: DataFrame) -> DataFrame:
    """Aggregate the match results into a single row of summary metrics."""
    return stay_metrics.agg(
        _nights().alias("records"),
        _orders(),
        count_distinct("resort").alias("unique_resorts"),
        *_date_range(),
        _mean(),
        _total(),
        coalesce_zero(F.sum("zero_nights")).alias("zero_records"),
    )


def nightly_report_preview(nights: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` rows of the nightly report in its published sort order."""
    return preview(nights.select(*NIGHTLY_REPORT_ORDER), NIGHTLY_REPORT_ORDER, limit)


def order_availability_summary(stay_metrics: DataFrame) -> DataFrame:
    """Summarize availability across the nights of each order."""
    return (
        reportable_nights(stay_metrics)
        .groupBy("order_id", *COMBINATION_KEYS)
        .agg(
            _total(),
            _mean(),
            F.min("least_units").alias("min_available"),
            F.max("most_units").alias("max_available"),
            _nights().alias("days_checked"),
        )
    )


def resort_bedtype_summary(stay_metrics: DataFrame) -> DataFrame:
    """Summarize demand and availability by resort name and bed type."""
    grouped = reportable_nights(stay_metrics).groupBy(*COMBINATION_KEYS)
    return grouped.agg(
        _orders(), _nights().alias("total_date_records"), _total(), _mean()
    )


def bed_type_analysis(bedtype_summary: DataFrame) -> DataFrame:
    """Return the totals from ``resort_bedtype_summary`` without the mean."""
    return bedtype_summary.drop("avg_available").withColumnRenamed(
        "total_date_records", "total_records"
    )


def resort_summary(stay_metrics: DataFrame) -> DataFrame:
    """Summarize demand and availability by resort name, including orders without a bed type."""
    bed_type_count = count_bed_types(col("bed_type")).alias("unique_bed_types")
    grouped = stay_metrics.filter(col("resort").isNotNull()).groupBy("resort")
    return grouped.agg(
        _orders(),
        bed_type_count,
        _nights().alias("total_date_records"),
        _total(),
        _mean(),
    )


def resort_availability_analysis(stay_metrics: DataFrame) -> DataFrame:
    """Summarize demand and availability by resort id, keeping resorts that share a name separate."""
    bed_type_count = count_bed_types(col("bed_type")).alias("unique_bed_types")
    grouped = stay_metrics.filter(col("resort").isNotNull()).groupBy(
        "resort_id", "resort"
    )
    return grouped.agg(
        _total(), _mean(), _nights().alias("total_days"), _orders(), bed_type_count
    )


def top_resorts_by_availability(analysis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top resorts in ``resort_availability_analysis`` by available units on requested nights."""
    top_resorts = top_rows(
        analysis, [desc("total_available"), "resort", "resort_id"], limit
    )
    return top_resorts.drop("resort_id", "total_days")


def resort_minimum_summary(per_order: DataFrame) -> DataFrame:
    """Count each resort's order results and average their minimum availability."""
    return per_order.groupBy("resort").agg(
        count("*").alias("orders_count"),
        rounded_mean("min_available").alias("avg_min_available"),
        F.min("vendor").alias("vendor"),
    )


def order_result_distributions(per_order: DataFrame) -> DataFrame:
    """Count order results per property type and per vendor, ranked by frequency."""
    # Both dimensions have low cardinality, and the window sees only one row per label.
    rank_window = Window.partitionBy("dimension").orderBy(desc("orders"), "label")
    return (
        per_order.unpivot([], ["property_type", "vendor"], "dimension", "label")
        .filter(col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(count("*").alias("orders"))
        .withColumn("place", row_number().over(rank_window).cast("long"))
    )


def problem_and_fillable_orders(per_order: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` orders with a sold-out night and the first ``limit`` fillable, in report order."""

    def build_shortlist(label: str, df: DataFrame) -> DataFrame:
        return preview(df, PER_ORDER_REPORT_ORDER, limit).select(
            lit(label).alias("shortlist"), "*"
        )

    fillable, sold_out = split_by_availability(
        per_order.drop("order_id"), "min_available"
    )
    return build_shortlist("problem", sold_out).unionByName(
        build_shortlist("fillable", fillable)
    )


def overall_minimum_availability(stay_metrics: DataFrame) -> DataFrame:
    """Compute the minimum availability on requested nights, and its risk level, by resort name and bed type."""
    min_units = F.min("least_units")
    return (
        reportable_nights(stay_metrics)
        .groupBy(*COMBINATION_KEYS)
        .agg(
            min_units.alias("absolute_min_available"),
            F.max("most_units").alias("max_available"),
            _mean(),
            _nights().alias("total_records"),
            _orders(),
            _distinct_nights().alias("unique_dates"),
            *_date_range(),
            availability_status(min_units).alias("overall_status"),
            risk_level(min_units).alias("risk_level"),
        )
    )


def resort_overall_minimum_summary(overall: DataFrame) -> DataFrame:
    """Aggregate the minimum availability of each bed type into one row per resort."""
    return overall.groupBy("resort").agg(
        F.min("absolute_min_available").alias("resort_min_of_mins"),
        F.max("absolute_min_available").alias("resort_max_min"),
        rounded_mean("absolute_min_available").alias("resort_avg_min"),
        count("*").alias("bed_type_count"),
        F.sum("unique_orders").alias("total_orders"),
    )


def risk_distribution(overall: DataFrame) -> DataFrame:
    """Return the count and percentage of combinations at each risk level present in the data."""
    level_counts = [
        count_if(col("risk_level") == level).alias(level) for level in RISK_LEVELS
    ]
    return (
        overall.agg(count("*").alias("total"), *level_counts)
        .unpivot("total", RISK_LEVELS, "risk_level", "combinations")
        .filter(col("combinations") > 0)
        .withColumn("percent_of_total", percent(col("combinations"), col("total")))
        .drop("total")
    )


def success_rates(per_order: DataFrame, overall: DataFrame) -> DataFrame:
    """Compute the percentage of orders, and of combinations, with availability on every requested night."""

    def compute_rate(label: str, df: DataFrame, min_column: str) -> DataFrame:
        total = count("*")
        available = count_if(col(min_column) > 0)
        return df.agg(
            lit(label).alias("measured"),
            total.alias("total"),
            available.alias("available"),
            count_if(col(min_column) == 0).alias("not_available"),
            percent(available, total).alias("success_percent"),
        )

    order_rate = compute_rate("orders", per_order, "min_available")
    return order_rate.unionByName(
        compute_rate("combinations", overall, "absolute_min_available")
    )


def _split_combinations(overall: DataFrame) -> tuple[DataFrame, DataFrame]:
    summary = overall.drop("total_records", "earliest_date", "latest_date")
    return split_by_availability(summary, "absolute_min_available")


def critical_combinations(overall: DataFrame) -> DataFrame:
    """Return the combinations whose minimum availability on requested nights is zero."""
    _, sold_out = _split_combinations(overall)
    return sold_out


def best_combinations(overall: DataFrame, limit: int = 10) -> DataFrame:
    """Return the available combinations with the highest minimum availability."""
    available, _ = _split_combinations(overall)
    return top_rows(
        available, [desc("absolute_min_available"), *COMBINATION_KEYS], limit
    )
