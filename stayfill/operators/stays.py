"""Stay availability analysis and alternatives for unfillable stays. ``stays`` is the output of ``open_stays``."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    grouping_id,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from stayfill.functions.beds import bedroom_count
from stayfill.functions.dates import nights_between, week_start
from stayfill.functions.numbers import clamp_non_negative, coalesce_zero
from stayfill.operators.orders import explode_stay_nights
from stayfill.operators.supply import (
    PROPERTY_KEYS,
    UNIT_COLUMNS,
    join_by_night,
    listed_units,
    with_free_units,
)
from stayfill.operators.tables import all_not_null
from stayfill.schemas import CELL_KEY, STAY_KEY


def stay_length() -> Column:
    """Return the number of nights in a stay."""
    return datediff("departure", "arrival")


def stay_bottlenecks(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute each stay's minimum availability, the first night it occurs, and the count of unavailable nights."""
    nights = with_free_units(explode_stay_nights(stays), supply, "units")
    return nights.groupBy(*stays.columns).agg(
        F.min("units").alias("min_available"),
        min_by("stay_date", struct("units", "stay_date")).alias("bottleneck_date"),
        count_if(col("units") <= 0).alias("short_nights"),
    )


def available_nights(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the stay nights that have available ``units``.

    The inner join lets Spark broadcast a small set of stays instead of shuffling a large supply table.
    """
    nights = join_by_night(explode_stay_nights(stays), supply, PROPERTY_KEYS, "inner")
    return nights.withColumn("units", listed_units()).filter(col("units") > 0)


def fillable_stays(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the stays with a unit available on every night."""
    return (
        available_nights(stays, supply)
        .groupBy(*STAY_KEY, "arrival", "departure")
        .agg(F.min("units").alias("min_available"), count("*").alias("open_nights"))
        .filter(col("open_nights") == stay_length())
        .drop("open_nights")
    )


def unfillable_stays(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the stays with at least one unavailable night."""
    return (
        stay_bottlenecks(stays, supply)
        .filter(col("min_available") <= 0)
        .select(*stays.columns)
    )


def _min_available_by_version(
    stays: DataFrame, supply: DataFrame, version_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute each stay's minimum availability, with one column per supply version in ``version_filters``."""

    def min_available(predicate: Column) -> Column:
        has_missing_night = count_if(predicate) < stay_length()
        return least(
            F.min(when(predicate, coalesce_zero(listed_units()))),
            when(has_missing_night, 0),
        )

    return (
        join_by_night(explode_stay_nights(stays), supply, PROPERTY_KEYS, "left")
        .groupBy(*STAY_KEY, "arrival", "departure")
        .agg(
            *(
                min_available(predicate).alias(name)
                for name, predicate in version_filters.items()
            )
        )
        .drop("arrival", "departure")
    )


def null_flag_impact(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the stays whose minimum availability differs between the two versions in ``supply_by_null_flag``."""
    default_min = col("min_available")
    strict_min = col("strict_min_available")
    return (
        _min_available_by_version(
            stays,
            supply,
            {
                "min_available": col("null_flag"),
                "strict_min_available": ~col("null_flag"),
            },
        )
        .filter(default_min != strict_min)
        .withColumn("false_alert", (default_min > 0) & (strict_min <= 0))
    )


def alert_changes(
    stays: DataFrame, supply: DataFrame, yesterday: date, today: date
) -> DataFrame:
    """Return the stays that became fillable or unfillable between two ``daily_supply`` snapshots."""
    was_fillable = col("min_yesterday") > 0
    is_fillable = col("min_today") > 0
    date_filters = {
        "min_yesterday": col("as_of") == yesterday,
        "min_today": col("as_of") == today,
    }
    return (
        _min_available_by_version(stays, supply, date_filters)
        .filter(was_fillable != is_fillable)
        .withColumn("change_kind", when(is_fillable, "opened").otherwise("closed"))
    )


def demand_pressure(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute the number of competing stays, available units and shortfall per pool and requested night."""
    nightly_demand = (
        explode_stay_nights(stays).groupBy(*CELL_KEY).agg(count("*").alias("stays"))
    )
    return (
        with_free_units(nightly_demand, supply, "units")
        .withColumn("units", clamp_non_negative(col("units")))
        .withColumn("shortfall", clamp_non_negative(col("stays") - col("units")))
    )


def alternative_arrivals(
    stays: DataFrame, supply: DataFrame, earliest: date, max_shift_days: int = 7
) -> DataFrame:
    """Find the smallest date shift, up to ``max_shift_days``, that makes each unfillable stay fillable.

    The stay is padded by ``max_shift_days`` on both sides and joined to supply once. Each shift is then
    evaluated as a filtered minimum over its own date range.
    """
    shifts = [sign * days for days in range(1, max_shift_days + 1) for sign in (-1, 1)]
    padded = nights_between(
        date_sub("arrival", max_shift_days), date_add("departure", max_shift_days)
    )

    def min_units_sql(shift: int) -> str:
        return f"min(units) FILTER (WHERE stay_date >= arrival + {shift} AND stay_date < departure + {shift})"

    def build_shift_option(shift: int) -> Column:
        return expr(f"""
            CASE WHEN {min_units_sql(shift)} > 0 AND arrival + {shift} >= DATE '{earliest}' THEN struct(
                {shift}L AS shift_days, arrival + {shift} AS new_arrival,
                {min_units_sql(shift)} AS new_min_available
            ) END
        """)

    return (
        with_free_units(
            unfillable_stays(stays, supply).withColumn("stay_date", explode(padded)),
            supply,
            "units",
        )
        .groupBy(*stays.columns)
        .agg(coalesce(*map(build_shift_option, shifts)).alias("move"))
        .select(*STAY_KEY, "move.*")
    )


def _nights_at_resort(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Join the nights of unfillable stays to the supply of every property type at the same resort."""
    option_supply = supply.withColumnRenamed(
        "property_type_id", "option_property_type_id"
    )
    return join_by_night(
        explode_stay_nights(unfillable_stays(stays, supply)),
        option_supply,
        ["resort_id"],
        "inner",
    )


def bed_upgrade_options(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """For each unfillable stay, find another unit of at least the requested size at the same resort and dates.

    Options are ranked by smallest size, then the stay's own property type, then lowest property type id.
    """
    option_type = col("option_property_type_id")
    is_other_type = option_type != col("property_type_id")
    availability_by_type = (
        _nights_at_resort(stays, supply)
        .groupBy(*stays.columns, option_type)
        .agg(
            count("*").alias("known_nights"),
            *(
                F.min(coalesce_zero(col(column))).alias(column)
                for column in UNIT_COLUMNS.values()
            ),
        )
        .filter(col("known_nights") == stay_length())
        .withColumn("own_size", bedroom_count(col("bed_type")))
    )

    def build_option(size: int, bed_type: str) -> Column:
        units = col(UNIT_COLUMNS[bed_type])
        candidate = struct(
            lit(size).alias("size"),
            is_other_type.alias("other_type"),
            option_type,
            lit(bed_type).alias("option_bed_type"),
            units.alias("option_min_available"),
        )
        return when((col("own_size") <= size) & (units > 0), candidate)

    smallest_option = coalesce(
        *(build_option(size, bed_type) for size, bed_type in enumerate(UNIT_COLUMNS))
    )
    return (
        availability_by_type.groupBy(*stays.columns)
        .agg(F.min(smallest_option).alias("best"))
        .filter(col("best").isNotNull())
        .select(
            *STAY_KEY,
            "best.option_property_type_id",
            "best.option_bed_type",
            "best.option_min_available",
        )
    )


def split_stay_options(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """For each stay that no single unit type can fill, find every date on which a move within the resort would.

    Each segment's unit is ranked as in ``bed_upgrade_options``. A unit type qualifies for the first segment if it is
    available every night from arrival to the move, and for the second if it is available from the move to departure.
    """
    option_type = col("option_property_type_id")
    size = col("size")
    candidate_nights = (
        _nights_at_resort(stays, supply)
        .select("*", posexplode(array(*UNIT_COLUMNS.values())).alias("size", "units"))
        .filter((size >= bedroom_count(col("bed_type"))) & (col("units") > 0))
        .repartition(*STAY_KEY)
    )
    # Each window partition holds the available nights of one unit type within one stay.
    option_window = Window.partitionBy(*STAY_KEY, option_type, size)

    def build_segment(window: WindowSpec, length: Column, move_date: Column) -> Column:
        candidate = struct(
            size,
            (option_type != col("property_type_id")).alias("other_type"),
            option_type.alias("property_type_id"),
            lit(list(UNIT_COLUMNS))[size].alias("bed_type"),
            F.min("units").over(window).alias("min_available"),
        )
        return struct(
            move_date.alias("move_date"),
            when(count("*").over(window) == length, candidate).alias("choice"),
        )

    stay_date = col("stay_date")
    next_day = date_add("stay_date", 1)
    segment_options = array(
        build_segment(
            option_window.orderBy(stay_date), datediff(next_day, "arrival"), next_day
        ),
        build_segment(
            option_window.orderBy(stay_date.desc()),
            datediff("departure", stay_date),
            stay_date,
        ),
    )
    segments = ["first", "second"]
    return (
        candidate_nights.withColumn("parts", segment_options)
        .select(*STAY_KEY, "departure", posexplode("parts").alias("half", "part"))
        .filter(col("part.choice").isNotNull())
        .groupBy(*STAY_KEY, "departure", "part.move_date")
        .agg(
            *(
                F.min(when(col("half") == i, col("part.choice"))).alias(name)
                for i, name in enumerate(segments)
            )
        )
        .withColumn(
            "needs_no_move",
            F.max(col("move_date") == col("departure")).over(
                Window.partitionBy(*STAY_KEY)
            ),
        )
        .filter(all_not_null(segments) & ~col("needs_no_move"))
        .select(
            *STAY_KEY,
            "move_date",
            *(
                col(segment)[field].alias(f"{segment}_{field}")
                for segment in segments
                for field in ("property_type_id", "bed_type", "min_available")
            ),
        )
    )


def fill_rate_rollup(bottlenecks: DataFrame) -> DataFrame:
    """Roll up the fill rate by resort, bed type and arrival week, with subtotals at every ``depth``."""
    dimensions = ["resort_id", "bed_type", "arrival_week"]
    return (
        bottlenecks.withColumn("arrival_week", week_start(col("arrival")))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).cast("long").alias("depth"),
            count("*").alias("stays"),
            count_if(col("min_available") > 0).alias("fillable"),
            F.sum("short_nights").alias("short_nights"),
        )
        .select("depth", *dimensions, "stays", "fillable", "short_nights")
        .withColumn("fill_rate", col("fillable") / col("stays"))
    )
