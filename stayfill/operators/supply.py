"""Supply: inventory aggregated to one row per resort, property type and night.

A supply table has one column of available units per bed type, which is null if no inventory row can be booked
as that size, plus ``any_bed`` for orders that specify no size. Aggregating before any join reduces the rows of
high-volume resorts on the map side, and makes matching a lookup that cannot fan out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, inline, lit, struct

from stayfill.functions.beds import BED_FLAGS
from stayfill.functions.dates import week_start
from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.inventory import live_inventory, scraped_between
from stayfill.operators.tables import all_not_null, join_lookup
from stayfill.schemas import CELL_KEY

PROPERTY_KEYS = ["resort_id", "property_type_id"]
NIGHT_KEYS = [*PROPERTY_KEYS, "stay_date"]
UNIT_COLUMNS = {bed: f"{flag}_units" for flag, bed in BED_FLAGS.items()}
ANY_BED = "any_bed"


def _unit_sums(null_flag: bool | str) -> list[Column]:
    conditions = {
        UNIT_COLUMNS[bed]: f"coalesce({flag}, {null_flag})"
        for flag, bed in BED_FLAGS.items()
    }
    return [
        expr(
            f"sum(CASE WHEN {condition} THEN coalesce(available_count, 0) END) AS {column}"
        )
        for column, condition in {**conditions, ANY_BED: "true"}.items()
    ]


def sum_supply(
    inventory: DataFrame, null_flag: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate inventory rows across room types into a supply table.

    A row counts toward every bed type it is flagged for, and once toward ``any_bed``.
    """
    return (
        inventory.filter(all_not_null(NIGHT_KEYS))
        .groupBy(*by, *NIGHT_KEYS)
        .agg(*_unit_sums(null_flag))
    )


def _latest_run_supply(
    df: DataFrame, null_flag: bool | str, by: Sequence[str], in_order: bool = False
) -> DataFrame:
    """Aggregate all runs of live inventory in one scan, then keep the latest run per resort and ``by`` group.

    Rows with a null property type or night are kept until the run is selected, since a run may have no others. Each
    group is bounded by a resort's calendar for one scrape date, regardless of its inventory row count. With
    ``in_order``, one sort handles both output ordering and run selection, and Spark can prune unused aggregates.
    """
    runs = df.groupBy(*by, "run_count", *NIGHT_KEYS).agg(*_unit_sums(null_flag))
    if in_order:
        resort_window = Window.partitionBy(*by, "resort_id").orderBy(
            "property_type_id", "stay_date"
        )
        unbounded_window = resort_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        runs = runs.withColumn("latest_run", F.max("run_count").over(unbounded_window))
    else:
        supply_struct = struct(
            "run_count",
            "property_type_id",
            "stay_date",
            *UNIT_COLUMNS.values(),
            ANY_BED,
        )
        runs = (
            runs.groupBy(*by, "resort_id")
            .agg(
                F.max("run_count").alias("latest_run"),
                collect_list(supply_struct).alias("sums"),
            )
            .select(*by, "resort_id", "latest_run", inline("sums"))
        )
    return runs.filter(
        (col("run_count") == col("latest_run")) & all_not_null(NIGHT_KEYS)
    ).drop("run_count", "latest_run")


def daily_supply(
    inventory: DataFrame, null_flag: bool = True, in_order: bool = True
) -> DataFrame:
    """Build a supply snapshot for each scrape date (``as_of``), using only that day's latest runs.

    With ``in_order``, each partition is sorted by date, resort, property type and night, ready to be written.
    """
    live_rows = live_inventory(inventory).withColumnRenamed("scrape_date", "as_of")
    return _latest_run_supply(live_rows, null_flag, ["as_of"], in_order)


def supply_by_null_flag(inventory: DataFrame, as_of: date) -> DataFrame:
    """Build two versions of a scrape date's supply. ``null_flag`` holds the value substituted for null bed flags."""
    df = live_inventory(scraped_between(inventory, as_of, as_of))
    return _latest_run_supply(
        df.withColumn("null_flag", explode(lit([True, False]))),
        "null_flag",
        ["null_flag"],
    )


def supply_on(inventory: DataFrame, as_of: date, null_flag: bool = True) -> DataFrame:
    """Return the supply snapshot for a single scrape date."""
    return daily_supply(
        scraped_between(inventory, as_of, as_of), null_flag, in_order=False
    ).drop("as_of")


def unpivot_supply(supply: DataFrame) -> DataFrame:
    """Unpivot a supply table to long format: one row per night and bed type with non-null ``units``."""
    version_columns = [
        name
        for name in supply.columns
        if name not in {*NIGHT_KEYS, *UNIT_COLUMNS.values(), ANY_BED}
    ]
    return (
        supply.withColumnsRenamed({column: bed for bed, column in UNIT_COLUMNS.items()})
        .unpivot(
            [*version_columns, *NIGHT_KEYS], list(UNIT_COLUMNS), "bed_type", "units"
        )
        .filter("units IS NOT NULL")
        .select(*version_columns, *CELL_KEY, "units")
    )


def listed_units() -> Column:
    """Return a supply row's unit count for the joined ``bed_type``. A null bed type falls back to ``any_bed``."""
    when_clauses = " ".join(
        f"WHEN '{bed}' THEN {column}" for bed, column in UNIT_COLUMNS.items()
    )
    return expr(f"CASE bed_type {when_clauses} ELSE {ANY_BED} END")


def join_by_night(
    nights: DataFrame, supply: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join requested nights to supply on ``keys`` and ``stay_date``.

    Rows are shuffled by week and matched by date within it. This colocates most nights of a stay, which nearly
    halves the shuffled bytes and allows partial aggregation per stay before the next shuffle.
    """
    week = week_start(col("stay_date"))
    keyed_supply = supply.withColumn("_week", week).withColumnRenamed(
        "stay_date", "_night"
    )
    # Use datediff because a direct equality on the dates would become another shuffle key.
    same_night = "datediff(stay_date, _night) = 0"
    joined = join_lookup(
        nights.withColumn("_week", week),
        keyed_supply,
        [*keys, "_week"],
        how,
        only_if=same_night,
    )
    return joined.drop("_week", "_night")


def with_free_units(
    nights: DataFrame, supply: DataFrame, output_column: str
) -> DataFrame:
    """Add the available unit count for each requested night.

    Nights missing from supply are kept with 0 units. Dropping them would make their stays look fillable.
    """
    joined = join_by_night(nights, supply, PROPERTY_KEYS, "left")
    return joined.select(
        *nights.columns, coalesce_zero(listed_units()).alias(output_column)
    )
