"""Supply history across scrape days. ``cells`` is ``unpivot_supply`` of ``daily_supply``: units per cell and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    unix_date,
    when,
)

from stayfill.functions.numbers import clamp_non_negative
from stayfill.operators.supply import PROPERTY_KEYS
from stayfill.schemas import CELL_KEY


def merge_last_known(known: DataFrame, cells: DataFrame) -> DataFrame:
    """Upsert scraped cells into a table of last known units.

    The most recent value from either side is kept, so batches can be replayed or arrive out of order. On the
    same day the incoming batch takes precedence, as it may come from a later run.
    """
    incoming = cells.select(
        *CELL_KEY,
        "units",
        col("as_of").alias("first_seen"),
        col("as_of").alias("last_seen")
    )
    recency = unix_date("last_seen") * 2 + col("is_incoming")
    # Cells are unique on each side, so partial aggregation gains nothing. Partitioning by property compresses well.
    return (
        known.withColumn("is_incoming", lit(0))
        .unionByName(incoming.withColumn("is_incoming", lit(1)))
        .repartition(*PROPERTY_KEYS)
        .groupBy(*CELL_KEY)
        .agg(
            max_by("units", recency).alias("units"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def merge_scd2_versions(current_versions: DataFrame, cells: DataFrame) -> DataFrame:
    """Apply later scrape days as SCD Type 2 updates: a changed value closes a cell's version and opens a new one.

    Each current version is treated as an observation at its ``valid_from`` and keeps its ``units_change``.
    """
    observations = current_versions.drop("valid_to").unionByName(
        cells.withColumnRenamed("as_of", "valid_from"), allowMissingColumns=True
    )
    # A cell has at most one observation per day.
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("valid_from")
    change = coalesce(col("units") - lag("units").over(cell_window), "units_change")
    return (
        observations.repartition(*PROPERTY_KEYS)
        .withColumn("units_change", change)
        .filter(~col("units_change").eqNullSafe(0))
        .select(
            *CELL_KEY,
            "valid_from",
            lead("valid_from").over(cell_window).alias("valid_to"),
            "units",
            "units_change"
        )
    )


def with_adjacent_day(cells: DataFrame, output_col: str, offset: int) -> DataFrame:
    """Add the cell's units on the next (``offset`` is 1) or previous (-1) calendar day, or null if missing."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("as_of")
    is_adjacent = lead("as_of", offset).over(cell_window) == date_add("as_of", offset)
    return cells.withColumn(
        output_col, when(is_adjacent, lead("units", offset).over(cell_window))
    )


def pickup_curve(cells: DataFrame) -> DataFrame:
    """Aggregate available units and their day-over-day decrease (pickup) by bed type and lead time."""
    clamped = cells.withColumn("units", clamp_non_negative(col("units")))
    return (
        with_adjacent_day(clamped, "units_before", -1)
        .withColumn("lead_days", datediff("stay_date", "as_of").cast("long"))
        .filter(col("lead_days") >= 0)
        .groupBy("bed_type", "lead_days")
        .agg(
            count("*").alias("cells"),
            avg("units").alias("avg_units"),
            avg((col("units") == 0).cast("int")).alias("sold_out_share"),
            avg(col("units_before") - col("units")).alias("avg_pickup"),
        )
    )
