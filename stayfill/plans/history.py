"""Historical queries spanning multiple scrape dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayfill.jobs.supply_tables import (
    backfill_supply,
    merge_history,
    upsert_last_known,
)
from stayfill.operators import history, replay
from stayfill.operators.supply import ANY_BED, unpivot_supply
from stayfill.runtime import checkpoint, new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.tables import read_table
from stayfill.views import Views


def supply_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the supply calendar for every scrape date into a date-partitioned table."""
    inventory_df = read_table(spark, data_dir, "inventory")
    output_dir = output_dir or new_scratch_path(spark)
    return backfill_supply(
        inventory_df, output_dir, null_flag=settings.null_inventory_flag
    )


def inventory_current_merge(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each daily scrape into a table of the last known unit count per supply cell."""
    output_dir = output_dir or new_scratch_path(spark)
    return upsert_last_known(
        supply_backfill(spark, data_dir, settings, output_dir), output_dir
    )


def supply_history_merge(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each supply cell's SCD Type 2 history before the as-of date, then merge in the remaining dates."""
    output_dir = output_dir or new_scratch_path(spark)
    supply_df = unpivot_supply(
        checkpoint(Views(spark, data_dir, settings).daily_supply.drop(ANY_BED))
    )
    merge_history(supply_df.filter(col("as_of") < settings.as_of), output_dir)
    return merge_history(supply_df.filter(col("as_of") >= settings.as_of), output_dir)


def pickup_curve(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the decline in availability as the stay date approaches, by bed type and lead time in days."""
    return history.pickup_curve(
        unpivot_supply(Views(spark, data_dir, settings).daily_supply)
    )


def fill_rate_backfill(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the fill rate of open orders by replaying the daily match for every scrape date."""
    views = Views(spark, data_dir, settings)
    return replay.fill_rate_backfill(views.stays, checkpoint(views.daily_supply))


def fillable_windows(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay every scrape run to find the time windows in which each open stay was fillable."""
    views = Views(spark, data_dir, settings)
    return replay.fillable_windows(
        checkpoint(views.stays), views.table("inventory"), settings.null_inventory_flag
    )


def availability_at_order_time(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each open order's availability as of its order time with its current availability."""
    views = Views(spark, data_dir, settings)
    inventory_df = views.table("inventory")
    return replay.availability_at_order_time(
        views.bottlenecks, inventory_df, settings.null_inventory_flag
    )
