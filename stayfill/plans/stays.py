"""Stay-level queries: availability bottlenecks, alternative options and unit allocation."""

from pyspark.sql import DataFrame, SparkSession

from stayfill.operators import allocation, stays
from stayfill.operators.inventory import scraped_between
from stayfill.operators.supply import daily_supply, supply_by_null_flag
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.views import Views


def stay_bottlenecks(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open stay's lowest-availability night and its number of unavailable nights."""
    return Views(spark, data_dir, settings).bottlenecks


def demand_pressure(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the number of open stays with the available units for each unit type and night."""
    views = Views(spark, data_dir, settings)
    return stays.demand_pressure(views.stays, views.supply)


def alternative_arrivals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest available dates within a week of each unfillable stay."""
    views = Views(spark, data_dir, settings)
    return stays.alternative_arrivals(
        views.stays, views.supply, earliest=settings.as_of
    )


def bed_upgrade_options(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each unfillable stay, find an available unit of equal or larger size for the same resort and dates."""
    views = Views(spark, data_dir, settings)
    return stays.bed_upgrade_options(views.stays, views.supply)


def split_stay_options(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For stays that no single unit type can fill, list each feasible date for one move within the resort."""
    views = Views(spark, data_dir, settings)
    return stays.split_stay_options(views.stays, views.supply)


def fill_rate_rollup(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of fillable stays by resort, bed type and arrival week, with subtotals."""
    return stays.fill_rate_rollup(Views(spark, data_dir, settings).bottlenecks)


def null_flag_impact(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stays whose availability depends on treating null inventory bed flags as true."""
    views = Views(spark, data_dir, settings)
    return stays.null_flag_impact(
        views.stays, supply_by_null_flag(views.table("inventory"), settings.as_of)
    )


def alert_changes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stays that became fillable or unfillable since yesterday."""
    views = Views(spark, data_dir, settings)
    snapshot_dates = (settings.yesterday, settings.as_of)
    supply = daily_supply(
        scraped_between(views.table("inventory"), *snapshot_dates),
        settings.null_inventory_flag,
    )
    return stays.alert_changes(views.stays, supply, *snapshot_dates)


def first_come_allocation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate available units to open stays in FIFO order, earliest orders first."""
    views = Views(spark, data_dir, settings)
    return allocation.allocate_fifo(views.stays, views.supply)


def best_allocation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate today's available units to maximize the number of open stays filled."""
    views = Views(spark, data_dir, settings)
    return allocation.allocate_optimally(views.stays, views.supply)
