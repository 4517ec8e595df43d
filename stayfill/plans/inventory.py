"""Queries on the scraped inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfill.jobs.extracts import publish_inventory_snapshot
from stayfill.jobs.scrape_quality import audit_scrapes, store_coverage_sketches
from stayfill.operators import audits, calendars, inventory, readings, sketches
from stayfill.operators.orders import orders_in_status
from stayfill.operators.supply import unpivot_supply
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.tables import read_table
from stayfill.views import Views


def latest_inventory_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each resort's latest scrape run of the day as a timestamped snapshot and a "latest" copy."""
    snapshot_df = Views(spark, data_dir, settings).snapshot
    return publish_inventory_snapshot(
        snapshot_df, output_dir or new_scratch_path(spark), settings
    )


def inventory_profile(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the daily snapshot by resort: scrape runs, nights covered and available units."""
    return inventory.inventory_profile(Views(spark, data_dir, settings).snapshot)


def inventory_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return summary metrics for the daily snapshot."""
    return inventory.inventory_totals(Views(spark, data_dir, settings).snapshot)


def run_distribution(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count snapshot rows for each of the ten lowest run numbers."""
    return inventory.run_distribution(Views(spark, data_dir, settings).snapshot)


def top_resorts_by_records(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten resorts by row count in the daily snapshot."""
    return inventory.top_resorts_by_records(Views(spark, data_dir, settings).snapshot)


def supply_calendar(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return today's available units by resort, property type, bed type and night, regardless of demand."""
    return unpivot_supply(Views(spark, data_dir, settings).supply)


def sold_out_spans(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find spans of consecutive sold-out nights for each inventory pool."""
    return calendars.sold_out_spans(supply_calendar(spark, data_dir, settings))


def length_of_stay_calendar(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return short-stay availability, one-week availability and the maximum length of stay per arrival date."""
    return calendars.length_of_stay_calendar(supply_calendar(spark, data_dir, settings))


def stale_resorts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find resorts whose open orders appear sold out only because the resort was not scraped today."""
    views = Views(spark, data_dir, settings)
    return audits.stale_resorts(views.extract, views.table("inventory"), settings.as_of)


def listing_mapping_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find listings mapped to a unit type absent from all scrapes, and the open orders they affect."""
    views = Views(spark, data_dir, settings)
    open_orders_df = orders_in_status(views.table("stay_orders"), settings.status_id)
    return audits.listing_mapping_audit(
        views.table("property_mappings"), views.table("inventory"), open_orders_df
    )


def scrape_run_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on every scrape run and quarantine rows that belong to no run."""
    return audit_scrapes(
        read_table(spark, data_dir, "inventory"), output_dir or new_scratch_path(spark)
    )


def scrape_reading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's first reading against its second and classify any scraper errors."""
    first_df, second_df = (
        read_table(spark, data_dir, name) for name in ("unchecked_scrapes", "inventory")
    )
    dates = first_df.agg(F.min("scrape_date"), F.max("scrape_date")).first()
    return readings.reconcile_readings(
        first_df,
        inventory.with_scrape_date(inventory.scraped_between(second_df, *dates)),
    )


def approx_scrape_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct counts of scraped unit nights from stored sketches."""
    inventory_df = read_table(spark, data_dir, "inventory")
    return sketches.coverage_by_day(
        store_coverage_sketches(inventory_df, output_dir or new_scratch_path(spark))
    )
