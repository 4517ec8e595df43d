"""Queries that train a model, save it, and return its predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stayfill.models.booking_propensity import predict_bookings
from stayfill.models.points_price import predict_prices
from stayfill.models.resort_segments import segment_resorts
from stayfill.models.scrape_anomalies import find_scrape_anomalies
from stayfill.models.scrape_faults import predict_faults
from stayfill.models.sellout_risk import predict_sellouts
from stayfill.operators.bookings import with_booked_flag
from stayfill.operators.supply import unpivot_supply
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.tables import read_table
from stayfill.views import Views


def sellout_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the probability that each night available yesterday sells out by today, with the actual outcome."""
    inventory = read_table(spark, data_dir, "inventory")
    output_dir = output_dir or new_scratch_path(spark)
    return predict_sellouts(
        inventory, settings.yesterday, output_dir, settings.null_inventory_flag
    )


def points_price_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on older captures and return predicted and actual prices for each unit fetched since yesterday."""
    units = Views(spark, data_dir, settings).units
    return predict_prices(
        units, settings.yesterday, output_dir or new_scratch_path(spark)
    )


def booking_propensity_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on older orders and predict booking probability for orders from this week and the previous two."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ["stay_orders", "order_bookings", "bookings"]
    )
    cutoff_date = settings.as_of - timedelta(weeks=2, days=settings.as_of.weekday())
    output_dir = output_dir or new_scratch_path(spark)
    return predict_bookings(
        with_booked_flag(*tables), settings.status_id, cutoff_date, output_dir
    )


def resort_segments(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster resorts into four segments by their day-of-week availability in today's snapshot."""
    nightly_supply = unpivot_supply(Views(spark, data_dir, settings).supply)
    return segment_resorts(nightly_supply, output_dir or new_scratch_path(spark))


def scrape_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each scrape run against its resort's baseline and label anomalies with the likely fault type."""
    return find_scrape_anomalies(
        read_table(spark, data_dir, "inventory"), output_dir or new_scratch_path(spark)
    )


def scrape_fault_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the fault probability of each run delivered since midnight, with the outcome of its re-scrape."""
    tables = (
        read_table(spark, data_dir, name) for name in ("unchecked_scrapes", "inventory")
    )
    return predict_faults(
        *tables, settings.as_of, output_dir or new_scratch_path(spark)
    )
