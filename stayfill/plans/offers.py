"""Queries on current and historical vendor offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayfill.functions.dates import timestamp_ntz_literal
from stayfill.jobs.offer_table import upsert_current_offers
from stayfill.operators import audits, offers, sketches
from stayfill.operators.captures import explode_daily_offers
from stayfill.runtime import (
    checkpoint,
    bind_to_session,
    with_sized_shuffle_partitions,
    new_scratch_path,
    with_session_conf,
)
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.views import Views

# Avoid reshuffling a join input that is already partitioned by a subset of the join keys. Spark also skips the sort by
# using a shuffled hash join, but only if every build-side partition is within the size threshold.
_COPARTITIONED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "2m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}


def latest_offers_merge(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert captures into the current offers table in three batches: historical, yesterday's and today's."""
    output_dir = output_dir or new_scratch_path(spark)
    valid_responses = checkpoint(
        offers.filter_valid_responses(Views(spark, data_dir, settings).captures)
    )
    before_yesterday = col("fetch_timestamp") < timestamp_ntz_literal(
        settings.yesterday
    )
    before_today = col("fetch_timestamp") < timestamp_ntz_literal(settings.as_of)
    upsert_current_offers(valid_responses.filter(before_yesterday), output_dir)
    upsert_current_offers(
        valid_responses.filter(before_today & ~before_yesterday), output_dir
    )
    return upsert_current_offers(valid_responses.filter(~before_today), output_dir)


def cheapest_offer_per_demand(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each multi-unit demand, return the cheapest current offer with enough units for the whole stay."""
    views = Views(spark, data_dir, settings)
    return offers.cheapest_offer_per_demand(
        views.table("order_demand"), views.mapping, views.current_offers
    )


def vendor_rescue_offers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find a current vendor offer as a fallback for each open stay that the scraped inventory cannot fill."""
    views = Views(spark, data_dir, settings)
    return offers.vendor_fallback_offers(
        views.bottlenecks, views.mapping, views.current_offers
    )


def offer_price_changes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each change in a unit's points price between consecutive captures of the same stay."""
    return offers.offer_price_changes(Views(spark, data_dir, settings).units)


def approx_points_quantiles(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate nightly price quantiles by unit type and check-in month."""
    return sketches.points_quantiles(Views(spark, data_dir, settings).units)


def substitution_pairs(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count vendor substitutions for each pair of requested and offered resorts."""
    return offers.substitution_pairs(checkpoint(Views(spark, data_dir, settings).units))


def nearest_open_substitute(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each resort with no availability today, find the nearest available resort in the substitution graph."""
    return offers.nearest_available_substitute(
        checkpoint(Views(spark, data_dir, settings).units), settings.as_of
    )


def capture_inventory_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile scraped inventory with same-day vendor availability for each resort."""
    views = Views(spark, data_dir, settings)
    daily_offers = explode_daily_offers(views.captures)
    reconciliation = audits.capture_inventory_reconciliation(
        daily_offers, views.mapping, views.daily_supply
    )
    reconciliation = with_sized_shuffle_partitions(
        reconciliation, views.table("inventory").count()
    )
    # Supply is partitioned by resort and day. Both sides are pre-aggregated to calendars, so large resorts add no skew.
    return bind_to_session(
        checkpoint(with_session_conf(reconciliation, _COPARTITIONED_JOIN_CONF)), spark
    )
