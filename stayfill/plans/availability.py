"""Availability queries that match open orders against today's inventory."""

from pyspark.sql import DataFrame, SparkSession

from stayfill.jobs.availability import (
    Match,
    publish_all_reports,
    publish_nightly_report,
    publish_per_order_report,
    publish_summaries,
)
from stayfill.jobs.extracts import LATEST_SNAPSHOT, ORDER_EXTRACT, read_extracts
from stayfill.jobs.publish import publish_reports
from stayfill.operators import reports
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.views import Views


def nightly_availability(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish available units per open order and night, using extracts staged as CSV files."""
    views = Views(spark, data_dir, settings)
    extract_dir = new_scratch_path(spark)
    snapshot_df = views.snapshot.hint("rebalance")
    publish_reports(
        extract_dir, {ORDER_EXTRACT: views.extract, LATEST_SNAPSHOT: snapshot_df}
    )
    return publish_nightly_report(
        *read_extracts(spark, extract_dir, settings), output_dir or extract_dir
    )


def minimum_availability_per_order(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the minimum nightly availability over each open order's stay."""
    per_order_df = Views(spark, data_dir, settings).per_order
    return publish_per_order_report(per_order_df, output_dir or new_scratch_path(spark))


def availability_report_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all nine availability reports from a single match and return the reconciliation manifest."""
    views = Views(spark, data_dir, settings)
    return publish_all_reports(
        Match(views.extract, views.supply), output_dir or new_scratch_path(spark)
    )


def availability_summaries_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the seven report summaries from a single match and return the reconciliation manifest."""
    views = Views(spark, data_dir, settings)
    return publish_summaries(
        Match(views.extract, views.supply), output_dir or new_scratch_path(spark)
    )


def nightly_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return summary metrics for nightly availability."""
    return reports.nightly_totals(Views(spark, data_dir, settings).figures)


def nightly_report_preview(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first fifteen rows of the nightly report."""
    return reports.nightly_report_preview(Views(spark, data_dir, settings).nights)


def order_availability_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate nightly availability for each open order."""
    return reports.order_availability_summary(Views(spark, data_dir, settings).figures)


def resort_bedtype_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate demand and availability by resort name and bed type."""
    return reports.resort_bedtype_summary(Views(spark, data_dir, settings).figures)


def bed_type_analysis(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total orders, requested nights and available units by resort name and bed type."""
    return reports.bed_type_analysis(resort_bedtype_summary(spark, data_dir, settings))


def resort_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate demand and availability by resort name."""
    return reports.resort_summary(Views(spark, data_dir, settings).figures)


def resort_availability_analysis(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate demand and availability by resort ID, so resorts with the same name stay separate."""
    return reports.resort_availability_analysis(
        Views(spark, data_dir, settings).figures
    )


def top_resorts_by_availability(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten resorts by total available units across all requested nights."""
    return reports.top_resorts_by_availability(
        resort_availability_analysis(spark, data_dir, settings)
    )


def resort_minimum_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each resort's order result count and average minimum availability."""
    return reports.resort_minimum_summary(Views(spark, data_dir, settings).per_order)


def order_result_distributions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count order results by property type and by vendor, ranked by descending count."""
    return reports.order_result_distributions(
        Views(spark, data_dir, settings).per_order
    )


def problem_and_fillable_orders(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first ten orders with a sold-out night and the first ten fillable orders, in report order."""
    return reports.problem_and_fillable_orders(
        Views(spark, data_dir, settings).per_order
    )


def overall_minimum_availability(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the minimum availability across requested nights and its risk level, by resort and bed type."""
    return Views(spark, data_dir, settings).overall


def resort_overall_minimum_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up minimum availability by bed type to one row per resort."""
    return reports.resort_overall_minimum_summary(
        Views(spark, data_dir, settings).overall
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of resort and bed type combinations by risk level."""
    return reports.risk_distribution(Views(spark, data_dir, settings).overall)


def success_rates(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the percentage of orders, and of resort and bed type combinations, with availability every night."""
    views = Views(spark, data_dir, settings)
    return reports.success_rates(views.per_order, views.overall)


def critical_combinations(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the resort and bed type combinations whose minimum availability across requested nights is zero."""
    return reports.critical_combinations(Views(spark, data_dir, settings).overall)


def best_combinations(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten resort and bed type combinations by minimum nightly availability."""
    return reports.best_combinations(Views(spark, data_dir, settings).overall)
