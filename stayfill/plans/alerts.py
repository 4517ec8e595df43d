"""Alert queries for fillable orders."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stayfill.jobs.daily_alerts import (
    read_message_outbox,
    run_daily_alerts,
    run_daily_messages,
)
from stayfill.jobs.outbox import write_outbox, read_per_order_report
from stayfill.operators import alerts
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.csv_files import write_report
from stayfill.views import Views


def daily_alert_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily alert job end to end, resuming after a failure, and publish the fillable orders."""
    return run_daily_alerts(
        Views(spark, data_dir, settings), output_dir or new_scratch_path(spark)
    )


def daily_message_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    recipients: Sequence[str] = ("desk@example.com", "manager@example.com"),
    days_later: Sequence[int] = (0, 2),
) -> DataFrame:
    """Run the daily message job end to end for each offset in ``days_later`` and return the full outbox."""
    output_dir = output_dir or new_scratch_path(spark)
    for offset in map(timedelta, days_later):
        run_settings = replace(
            settings, as_of=settings.as_of + offset, run_time=settings.run_time + offset
        )
        run_daily_messages(Views(spark, data_dir, run_settings), recipients, output_dir)
    return read_message_outbox(spark, output_dir)


def alert_digest_outbox(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write paginated HTML and text messages to the outbox from a per-order report staged as CSV."""
    report_path = new_scratch_path(spark)
    write_report(
        Views(spark, data_dir, settings).per_order.drop("order_id"), report_path
    )
    return write_outbox(
        read_per_order_report(spark, report_path),
        output_dir or new_scratch_path(spark),
        settings,
    )


def alert_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary metrics for the alert message header."""
    return alerts.alert_totals(Views(spark, data_dir, settings).alerts)


def alert_fragments(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render each alert as an escaped HTML table row and a plain-text block."""
    return alerts.alert_fragments(Views(spark, data_dir, settings).alerts)
