"""Queries that replay a stored table through a streaming job in micro-batches and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.streaming import (
    capture_ingest,
    fetch_failures,
    latest_runs,
    order_matching,
    restock_alerts,
)
from stayfill.streaming.batches import replay_as_stream
from stayfill.views import Views


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> DataFrame:
    return replay_as_stream(spark, data_dir, table, f"{output_dir}/landing/{table}")


def stream_capture_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten incoming capture files and return each file's validation status and output row counts."""
    output_dir = output_dir or new_scratch_path(spark)
    captures = _replay_table(spark, data_dir, "captures", output_dir)
    capture_ingest.start(captures, output_dir, settings.run_time).awaitTermination()
    return capture_ingest.results(spark, output_dir)


def stream_latest_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest scrape run per resort and day from the inventory stream."""
    output_dir = output_dir or new_scratch_path(spark)
    inventory = _replay_table(spark, data_dir, "inventory", output_dir)
    latest_runs.start(inventory, output_dir).awaitTermination()
    return latest_runs.results(spark, output_dir)


def stream_order_matching(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming order that today's inventory can fill."""
    views = Views(spark, data_dir, settings)
    output_dir = output_dir or new_scratch_path(spark)
    stay_orders = _replay_table(spark, data_dir, "stay_orders", output_dir)
    order_matching.start(stay_orders, output_dir, views).awaitTermination()
    return order_matching.results(spark, output_dir)


def stream_fetch_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the vendor request failure rate over sliding windows of the response stream."""
    output_dir = output_dir or new_scratch_path(spark)
    responses = _replay_table(spark, data_dir, "responses", output_dir)
    fetch_failures.start(responses, output_dir).awaitTermination()
    return fetch_failures.results(spark, output_dir)


def stream_restock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a stay that the vendor reported as unavailable becomes available again."""
    output_dir = output_dir or new_scratch_path(spark)
    captures = _replay_table(spark, data_dir, "captures", output_dir)
    restock_alerts.start(captures, output_dir).awaitTermination()
    return restock_alerts.results(spark, output_dir)
