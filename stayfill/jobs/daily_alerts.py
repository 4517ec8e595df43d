"""Resumable daily pipeline that builds the alert table and messages from the source tables."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayfill import schemas
from stayfill.jobs.availability import PER_ORDER_REPORT, build_per_order_report
from stayfill.operators.alerts import alert_digest, alert_rows
from stayfill.operators.matching import (
    minimum_availability_per_order,
    nightly_availability,
)
from stayfill.operators.supply import sum_supply
from stayfill.sources.csv_files import read_csv, write_report
from stayfill.sources.folders import Folder
from stayfill.sources.tables import get_run_path, write_table
from stayfill.views import Views

RUNS = "daily_runs"
MESSAGE_OUTBOX = "message_outbox"
_SETTINGS_FILE = "settings.json"
_RECIPIENTS_FILE = "recipients.json"

log = logging.getLogger(__name__)


def run_daily_alerts(views: Views, output_dir: str) -> DataFrame:
    """Extract and match orders and inventory, then write and return the orders that can be filled.

    Each stage writes to its own subdirectory of the run directory and reads only this run's output, so a day
    without a scrape produces no alerts rather than stale ones. Restarting a run skips completed stages.
    """
    spark, settings = views.spark, views.settings
    run_folder = _get_run_folder(views, output_dir)
    _pin_run_config(run_folder, _SETTINGS_FILE, asdict(settings))

    orders_path = _run_stage(
        run_folder / "order_extract", lambda path: write_table(views.extract, path)
    )
    snapshot_path = _run_stage(
        run_folder / "inventory_snapshot",
        lambda path: write_table(views.snapshot, path),
    )

    def write_per_order_report(path: str) -> None:
        extract = spark.read.schema(schemas.ORDER_EXTRACT_SCHEMA).parquet(orders_path)
        snapshot = spark.read.schema(schemas.INVENTORY_SNAPSHOT_SCHEMA).parquet(
            snapshot_path
        )
        nights = nightly_availability(
            extract, sum_supply(snapshot, settings.null_inventory_flag)
        )
        write_report(
            build_per_order_report(minimum_availability_per_order(nights, extract)),
            path,
        )

    per_order = read_csv(
        spark,
        _run_stage(run_folder / PER_ORDER_REPORT, write_per_order_report),
        schemas.PER_ORDER_REPORT_SCHEMA,
    )
    alerts = alert_rows(per_order, settings.default_vendor)
    alerts_path = _run_stage(
        run_folder / "alerts", lambda path: write_table(alerts, path)
    )
    return spark.read.schema(alerts.schema).parquet(alerts_path)


def run_daily_messages(
    views: Views, recipients: Sequence[str], output_dir: str
) -> DataFrame:
    """Run ``run_daily_alerts``, render the messages, write them to the outbox's date partition, and return them.

    Only the partition for this run's ``as_of`` date is overwritten. No messages are generated if there are
    no alerts. These stages are retried and resumed like the others.
    """
    spark, settings = views.spark, views.settings
    run_folder = _get_run_folder(views, output_dir)
    outbox = Folder(spark, f"{output_dir}/{MESSAGE_OUTBOX}")
    _pin_run_config(run_folder, _RECIPIENTS_FILE, list(recipients))
    alerts = run_daily_alerts(views, output_dir)

    def render_messages(path: str) -> None:
        digest = alert_digest(alerts, settings.run_time)
        write_table(digest.withColumn("recipients", lit(", ".join(recipients))), path)

    pages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
        _run_stage(run_folder / "messages", render_messages)
    )

    def publish_to_outbox(path: str) -> None:
        partition = outbox / f"as_of={settings.as_of}"
        if partition.exists() or not pages.isEmpty():
            write_table(pages, partition.path)
        Folder(spark, path).create_text("_SUCCESS", "")

    _run_stage(run_folder / "posted", publish_to_outbox)
    return pages


def read_message_outbox(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read message pages from all outbox partitions. Return an empty DataFrame if none have been written yet."""
    outbox = Folder(spark, f"{output_dir}/{MESSAGE_OUTBOX}")
    pages = spark.read.schema(f"{schemas.MESSAGE_SCHEMA}, as_of DATE").parquet(
        *[outbox.path] * outbox.exists()
    )
    return pages.select("as_of", *pages.drop("as_of").columns)


def _get_run_folder(views: Views, output_dir: str) -> Folder:
    return Folder(
        views.spark, get_run_path(f"{output_dir}/{RUNS}", views.settings.run_time)
    )


def _pin_run_config(run_folder: Folder, name: str, config: object) -> None:
    """Refuse to finish a run with other settings than it began with, which would mix their results."""
    config_json = json.dumps(config, default=str, indent=2)
    if not run_folder.has(name):
        run_folder.create_text(name, config_json)
    elif run_folder.read_text(name) != config_json:
        raise ValueError(
            f"{run_folder.path} was started with other settings; choose a new run time"
        )


def _run_stage(output: Folder, write: Callable[[str], object]) -> str:
    """Write a stage's output unless it is already complete, and return its path. Retry once on failure."""
    if output.is_complete():
        log.info("Keeping %s from an earlier start", output.path)
        return output.path
    try:
        write(output.path)
    except Exception:
        log.exception("Writing %s failed; trying once more", output.path)
        write(output.path)
    return output.path
