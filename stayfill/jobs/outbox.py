"""Build alert messages from the per-order report and write them to an outbox table for a mail sender to consume."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stayfill import schemas
from stayfill.operators.alerts import alert_digest, alert_rows
from stayfill.operators.tables import conform_columns
from stayfill.runtime import checkpoint
from stayfill.settings import RunSettings
from stayfill.sources.csv_files import read_csv_columns
from stayfill.sources.tables import get_run_path, write_table

OUTBOX = "alert_outbox"

log = logging.getLogger(__name__)


def read_per_order_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-order report, which may be externally generated. Only the descriptive columns are optional."""
    defaults = {
        name: lit(None).cast("string")
        for name in ("room_type", "property_type", "vendor")
    }
    report = read_csv_columns(spark, path, schemas.PER_ORDER_REPORT_SCHEMA)
    return conform_columns(
        report, StructType.fromDDL(schemas.PER_ORDER_REPORT_SCHEMA).names, defaults
    )


def write_outbox(
    per_order_report: DataFrame, output_dir: str, settings: RunSettings
) -> DataFrame:
    """Write the alert digest pages to the run's path and return them. Nothing is written if there are no alerts."""
    alerts = checkpoint(alert_rows(per_order_report, settings.default_vendor))
    pages = alert_digest(alerts, settings.run_time)
    if alerts.isEmpty():
        log.info("No order can be filled; the outbox is left as it was")
        return pages
    return write_table(pages, get_run_path(f"{output_dir}/{OUTBOX}", settings.run_time))
