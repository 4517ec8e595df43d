"""Publish and read the two extracts used for matching: open orders and the daily inventory snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stayfill import schemas
from stayfill.jobs.publish import publish_reports
from stayfill.operators.inventory import (
    inventory_totals,
    run_distribution,
    scraped_between,
    top_resorts_by_records,
)
from stayfill.operators.ordering import sort_rows
from stayfill.operators.orders import orders_per_resort
from stayfill.operators.supply import sum_supply
from stayfill.runtime import checkpoint
from stayfill.settings import RunSettings
from stayfill.sources.csv_files import read_csv
from stayfill.sources.tables import get_run_path

ORDER_EXTRACT = "open_orders"
SNAPSHOTS = "inventory_snapshots"
LATEST_SNAPSHOT = "latest_inventory"

SNAPSHOT_ORDER = ["resort_id", "property_type_id", "room_type_id", "stay_date"]

log = logging.getLogger(__name__)


def publish_order_extract(extract: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the order extract (sorted by arrival) and per-resort order counts. Skip the write if empty."""
    extract = checkpoint(extract)
    if extract.isEmpty():
        log.warning("No order qualifies; the extract is left as it was")
        return extract
    reports = {
        ORDER_EXTRACT: sort_rows(extract, ["arrival"], nulls_first=True),
        "orders_per_resort": orders_per_resort(extract),
    }
    publish_reports(output_dir, reports)
    return extract


def publish_inventory_snapshot(
    snapshot: DataFrame, output_dir: str, settings: RunSettings
) -> DataFrame:
    """Write this run's snapshot and overwrite the latest copy and its summaries. Skip the write if empty."""
    snapshot = checkpoint(snapshot)
    if snapshot.isEmpty():
        log.warning(
            "No live inventory on %s; the latest copy is left as it was", settings.as_of
        )
        return snapshot
    sorted_snapshot = checkpoint(sort_rows(snapshot, SNAPSHOT_ORDER, nulls_first=True))
    reports = {
        get_run_path(SNAPSHOTS, settings.run_time): sorted_snapshot,
        LATEST_SNAPSHOT: sorted_snapshot,
        "inventory_totals": inventory_totals(snapshot),
        "run_distribution": run_distribution(snapshot),
        "top_resorts_by_records": top_resorts_by_records(snapshot),
    }
    publish_reports(output_dir, reports)
    return snapshot


def read_extracts(
    spark: SparkSession, extract_dir: str, settings: RunSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the published order extract and the supply from the latest snapshot. Raise if either is missing.

    The snapshot is filtered to the ``as_of`` date, so a stale copy yields no supply on a day without a scrape.
    """
    extract = read_csv(
        spark, f"{extract_dir}/{ORDER_EXTRACT}", schemas.ORDER_EXTRACT_SCHEMA
    )
    snapshot = read_csv(
        spark, f"{extract_dir}/{LATEST_SNAPSHOT}", schemas.INVENTORY_SNAPSHOT_SCHEMA
    )
    as_of_snapshot = scraped_between(snapshot, settings.as_of, settings.as_of)
    return extract, sum_supply(as_of_snapshot, settings.null_inventory_flag)
