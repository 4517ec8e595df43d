"""Alert on incoming orders that the day's inventory can fill."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayfill.operators.orders import (
    invalid_stays,
    open_orders,
    open_stays,
    orders_in_status,
)
from stayfill.operators.stays import fillable_stays
from stayfill.runtime import checkpoint, run_concurrently
from stayfill.streaming.batches import append_batch, read_appended, start_batches
from stayfill.views import Views

ALERTS_TABLE = "order_alerts"
INVALID_ORDERS_TABLE = "orders_with_invalid_dates"


def start(
    orders_df: DataFrame, output_dir: str, views: Views, interval: str | None = None
) -> StreamingQuery:
    """Append the fillable stays from each batch of orders, and quarantine open orders with invalid dates.

    Listings and supply are snapshotted from ``views`` at startup. The job is stateless because all nights of an
    order are checked within the micro-batch that contains it.
    """
    status_id = views.settings.status_id
    code_lists_df = views.table("code_lists")
    units_df, supply_df = run_concurrently(
        views.spark,
        partial(checkpoint, views.listing_units),
        partial(checkpoint, views.supply),
    )

    def match_orders(batch_df: DataFrame, batch_id: int) -> None:
        stays_df = open_stays(open_orders(batch_df, units_df, code_lists_df, status_id))
        tables = {
            ALERTS_TABLE: fillable_stays(stays_df, supply_df),
            INVALID_ORDERS_TABLE: invalid_stays(batch_df),
        }
        append_batch(output_dir, batch_id, tables)

    return start_batches(
        orders_in_status(orders_df, status_id),
        match_orders,
        f"{output_dir}/progress/{ALERTS_TABLE}",
        interval,
    )


def results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the fillable stays from all batches processed so far."""
    return read_appended(spark, output_dir, ALERTS_TABLE)
