"""Alert when a stay that the vendor reported as sold out becomes available again.

A late-arriving file can fall between any two earlier files in event time and so add, update or retract an alert. The
output table therefore retains every response's stock level (a few dozen bytes per file) and flags the restocks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stayfill.operators.captures import parse_captures
from stayfill.operators.offers import (
    CAPTURE_ORDER,
    mark_restocks,
    stock_levels,
    filter_valid_responses,
)
from stayfill.runtime import checkpoint
from stayfill.schemas import REQUEST_KEY
from stayfill.sources.merged_table import MergedTable
from stayfill.streaming.batches import start_batches

STOCK_LEVELS_TABLE = "stock_levels"

_SCHEMA = """
    file_name STRING, requested_product_id STRING, check_in DATE, check_out DATE, units BIGINT,
    fetch_timestamp TIMESTAMP_NTZ, last_sold_out TIMESTAMP_NTZ
"""


def _open_table(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{output_dir}/{STOCK_LEVELS_TABLE}",
        _SCHEMA,
        [*REQUEST_KEY, *CAPTURE_ORDER],
    )


def _merge_stock_levels(stored: DataFrame, levels: DataFrame) -> DataFrame:
    """Merge and deduplicate stock levels, then recompute alerts for requests with a new response."""
    return mark_restocks(stored.select(*levels.columns).unionByName(levels).distinct())


def start(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of capture files into the stock levels table and update the restock alerts."""
    table = _open_table(files.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(checkpoint(batch_df), _merge_stock_levels, batch_id, by=REQUEST_KEY)
        table.expire()

    levels = stock_levels(filter_valid_responses(parse_captures(files)))
    return start_batches(
        levels, upsert_batch, f"{output_dir}/progress/{STOCK_LEVELS_TABLE}", interval
    )


def results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return responses with available units that immediately follow a sold-out response."""
    return (
        _open_table(spark, output_dir).read().filter(col("last_sold_out").isNotNull())
    )
