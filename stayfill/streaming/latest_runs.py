"""Track the latest scrape run per resort and day from the inventory stream.

Rows can arrive days late, so a watermark could not safely evict streaming state. Running totals are kept in the
output table instead, where days that receive no new rows add no processing cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.inventory import RUN_KEYS, live_inventory
from stayfill.runtime import checkpoint
from stayfill.sources.merged_table import MergedTable
from stayfill.streaming.batches import start_batches

LATEST_RUNS_TABLE = "latest_runs"

_SCHEMA = """
    resort_id BIGINT, scrape_date DATE, run_count BIGINT, records BIGINT, total_units BIGINT,
    last_stored TIMESTAMP_NTZ
"""


def _open_table(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{output_dir}/{LATEST_RUNS_TABLE}",
        _SCHEMA,
        ["scrape_date", "resort_id"],
    )


def _aggregate_run_totals(live_inventory_df: DataFrame) -> DataFrame:
    return live_inventory_df.groupBy(*RUN_KEYS).agg(
        count("*").alias("records"),
        coalesce_zero(F.sum("available_count")).alias("total_units"),
        F.max("creation_date").alias("last_stored"),
    )


def _merge_run_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum stored and incoming totals per run, then keep the highest ``run_count`` per resort and day."""
    run_struct = struct(
        "run_count",
        F.sum("records").alias("records"),
        F.sum("total_units").alias("total_units"),
        F.max("last_stored").alias("last_stored"),
    )
    return (
        stored.unionByName(totals)
        .groupBy(*RUN_KEYS)
        .agg(run_struct.alias("run"))
        .groupBy("resort_id", "scrape_date")
        .agg(F.max("run").alias("run"))
        .select("resort_id", "scrape_date", "run.*")
    )


def start(
    inventory: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest run per resort and day. Late-arriving rows are counted if their run is still the latest."""
    table = _open_table(inventory.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            checkpoint(_aggregate_run_totals(batch_df)), _merge_run_totals, batch_id
        )
        table.expire()

    return start_batches(
        live_inventory(inventory),
        upsert_batch,
        f"{output_dir}/progress/{LATEST_RUNS_TABLE}",
        interval,
    )


def results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest run and its totals for each resort and day."""
    return _open_table(spark, output_dir).read()
