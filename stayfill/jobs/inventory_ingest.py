"""Ingest inventory into a table partitioned by scrape date, so daily jobs read only their own partition."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.inventory import scraped_between, with_scrape_date
from stayfill.runtime import bind_to_session, with_session_conf
from stayfill.sources.jdbc import Database, read_database_table
from stayfill.sources.tables import INVENTORY_SPLIT_BYTES, replace_day_range, table_path

# Typical lookahead of a scrape. Only used to set the JDBC partition bounds when reading a date range.
_HORIZON = timedelta(days=60)
# Use one concurrent writer per date, each with a small buffer, to avoid sorting a task's rows by date.
# A task that exceeds the writer limit falls back to sorting its remaining rows.
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "parquet.block.size": str(INVENTORY_SPLIT_BYTES),
}


def read_database_inventory(
    spark: SparkSession,
    database: Database,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the inventory rows scraped in an inclusive date range. The filter is pushed down to the database."""
    # Partition by stay date, which is evenly distributed. Partitioning by resort would be skewed.
    stay_date_bounds = start_date and (start_date, (end_date or start_date) + _HORIZON)
    return scraped_between(
        read_database_table(
            spark, database, "inventory", "stay_date", stay_date_bounds
        ),
        start_date,
        end_date,
    )


def ingest_inventory(
    source: DataFrame,
    output_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite the partitions in the date range (all by default) from ``source``, and return the full table.

    The load is idempotent and leaves other partitions unchanged. Rows with a null creation time have no scrape date and
    are only ingested by a full load. ``output_dir`` can be used as the data directory of other jobs.
    """
    scraped = with_session_conf(
        with_scrape_date(scraped_between(source, start_date, end_date)), _WRITE_SETTINGS
    )
    inventory = replace_day_range(
        scraped,
        table_path(output_dir, "inventory"),
        "scrape_date",
        start_date,
        end_date,
    )
    return bind_to_session(inventory, source.sparkSession)


def summarize_stored_inventory(inventory: DataFrame) -> DataFrame:
    """Aggregate record counts, total units and latest creation time per scrape date and resort, for reconciliation."""
    return inventory.groupBy("scrape_date", "resort_id").agg(
        count("*").alias("records"),
        count_if(~col("is_deleted")).alias("live_records"),
        coalesce_zero(F.sum("available_count")).alias("total_units"),
        F.max("creation_date").alias("last_stored"),
    )
