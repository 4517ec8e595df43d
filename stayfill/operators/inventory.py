"""Build and profile daily inventory snapshots from each resort's latest scraper run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from stayfill.functions.numbers import coalesce_zero, percent, rounded_mean
from stayfill.operators.ordering import top_rows
from stayfill.operators.tables import all_not_null

# Identifies one scraper run for one resort. Run numbers may reset each day.
RUN_KEYS = ["resort_id", "scrape_date", "run_count"]
# Columns required to assign a row to a run.
RUN_SOURCE_COLUMNS = ["resort_id", "creation_date", "run_count"]


def with_scrape_date(inventory: DataFrame) -> DataFrame:
    """Add ``scrape_date``, the day on which each row was stored."""
    return inventory.withColumn("scrape_date", col("creation_date").cast("date"))


def scraped_between(
    inventory: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to rows stored between the given dates, inclusive.

    If the table is partitioned by ``scrape_date``, partition pruning skips the other days.
    """
    date_col = "scrape_date" if "scrape_date" in inventory.columns else "creation_date"
    if start_date is not None:
        inventory = inventory.filter(f"{date_col} >= '{start_date}'")
    if end_date is not None:
        inventory = inventory.filter(f"{date_col} < '{end_date + timedelta(days=1)}'")
    return inventory


def live_inventory(inventory: DataFrame) -> DataFrame:
    """Keep rows that belong to a run and have ``is_deleted`` explicitly false, and add ``scrape_date``."""
    return with_scrape_date(
        inventory.filter("is_deleted = false").filter(all_not_null(RUN_SOURCE_COLUMNS))
    )


def keep_latest_runs(df: DataFrame, live_rows: DataFrame) -> DataFrame:
    """Filter ``df`` to the latest run in ``live_rows`` for each resort and day.

    Uses an aggregate and a semi join, because a window would put a whole resort in one task.
    """
    latest_runs = live_rows.groupBy("resort_id", "scrape_date").agg(
        F.max("run_count").alias("run_count")
    )
    return df.join(latest_runs, RUN_KEYS, "left_semi")


def latest_inventory(inventory: DataFrame, as_of: date) -> DataFrame:
    """Return the live rows of each resort's latest run on ``as_of``. Gaps are never filled from earlier runs."""
    live_rows = live_inventory(scraped_between(inventory, as_of, as_of))
    return keep_latest_runs(live_rows, live_rows).select(
        *live_rows.drop("is_deleted", "scrape_date").columns
    )


def inventory_profile(snapshot: DataFrame) -> DataFrame:
    """Summarize runs, date coverage and available units per resort. A valid snapshot has one run per resort."""
    return snapshot.groupBy("resort_id").agg(
        F.min("run_count").alias("min_run_count"),
        F.max("run_count").alias("max_run_count"),
        count_distinct("run_count").alias("unique_run_counts"),
        F.min("stay_date").alias("earliest_date"),
        F.max("stay_date").alias("latest_date"),
        count_distinct("stay_date").alias("unique_dates"),
        count("available_count").alias("total_records"),
        coalesce_zero(F.sum("available_count")).alias("total_available_units"),
    )


def inventory_totals(snapshot: DataFrame) -> DataFrame:
    """Return a snapshot's summary metrics as a single row."""
    record_count = count("*")
    available_records = count_if(col("available_count") > 0)
    return snapshot.agg(
        record_count.alias("records"),
        count_distinct("resort_id").alias("resorts"),
        F.min("stay_date").alias("earliest_date"),
        F.max("stay_date").alias("latest_date"),
        coalesce_zero(F.sum("available_count")).alias("total_units"),
        rounded_mean("available_count").alias("avg_units"),
        available_records.alias("records_available"),
        percent(available_records, record_count).alias("percent_available"),
    )


def run_distribution(snapshot: DataFrame, limit: int = 10) -> DataFrame:
    """Count the rows for each of the lowest ``limit`` run numbers."""
    return (
        snapshot.groupBy("run_count")
        .agg(count("*").alias("records"))
        .orderBy("run_count")
        .limit(limit)
    )


def top_resorts_by_records(snapshot: DataFrame, limit: int = 10) -> DataFrame:
    """Return the resorts with the most rows in a snapshot."""
    record_counts = snapshot.groupBy("resort_id").agg(
        count("*").alias("records"), F.max("run_count").alias("max_run_count")
    )
    return top_rows(record_counts, [desc("records"), "resort_id"], limit)
