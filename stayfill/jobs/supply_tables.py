"""Maintain the supply tables: daily calendar snapshots, last known units, and SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from stayfill.operators.history import merge_last_known, merge_scd2_versions
from stayfill.operators.inventory import scraped_between, with_scrape_date
from stayfill.operators.supply import PROPERTY_KEYS, daily_supply, unpivot_supply
from stayfill.operators.tables import collect_distinct_dates
from stayfill.runtime import (
    checkpoint,
    bind_to_session,
    with_sized_shuffle_partitions,
    with_session_conf,
)
from stayfill.schemas import CELL_KEY, POOL_KEY
from stayfill.sources.folders import Folder
from stayfill.sources.merged_table import MergedTable
from stayfill.sources.tables import replace_days, write_table

DAILY_SUPPLY = "supply_by_day"
LAST_KNOWN = "supply_last_known"
HISTORY = "supply_history"

_CELL_SCHEMA = (
    "resort_id BIGINT, property_type_id BIGINT, bed_type STRING, stay_date DATE"
)
# stay_date is the leading key column so that merges can skip existing rows for past stay dates.
_CELL_KEY = ["stay_date", *POOL_KEY]
# Maximum number of concurrent file writers per task, one per date partition.
MAX_OPEN_DAYS = 16


def backfill_supply(
    inventory: DataFrame,
    output_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    null_flag: bool = True,
) -> DataFrame:
    """Rebuild the supply calendar for a range of scrape dates (all by default), and return the stored table."""
    scraped = scraped_between(inventory, start_date, end_date)
    row_count, num_days = scraped.agg(
        count("*"), datediff(F.max("creation_date"), F.min("creation_date")) + 1
    ).first()
    scraped = with_sized_shuffle_partitions(scraped, row_count)
    cells = unpivot_supply(
        _partition_by_day(daily_supply(scraped, null_flag), num_days or 0)
    )
    table_dir = Folder(inventory.sparkSession, f"{output_dir}/{DAILY_SUPPLY}")
    if table_dir.names():
        cells = checkpoint(cells)
        _clear_withdrawn_partitions(table_dir, scraped, cells)
    return bind_to_session(
        replace_days(cells, table_dir.path, "as_of"), inventory.sparkSession
    )


def _partition_by_day(df: DataFrame, num_days: int) -> DataFrame:
    """Prepare a DataFrame spanning at most ``num_days`` days for a write partitioned by ``as_of``.

    Short ranges use concurrent writers, avoiding both a shuffle and a sort. That would produce too many small files
    for long ranges, so those are rebalanced instead, which still splits a large partition across tasks.
    """
    if num_days < MAX_OPEN_DAYS:
        return with_session_conf(
            df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_DAYS)}
        )
    return df.hint("rebalance", "as_of")


def _clear_withdrawn_partitions(
    table_dir: Folder, scraped: DataFrame, cells: DataFrame
) -> None:
    """Truncate existing partitions whose source rows were all withdrawn, since no new rows would overwrite them."""
    for day in set(
        collect_distinct_dates(with_scrape_date(scraped), "scrape_date")
    ) - set(collect_distinct_dates(cells, "as_of")):
        if table_dir.has(f"as_of={day}"):
            write_table(cells.drop("as_of").limit(0), f"{table_dir.path}/as_of={day}")


def upsert_last_known(cells: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each daily snapshot in ``cells`` into the table of last known units, and return the table.

    Replayed and late-arriving snapshots are supported, so an interrupted job is safe to rerun.
    """
    schema = f"{_CELL_SCHEMA}, units BIGINT, first_seen DATE, last_seen DATE"
    spark = cells.sparkSession
    snapshot_dates = collect_distinct_dates(cells, "as_of")
    # Each merge processes one snapshot plus roughly the same number of existing rows.
    estimated_rows = 2 * max(
        (row_count for _, row_count in cells.groupBy("as_of").count().collect()),
        default=0,
    )
    cells = with_sized_shuffle_partitions(cells, estimated_rows)
    table = MergedTable(
        cells.sparkSession,
        f"{output_dir}/{LAST_KNOWN}",
        schema,
        _CELL_KEY,
        PROPERTY_KEYS,
        room_for=estimated_rows,
    )
    for day in snapshot_dates:
        table.merge_onward(cells.filter(col("as_of") == day), merge_last_known)
        table.expire()
    return bind_to_session(table.read(), spark)


def merge_history(cells: DataFrame, output_dir: str) -> DataFrame:
    """Merge the complete daily snapshots in ``cells`` into the SCD Type 2 history, and return the history.

    Snapshots may be late, replayed or corrected. All snapshots are stored alongside the history, and versions are
    recomputed from the earliest incoming date onward. An interrupted merge is safe to rerun.
    """
    schema = f"{_CELL_SCHEMA}, valid_from DATE, valid_to DATE, units BIGINT, units_change BIGINT"
    start_date, end_date, row_count = cells.agg(
        F.min("as_of"), F.max("as_of"), count("*")
    ).first()
    # Each cell is matched with its existing version, and may close that version and open a new one.
    spark = cells.sparkSession
    cells = with_sized_shuffle_partitions(cells, 3 * row_count)
    table = MergedTable(
        cells.sparkSession,
        f"{output_dir}/{HISTORY}",
        schema,
        [*_CELL_KEY, "valid_from"],
        PROPERTY_KEYS,
    )
    if start_date is not None:
        partitioned = _partition_by_day(cells, (end_date - start_date).days + 1)
        snapshots = replace_days(partitioned, f"{output_dir}/{HISTORY}/days", "as_of")
        affected_versions = table.read().filter(
            coalesce(col("valid_to") >= start_date, lit(True))
        )
        base_versions = affected_versions.filter(col("valid_from") < start_date)
        table.replace(
            affected_versions,
            merge_scd2_versions(
                base_versions, snapshots.filter(col("as_of") >= start_date)
            ),
        )
    return bind_to_session(table.read(), spark)
