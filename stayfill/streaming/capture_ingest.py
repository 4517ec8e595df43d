"""Incrementally ingest and flatten capture files without rereading the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_sum
from pyspark.sql.streaming import StreamingQuery

from stayfill.operators import captures
from stayfill.runtime import checkpoint
from stayfill.streaming.batches import append_batch, read_appended, start_batches

FILES_TABLE = "ingested_files"
UNIT_OFFERS_TABLE = "ingested_unit_offers"
DAILY_OFFERS_TABLE = "ingested_daily_offers"
QUARANTINE_TABLE = "ingest_quarantine"


def start(
    files: DataFrame, output_dir: str, run_time: datetime, interval: str | None = None
) -> StreamingQuery:
    """Append each file's validation status, unit offers and daily offers, and quarantine invalid files."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        tables = {
            FILES_TABLE: captures.select_capture_statuses(parsed_df),
            UNIT_OFFERS_TABLE: captures.unit_offers(parsed_df, run_time),
            DAILY_OFFERS_TABLE: captures.daily_offers(parsed_df),
            QUARANTINE_TABLE: captures.filter_invalid_captures(parsed_df),
        }
        append_batch(output_dir, batch_id, tables)

    stream_df = captures.drop_unquarantined_text(captures.parse_captures(files))
    return start_batches(
        stream_df, ingest_batch, f"{output_dir}/progress/{FILES_TABLE}", interval
    )


def results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the validation status, offer row counts and total available units for each ingested file."""
    unit_totals_df = (
        read_appended(spark, output_dir, UNIT_OFFERS_TABLE)
        .groupBy("file_name")
        .agg(
            count("*").alias("unit_rows"),
            try_sum("available_count").alias("available_units"),
        )
    )
    daily_counts_df = (
        read_appended(spark, output_dir, DAILY_OFFERS_TABLE)
        .groupBy("file_name")
        .agg(count("*").alias("daily_rows"))
    )
    return (
        read_appended(spark, output_dir, FILES_TABLE)
        .join(unit_totals_df, "file_name", "left")
        .join(daily_counts_df, "file_name", "left")
        .select("file_name", "verdict", "unit_rows", "daily_rows", "available_units")
        .fillna(0)
    )
