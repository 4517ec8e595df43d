"""Monitor the vendor's failure rate over sliding windows to detect outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from stayfill.functions.vendor import is_answer
from stayfill.runtime import checkpoint, with_session_conf
from stayfill.sources.merged_table import MergedTable
from stayfill.streaming.batches import start_batches

FAILURE_WINDOWS_TABLE = "fetch_failure_windows"
WINDOW, SLIDE = "1 hour", "15 minutes"

# Use few partitions: partial aggregation keeps the shuffle small, and each batch writes a state file per partition.
_STATE_PARTITIONS = 4
_SCHEMA = "window_start TIMESTAMP_NTZ, calls BIGINT, failed BIGINT, failure_rate DOUBLE"


def _open_table(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(
        spark, f"{output_dir}/{FAILURE_WINDOWS_TABLE}", _SCHEMA, ["window_start"]
    )


def aggregate_failures_by_window(responses: DataFrame) -> DataFrame:
    """Compute the call count, failure count and failure rate for each sliding window.

    No watermark is set because late-arriving calls must be counted. State grows by only 96 small rows per day.
    """
    return (
        responses.select(
            "fetch_timestamp", is_answer(col("response_body")).alias("answered")
        )
        .groupBy(window("fetch_timestamp", WINDOW, SLIDE))
        .agg(count("*").alias("calls"), count_if(~col("answered")).alias("failed"))
        .select(col("window.start").alias("window_start"), "calls", "failed")
        .withColumn("failure_rate", col("failed") / col("calls"))
    )


def start(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each window's failure metrics into the output table as responses arrive."""
    responses = with_session_conf(
        responses, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    )
    table = _open_table(responses.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits window state when the batch is consumed, so materialize it even if it was already merged.
        table.merge(
            checkpoint(batch_df), lambda stored, updates_df: updates_df, batch_id
        )
        table.expire()

    checkpoint_dir = f"{output_dir}/progress/{FAILURE_WINDOWS_TABLE}"
    return start_batches(
        aggregate_failures_by_window(responses),
        upsert_batch,
        checkpoint_dir,
        interval,
        output_mode="update",
    )


def results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the call count, failure count and failure rate for each window with at least one call."""
    return _open_table(spark, output_dir).read()
