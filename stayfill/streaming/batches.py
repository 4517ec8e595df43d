"""Shared streaming utilities: file sources, checkpointing and an idempotent sink."""

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayfill.runtime import run_concurrently
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.sources.folders import Folder
from stayfill.sources.tables import read_table, table_path, write_table

# By default, Spark ignores files that are more than a week older than the newest file.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


def read_landing_folder(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the input table's declared schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**_ALL_FILES_OPTIONS, **options)
        .parquet(path)
    )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in micro-batches. The table may have one file or many, and may grow between runs.

    Each source file is split into smaller files and staged in ``landing_dir``. Spark's streaming checkpoint
    guarantees that each file is staged exactly once, even across restarts.
    """
    staging_folder = Folder(spark, f"{landing_dir}/files")
    row_count = read_table(spark, data_dir, table_name).count()
    rows_per_file = math.ceil(
        row_count / (num_batches * spark.sparkContext.defaultParallelism)
    )
    # A streaming source needs a glob to read a single file. This glob also matches a directory.
    source_df = read_landing_folder(
        spark, table_path(data_dir, f"{{{table_name}}}"), table_name
    )
    writer = source_df.writeStream.option("maxRecordsPerFile", rows_per_file).trigger(
        availableNow=True
    )
    writer.start(
        staging_folder.path, "parquet", checkpointLocation=f"{landing_dir}/progress"
    ).awaitTermination()
    file_count = (
        staging_folder.file_count() - (staging_folder / "_spark_metadata").file_count()
    )
    return read_landing_folder(
        spark,
        staging_folder.path,
        table_name,
        max(math.ceil(file_count / num_batches), 1),
    )


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, every ``interval`` or, if None, until available input is consumed.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def append_batch(
    output_dir: str, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Append a batch to each table as its own partition. Replaying the batch overwrites that partition."""
    write_tasks = [
        partial(write_table, df, f"{output_dir}/{name}/batch={batch_id}")
        for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def read_appended(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read all batch partitions of a table written by ``append_batch``."""
    return spark.read.parquet(f"{output_dir}/{name}").drop("batch")
