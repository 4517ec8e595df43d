"""Read Parquet input tables and write outputs partitioned by run or by day."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit

from stayfill.runtime import bind_to_session, clone_session
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.settings import format_run_timestamp
from stayfill.sources.folders import Folder

# Spark's placeholder for null partition values in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An inventory row takes about 6 bytes in Parquet, so a default-sized split would hold 20 million rows.
INVENTORY_SPLIT_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and any partition columns. Fail if the table is missing."""
    path = table_path(data_dir, name)
    if name == "inventory" and (folder := Folder(spark, path)).exists():
        num_splits = folder.size() // INVENTORY_SPLIT_BYTES
        if num_splits > spark.sparkContext.defaultParallelism:
            # Input splits are determined by the config of the session that created the scan.
            reader = clone_session(
                spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
            ).read
            return bind_to_session(
                reader.schema(TABLE_SCHEMAS[name]).parquet(path), spark
            )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def get_run_path(path: str, run_time: datetime) -> str:
    """Return a run's partition directory under ``path``. A rerun reuses it without affecting other runs."""
    return f"{path}/run={format_run_timestamp(run_time)}"


def write_table(rows: DataFrame, path: str, day_column: str | None = None) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by ``day_column``, and read it back."""
    output_path = Folder(rows.sparkSession, path).replaceable_path()
    rows.write.parquet(output_path, mode="overwrite", partitionBy=day_column)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)


def replace_days(rows: DataFrame, path: str, day_column: str) -> DataFrame:
    """Overwrite only the daily partitions present in ``rows`` and return the full table."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=day_column)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_day_range(
    rows: DataFrame,
    path: str,
    day_column: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Overwrite partitions like ``replace_days``, and truncate those in the date range that have no incoming rows."""
    observation = Observation()
    partition_value = coalesce(col(day_column).cast("string"), lit(_NULL_PARTITION))
    replace_days(
        rows.observe(observation, collect_set(partition_value).alias("days")),
        path,
        day_column,
    )
    entries = (name.partition("=") for name in Folder(rows.sparkSession, path).names())
    existing_partitions = {
        value for column, _, value in entries if column == day_column
    }
    for name in existing_partitions - set(observation.get.get("days", [])):
        if name == _NULL_PARTITION:
            in_range = start_date is None and end_date is None
        else:
            in_range = str(start_date or date.min) <= name <= str(end_date or date.max)
        if in_range:
            write_table(rows.drop(day_column).limit(0), f"{path}/{day_column}={name}")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
