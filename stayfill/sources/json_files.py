"""JSON Lines storage for reports and the vendor API call archive.

JSON Lines files are splittable across tasks, and listing a day's files is much faster than with one file per call.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayfill.settings import format_run_timestamp
from stayfill.sources.folders import Folder

_SCHEMA = "envelope STRING, fetch_date DATE, run STRING"


def write_json_report(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with JSON Lines files, including null fields."""
    writer = rows.write.options(
        ignoreNullFields=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.json(Folder(rows.sparkSession, path).replaceable_path(), mode="overwrite")


def write_archive(envelopes: DataFrame, path: str, run_time: datetime) -> None:
    """Archive a run's envelopes, partitioned by fetch date and run. A rerun overwrites only its own partitions."""
    df = envelopes.select(
        "envelope", "fetch_date", lit(format_run_timestamp(run_time)).alias("run")
    )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("fetch_date", "run").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every archived ``envelope`` with its ``fetch_date`` and ``run`` partition columns."""
    if not Folder(spark, path).names():
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).text(path)
