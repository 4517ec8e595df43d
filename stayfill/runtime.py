"""Cluster runtime utilities: shared scratch storage, reliable checkpoints and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 1_000_000

Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="stayfill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/stayfill-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller than a ``checkpoint`` and supports column pruning."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to another session in the same application."""
    view_name = f"stayfill_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A copy of a session with other settings, which no other query gets to see."""
    parent_conf = spark.conf
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in parent_conf.getAll.items()
        if parent_conf.isModifiable(key)
    }
    for key, value in {**inherited_conf, **settings}.items():
        session.conf.set(key, value)
    return session


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """The same rows or stream in a ``session_copy`` with other settings."""
    return bind_to_session(rows, clone_session(rows.sparkSession, settings))


def with_sized_shuffle_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Bind ``rows`` to a session that shuffles ``row_count`` narrow rows with at most about ``ROWS_PER_TASK`` per task.

    Spark sizes tasks by compressed bytes, but narrow rows take about ten times that space in a sort or hash table.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        row_count // ROWS_PER_TASK + 1,
    )
    return with_session_conf(
        rows,
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        },
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Adaptive query execution makes the same choice, but only after it has started shuffling the other side of the join.
    """
    df = checkpoint(df)
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for expensive downstream work.

    Large scans already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def runs_on_executors(function: Function) -> Function:
    """Register a function's module for pickling by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
