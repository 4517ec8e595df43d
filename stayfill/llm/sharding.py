"""Split a corpus into contiguous shards of roughly equal byte size using global prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from stayfill.runtime import checkpoint_to_parquet

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus ``RECORD_OVERHEAD``."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign rows, sorted by ``order_by``, to ``n_shards`` contiguous shards of roughly equal byte size.

    Rows are range-partitioned on the sort keys. Only the partition totals are summed in a single task; each row then
    adds its byte offset within its own partition. A row is assigned to the shard containing its midpoint, so a shard
    deviates from the target size by less than the largest row, and may be empty if rows are few or very large.

    Adds ``size``, ``shard`` (zero-based), ``slot`` (consecutive zero-based index within the shard) and ``byte_offset``
    (within the shard), replacing input columns with the same names. All rows are preserved. Nulls sort last, a null or
    negative size counts as 0, and ties are broken by a content hash so that results are deterministic.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_keys = [
        *(col("row")[name].asc_nulls_last() for name in order_by),
        col("content"),
    ]
    with_size = df.select(
        struct("*").alias("row"), greatest(size.cast("long"), lit(0)).alias("size")
    )
    # Range boundaries are sampled, so checkpoint to ensure that retried tasks see the same partitioning.
    partitioned = checkpoint_to_parquet(
        with_size.withColumns(
            {"content": xxhash64(to_json("row")), "origin": spark_partition_id()}
        )
        .repartitionByRange(*sort_keys, "origin")
        .select("row", "size", "content", spark_partition_id().alias("part"))
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint_shard_sql = f"CAST(2 * position + size AS DECIMAL(20)) * {n_shards} DIV greatest(2 * total, 1)"
    assigned = checkpoint_to_parquet(
        partitioned.join(broadcast(_compute_partition_offsets(partitioned)), "part")
        .withColumn(
            "position",
            col("bytes_before") + F.sum("size").over(partition_window) - col("size"),
        )
        .withColumn("number", col("rows_before") + row_number().over(partition_window))
        .withColumn(
            "shard", least(expr(midpoint_shard_sql), lit(n_shards - 1)).cast("int")
        )
        .select("row", "size", "position", "number", "shard")
    )
    shard_starts = assigned.groupBy("shard").agg(
        F.min("number").alias("first"), F.min("position").alias("base")
    )
    shard_columns = {
        "size": col("size"),
        "shard": col("shard"),
        "slot": col("number") - col("first"),
        "byte_offset": col("position") - col("base"),
    }
    columns = {
        name: col("row")[name]
        for name in df.columns
        if name.lower() not in shard_columns
    } | shard_columns
    return assigned.join(broadcast(shard_starts), "shard").select(
        *(value.alias(name) for name, value in columns.items())
    )


def _compute_partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return each range partition's starting row and byte offsets, along with the overall byte total."""
    totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part")
    return totals.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write one sorted Parquet file per shard to a new directory, and return each shard's row and byte counts."""
    assigned = assign_shards(docs, n_shards, record_size(col("text")))
    assigned.repartitionByRange(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
    written = docs.sparkSession.read.schema(assigned.schema).parquet(path)
    return written.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("size").alias("bytes")
    )
