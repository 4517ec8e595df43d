"""Sorting, top-N and running aggregates that stay parallel on skewed data.

A plain window processes each group in a single task. The running aggregates here range-partition the rows
evenly, aggregate within each partition, and then combine that with the group's prefix from earlier partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from stayfill.functions.numbers import coalesce_zero
from stayfill.runtime import checkpoint

SortKey = str | Column

# A row's source partition id. As the last sort key, it lets a range shuffle spread equal rows across partitions.
_ORIGIN = "_origin"
_SLICE = "_slice"


def sort_rows(
    df: DataFrame, keys: Sequence[str], nulls_first: bool = False
) -> DataFrame:
    """Sort by ``keys`` in ascending order for output.

    The remaining columns break ties, which makes output files deterministic and spreads hot keys across tasks.
    """
    ascending = asc_nulls_first if nulls_first else asc_nulls_last
    order_by = [*keys, *(name for name in df.columns if name not in keys), _ORIGIN]
    return (
        df.withColumn(_ORIGIN, spark_partition_id())
        .orderBy(*map(ascending, order_by))
        .drop(_ORIGIN)
    )


def top_rows(df: DataFrame, order_by: Sequence[SortKey], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def preview(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a report sorted by ``keys``, with nulls last."""
    return top_rows(df, [asc_nulls_last(name) for name in keys], limit)


def running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[SortKey],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row. Nulls count as 0."""
    return _with_running_aggregate(
        df,
        output_col,
        value,
        order_by,
        within,
        aggregate=F.sum,
        combine=lambda prefix, local: coalesce_zero(prefix)
        + coalesce_zero(local)
        + coalesce_zero(value),
    )


def running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[SortKey],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative maximum of ``value`` per group, including the current row. Nulls are ignored."""
    return _with_running_aggregate(
        df,
        output_col,
        value,
        order_by,
        within,
        aggregate=F.max,
        combine=partial(greatest, value),
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[SortKey],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running_sum(df, output_col, lit(1), order_by, within)


def with_previous(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` and ``value_cols`` columns of the group's preceding row."""
    # The struct starts with the sort keys, so its maximum over the preceding rows acts as a lag.
    row_struct = struct(*order_by, *value_cols)
    return _with_running_aggregate(
        df, "previous", row_struct, order_by, within, aggregate=F.max, combine=greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[SortKey],
    within: Sequence[str],
    *,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``combine(prefix, local)``, from the group's aggregates over earlier partitions and earlier rows in this one.

    Range boundaries are sampled, so the partitioned data is checkpointed: every consumer and every retried task
    must see the same partitions.
    """
    partitioned = checkpoint(
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*within, *order_by, _ORIGIN)
        .select(*df.columns, spark_partition_id().alias(_SLICE))
    )
    join_key = struct(*within, _SLICE)
    prefix_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = (
        Window.partitionBy(*within, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        partitioned.groupBy(*within, _SLICE)
        .agg(aggregate(value).alias("_total"))
        .select(
            join_key.alias("_part"),
            aggregate(col("_total")).over(prefix_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    return (
        partitioned.withColumn("_local", aggregate(value).over(local_window))
        .join(broadcast(prefixes), join_key == col("_part"), "left")
        .select(*df.columns, combine(col("_carried"), col("_local")).alias(output_col))
    )
