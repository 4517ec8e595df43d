"""Allocate limited units to competing stays.

Each allocation depends on the ones before it, so it cannot be expressed as an aggregation. Spark first
reduces the input to the oversubscribed nights and a bounded number of requests per pool, and only those
are processed sequentially. ``stays`` is the output of ``open_stays``.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.ordering import SortKey, number_rows
from stayfill.operators.orders import explode_stay_nights
from stayfill.operators.stays import stay_bottlenecks
from stayfill.operators.supply import unpivot_supply
from stayfill.operators.tables import union_batches, join_lookup
from stayfill.runtime import checkpoint, runs_on_executors
from stayfill.schemas import CELL_KEY, POOL_KEY, STAY_KEY

# Maximum number of stays per pool that a task processes sequentially.
BLOCK_SIZE = 100_000

# Stays in the same pool with the same dates are interchangeable.
STAY_GROUP_KEYS = [*POOL_KEY, "arrival", "departure"]


@runs_on_executors
def _allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily allocate up to ``wanted`` units per request, limited by the capacity remaining on each of its nights.

    Input rows must be sorted by pool, with each pool's oversubscribed nights before its requests.
    """
    current_pool, remaining = None, {}
    for batch in batches:
        pools = zip(*(batch[name].to_pylist() for name in POOL_KEY))
        epoch_days = (
            batch[name].cast(pa.int32()).to_pylist()
            for name in ("stay_date", "arrival", "departure")
        )
        quantities = (batch[name].to_pylist() for name in ("units", "wanted"))
        allocated = []
        for pool, stay_date, arrival, departure, units, requested in zip(
            pools, *epoch_days, *quantities
        ):
            if pool != current_pool:
                current_pool, remaining = pool, {}
            if requested is None:
                remaining[stay_date] = units
                allocated.append(None)
            else:
                nights = [
                    night for night in range(arrival, departure) if night in remaining
                ]
                allocated.append(
                    min([requested, *(remaining[night] for night in nights)])
                )
                for night in nights:
                    remaining[night] -= allocated[-1]
        yield batch.append_column("served", pa.array(allocated, pa.int64()))


def _find_unfulfilled_requests(
    requests: DataFrame, oversubscribed: DataFrame, sort_keys: Sequence[SortKey]
) -> DataFrame:
    """Allocate each pool's oversubscribed nights in sort order and return the requests not fully ``served``."""
    rows = requests.unionByName(
        oversubscribed.select(*CELL_KEY, "units"), allowMissingColumns=True
    )
    return (
        rows.repartition(*POOL_KEY)
        .sortWithinPartitions(*POOL_KEY, isnotnull("wanted"), *sort_keys)
        .mapInArrow(
            _allocate_batches, f"{rows.schema.toNullable().toDDL()}, served BIGINT"
        )
        .filter(col("served") < col("wanted"))
        .select(*requests.columns, "served")
    )


def _with_queue_position(
    stays: DataFrame, output_col: str, partition_keys: Sequence[str]
) -> DataFrame:
    return number_rows(
        stays, output_col, [asc_nulls_last("dated"), "order_id"], partition_keys
    )


def _with_min_available(stays: DataFrame, supply: DataFrame) -> DataFrame:
    return stay_bottlenecks(stays, supply).select(*stays.columns, "min_available")


def allocate_fifo(
    stays: DataFrame, supply: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Allocate units to each pool's stays, oldest order first. Rejected stays consume no capacity."""
    supply = checkpoint(supply)
    queue = checkpoint(
        _with_queue_position(
            _with_min_available(stays, supply), "queue_place", POOL_KEY
        )
    )
    pending = queue.filter(col("min_available") > 0).select(
        *STAY_GROUP_KEYS,
        "queue_place",
        ceil(col("queue_place") / block_size).alias("block"),
    )
    rejected = _find_fifo_rejections(pending, unpivot_supply(supply)).withColumn(
        "refused", lit(True)
    )
    outcome = (
        when(col("min_available") <= 0, "no_supply")
        .when(col("refused"), "crowded_out")
        .otherwise("granted")
    )
    return queue.join(rejected, [*POOL_KEY, "queue_place"], "left").select(
        *STAY_KEY, "queue_place", outcome.alias("outcome")
    )


def _find_fifo_rejections(pending: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return the queue positions of stays rejected because one of their nights has no remaining capacity.

    Each iteration uses aggregates to find each pool's first block whose demand exceeds capacity. Earlier blocks
    are accepted in full, that block is processed sequentially, and later stays that need a now sold-out night are
    rejected in bulk. Every iteration exhausts at least one more night, so a pool needs at most one iteration per
    night, and only one in total if it fits in a single block.
    """
    position_keys = [*POOL_KEY, "queue_place"]
    block_keys = [*POOL_KEY, "block"]
    rejections = []
    while True:
        oversubscribed = checkpoint(_oversubscribed_nights_by_block(pending, capacity))
        first_blocks = oversubscribed.groupBy(*POOL_KEY).agg(
            F.min("block").alias("block")
        )
        requests = pending.join(first_blocks, block_keys, "left_semi").withColumn(
            "wanted", lit(1).cast("long")
        )
        unfulfilled = _find_unfulfilled_requests(
            requests,
            oversubscribed.join(first_blocks, block_keys, "left_semi"),
            ["queue_place"],
        )
        block_rejections = checkpoint(unfulfilled.select(*position_keys))
        rejections.append(block_rejections)

        contested = join_lookup(
            pending, first_blocks.withColumnRenamed("block", "turn"), POOL_KEY, "inner"
        )
        deferred = contested.filter(col("block") > col("turn")).drop("turn")
        if deferred.isEmpty():
            return union_batches(rejections)

        accepted = contested.filter(col("block") <= col("turn")).join(
            block_rejections, position_keys, "left_anti"
        )
        capacity = checkpoint(
            _remaining_capacity(
                capacity.join(first_blocks, POOL_KEY, "left_semi"), accepted
            )
        )
        sold_out = join_lookup(
            explode_stay_nights(deferred),
            capacity.filter(col("units") <= 0),
            CELL_KEY,
            "left_semi",
        )
        sold_out_rejections = checkpoint(sold_out.select(*position_keys).distinct())
        rejections.append(sold_out_rejections)
        pending = checkpoint(
            deferred.join(sold_out_rejections, position_keys, "left_anti")
        )


def _oversubscribed_nights_by_block(
    pending: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Return nights where a block's demand exceeds the ``units`` remaining if all earlier blocks are accepted."""
    preceding_window = (
        Window.partitionBy(*CELL_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        explode_stay_nights(pending)
        .groupBy(*CELL_KEY, "block")
        .agg(count("*").alias("wanted"))
        .join(capacity, CELL_KEY)
        .withColumn(
            "units",
            col("units") - coalesce_zero(F.sum("wanted").over(preceding_window)),
        )
        .filter(col("wanted") > col("units"))
    )


def _remaining_capacity(capacity: DataFrame, accepted: DataFrame) -> DataFrame:
    allocated = (
        explode_stay_nights(accepted).groupBy(*CELL_KEY).agg(count("*").alias("taken"))
    )
    remaining = col("units") - coalesce_zero(col("taken"))
    return capacity.join(allocated, CELL_KEY, "left").select(
        *CELL_KEY, remaining.alias("units")
    )


def allocate_optimally(stays: DataFrame, supply: DataFrame) -> DataFrame:
    """Maximize the number of stays granted in each pool, subject to nightly capacity.

    Greedy allocation by earliest departure is optimal for intervals under nightly limits (Adamy et al., "Call
    Control in Rings", 2007). Stays with the same dates are grouped into one request, so a task processes at most
    one row per pair of available nights, regardless of order count. Within a request, the oldest orders take priority.
    """
    supply = checkpoint(supply)
    stays = checkpoint(_with_min_available(stays, supply))
    is_feasible = col("min_available") > 0
    requests = (
        stays.filter(is_feasible)
        .groupBy(*STAY_GROUP_KEYS)
        .agg(count("*").alias("wanted"))
    )
    oversubscribed = checkpoint(
        explode_stay_nights(requests)
        .groupBy(*CELL_KEY)
        .agg(F.sum("wanted").alias("wanted"))
        .join(unpivot_supply(supply), CELL_KEY)
        .filter(col("wanted") > col("units"))
    )
    contested = requests.join(
        oversubscribed.select(*POOL_KEY).distinct(), POOL_KEY, "left_semi"
    )
    unfulfilled = checkpoint(
        _find_unfulfilled_requests(
            contested, oversubscribed, ["departure", desc("arrival")]
        )
    )

    ranked = _with_queue_position(
        join_lookup(stays, unfulfilled, STAY_GROUP_KEYS, "inner"),
        "turn",
        STAY_GROUP_KEYS,
    )
    rejected = ranked.filter(col("turn") > col("served")).select(
        *STAY_KEY, lit(True).alias("refused")
    )
    decisions = checkpoint(
        stays.join(rejected, STAY_KEY, "left").select(
            *STAY_KEY, (is_feasible & isnull("refused")).alias("granted")
        )
    )
    totals = decisions.groupBy(*POOL_KEY).agg(count_if("granted").alias("pool_best"))
    return join_lookup(decisions, totals, POOL_KEY)
