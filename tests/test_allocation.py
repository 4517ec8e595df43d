"""Tests for FIFO and optimal allocation, validated against brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from stayfill.operators.allocation import allocate_optimally, allocate_fifo
from stayfill.plans.inventory_sql import SUPPLY_CALENDAR
from stayfill.plans.stays_sql import STAY_BOTTLENECKS
from stayfill.schemas import POOL_KEY
from stayfill.settings import DEFAULT_SETTINGS
from stayfill.views import Views
from tests.support import (
    to_multiset,
    inventory_line,
    make_order_tables,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def load_pools(data_dir):
    """Return each pool's stays as (order ID, nights) in queue order, along with its capacity per night."""
    stays_by_pool = defaultdict(list)
    capacity_by_pool = defaultdict(Counter)
    rows = run_sql(data_dir, STAY_BOTTLENECKS).to_pylist()
    for row in sorted(
        rows, key=lambda row: (row["dated"] or datetime.max, row["order_id"])
    ):
        nights = [
            row["arrival"] + timedelta(n)
            for n in range((row["departure"] - row["arrival"]).days)
        ]
        stays_by_pool[tuple(row[name] for name in POOL_KEY)].append(
            (row["order_id"], nights)
        )
    for row in run_sql(data_dir, SUPPLY_CALENDAR).to_pylist():
        capacity_by_pool[tuple(row[name] for name in POOL_KEY)][row["stay_date"]] = row[
            "units"
        ]
    return {
        pool: (queue, capacity_by_pool[pool]) for pool, queue in stays_by_pool.items()
    }


def fits_capacity(stays, capacity):
    demand = Counter(night for _, nights in stays for night in nights)
    return all(count <= capacity[night] for night, count in demand.items())


def serve_in_turn(data_dir):
    outcomes = Counter()
    for pool, (queue, capacity) in load_pools(data_dir).items():
        granted = []
        for position, stay in enumerate(queue, 1):
            if fits_capacity([*granted, stay], capacity):
                granted.append(stay)
                outcome = "granted"
            else:
                outcome = (
                    "crowded_out" if fits_capacity([stay], capacity) else "no_supply"
                )
            outcomes[stay[0], *pool, position, outcome] += 1
    return outcomes


@pytest.fixture(scope="module")
def contested(spark, tmp_path_factory):
    """Return views over 40 pools with uneven supply and 10 stays each."""
    rng = random.Random(5)
    arrivals = [rng.randint(0, 5) for _ in range(400)]
    tables = make_order_tables(
        *((["bed1"], arrival, arrival + rng.randint(1, 4)) for arrival in arrivals)
    )
    for mapping in tables["property_mappings"]:
        mapping["resort_id"] = mapping["property_ref"] % 40
    tables["resorts"] = [
        {"resort_id": resort_id, "resort_name": None, "vendor_id": 2}
        for resort_id in range(40)
    ]
    tables["inventory"] = [
        inventory_line(
            night,
            rng.choice([-1, 1, 1, 2, 2, 2, 3, 3, 4, 9]),
            "bed1",
            resort_id=resort_id,
        )
        for resort_id in range(40)
        for night in range(8)
    ]
    return Views(
        spark,
        write_tables(tmp_path_factory.mktemp("contested"), **tables),
        DEFAULT_SETTINGS,
    )


def test_fifo_allocation_handles_edge_cases(awkward):
    assert to_multiset(allocate_fifo(awkward.stays, awkward.supply)) == serve_in_turn(
        awkward.data_dir
    )


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_fifo_allocation_is_independent_of_block_size(contested, block_size):
    result_df = allocate_fifo(contested.stays, contested.supply, block_size)
    assert to_multiset(result_df) == serve_in_turn(contested.data_dir)


def get_validated_allocations(views):
    """Check the optimal allocation is consistent and feasible, and yield (pool, queue, capacity, granted stays)."""
    rows = allocate_optimally(views.stays, views.supply).collect()
    pools = load_pools(views.data_dir)
    assert len(rows) == sum(len(queue) for queue, _ in pools.values())
    for pool, (queue, capacity) in pools.items():
        rows_by_order_id = {
            row.order_id: row
            for row in rows
            if tuple(row[name] for name in POOL_KEY) == pool
        }
        granted = [stay for stay in queue if rows_by_order_id[stay[0]].granted]
        assert fits_capacity(granted, capacity)
        assert {row.pool_best for row in rows_by_order_id.values()} == {len(granted)}
        yield pool, queue, capacity, granted


def test_optimal_allocation_maximises_granted_stays(contested):
    for _, queue, capacity, granted in get_validated_allocations(contested):
        assert not any(
            fits_capacity(candidate, capacity)
            for candidate in combinations(queue, len(granted) + 1)
        )


def test_optimal_allocation_grants_at_least_as_many_stays_as_fifo(awkward):
    fifo_counts = Counter(
        row[1:4] for row in serve_in_turn(awkward.data_dir) if row[-1] == "granted"
    )
    for pool, _, _, granted in get_validated_allocations(awkward):
        assert len(granted) >= fifo_counts[pool]


def test_optimal_allocation_prefers_two_short_stays_over_earlier_long_stay(
    spark, tmp_path
):
    order_tables = make_order_tables(
        (["bed1"], 1, 3), (["bed1"], 1, 2), (["bed1"], 2, 3), (["bed1"], 2, 3)
    )
    inventory = [inventory_line(1, 1, "bed1"), inventory_line(2, 1, "bed1")]
    views = Views(
        spark,
        write_tables(tmp_path, inventory=inventory, **order_tables),
        DEFAULT_SETTINGS,
    )

    result_df = allocate_optimally(views.stays, views.supply)

    assert collect_sorted_tuples(result_df.select("order_id", "granted")) == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]
