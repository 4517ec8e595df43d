"""Tests for order-to-inventory matching against a hand-computed example and a pure-Python reference."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayfill.functions.beds import BED_FLAGS
from stayfill.operators import reports
from stayfill.operators.orders import skipped_stays
from stayfill.operators.supply import sum_supply
from stayfill.settings import DEFAULT_SETTINGS
from stayfill.views import Views
from tests.support import (
    to_multiset,
    day,
    inventory_line,
    moment,
    make_order_tables,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    inventory = [
        inventory_line(1, 2, "bed1"),
        inventory_line(1, 3, "bed1", room_type_id=2),
        inventory_line(2, 1, "bed1", "bed2"),
        inventory_line(1, 4, "studio"),
        inventory_line(3, 9, "bed1", run_count=1),
        inventory_line(3, 9, "bed1", run_count=3, is_deleted=True),
        inventory_line(3, 9, "bed1", run_count=4, is_deleted=None),
        inventory_line(3, 9, "bed1", run_count=7, creation_date=moment(-1)),
        inventory_line(3, 9, "bed1", run_count=8, creation_date=moment(1, hours=0)),
    ]
    order_tables = make_order_tables(
        (["bed1"], 1, 3),
        (["bed1"], 1, 4),
        (["studio", "bed1"], 1, 2),
        ([], 1, 3),
        (["bed2"], 2, 2),
        (["bed2"], 2, 3),
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), inventory=inventory, **order_tables
    )
    return Views(spark, data_dir, DEFAULT_SETTINGS)


def test_nightly_availability_per_order(worked):
    counts_by_order = {}
    for order_id, _, count in collect_sorted_tuples(
        worked.nights.select("order_id", "stay_date", "available_count")
    ):
        counts_by_order.setdefault(order_id, []).append(count)
    assert counts_by_order == {1: [5, 1], 2: [5, 1, 0], 3: [4], 4: [9, 1], 6: [1]}


def test_minimum_availability_per_order(worked):
    assert collect_sorted_tuples(
        worked.per_order.select("order_id", "bed_type", "min_available")
    ) == [
        (1, "Bed1", 1),
        (2, "Bed1", 0),
        (3, "Studio", 4),
        (6, "Bed2", 1),
    ]
    assert collect_sorted_tuples(
        skipped_stays(worked.extract).select("order_id", "reason")
    ) == [(5, "zero_nights")]


def test_summary_reports(worked):
    assert collect_sorted_tuples(reports.resort_summary(worked.figures)) == [
        ("Palm Bay", 5, 3, 9, 27, 3.0)
    ]
    assert collect_sorted_tuples(
        worked.overall.select("bed_type", "absolute_min_available", "risk_level")
    ) == [
        ("Bed1", 0, "Critical"),
        ("Bed2", 1, "High Risk"),
        ("Studio", 4, "Low Risk"),
    ]
    assert collect_sorted_tuples(
        reports.resort_overall_minimum_summary(worked.overall)
    ) == [("Palm Bay", 0, 4, 1.67, 3, 4)]
    assert collect_sorted_tuples(
        reports.success_rates(worked.per_order, worked.overall)
    ) == [
        ("combinations", 3, 2, 1, 66.7),
        ("orders", 4, 3, 1, 75.0),
    ]


def test_null_inventory_flags_use_configured_default(spark, tmp_path):
    inventory = [
        inventory_line(1, 2, "bed1"),
        inventory_line(1, 5, "studio", bed1=None),
    ]
    data_dir = write_tables(
        tmp_path, inventory=inventory, **make_order_tables((["bed1"], 1, 2))
    )
    for null_flag, expected in [(True, 7), (False, 2)]:
        views = Views(
            spark, data_dir, replace(DEFAULT_SETTINGS, null_inventory_flag=null_flag)
        )
        assert views.per_order.first().min_available == expected


def test_supply_from_inventory_matches_supply_from_snapshot(awkward):
    assert to_multiset(awkward.supply) == to_multiset(sum_supply(awkward.snapshot))


_NIGHTS = st.integers(0, 4)
_INVENTORY_ROWS = st.builds(
    inventory_line,
    _NIGHTS,
    st.none() | st.integers(-2, 5),
    run_count=st.integers(1, 2),
    **dict.fromkeys(BED_FLAGS, st.sampled_from([False, True, None])),
)
_STAYS = st.tuples(
    st.lists(st.sampled_from(list(BED_FLAGS)), max_size=2), _NIGHTS, _NIGHTS
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    lines=st.lists(_INVENTORY_ROWS, min_size=10, max_size=30),
    stays=st.lists(_STAYS, min_size=5, max_size=15),
)
def test_nightly_availability_matches_reference_implementation(
    spark, tmp_path_factory, lines, stays
):
    latest_run = max(row["run_count"] for row in lines)
    expected = Counter()
    for order_id, (true_flags, check_in_offset, check_out_offset) in enumerate(
        stays, 1
    ):
        flag = next((flag for flag in BED_FLAGS if flag in true_flags), None)
        for stay_date in map(day, range(check_in_offset, check_out_offset)):
            matching_rows = [
                row
                for row in lines
                if (row["run_count"], row["stay_date"]) == (latest_run, stay_date)
            ]
            units = sum(
                row["available_count"] or 0
                for row in matching_rows
                if row.get(flag) is not False
            )
            expected[order_id, BED_FLAGS.get(flag), stay_date, units] += 1

    data_dir = write_tables(
        tmp_path_factory.mktemp("loop"), inventory=lines, **make_order_tables(*stays)
    )
    nightly_df = Views(spark, data_dir, DEFAULT_SETTINGS).nights

    assert (
        to_multiset(
            nightly_df.select("order_id", "bed_type", "stay_date", "available_count")
        )
        == expected
    )
