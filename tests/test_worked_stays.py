"""Tests for the order, stay and supply queries against small, hand-computed cases. Day 0 (today) is a Wednesday."""

from datetime import timedelta

import pytest

from stayfill.plans import availability, history, inventory, stays
from tests.support import (
    day,
    flags,
    inventory_line,
    moment,
    make_order_tables,
    collect_sorted_tuples,
    write_tables,
)

BED1, BED2 = (1, 1, "Bed1"), (1, 1, "Bed2")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *order_specs, **tables: collect_sorted_tuples(
        query(spark, write_tables(tmp_path, **make_order_tables(*order_specs) | tables))
    )


def make_nightly_inventory(first_night, counts, flag="bed1", **overrides):
    """Build one inventory row per night from first_night onward, skipping nights whose count is None."""
    nights = enumerate(counts, first_night)
    return [
        inventory_line(night, count, flag, **overrides)
        for night, count in nights
        if count is not None
    ]


def make_timestamped_order_tables(*order_specs):
    """Build order tables from (true flags, arrival, departure, created_on) tuples."""
    tables = make_order_tables(*(spec[:3] for spec in order_specs))
    return tables | {
        "stay_orders": [
            order | {"created_on": spec[3]}
            for order, spec in zip(tables["stay_orders"], order_specs)
        ]
    }


def test_missing_night_ends_sold_out_span(run):
    spans = run(
        inventory.sold_out_spans,
        inventory=make_nightly_inventory(1, [0, -1, None, 0, 2, 0, 0, 0]),
    )
    assert spans == [
        (*BED1, day(1), day(2), 2),
        (*BED1, day(4), day(4), 1),
        (*BED1, day(6), day(8), 3),
    ]


def test_length_of_stay_calendar(run):
    rows = run(
        inventory.length_of_stay_calendar,
        inventory=make_nightly_inventory(1, [5, 4, 6, 3, 9, 9, 2, -1, 1, None, 1]),
    )
    assert [row[3] for row in rows] == [day(night) for night in [*range(1, 10), 11]]
    assert [row[4:] for row in rows] == [
        *[(4, 2, 7), (3, 0, 6), (3, 0, 5), (3, 0, 4), (2, 0, 3)],
        *[(0, 0, 2), (0, 0, 1), (0, 0, 0), (0, 0, 1), (0, 0, 1)],
    ]


@pytest.mark.parametrize(
    "stored, expected",
    [
        ([], [(1, "Palm Bay", 2, None, None)]),
        (
            [moment(-4), moment(0, 0) - ONE_MICROSECOND, moment(1, 0)],
            [(1, "Palm Bay", 2, moment(0, 0) - ONE_MICROSECOND, 1)],
        ),
        ([moment(0, 0)], []),
    ],
)
def test_resort_is_stale_without_valid_run_since_midnight(run, stored, expected):
    inventory_rows = [
        inventory_line(1, 1, "bed1", creation_date=timestamp) for timestamp in stored
    ]
    inventory_rows += make_nightly_inventory(
        1, [1], is_deleted=True
    ) + make_nightly_inventory(1, [1], run_count=None)
    assert (
        run(
            inventory.stale_resorts,
            (["bed1"], 1, 2),
            ([], 2, 2),
            inventory=inventory_rows,
        )
        == expected
    )


def test_mapping_audit_reports_listings_without_matching_inventory(run):
    def make_mapping(property_ref, resort_id, property_type_id, *true_flags):
        return {
            "property_ref": property_ref,
            "resort_id": resort_id,
            "property_type_id": property_type_id,
            **flags(*true_flags),
        }

    mappings = [make_mapping(1, 1, 1, "bed1", "bed2")] * 2 + [
        make_mapping(2, 1, 1, "bed2"),
        make_mapping(3, 1, 1),
        make_mapping(4, 1, 2),
    ]
    mappings += [
        make_mapping(5, 2, 1, "studio"),
        make_mapping(6, 3, 1),
        make_mapping(None, 9, 9),
        make_mapping(7, 9, None),
    ]
    inventory_rows = [
        inventory_line(
            1, None, "bed2", "studio", bed1=None, creation_date=None, run_count=None
        )
    ]
    inventory_rows += make_nightly_inventory(
        1, [1], resort_id=2, is_deleted=True
    ) + make_nightly_inventory(1, [1], resort_id=3, property_type_id=None)
    assert run(
        inventory.listing_mapping_audit,
        (["bed1"], 1, 2),
        inventory=inventory_rows,
        property_mappings=mappings,
    ) == [
        (1, 1, 1, "Bed1", "bed_type_never_seen", "Studio, Bed2", 1),
        (4, 1, 2, None, "property_type_never_seen", "", 0),
        (5, 2, 1, "Studio", "resort_never_seen", "", 0),
        (6, 3, 1, None, "property_type_never_seen", "", 0),
    ]


def test_scrape_reading_check_tolerates_only_small_count_differences(run):
    confirmed_counts = [5, 0, 3, 8]
    first_readings = [
        make_nightly_inventory(1, [6, 0, 3, 7]),
        make_nightly_inventory(1, [0, 3, 8, 5]),
        make_nightly_inventory(1, confirmed_counts[:3]),
        make_nightly_inventory(1, confirmed_counts) * 2,
        make_nightly_inventory(3, [3, 8, 1, 1]),
        make_nightly_inventory(1, confirmed_counts),
    ]
    unchecked_rows = [
        row | {"scrape_date": day(0), "run_count": run_count}
        for run_count, reading in enumerate(first_readings)
        for row in reading
    ]
    confirmed_rows = [
        row
        for run_count in (0, 1, 2, 3, 4, 9)
        for row in make_nightly_inventory(1, confirmed_counts, run_count=run_count)
    ]
    rows = run(
        inventory.scrape_reading_check,
        unchecked_scrapes=unchecked_rows + make_nightly_inventory(1, [1]),
        inventory=confirmed_rows,
    )
    assert [row[2:] for row in rows] == [
        (0, 4, 4, 0, 0, 0.5, None, False),
        (1, 4, 4, 0, 0, 4.0, "counts_wrong", True),
        (2, 3, 4, 1, 0, 0.0, "rows_missing", True),
        (3, 8, 4, 0, 4, 0.0, "rows_repeated", True),
        (4, 4, 4, 2, 2, 0.0, "rows_moved", True),
        (5, 4, 0, 0, 4, 0.0, None, None),
    ]


def test_demand_pressure_excludes_departure_night(run):
    rows = run(
        stays.demand_pressure,
        (["bed1"], 1, 3),
        (["bed1"], 2, 5),
        inventory=make_nightly_inventory(1, [5, 1, -2, None, 7]),
    )
    assert [row[3:] for row in rows] == [
        (day(1), 1, 5, 0),
        (day(2), 2, 1, 1),
        (day(3), 1, 0, 1),
        (day(4), 1, 0, 1),
    ]


def test_alternative_arrivals_prefer_smallest_shift_and_exclude_past_dates(run):
    inventory_rows = make_nightly_inventory(
        -1, [9, 0, 0, 4, 0, 6]
    ) + make_nightly_inventory(9, [3], "bed2")
    order_specs = (
        (["bed1"], 3, 4),
        (["bed1"], 0, 1),
        (["bed1"], 2, 3),
        (["bed2"], 2, 3),
        (["bed2"], 1, 2),
    )
    assert run(stays.alternative_arrivals, *order_specs, inventory=inventory_rows) == [
        (1, *BED1, -1, day(2), 4),
        (2, *BED1, 2, day(2), 4),
        (4, *BED2, 7, day(9), 3),
        (5, *BED2, None, None, None),
    ]


def test_upgrades_rank_by_size_then_requested_property_type_then_lowest_type_id(run):
    inventory_rows = (
        make_nightly_inventory(1, [0, 0, 0, 0, 1])
        + make_nightly_inventory(1, [9] * 5, "studio")
        + make_nightly_inventory(1, [2, 3], "bed2")
    )
    inventory_rows += make_nightly_inventory(
        1, [4], property_type_id=8
    ) + make_nightly_inventory(2, [5, 6], "bed2", property_type_id=0)
    inventory_rows += make_nightly_inventory(3, [7], "bed2", property_type_id=8)
    assert run(
        stays.bed_upgrade_options,
        *((["bed1"], night, night + 1) for night in range(1, 6)),
        inventory=inventory_rows
    ) == [
        (1, *BED1, 8, "Bed1", 4),
        (2, *BED1, 1, "Bed2", 3),
        (3, *BED1, 0, "Bed2", 6),
    ]


def test_stay_is_split_only_if_no_single_unit_covers_it(run):
    inventory_rows = (
        make_nightly_inventory(1, [5, 4, 3, 0])
        + make_nightly_inventory(3, [2, 6], "bed2")
        + make_nightly_inventory(1, [9] * 5, "studio")
    )
    assert run(
        stays.split_stay_options,
        (["bed1"], 1, 5),
        (["bed1"], 3, 5),
        (["bed1"], 1, 6),
        inventory=inventory_rows,
    ) == [
        (1, *BED1, day(3), 1, "Bed1", 4, 1, "Bed2", 2),
        (1, *BED1, day(4), 1, "Bed1", 3, 1, "Bed2", 6),
    ]


def test_fill_rate_rollup_weeks_start_on_monday(run):
    rows = run(
        stays.fill_rate_rollup,
        (["bed1"], 4, 5),
        (["bed1"], 5, 8),
        (["bed2"], 5, 6),
        inventory=make_nightly_inventory(4, [1, 1]),
    )
    one_third = pytest.approx(1 / 3)
    assert rows == [
        (0, None, None, None, 3, 1, 3, one_third),
        (1, 1, None, None, 3, 1, 3, one_third),
        (2, 1, "Bed1", None, 2, 1, 2, 0.5),
        (2, 1, "Bed2", None, 1, 0, 1, 0.0),
        (3, 1, "Bed1", day(-2), 1, 1, 0, 1.0),
        (3, 1, "Bed1", day(5), 1, 0, 2, 0.0),
        (3, 1, "Bed2", day(5), 1, 0, 1, 0.0),
    ]


def test_alert_changes_only_when_availability_opens_or_closes(run):
    inventory_rows = make_nightly_inventory(
        1, [2, None, 5, -1, 3], creation_date=moment(0, 0) - ONE_MICROSECOND
    ) + make_nightly_inventory(1, [None, 4, 6, 0, -2])
    assert run(
        stays.alert_changes,
        *((["bed1"], night, night + 1) for night in range(1, 6)),
        inventory=inventory_rows
    ) == [
        (1, *BED1, 2, 0, "closed"),
        (2, *BED1, 0, 4, "opened"),
        (5, *BED1, 3, -2, "closed"),
    ]


def test_null_flags_can_raise_or_lower_minimum_availability(run):
    inventory_rows = make_nightly_inventory(
        1, [None, 1, 2, 4]
    ) + make_nightly_inventory(1, [3, 3, -5], "bed2", bed1=None)
    assert run(
        stays.null_flag_impact,
        *((["bed1"], night, night + 1) for night in range(1, 5)),
        inventory=inventory_rows
    ) == [
        (1, *BED1, 3, 0, True),
        (2, *BED1, 4, 1, False),
        (3, *BED1, -3, 2, False),
    ]


def test_latest_run_with_null_stay_dates_supersedes_previous_run(run):
    inventory_rows = (
        make_nightly_inventory(1, [5])
        + make_nightly_inventory(1, [1], run_count=3, stay_date=None)
        + make_nightly_inventory(1, [7], resort_id=2)
    )
    assert run(inventory.supply_calendar, inventory=inventory_rows) == [
        (2, 1, "Bed1", day(1), 7)
    ]


def test_pickup_requires_snapshot_from_previous_calendar_day(run):
    inventory_rows = [
        inventory_line(0, units, "bed1", creation_date=moment(day_offset))
        for day_offset, units in [(-3, 9), (-1, 4), (0, -2), (1, 1)]
    ]
    assert run(
        history.pickup_curve, inventory=inventory_rows + make_nightly_inventory(1, [2])
    ) == [
        ("Bed1", 0, 1, 0.0, 1.0, 4.0),
        ("Bed1", 1, 2, 3.0, 0.0, None),
        ("Bed1", 3, 1, 9.0, 0.0, None),
    ]


def test_backfill_counts_stay_from_order_date_through_arrival(run):
    tables = make_timestamped_order_tables(
        (["bed1"], -1, 1, moment(-2, 23.9)),
        (["bed1"], 0, 1, moment(-1, 0)),
        (["bed1"], 0, 1, None),
    )
    inventory_rows = (
        make_nightly_inventory(-1, [1, 1], creation_date=moment(-2))
        + make_nightly_inventory(0, [1], creation_date=moment(-1))
        + make_nightly_inventory(0, [0])
    )
    assert run(history.fill_rate_backfill, **tables, inventory=inventory_rows) == [
        (day(-2), "Bed1", 1, 1, 1.0),
        (day(-1), "Bed1", 2, 1, 0.5),
        (day(0), "Bed1", 1, 0, 0.0),
    ]


def test_availability_uses_partial_run_as_of_order_time(run):
    order_times = (
        moment(0, 8) - ONE_MICROSECOND,
        moment(0, 8),
        moment(0, 12),
        moment(0, 13),
        None,
    )
    inventory_rows = make_nightly_inventory(
        1, [9, 9], creation_date=moment(-1)
    ) + make_nightly_inventory(1, [5, 4], run_count=1, creation_date=moment(0, 8))
    inventory_rows += make_nightly_inventory(1, [3]) + make_nightly_inventory(
        2, [2], creation_date=moment(0, 13)
    )
    rows = run(
        history.availability_at_order_time,
        **make_timestamped_order_tables(
            *((["bed1"], 1, 3, order_time) for order_time in order_times)
        ),
        inventory=inventory_rows
    )
    assert rows == [(2, *BED1, 1, 4, 2), (3, *BED1, 2, 0, 2), (4, *BED1, 2, 2, 2)]


def test_fillable_windows_span_days_without_runs_and_end_at_incomplete_run(run):
    runs = [(-5, 7, [4, 3]), (-2, 1, [2, 6]), (-2, 2, [5]), (0, 1, [1, 1])]
    inventory_rows = [
        row
        for day_offset, run_count, counts in runs
        for row in make_nightly_inventory(
            1, counts, run_count=run_count, creation_date=moment(day_offset, run_count)
        )
    ]
    assert run(
        history.fillable_windows,
        (["bed1"], 1, 3),
        (["bed2"], 1, 3),
        inventory=inventory_rows,
    ) == [
        (1, *BED1, 1, 2, 2, moment(-5, 7), moment(-2, 2)),
        (1, *BED1, 2, 1, 1, moment(0, 1), None),
    ]


def test_bed_type_analysis_counts_nights_per_order(run):
    order_specs = (["bed1"], 1, 3), (["bed1", "bed2"], 2, 4), ([], 1, 2)
    assert run(
        availability.bed_type_analysis,
        *order_specs,
        inventory=make_nightly_inventory(1, [5, 2])
    ) == [("Palm Bay", "Bed1", 2, 4, 9)]
