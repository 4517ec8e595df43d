"""Test vendor offer queries against small, hand-computed cases. All captures are synthetic."""

from datetime import timedelta

import pytest

from stayfill.plans import captures, offers, requests
from tests.support import (
    make_capture_json,
    day,
    inventory_line,
    moment,
    make_order_tables,
    make_resort_entry,
    collect_sorted_tuples,
    make_unit_entry,
    write_tables,
)

PRODUCT = "PI|R000000000067"
ID_MAP = [{"row_no": 1, "resort_id": 1, "vendor_resort_id": "67.0"}]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *json_texts, **tables):
        files = [
            {"file_name": f"{number}.json", "json_text": text}
            for number, text in enumerate(json_texts, 1)
        ]
        return collect_sorted_tuples(
            query(
                spark,
                write_tables(
                    tmp_path, **{"resort_id_map": ID_MAP, "captures": files} | tables
                ),
            )
        )

    return run_query


def make_two_night_capture(*units, substitutes=(), fetched=moment(0), **request):
    """Build a capture for nights 1 and 2 with the requested resort's units, followed by any substitute resorts."""
    resorts = [make_resort_entry(*units, product=PRODUCT), *substitutes]
    return make_capture_json(
        {"resorts": resorts}, fetched, product_id=PRODUCT, **request
    )


def make_demand_row(min_units, departure=3):
    return {
        "resort_id": 1,
        "resort": "Palm Bay",
        "arrival": "3/12/2026",
        "departure": str(day(departure)),
        "min_units": min_units,
    }


def test_uses_only_first_mapping_row_per_resort(run):
    rows = [
        (1, " 67.7 "),
        (1, "5"),
        (2, "tbd"),
        (2, "5"),
        (3, "670e-1"),
        (4, "-1"),
        (5, "1e15"),
        (6, "1e12"),
        (None, "5"),
    ]
    id_map = [
        {"row_no": row_no, "resort_id": resort_id, "vendor_resort_id": vendor_id}
        for row_no, (resort_id, vendor_id) in enumerate(rows)
    ]
    assert run(requests.first_resort_mapping, resort_id_map=id_map[::-1]) == [
        (1, 67, PRODUCT),
        (3, 67, PRODUCT),
        (6, 10**12, "PI|R1000000000000"),
    ]


def test_capture_is_fresh_if_fetched_since_start_of_yesterday(run):
    before_cutoff = moment(-1, 0) - timedelta(microseconds=1)
    files = [
        make_two_night_capture(fetched=moment(-1, 0)),
        make_two_night_capture(fetched=before_cutoff, check_out=str(day(4))),
        *(
            make_capture_json(None, product_id=PRODUCT, check_out=str(day(departure)))
            for departure in (4, 5)
        ),
    ]
    assert run(
        requests.refetch_backlog,
        *files,
        order_demand=[make_demand_row(2, departure) for departure in (3, 4, 5, 6, 6)],
    ) == [
        (PRODUCT, day(1), day(4), 2, before_cutoff, "stale"),
        (PRODUCT, day(1), day(5), 1, None, "only_failures"),
        (PRODUCT, day(1), day(6), 0, None, "never_fetched"),
    ]


def test_selects_cheapest_current_offer_with_enough_units(run):
    unit_specs = [
        ("Free", 9, 0),
        ("Small", 2, 100),
        ("First", 3, 200),
        ("Second", 4, 200),
    ]
    units = [
        make_unit_entry([count], after=points, name=name)
        for name, count, points in unit_specs
    ]
    files = [
        make_two_night_capture(make_unit_entry([9], after=1), fetched=moment(-1)),
        make_two_night_capture(
            *units,
            substitutes=[
                make_resort_entry(make_unit_entry([9], after=1), product="P2")
            ],
        ),
    ]
    rows = run(
        offers.cheapest_offer_per_demand,
        *files,
        order_demand=[make_demand_row(min_units) for min_units in (1, 2, 3, 3, 5)],
    )
    assert [row[3:] for row in rows] == [
        (2, 3, "Small", 100),
        (3, 2, "First", 200),
        (5, 0, None, None),
    ]


def test_price_changes_are_ordered_by_fetch_time_then_file_name(run):
    def make_priced_capture(day_offset, *prices):
        return make_two_night_capture(
            *(make_unit_entry(after=price) for price in prices),
            fetched=moment(day_offset),
        )

    rows = run(
        offers.offer_price_changes,
        make_priced_capture(0, 150),
        make_priced_capture(0, 75),
        make_priced_capture(-3, 300, 100),
        make_priced_capture(-2, 0),
        make_priced_capture(-1, 100),
    )
    assert [row[4:] for row in rows] == [
        ("1.json", moment(0), 100, 150, 50.0),
        ("2.json", moment(0), 150, 75, -50.0),
    ]


def test_substitution_rate_excludes_captures_without_units(run):
    resort_p2 = make_resort_entry(make_unit_entry(), make_unit_entry(), product="P2")
    resort_p3 = make_resort_entry(make_unit_entry(), product="P3")
    files = (
        make_two_night_capture(substitutes=[resort_p2, resort_p3]),
        make_two_night_capture(substitutes=[resort_p2]),
        *[make_two_night_capture(make_unit_entry())] * 2,
        make_two_night_capture(),
    )
    assert run(offers.substitution_pairs, *files) == [
        (PRODUCT, "P2", 2, 4, 0.5),
        (PRODUCT, "P3", 1, 1, 0.25),
    ]


def test_reconciles_max_vendor_count_with_same_day_inventory_scrape(run):
    files = make_two_night_capture(
        make_unit_entry([1, 5], [0], [0], [2], [9])
    ), make_two_night_capture(make_unit_entry([9]), fetched=moment(-1))
    inventory_rows = [
        inventory_line(night, count, "bed1")
        for night, count in enumerate([1, -1, 3, 0], 1)
    ]
    inventory_rows.append(inventory_line(1, 2, "bed1", property_type_id=2))
    assert run(
        offers.capture_inventory_reconciliation, *files, inventory=inventory_rows
    ) == [(1, 4, 1, 1, 1, 1, 2.0)]


def test_fallback_offer_meets_unit_size_and_prefers_requested_resort(run):
    requested_resort_units = [
        make_unit_entry([0], after=10),
        make_unit_entry([1], after=20, unit_type="STU"),
        make_unit_entry([2], after=90, unit_type="2BR"),
    ]
    capture = make_two_night_capture(
        *requested_resort_units,
        substitutes=[
            make_resort_entry(
                make_unit_entry([4], after=30, unit_type="3BR"), product="P2"
            )
        ],
    )
    tables = make_order_tables(
        *(([flag], 1, 3) for flag in ("bed1", "bed3", "bed4", "studio"))
    )
    inventory_rows = [inventory_line(night, 1, "studio") for night in (1, 2)]
    assert run(
        offers.vendor_rescue_offers, capture, **tables, inventory=inventory_rows
    ) == [
        (1, 1, 1, "Bed1", False, 90, PRODUCT, "2BR", "Classic One", 2, moment(0)),
        (2, 1, 1, "Bed3", True, 30, "P2", "3BR", "Classic One", 4, moment(0)),
    ]


def test_flags_availability_that_requires_mixing_consumer_types(run):
    def make_unit(*days):
        daily_offerings = [
            [{"consumerType": name, "availableCount": count} for name, count in offers]
            for offers in days
        ]
        return {
            "calendarDays": [
                {"inventoryOfferings": offers} for offers in daily_offerings
            ]
        }

    capture = make_two_night_capture(
        make_unit([("A", 3), ("B", -1)], [("B", 2)]),
        make_unit([]),
        make_unit([("A", 1), ("A", 4), (None, 5)], [("A", 2), ("", None)]),
    )
    assert [row[1:] for row in run(captures.consumer_type_availability, capture)] == [
        (1, "A", 2, 0, 1, True),
        (1, "B", 2, 0, 1, True),
        (3, "", 2, 0, 1, False),
        (3, "A", 2, 2, 0, False),
    ]
