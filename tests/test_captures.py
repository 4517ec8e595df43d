"""Tests for capture validation and flattening. All inputs are synthetic, and many are deliberately malformed."""

from datetime import timedelta

import pytest

from stayfill.operators import captures
from stayfill.operators.census import profile_capture_fields
from stayfill.schemas import TABLE_SCHEMAS
from tests.support import (
    RUN_TIME,
    make_offer_capture,
    make_capture_json,
    make_resort_entry,
    collect_sorted_tuples,
    make_unit_entry,
)


@pytest.fixture
def parse(spark):
    return lambda **texts: captures.parse_captures(
        spark.createDataFrame(texts.items(), TABLE_SCHEMAS["captures"])
    )


def offers(parsed_df, *columns):
    return [
        row[2:]
        for row in collect_sorted_tuples(
            captures.unit_offers(parsed_df, RUN_TIME).select(
                "file_name", "unit_no", *columns
            )
        )
    ]


def test_parse_captures_assigns_validation_verdicts(parse):
    valid_json = make_offer_capture(make_unit_entry(["3"]))
    cases = {
        "ok": [
            valid_json,
            make_offer_capture(),
            make_offer_capture(
                make_unit_entry([3, " +3 ", None], before=None, after=12)
            ),
        ],
        "failed": [make_capture_json(None), make_capture_json({}), "{}"],
        "no_resorts": [
            make_capture_json(response)
            for response in ({"resorts": []}, {"resorts": None}, {"page": 1})
        ],
        "bad_count": [
            make_offer_capture(make_unit_entry([count], before="x"))
            for count in ("", "few", "3.0", 3.0, True, 2**63)
        ],
        "bad_points": [
            make_offer_capture(make_unit_entry(["3"], before="1,000")),
            make_offer_capture(make_unit_entry(after="")),
        ],
        "unreadable": [
            *(
                "",
                " ",
                "null",
                "[]",
                valid_json[:-1],
                f"{valid_json} trailing",
                f"{valid_json}{valid_json}",
                f"[{valid_json}]",
            ),
            *(
                make_capture_json(response)
                for response in ([], "", 0, {"resorts": {}}, {"resorts": [None]})
            ),
            make_offer_capture({"calendarDays": [{"inventoryOfferings": "none"}]}),
            '{"request_info": 7}',
            valid_json + ',{"end_of_text":""}]} junk',
        ],
    }
    files = {
        f"{verdict}:{i}": text
        for verdict, texts in cases.items()
        for i, text in enumerate(texts)
    }
    verdicts = dict(parse(**files).select("file_name", "verdict").collect())
    assert verdicts == {name: name.partition(":")[0] for name in files}


def test_available_count_is_minimum_of_daily_maximums(parse):
    units = [
        make_unit_entry(["1", "3"], ["1", "3"]),
        make_unit_entry(["9"], ["10"]),
        make_unit_entry(["9", "8"], ["11", "21"], ["6", "32"]),
        make_unit_entry(),
        make_unit_entry(["5"], []),
        make_unit_entry(["-2"]),
    ]
    parsed_df = parse(a=make_offer_capture(*units))
    assert offers(parsed_df, "available_count") == [(3,), (9,), (9,), (0,), (0,), (0,)]
    assert captures.daily_offers(parsed_df).count() == 14


def test_computes_savings_and_discount_percentage(parse):
    prices = [
        ("35400", "14160"),
        ("0", "50"),
        ("800", "790"),
        ("100", "120"),
        (None, None),
    ]
    parsed_df = parse(
        a=make_offer_capture(
            *(make_unit_entry(before=before, after=after) for before, after in prices)
        )
    )
    expected = [(21240, 60.0), (-50, 0.0), (10, 1.2), (-20, -20.0), (0, 0.0)]
    assert offers(parsed_df, "savings", "discount_percentage") == expected


def test_flags_unrequested_resort_as_substitute(parse):
    resorts = [
        make_resort_entry(make_unit_entry(), product="P2", name="Dune Inn"),
        make_resort_entry(make_unit_entry()),
        make_resort_entry(make_unit_entry(), product=None, name=None),
    ]
    parsed_df = parse(a=make_capture_json({"resorts": resorts}))
    assert offers(
        parsed_df, "resort_id", "resort_name", "product_id", "is_substitute"
    ) == [
        (1, "Dune Inn", "P2", True),
        (1, "Palm Bay", "P1", False),
        (1, "Unknown Resort", "", False),
    ]


def test_invalid_points_exclude_capture_from_units_but_not_daily_offers(parse):
    parsed_df = parse(
        bad_count=make_offer_capture(make_unit_entry(["1"]), make_unit_entry(["x"])),
        bad_points=make_offer_capture(
            make_unit_entry(["1"]), make_unit_entry(before="x")
        ),
        sound=make_offer_capture(make_unit_entry(["1"])),
    )
    assert collect_sorted_tuples(
        captures.explode_units(parsed_df).select("file_name")
    ) == [("sound",)]
    assert collect_sorted_tuples(
        captures.daily_offers(parsed_df).select("file_name")
    ) == [("bad_points",), ("sound",)]
    assert collect_sorted_tuples(captures.extraction_totals(parsed_df)) == [(3, 1, 1)]


def test_summary_counts_duplicates_and_lists_unit_types_in_first_seen_order(parse):
    def make_capture(*unit_types):
        return make_offer_capture(
            *(make_unit_entry(["2"], unit_type=unit_type) for unit_type in unit_types)
        )

    summary_df = captures.capture_stay_summary(
        captures.explode_units(
            parse(b=make_capture("STU", "2BR"), B=make_capture("2BR", None))
        )
    )
    (row,) = summary_df.collect()
    assert (
        row.total_available_units,
        row.unit_types_available,
        row.accommodation_options,
    ) == (8, "2BR, , STU", 4)


def test_bigint_overflow_returns_null_instead_of_failing(parse):
    max_bigint_unit = make_unit_entry([2**63 - 1], before=2**63 - 1, after=-1)
    parsed_df = parse(a=make_offer_capture(max_bigint_unit, max_bigint_unit))
    assert (
        offers(parsed_df, "available_count", "savings", "discount_percentage")
        == [(2**63 - 1, None, 100.0)] * 2
    )
    assert (
        captures.capture_stay_summary(captures.explode_units(parsed_df))
        .first()
        .total_available_units
        is None
    )


def test_field_profile_counts_nested_fields(parse):
    next_day = RUN_TIME + timedelta(days=1)
    parsed_df = parse(
        a='{"x": {"gone": 1}, "x": [[{"y": null}, {"y": 1e400}], 5], "X": true, "": {"a.b": "\\ud800"}}',
        b=f'{{"x": [], "request_info": {{"fetch_timestamp": "{next_day.isoformat()}"}}}}',
        cut_off='{"x": 1',
        crafted='{"x": 1},{"end_of_text":""}]} junk',
    )
    assert collect_sorted_tuples(
        profile_capture_fields(parsed_df).drop("last_seen")
    ) == [
        ("", "object", 1, 1, None),
        (".a.b", "string", 1, 1, None),
        ("X", "boolean", 1, 1, None),
        ("request_info", "object", 1, 1, next_day),
        ("request_info.fetch_timestamp", "string", 1, 1, next_day),
        ("x", "array", 2, 2, next_day),
        ("x[][].y", "null", 1, 1, None),
        ("x[][].y", "number", 1, 1, None),
    ]


def test_field_profile_has_no_depth_limit(spark, parse):
    profile_df = profile_capture_fields(parse(deep='{"a": ' * 20 + "{}" + "}" * 20))
    assert collect_sorted_tuples(
        profile_df.select("field_path", "json_type", "files")
    ) == [("a" + ".a" * depth, "object", 1) for depth in range(20)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_parses_fetch_timestamp_without_seconds(parse):
    assert (
        parse(a=make_offer_capture(fetch_timestamp="2026-03-11T21:00"))
        .first()
        .fetch_timestamp
        == RUN_TIME
    )
