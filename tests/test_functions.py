"""Unit tests for column expressions using hand-picked inputs."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stayfill.functions import beds, dates, labels, numbers, vendor
from stayfill.settings import report_time, format_run_timestamp


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="STRING"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_parse_integer_requires_ascii_digits_in_bigint_range(check):
    valid = {"7": 7, " +7 ": 7, "-007": -7, "9223372036854775807": 2**63 - 1}
    invalid = [
        None,
        "",
        "3.0",
        "1e3",
        "1,000",
        "7\n",
        "\t7",
        "٣",
        "- 7",
        "9223372036854775808",
    ]
    check(numbers.parse_integer, valid | dict.fromkeys(invalid))


def test_vendor_number_truncates_fractional_part(check):
    valid = {
        "67.0": 67,
        "67.7": 67,
        "670e-1": 67,
        " +67 ": 67,
        "0.5": 0,
        "999999999999999": 10**15 - 1,
    }
    invalid = [
        None,
        "",
        "N/A",
        "-0.5",
        "1e15",
        "1e999",
        "NaN",
        "Infinity",
        "67d",
        "0x43",
        "6 7",
    ]
    check(vendor.vendor_number, valid | dict.fromkeys(invalid))


def test_product_id_is_zero_padded_without_truncation(check):
    check(
        vendor.product_id,
        {67: "PI|R000000000067", 1234567890123: "PI|R1234567890123", None: None},
        "BIGINT",
    )


def test_normalize_date_accepts_only_supported_formats(check):
    valid = [
        "2026-03-04",
        " 2026-03-04 ",
        "2026-03-04 16:00:00",
        "2026-03-04T00:00:00",
        "3/4/2026",
        "03/04/2026",
    ]
    invalid = [
        None,
        "",
        "TBD",
        "2026",
        "2026-3-4",
        "2026-02-29",
        "2026-03-04 24:00:00",
        "2026-03-04 later",
    ]
    invalid += ["2026-03-04T10:00:00Z", "14/3/2026", "3/4/26", "0000-01-01"]
    check(
        dates.normalize_date,
        dict.fromkeys(valid, date(2026, 3, 4)) | dict.fromkeys(invalid),
    )


def test_parse_iso_time_accepts_only_naive_timestamps(check):
    valid = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.25": datetime(2026, 3, 8, 2, 30, 0, 250000),
    }
    invalid = [
        None,
        "2026-03-08",
        "02:30:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08T02:30:00+01:00",
        "2026-02-30T00:00:00",
    ]
    check(dates.parse_iso_time, valid | dict.fromkeys(invalid))


def test_timestamps_in_dst_gap_are_not_shifted(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = "2026-03-08T02:30:00.500000"
    check(
        lambda col: dates.format_file_timestamp(dates.parse_iso_time(col)),
        {dst_gap_time: "20260308_023000"},
    )
    check(
        lambda col: dates.format_iso_timestamp(dates.parse_iso_time(col)),
        {dst_gap_time: dst_gap_time},
    )
    check(
        lambda col: dates.week_start(dates.parse_iso_time(col)),
        {"2026-03-08T23:59:59": date(2026, 3, 2)},
    )


def test_report_time_is_formatted_in_eastern_time():
    assert report_time(datetime(2026, 3, 11, 21)) == "2026-03-11 17:00:00 (ET)"
    assert report_time(datetime(2026, 1, 1, 3)) == "2025-12-31 22:00:00 (ET)"
    assert format_run_timestamp(datetime(2026, 1, 1, 3)) == "20260101_030000"


@pytest.mark.parametrize("places", [1, 2])
def test_round_half_even_matches_numpy_on_ties(check, places):
    ratios = [
        numerator / denominator
        for denominator in (8, 40, 200, 1000)
        for numerator in range(-60, 300)
    ]
    expected = {ratio: float(np.round(ratio, places)) for ratio in ratios}
    check(lambda col: numbers.round_half_even(col, places), expected, "DOUBLE")


def test_placeholder_property_types_match_exactly(check):
    placeholders = [
        None,
        "",
        " ",
        "N/A",
        "na",
        "NULL",
        "#N/A N/A",
        "<NA>",
        "-nan",
        "-1.#QNAN",
    ]
    preserved_names = {name: name for name in ["Villa", "  ", "NA ", "N/a", "Null"]}
    check(
        labels.clean_property_type,
        dict.fromkeys(placeholders, "None") | preserved_names,
    )


def test_risk_level_and_availability_status_thresholds(check):
    risk_levels = {
        -2: "High Risk",
        0: "Critical",
        1: "High Risk",
        2: "Medium Risk",
        3: "Medium Risk",
        4: "Low Risk",
    }
    check(labels.risk_level, risk_levels, "BIGINT")
    check(
        labels.availability_status,
        {-1: "Not Available", 0: "Not Available", 1: "Available"},
        "BIGINT",
    )


def test_html_is_escaped_once(check):
    check(
        labels.escape_html,
        {"<b>\"A\" &amp; 'B'</b>": "&lt;b&gt;&quot;A&quot; &amp;amp; 'B'&lt;/b&gt;"},
    )


def test_bed_label_and_unit_type_mappings(check):
    check(
        beds.bed_label,
        {"Studio": "Studio", " Bed2\t": "2 Bedroom", " Loft ": "Loft", None: "Unknown"},
    )
    check(
        beds.bed_type_of_unit,
        {"STU": "Studio", "4BR": "Bed4", "4br": None, "5BR": None, None: None},
    )


def test_coerce_flag_accepts_boolean_and_numeric_strings(check):
    check(
        beds.coerce_flag,
        {
            "True": True,
            "false": False,
            "1": True,
            "1.0": True,
            "0.0": False,
            "?": None,
            None: None,
        },
    )


def test_response_must_be_single_well_formed_json_object(check):
    # Synthetic response bodies, most of them deliberately malformed.
    valid = ['{"a":1}', ' {\n"a" : null}\n', '{"a":1,"a":2}', '{"end_of_text":[1]}']
    empty = ["{}", " { \n } "]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1} x',
        "{'a':1}",
    ]
    invalid += [
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\n"}',
        "<html>",
    ]
    check(
        vendor.is_json_object,
        dict.fromkeys(valid + empty, True) | dict.fromkeys(invalid, False),
    )
    check(
        vendor.is_answer,
        dict.fromkeys(valid, True) | dict.fromkeys(empty + invalid, False),
    )


def test_build_capture_name_sanitizes_resort_name(check):
    def build_name(resort_name):
        stay_dates = lit(date(2026, 3, 4)), lit(date(2026, 3, 6))
        return vendor.capture_name(
            lit(7),
            resort_name,
            *stay_dates,
            dates.timestamp_ntz_literal(datetime(2026, 3, 1, 9, 5)),
        )

    cases = {' Café "Ñ" & 星-2_a/b *': "_Café_Ñ__星-2_ab", "A\nB 🌴 ": "AB", "%": ""}
    expected = {
        raw: f"resort_7_{sanitized}_2026-03-04_to_2026-03-06_20260301_090500.json"
        for raw, sanitized in cases.items()
    }
    check(build_name, expected | {None: None})


def test_request_payload_mixes_boolean_and_string_filters(spark):
    payload = vendor.build_request_payload(
        lit("P1"), lit(date(2026, 3, 4)), lit(date(2026, 3, 6))
    )
    body = json.loads(spark.range(1).select(payload).first()[0])
    assert (body["productId"], body["checkInDate"], body["checkOutDate"]) == (
        "P1",
        "2026-03-04",
        "2026-03-06",
    )
    assert [entry["filterValues"] for entry in body["filters"]] == [False, "true"]
