"""End-to-end CLI tests, where each command reads the output of the previous one."""

import json
import shutil
from datetime import UTC, date, datetime

import pytest

from stayfill.cli import build_parser, main, build_run_settings
from stayfill.plans import (
    alerts_sql,
    availability_sql,
    captures_sql,
    requests_sql,
    streams_sql,
)
from stayfill.settings import RunSettings
from stayfill.sources.capture_files import write_capture_folder
from stayfill.sources.csv_files import read_csv, write_report
from stayfill.sources.tables import table_path
from stayfill.streaming import order_matching
from tests.support import RUN_FOLDER, RUN_TIME, to_multiset, day, read_report, run_sql


@pytest.fixture
def run(spark, output):
    return lambda *args: main(
        [*map(str, args), "--output", str(output), "--run-time", RUN_TIME.isoformat()]
    )


def test_settings_use_cli_options_and_default_to_current_time():
    def parse_settings(options=""):
        return build_run_settings(
            build_parser().parse_args(f"daily --data in --output out {options}".split())
        )

    settings = parse_settings(
        "--run-time 2026-05-01T23:30-04:00 --vendor-id 0 --no-null-inventory-flag"
    )
    assert settings == RunSettings(
        date(2026, 5, 2),
        datetime(2026, 5, 2, 3, 30),
        vendor_id=0,
        null_inventory_flag=False,
    )
    assert (
        abs(
            datetime.now(UTC) - parse_settings().run_time.replace(tzinfo=UTC)
        ).total_seconds()
        < 60
    )


def test_pipeline_from_extracts_to_outbox(spark, run, awkward_dir, output):
    run("extract-orders", "--data", awkward_dir)
    run("snapshot", "--data", awkward_dir)
    run("match", "--extracts", output)
    run("reports", "--extracts", output)
    run("outbox", "--report", output / "minimum_availability_per_order")

    manifest = {
        row["report"]: int(row["control_total"])
        for row in read_report(output / "manifest")
    }
    expected = run_sql(awkward_dir, availability_sql.REPORT_MANIFEST).to_pylist()
    assert manifest == {row["report"]: row["control_total"] for row in expected}
    assert len(read_report(output / "summary_manifest")) == 7
    pages = spark.read.parquet(f"{output}/alert_outbox").collect()
    assert (
        sum(page.alerts for page in pages)
        == run_sql(awkward_dir, alerts_sql.DAILY_ALERTS).num_rows
    )


def test_match_ignores_stale_snapshot_when_scrape_is_missing(run, awkward_dir, output):
    run("extract-orders", "--data", awkward_dir)
    run("snapshot", "--data", awkward_dir)
    run("snapshot", "--data", awkward_dir, "--as-of", day(9))
    run("match", "--extracts", output, "--as-of", day(9))

    assert read_report(output / "latest_inventory")
    assert {
        row["available_count"] for row in read_report(output / "nightly_availability")
    } == {"0"}


def test_vendor_commands(run, awkward, tmp_path, output):
    demand_path, id_map_path, captures_path = (
        f"{tmp_path}/{name}" for name in ("demand", "id_map", "files")
    )
    write_report(awkward.table("order_demand"), demand_path)
    write_report(awkward.table("resort_id_map"), id_map_path)
    write_capture_folder(awkward.table("captures"), captures_path)

    run(
        "fetch-report",
        "--demand",
        demand_path,
        "--id-map",
        id_map_path,
        "--data",
        awkward.data_dir,
    )
    run("extract-captures", "--captures", captures_path)

    for name, sql in {
        "fetch_log_csv": requests_sql.FETCH_LOG,
        "unit_offers": captures_sql.UNIT_OFFERS,
    }.items():
        assert (
            len(read_report(output / name / RUN_FOLDER))
            == run_sql(awkward.data_dir, sql).num_rows
        )

    run("extract-captures", "--archive", output / "capture_archive")

    archived_names = {
        row["capture_name"]
        for row in read_report(output / "fetch_log_csv" / RUN_FOLDER)
    } - {""}
    assert read_report(output / "extraction_totals" / RUN_FOLDER)[0][
        "files_processed"
    ] == str(len(archived_names))
    assert {
        row["file_name"] for row in read_report(output / "unit_offers" / RUN_FOLDER)
    } < archived_names


def test_fetch_report_maps_custom_headers_and_ignores_extra_columns(
    spark, run, awkward, tmp_path, output
):
    demand_df = awkward.table("order_demand").selectExpr(
        "min_units AS Units", "'x' AS Note", "* EXCEPT (min_units)"
    )
    id_map_df = (
        awkward.table("resort_id_map")
        .sort("row_no")
        .selectExpr("vendor_resort_id AS Number", "resort_id")
    )
    write_report(demand_df, f"{tmp_path}/demand")
    write_report(id_map_df, f"{tmp_path}/id_map")

    run(
        *(
            "fetch-report",
            "--demand",
            tmp_path / "demand",
            "--id-map",
            tmp_path / "id_map",
            "--data",
            awkward.data_dir,
        ),
        *(
            "--demand-headers",
            "min_units=Units",
            "--id-map-headers",
            "vendor_resort_id=Number",
        ),
    )

    expected_df = spark.createDataFrame(
        run_sql(awkward.data_dir, requests_sql.FETCH_LOG)
    )
    assert to_multiset(
        read_csv(spark, f"{output}/fetch_log_csv/{RUN_FOLDER}", expected_df.schema)
    ) == to_multiset(expected_df)


def test_stream_command(spark, run, awkward_dir, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(table_path(awkward_dir, "stay_orders"), landing_dir)

    run("stream", "order-matching", "--landing", landing_dir, "--data", awkward_dir)

    assert to_multiset(order_matching.results(spark, str(output))) == to_multiset(
        run_sql(awkward_dir, streams_sql.FILLABLE_STAYS)
    )


def test_named_query_applies_run_settings(run, awkward_dir, output, capsys):
    run("query", "inventory_totals", "--data", awkward_dir, "--as-of", day(30))
    assert read_report(output / "results/inventory_totals")[0]["records"] == "0"
    assert "percent_available" in capsys.readouterr().out
