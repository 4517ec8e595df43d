"""Tests for batch job outputs, reruns, empty inputs and failure recovery."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from stayfill.jobs import daily_alerts
from stayfill.jobs.capture_extraction import extract_captures
from stayfill.jobs.inventory_ingest import ingest_inventory
from stayfill.plans import (
    alerts,
    alerts_sql,
    availability,
    captures,
    inventory,
    requests,
    requests_sql,
)
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.settings import DEFAULT_SETTINGS
from stayfill.sources.json_files import read_archive
from tests.support import (
    RUN_FOLDER,
    RUN_TIME,
    make_offer_capture,
    to_multiset,
    day,
    read_report,
    run_sql,
    collect_sorted_tuples,
    make_unit_entry,
)

NEXT_HOUR_SETTINGS = replace(DEFAULT_SETTINGS, run_time=RUN_TIME + timedelta(hours=1))


def assert_sorted(rows, key):
    keys = list(map(key, rows))
    assert keys and keys == sorted(keys)


@pytest.fixture
def several_files(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(
    "job",
    [
        inventory.latest_inventory_snapshot,
        availability.nightly_availability,
        availability.availability_report_run,
        availability.availability_summaries_run,
        alerts.alert_digest_outbox,
        captures.capture_extraction_run,
    ],
)
def test_empty_input_writes_no_output(spark, empty_dir, output, job):
    assert job(spark, empty_dir, output_dir=str(output)).isEmpty()
    assert not output.exists()


def test_missing_input_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        availability.availability_report_run(spark, str(tmp_path))


def test_snapshot_job_retains_history_and_updates_latest_copy(
    spark, awkward_dir, output, several_files
):
    def publish_snapshot(settings):
        return inventory.latest_inventory_snapshot(
            spark, awkward_dir, settings, str(output)
        ).count()

    today_count = publish_snapshot(DEFAULT_SETTINGS)
    publish_snapshot(DEFAULT_SETTINGS)
    tomorrow_count = publish_snapshot(replace(NEXT_HOUR_SETTINGS, as_of=day(1)))
    publish_snapshot(replace(NEXT_HOUR_SETTINGS, as_of=day(30)))

    snapshots = [
        read_report(folder)
        for folder in sorted((output / "inventory_snapshots").iterdir())
    ]
    assert list(map(len, snapshots)) == [today_count, tomorrow_count]
    assert read_report(output / "latest_inventory") == snapshots[1]
    id_columns = ["resort_id", "property_type_id", "room_type_id"]
    assert_sorted(
        snapshots[0],
        lambda row: [
            *(float(row[name] or "-inf") for name in id_columns),
            row["stay_date"],
        ],
    )
    assert read_report(output / "inventory_totals")[0]["records"] == str(tomorrow_count)


def test_manifest_matches_written_reports(spark, awkward_dir, output):
    availability.availability_report_run(spark, awkward_dir, output_dir=str(output))
    manifest = availability.availability_report_run(
        spark, awkward_dir, output_dir=str(output)
    ).collect()

    reports = {row.report: read_report(output / row.report) for row in manifest}
    assert {name: len(rows) for name, rows in reports.items()} == {
        row.report: row.row_count for row in manifest
    }
    assert len(read_report(output / "manifest")) == 9
    assert_sorted(
        reports.pop("resort_overall_minimum_summary"),
        lambda row: int(row["resort_min_of_mins"]),
    )
    del reports["nightly_availability"]
    for rows in reports.values():
        assert_sorted(rows, lambda row: (row["resort"], row.get("bed_type", "")))
    per_order_rows = reports["minimum_availability_per_order"]
    assert "order_id" not in per_order_rows[0]
    assert_sorted(
        per_order_rows,
        lambda row: (row["resort"], row["bed_type"], int(row["min_available"])),
    )
    for report_name in ("nightly_totals", "success_rates", "risk_distribution"):
        assert read_report(output / report_name)


class TestDailyRun:
    @pytest.fixture
    def writes(self, monkeypatch):
        """Record attempted stage writes. Stages in ``failing`` leave a corrupt file and raise, once per entry."""

        class WriteLog(list):
            failing = []

        write_log = WriteLog()
        original_write = daily_alerts.write_table

        def mock_write(df, path):
            stage = path.rpartition("/")[2]
            write_log.append(stage)
            if stage in write_log.failing:
                write_log.failing.remove(stage)
                daily_alerts.Folder(df.sparkSession, path).create_text(
                    f"part-{len(write_log)}", "half a file"
                )
                raise OSError("lost the connection")
            return original_write(df, path)

        monkeypatch.setattr(daily_alerts, "write_table", mock_write)
        return write_log

    def test_retries_once_then_fails_and_resumes_from_failed_stage(
        self, awkward, output, writes
    ):
        writes.failing = ["order_extract", "inventory_snapshot", "inventory_snapshot"]
        with pytest.raises(OSError):
            daily_alerts.run_daily_alerts(awkward, str(output))
        assert writes == ["order_extract"] * 2 + ["inventory_snapshot"] * 2

        writes.clear()
        resumed_df = daily_alerts.run_daily_alerts(awkward, str(output))
        assert writes == ["inventory_snapshot", "alerts"]
        assert to_multiset(resumed_df) == to_multiset(
            run_sql(awkward.data_dir, alerts_sql.DAILY_ALERTS)
        )

    def test_message_stage_resumes_and_overwrites_only_its_date_partition(
        self, spark, awkward, output, writes
    ):
        def run_messages(**overrides):
            views = replace(awkward, settings=replace(DEFAULT_SETTINGS, **overrides))
            daily_alerts.run_daily_messages(
                views, ["a@example.com", "b@example.com"], str(output)
            )
            return daily_alerts.read_message_outbox(spark, str(output))

        writes.failing = [f"as_of={day(0)}"] * 2
        with pytest.raises(OSError):
            run_messages()
        writes.clear()
        outbox_df = run_messages()

        assert writes == [f"as_of={day(0)}"]
        assert to_multiset(outbox_df.drop("as_of", "recipients")) == to_multiset(
            alerts.alert_digest_outbox(spark, awkward.data_dir)
        )
        assert collect_sorted_tuples(
            outbox_df.select("as_of", "recipients").distinct()
        ) == [(day(0), "a@example.com, b@example.com")]
        assert to_multiset(
            run_messages(as_of=day(9), run_time=RUN_TIME + timedelta(days=9))
        ) == to_multiset(outbox_df)
        assert run_messages(
            vendor_id=404, run_time=NEXT_HOUR_SETTINGS.run_time
        ).isEmpty()

    def test_missing_scrape_produces_no_stale_alerts(self, spark, awkward_dir, output):
        assert not alerts.daily_alert_run(
            spark, awkward_dir, DEFAULT_SETTINGS, str(output)
        ).isEmpty()
        with pytest.raises(ValueError, match="other settings"):
            alerts.daily_alert_run(
                spark, awkward_dir, replace(DEFAULT_SETTINGS, as_of=day(9)), str(output)
            )
        assert alerts.daily_alert_run(
            spark, awkward_dir, replace(NEXT_HOUR_SETTINGS, as_of=day(9)), str(output)
        ).isEmpty()


def test_fetch_run_is_idempotent_for_same_run_time(spark, awkward_dir, output):
    requests.vendor_fetch_run(spark, awkward_dir, output_dir=str(output))
    log_df = requests.vendor_fetch_run(spark, awkward_dir, output_dir=str(output))

    def read_json_lines(name):
        files = (output / name / RUN_FOLDER).glob("part-*.json")
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]

    (expected,) = run_sql(awkward_dir, requests_sql.FETCH_TOTALS).to_pylist()
    assert read_json_lines("fetch_totals") == [
        expected | {"generation_time": "2026-03-11T21:00:00.000000"}
    ]
    assert [list(row) for row in read_json_lines("fetch_log_json")] == [
        log_df.columns
    ] * expected["total_requests"]
    assert (
        len(read_report(output / "fetch_log_csv" / RUN_FOLDER))
        == expected["total_requests"]
    )
    assert (
        len(read_report(output / "rejected_requests" / RUN_FOLDER))
        == expected["rejected"]
    )
    assert (
        read_archive(spark, f"{output}/capture_archive").count()
        == log_df.dropna(subset="capture_name").count()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_archive_stores_every_request_with_full_response(
    spark, request, output, tables
):
    data_dir = request.getfixturevalue(tables)
    bodies_by_request = {}
    for response in run_sql(
        data_dir, "FROM responses ORDER BY fetch_timestamp, call_id"
    ).to_pylist():
        try:
            body = json.loads(response["response_body"] or "")
        except ValueError:
            body = None
        bodies_by_request[
            response["product_id"], response["check_in"], response["check_out"]
        ] = (body if isinstance(body, dict) else None)
    expected = Counter()
    for log_row in run_sql(
        data_dir, f"FROM ({requests_sql.FETCH_LOG}) WHERE capture_name NOT NULL"
    ).to_pylist():
        body = bodies_by_request.get(
            (log_row["product_id"], log_row["check_in"], log_row["check_out"])
        )
        request_info = {
            name: log_row[name]
            for name in (
                "resort_id",
                "resort_name",
                "product_id",
                "check_in",
                "check_out",
            )
        }
        request_info |= {
            "fetch_timestamp": log_row["fetch_timestamp"],
            "success": body is not None,
        }
        resorts = (body or {}).get("resorts")
        envelope = json.dumps(
            {"request_info": request_info, "api_response": body},
            sort_keys=True,
            default=str,
        )
        resort_count = len(resorts) if isinstance(resorts, list) else 0
        expected[
            log_row["capture_name"],
            log_row["fetch_timestamp"].date(),
            body is not None,
            resort_count,
            envelope,
        ] += 1

    requests.capture_archive(spark, data_dir, output_dir=str(output))
    actual = Counter()
    for *metadata, raw_json in requests.capture_archive(
        spark, data_dir, output_dir=str(output)
    ).collect():
        envelope = json.loads(raw_json)
        request_info = envelope["request_info"]
        request_info["fetch_timestamp"] = datetime.fromisoformat(
            request_info["fetch_timestamp"]
        )
        actual[*metadata, json.dumps(envelope, sort_keys=True, default=str)] += 1

    assert actual == expected
    partitions = {
        folder.name for folder in (output / "capture_archive").glob("fetch_date=*")
    }
    assert partitions == {f"fetch_date={row[1]}" for row in expected}


def test_invalid_captures_are_quarantined_with_raw_text(spark, awkward, output):
    validation_df = captures.capture_validation(
        spark, awkward.data_dir, output_dir=str(output)
    )

    invalid_df = validation_df.filter(
        "verdict IN ('unreadable', 'bad_count', 'bad_points')"
    ).select("file_name", "verdict")
    quarantine_df = spark.read.parquet(f"{output}/capture_quarantine/{RUN_FOLDER}")
    assert to_multiset(quarantine_df) == to_multiset(
        invalid_df.join(awkward.table("captures"), "file_name")
    )


def test_extraction_overwrites_run_output_and_can_skip_older_captures(spark, output):
    texts = {
        "new.json": make_offer_capture(make_unit_entry(["1"], ["4"])),
        "old.json": make_offer_capture(
            make_unit_entry(["5"], ["6"]), fetched=RUN_TIME - timedelta(days=1)
        ),
        "empty.json": "",
    }
    captures_df = spark.createDataFrame(texts.items(), TABLE_SCHEMAS["captures"])

    def read_run_report(name):
        return read_report(output / name / RUN_FOLDER)

    assert collect_sorted_tuples(
        extract_captures(captures_df, str(output), RUN_TIME).select(
            "total_available_units"
        )
    ) == [(6,)]
    assert [
        len(read_run_report(name))
        for name in ("unit_offers", "daily_offers", "stay_summary")
    ] == [2, 4, 1]
    assert read_run_report("extraction_totals") == [
        {"files_processed": "3", "files_with_units": "2", "units_found": "2"}
    ]

    extract_captures(captures_df, str(output), RUN_TIME, latest_only=True)
    assert [row["file_name"] for row in read_run_report("unit_offers")] == ["new.json"]
    assert [row["total_available_units"] for row in read_run_report("top_stays")] == [
        "1"
    ]
    assert spark.read.parquet(f"{output}/capture_quarantine").first()[:2] == (
        "empty.json",
        "unreadable",
    )


def test_extraction_without_units_writes_only_quarantine(spark, output):
    assert extract_captures(
        spark.createDataFrame([("a.json", "")], TABLE_SCHEMAS["captures"]),
        str(output),
        RUN_TIME,
    ).isEmpty()
    assert [folder.name for folder in output.iterdir()] == ["capture_quarantine"]


def test_ingest_overwrites_only_partitions_in_date_range(awkward, output):
    source_df = awkward.table("inventory")

    def ingest(df, *date_range):
        return to_multiset(
            ingest_inventory(df, str(output), *date_range).drop("scrape_date")
        )

    assert ingest(source_df) == to_multiset(source_df)
    out_of_range_files = set(output.glob(f"*/scrape_date={day(-2)}/*"))

    subset_df = source_df.filter(f"resort_id = 1 AND creation_date >= '{day(0)}'")
    is_out_of_range = (
        f"(date(creation_date) BETWEEN '{day(-1)}' AND '{day(0)}') IS NOT TRUE"
    )
    assert ingest(subset_df, day(-1), day(0)) == to_multiset(
        source_df.filter(is_out_of_range)
    ) + to_multiset(subset_df.filter(f"NOT ({is_out_of_range})"))
    assert set(output.glob(f"*/scrape_date={day(-2)}/*")) == out_of_range_files
    assert ingest(source_df, day(-1)) == to_multiset(source_df)
    assert ingest(subset_df) == to_multiset(subset_df)


def test_every_inventory_row_is_audited_or_quarantined(spark, awkward, output):
    audit_df = inventory.scrape_run_audit(spark, awkward.data_dir, str(output))
    quarantined_count = spark.read.parquet(f"{output}/inventory_quarantine").count()
    assert quarantined_count > 0
    assert (
        quarantined_count + sum(row.records for row in audit_df.collect())
        == awkward.table("inventory").count()
    )
