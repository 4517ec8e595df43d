"""Tests that compare alert messages with manually built expected pages."""

from html.parser import HTMLParser

import pytest

from stayfill.jobs.outbox import write_outbox, read_per_order_report
from stayfill.operators.alerts import alert_digest
from stayfill.plans.alerts import alert_digest_outbox
from stayfill.plans.alerts_sql import ALERT_FRAGMENTS, ALERT_TOTALS
from stayfill.settings import DEFAULT_SETTINGS
from tests.support import RUN_TIME, run_sql

REPORT_TIME = "2026-03-11 17:00:00 (ET)"


def extract_visible_text(html):
    text_nodes, parser = [], HTMLParser()
    parser.handle_data = text_nodes.append
    parser.feed(html)
    return text_nodes


def check_pages(pages_df, data_dir, page_size):
    sorted_alerts_sql = f"FROM ({ALERT_FRAGMENTS}) ORDER BY resort, bed_type, inventory_count, text_block"
    alerts = run_sql(data_dir, sorted_alerts_sql).to_pylist()
    (totals,) = run_sql(data_dir, ALERT_TOTALS).to_pylist()
    chunks = [
        alerts[start : start + page_size] for start in range(0, len(alerts), page_size)
    ]
    assert len(chunks) > 1
    for page_number, (page, chunk) in enumerate(
        zip(sorted(pages_df.collect()), chunks, strict=True), 1
    ):
        assert (page.page, page.alerts, page.report_time) == (
            page_number,
            len(chunk),
            REPORT_TIME,
        )
        assert (
            page.subject
            == f"Resort Minimum Availability Alert - {len(alerts)} Orders Found"
        )
        assert page.text_body == (
            f"RESORT MINIMUM AVAILABILITY ALERT (Min Available > 0)\nReport time: {REPORT_TIME}\n\n"
            + "".join(alert["text_block"] for alert in chunk)
            + "\nThis is an automated report."
        )
        assert (
            f"<tbody>{''.join(alert['html_row'] for alert in chunk)}</tbody>"
            in page.html_body
        )
        assert {REPORT_TIME, *map(str, totals.values()), chunk[0]["bed_type"]} <= set(
            extract_visible_text(page.html_body)
        )


def test_outbox_rerun_does_not_duplicate_pages(spark, larger_sample_dir, output):
    alert_digest_outbox(spark, larger_sample_dir, output_dir=str(output))
    pages_df = alert_digest_outbox(spark, larger_sample_dir, output_dir=str(output))

    check_pages(pages_df, larger_sample_dir, page_size=500)
    assert spark.read.parquet(f"{output}/alert_outbox").count() == pages_df.count()


def test_digest_paginates_across_partitions(awkward, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    check_pages(
        alert_digest(awkward.alerts, RUN_TIME, page_size=7),
        awkward.data_dir,
        page_size=7,
    )


def test_report_without_vendor_and_room_type_gets_defaults(spark, tmp_path, output):
    report_path = tmp_path / "report.csv"
    report_path.write_text(
        "min_available,resort,note,bed_type,arrival,departure,property_type\n"
        "2,Palm Bay,urgent,Bed1,2026-03-12,2026-03-14,N/A\n"
        "0,Dune Inn,,Bed1,2026-03-12,2026-03-14,Villa\n"
    )

    (page,) = write_outbox(
        read_per_order_report(spark, str(report_path)), str(output), DEFAULT_SETTINGS
    ).collect()

    assert page.alerts == 1
    assert "Vendor: Primary Vendor\nResort: Palm Bay\n" in page.text_body
    assert (
        "PropertyType: None\nRoomType: \nBedType: Bed1\nMin Availability: 2\n"
        in page.text_body
    )


def test_report_without_min_available_is_rejected(spark, tmp_path):
    report_path = tmp_path / "report.csv"
    report_path.write_text(
        "resort,bed_type,arrival,departure\nPalm Bay,Bed1,2026-03-12,2026-03-14\n"
    )
    with pytest.raises(ValueError, match="min_available"):
        read_per_order_report(spark, str(report_path))
