"""Validate capture files and flatten the valid ones into offer tables."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from stayfill.jobs.publish import publish_reports
from stayfill.operators import captures
from stayfill.operators.offers import get_latest_responses, filter_valid_responses
from stayfill.runtime import checkpoint, run_concurrently
from stayfill.sources.tables import get_run_path, write_table

QUARANTINE = "capture_quarantine"

log = logging.getLogger(__name__)


def validate_captures(
    files: DataFrame, output_dir: str, run_time: datetime
) -> DataFrame:
    """Quarantine invalid files with their raw text, and return the validation status of every file."""
    parsed = checkpoint(
        captures.drop_unquarantined_text(captures.parse_captures(files)).drop("resorts")
    )
    _write_quarantine(parsed, output_dir, run_time)
    return captures.select_capture_statuses(parsed)


def extract_captures(
    files: DataFrame, output_dir: str, run_time: datetime, latest_only: bool = False
) -> DataFrame:
    """Write unit offers, daily offers and their summaries to this run's directories. Return the per-stay summary.

    If ``latest_only`` is set, deduplicate to the latest valid capture per request; otherwise use all of them. Invalid
    files are quarantined without affecting the rest. If there are no unit offers, only invalid files are written.
    """
    parsed = checkpoint(
        captures.drop_unquarantined_text(captures.parse_captures(files))
    )
    selected_captures = parsed
    if latest_only:
        selected_captures = parsed.join(
            get_latest_responses(filter_valid_responses(parsed)),
            "file_name",
            "left_semi",
        )
    unit_offers = checkpoint(captures.unit_offers(selected_captures, run_time))
    summary = checkpoint(captures.capture_stay_summary(unit_offers))
    if summary.isEmpty():
        invalid_count = captures.filter_invalid_captures(parsed).count()
        log.warning("No capture offers a unit; %d are faulty", invalid_count)
        if invalid_count:
            _write_quarantine(parsed, output_dir, run_time)
        return summary

    reports = {
        "unit_offers": unit_offers,
        "daily_offers": captures.daily_offers(selected_captures),
        "stay_summary": summary,
        "extraction_totals": captures.extraction_totals(parsed),
        "top_stays": captures.top_stays(summary),
    }
    run_concurrently(
        files.sparkSession,
        partial(_write_quarantine, parsed, output_dir, run_time),
        partial(
            publish_reports,
            output_dir,
            {get_run_path(name, run_time): df for name, df in reports.items()},
        ),
    )
    return summary


def _write_quarantine(parsed: DataFrame, output_dir: str, run_time: datetime) -> None:
    write_table(
        captures.filter_invalid_captures(parsed),
        get_run_path(f"{output_dir}/{QUARANTINE}", run_time),
    )
