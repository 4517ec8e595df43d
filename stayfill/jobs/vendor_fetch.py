"""Process a vendor fetch run: plan the requests, archive the logged responses and report the outcomes."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayfill.functions.dates import timestamp_ntz_literal
from stayfill.operators.fetching import (
    build_capture_envelopes,
    fetch_log,
    fetch_totals,
    join_latest_responses,
)
from stayfill.operators.requests import (
    candidate_requests,
    rejected_requests,
    request_plan,
)
from stayfill.runtime import checkpoint, run_concurrently
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.sources.csv_files import read_export, write_report
from stayfill.sources.json_files import write_archive, write_json_report
from stayfill.sources.tables import get_run_path

ARCHIVE = "capture_archive"


def read_request_files(
    spark: SparkSession,
    demand_path: str,
    id_map_path: str,
    demand_headers: Mapping[str, str] | None = None,
    id_map_headers: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the demand export and the ID map by header name. If the map has no ``row_no``, line order is used."""
    demand, id_map = run_concurrently(
        spark,
        partial(
            read_export,
            spark,
            demand_path,
            TABLE_SCHEMAS["order_demand"],
            demand_headers,
        ),
        partial(
            read_export,
            spark,
            id_map_path,
            TABLE_SCHEMAS["resort_id_map"],
            id_map_headers,
            position="row_no",
        ),
    )
    return demand, id_map


def run_vendor_fetch(
    demand: DataFrame,
    id_map: DataFrame,
    responses: DataFrame,
    output_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Archive every planned request with its response, write the fetch reports, and return the fetch log.

    Rejected requests are reported separately with their rejection reasons. All reports are stamped with the run time.
    """
    candidates = checkpoint(candidate_requests(demand, id_map))
    rejected = rejected_requests(candidates)
    calls = checkpoint(
        join_latest_responses(request_plan(candidates), responses, run_time)
    )
    outcomes = checkpoint(fetch_log(calls))
    totals = fetch_totals(outcomes, rejected).withColumn(
        "generation_time", timestamp_ntz_literal(run_time)
    )

    def get_report_path(name: str) -> str:
        return get_run_path(f"{output_dir}/{name}", run_time)

    run_concurrently(
        demand.sparkSession,
        partial(
            write_archive,
            build_capture_envelopes(calls),
            f"{output_dir}/{ARCHIVE}",
            run_time,
        ),
        partial(write_report, rejected, get_report_path("rejected_requests")),
        partial(write_report, outcomes, get_report_path("fetch_log_csv")),
        partial(write_json_report, outcomes, get_report_path("fetch_log_json")),
        partial(write_json_report, totals, get_report_path("fetch_totals")),
    )
    return outcomes
