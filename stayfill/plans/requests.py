"""Queries on vendor requests and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from stayfill.jobs.publish import publish_reports
from stayfill.jobs.vendor_fetch import ARCHIVE, read_request_files, run_vendor_fetch
from stayfill.operators import fetching, identity, requests
from stayfill.runtime import new_scratch_path
from stayfill.settings import DEFAULT_SETTINGS, RunSettings
from stayfill.sources.json_files import read_archive, write_archive
from stayfill.sources.tables import read_table
from stayfill.views import Views


def first_resort_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resort's vendor resort ID and product ID from its first row in the manually maintained mapping."""
    return requests.first_resort_mapping(read_table(spark, data_dir, "resort_id_map"))


def resort_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resort IDs linked by shared vendor resort IDs to find duplicates and conflicting mappings."""
    return identity.find_duplicate_resort_groups(
        read_table(spark, data_dir, "resort_id_map")
    )


def request_plan(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct, valid vendor availability requests for multi-unit demand."""
    return requests.request_plan(Views(spark, data_dir, settings).candidates)


def request_payloads(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the JSON payload for each planned request."""
    return requests.request_payloads(request_plan(spark, data_dir, settings))


def rejected_requests(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return demand rows that fail request validation, with the first applicable rejection reason."""
    return requests.rejected_requests(Views(spark, data_dir, settings).candidates)


def refetch_backlog(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return planned requests with no valid capture from yesterday or today."""
    views = Views(spark, data_dir, settings)
    return requests.refetch_backlog(
        requests.request_plan(views.candidates), views.captures, settings.yesterday
    )


def _build_fetch_log(views: Views) -> DataFrame:
    plan = requests.request_plan(views.candidates)
    return fetching.fetch_log(
        fetching.join_latest_outcomes(
            plan, views.table("responses"), views.settings.run_time
        )
    )


def vendor_fetch_run(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage demand and the ID mapping as CSV, plan requests from them, archive the responses and report on the run."""
    views = Views(spark, data_dir, settings)
    input_dir = new_scratch_path(spark)
    publish_reports(
        input_dir,
        {"demand": views.table("order_demand"), "id_map": views.table("resort_id_map")},
    )
    demand, id_map = read_request_files(
        spark, f"{input_dir}/demand", f"{input_dir}/id_map"
    )
    return run_vendor_fetch(
        demand,
        id_map,
        views.table("responses"),
        output_dir or input_dir,
        settings.run_time,
    )


def successful_fetch_preview(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first three successful requests of the fetch run."""
    return fetching.successful_fetch_preview(
        _build_fetch_log(Views(spark, data_dir, settings))
    )


def fetch_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the total, successful, failed and rejected requests of a fetch run."""
    views = Views(spark, data_dir, settings)
    rejected = requests.rejected_requests(views.candidates)
    return fetching.fetch_totals(_build_fetch_log(views), rejected)


def capture_archive(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive each request with its full response as JSON, including failures, and read the archive back."""
    path = f"{output_dir or new_scratch_path(spark)}/{ARCHIVE}"
    responses = read_table(spark, data_dir, "responses")
    calls = fetching.join_latest_responses(
        request_plan(spark, data_dir, settings), responses, settings.run_time
    )
    write_archive(fetching.build_capture_envelopes(calls), path, settings.run_time)
    return fetching.parse_envelope_metadata(read_archive(spark, path))
