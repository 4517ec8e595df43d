"""Join planned requests to the vendor API call log for the fetch report and the archive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    from_json,
    max_by,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from stayfill.functions.dates import format_iso_timestamp, timestamp_ntz_literal
from stayfill.functions.labels import coalesce_text
from stayfill.functions.numbers import clamp_non_negative
from stayfill.functions.vendor import (
    capture_name,
    is_non_empty_json_object,
    is_answer,
    is_json_object,
)
from stayfill.operators.ordering import preview
from stayfill.operators.requests import REQUEST_KEYS
from stayfill.operators.tables import join_lookup, with_column_evaluated_once

SUCCESS = "SUCCESS"
FAILED = "FAILED"

_CALL_ORDER = ["fetch_timestamp", "call_id"]
_ENVELOPE_SCHEMA = """
    request_info STRUCT<
        resort_id BIGINT, resort_name STRING, check_in DATE, check_out DATE, fetch_timestamp TIMESTAMP_NTZ,
        success BOOLEAN>,
    api_response STRUCT<resorts ARRAY<STRING>>
"""


def _capture_name() -> Column:
    return capture_name(
        *map(
            col,
            ["resort_id", "resort_name", "check_in", "check_out", "fetch_timestamp"],
        )
    )


def _with_capture_name(requests: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``capture_name``, defaulting ``fetch_timestamp`` to ``run_time`` for requests that were never sent."""
    timestamped = requests.withColumn(
        "fetch_timestamp", coalesce("fetch_timestamp", timestamp_ntz_literal(run_time))
    )
    return timestamped.withColumn("capture_name", _capture_name())


def join_latest_responses(
    plan: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Like ``join_latest_outcomes``, but also add ``response``, which is null unless it is a valid JSON object."""
    latest = responses.groupBy(*REQUEST_KEYS).agg(
        max_by("call_id", struct(*_CALL_ORDER)).alias("call_id")
    )
    body = col("response_body")
    calls = responses.select(
        *REQUEST_KEYS, *_CALL_ORDER, when(is_json_object(body), body).alias("response")
    )
    # Including the request keys in the join avoids skew on null call ids. Force a sort-merge join because JSON
    # compresses so well that Spark would underestimate a large log and try to broadcast it.
    joined = join_lookup(plan, latest, REQUEST_KEYS).join(
        calls.hint("merge"), [*REQUEST_KEYS, "call_id"], "left"
    )
    return _with_capture_name(joined, run_time).withColumn(
        "answered", is_non_empty_json_object(col("response"))
    )


def join_latest_outcomes(
    plan: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Add the timestamp, capture name and ``answered`` flag of the latest call to each planned request.

    Response bodies are validated map-side, so they are never shuffled.
    """
    calls = responses.select(
        *REQUEST_KEYS, *_CALL_ORDER, is_answer(col("response_body")).alias("answered")
    )
    latest = calls.groupBy(*REQUEST_KEYS).agg(
        F.max(struct(*_CALL_ORDER, "answered")).alias("call")
    )
    return _with_capture_name(
        join_lookup(plan, latest.select(*REQUEST_KEYS, "call.*"), REQUEST_KEYS),
        run_time,
    )


def fetch_log(calls: DataFrame) -> DataFrame:
    """Return the fetch status of each request. An empty response counts as a failure."""
    return calls.select(
        "resort_id",
        "resort_name",
        "vendor_resort_id",
        *REQUEST_KEYS,
        when(col("answered"), SUCCESS).otherwise(FAILED).alias("status"),
        "capture_name",
        "fetch_timestamp",
    )


def successful_fetch_preview(log: DataFrame, limit: int = 3) -> DataFrame:
    """Return a run's earliest successful requests as a sanity check for its report."""
    columns = ["fetch_timestamp", "resort_name", "check_in", "check_out"]
    return preview(
        log.filter(col("status") == SUCCESS).select(*columns), columns, limit
    )


def fetch_totals(log: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count a run's requests, successes, failures and rejects in one row. Errors are failures plus rejects."""
    outcomes = log.select("status").unionByName(
        rejected.select("reason"), allowMissingColumns=True
    )
    return outcomes.agg(
        count("status").alias("total_requests"),
        count_if(col("status") == SUCCESS).alias("successful"),
        count_if(col("status") == FAILED).alias("failed"),
        count("reason").alias("rejected"),
    ).withColumn("errors", col("failed") + col("rejected"))


def build_capture_envelopes(calls: DataFrame) -> DataFrame:
    """Serialize each request that has a capture name, with its full response, as one line of JSON.

    The body is embedded as raw text to preserve fields outside the schema. Valid JSON has line breaks
    only between tokens, so replacing them with spaces is safe.
    """
    request = struct(
        "resort_id",
        "resort_name",
        *REQUEST_KEYS,
        format_iso_timestamp(col("fetch_timestamp")).alias("fetch_timestamp"),
        col("response").isNotNull().alias("success"),
    )
    response = coalesce_text(regexp_replace("response", r"[\r\n]", " "), "null")
    envelope = format_string(
        '{"request_info":%s,"api_response":%s}', to_json(request), response
    )
    return calls.filter(col("capture_name").isNotNull()).select(
        "capture_name",
        col("fetch_timestamp").cast("date").alias("fetch_date"),
        envelope.alias("envelope"),
    )


def parse_envelope_metadata(archived: DataFrame) -> DataFrame:
    """Parse each archived envelope to recover its capture name and outcome."""
    parsed = with_column_evaluated_once(
        archived, "parsed", from_json("envelope", _ENVELOPE_SCHEMA)
    )
    return parsed.select("*", "parsed.request_info.*").select(
        _capture_name().alias("capture_name"),
        "fetch_date",
        "success",
        clamp_non_negative(size("parsed.api_response.resorts"))
        .cast("long")
        .alias("resorts_returned"),
        "envelope",
    )


def archived_captures(archived: DataFrame) -> DataFrame:
    """Convert the archive to capture file rows for extraction, deduplicating calls archived more than once."""
    captures = parse_envelope_metadata(archived).withColumnRenamed(
        "capture_name", "file_name"
    )
    return captures.groupBy("file_name").agg(F.max("envelope").alias("json_text"))
