"""Planning of vendor availability requests from multi-unit demand."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from stayfill.functions.dates import normalize_date, timestamp_ntz_literal
from stayfill.functions.numbers import coalesce_zero
from stayfill.functions.vendor import product_id, build_request_payload, vendor_number
from stayfill.operators.captures import ANSWERED_STATUSES
from stayfill.operators.tables import join_lookup

DEMAND_COLUMNS = ["resort_id", "resort", "arrival", "departure"]
# Columns that identify a vendor request.
REQUEST_KEYS = ["product_id", "check_in", "check_out"]


def first_resort_mapping(id_map: DataFrame) -> DataFrame:
    """Return each resort's vendor number and product id from its first row in the manually maintained mapping.

    If the first row has no valid number, the resort is unmapped. There is no fallback to later rows.
    """
    first_vendor_number = min_by(vendor_number(col("vendor_resort_id")), "row_no")
    return (
        id_map.filter(col("resort_id").isNotNull())
        .groupBy("resort_id")
        .agg(first_vendor_number.alias("vendor_resort_id"))
        .filter(col("vendor_resort_id").isNotNull())
        .withColumn("product_id", product_id(col("vendor_resort_id")))
    )


def multi_unit_demand(demand: DataFrame, threshold: int = 1) -> DataFrame:
    """Filter to demand for more than ``threshold`` units, which justifies a vendor request."""
    return demand.filter(col("min_units") > threshold)


def distinct_requests(demand: DataFrame) -> DataFrame:
    """Deduplicate the stays in multi-unit demand on their raw, unparsed values."""
    return multi_unit_demand(demand).select(*DEMAND_COLUMNS).distinct()


def resolve_demand(demand: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add vendor ids, parsed dates, and a rejection ``reason`` for rows that cannot be sent to the vendor."""
    reason = (
        when(col("resort_id").isNull(), "bad_resort_id")
        .when(col("product_id").isNull(), "no_mapping")
        .when(col("check_in").isNull() | col("check_out").isNull(), "bad_date")
    )
    parsed_dates = {
        "check_in": normalize_date(col("arrival")),
        "check_out": normalize_date(col("departure")),
    }
    return (
        join_lookup(demand, mapping, ["resort_id"])
        .withColumns(parsed_dates)
        .withColumn("reason", reason)
    )


def candidate_requests(demand: DataFrame, id_map: DataFrame) -> DataFrame:
    """Resolve the distinct requests into candidates, each of which is either planned or rejected."""
    return resolve_demand(distinct_requests(demand), first_resort_mapping(id_map))


def demand_outcomes(demand: DataFrame, id_map: DataFrame) -> DataFrame:
    """Annotate every demand row with its resort's ``product_id`` and the ``outcome`` a fetch run would give it."""
    outcome = when(col("min_units") > 1, coalesce("reason", lit("planned"))).otherwise(
        "not_multi_unit"
    )
    resolved = resolve_demand(demand, first_resort_mapping(id_map))
    return resolved.select(*demand.columns, "product_id", outcome.alias("outcome"))


def request_plan(candidates: DataFrame) -> DataFrame:
    """Return the valid candidates to send to the vendor."""
    return candidates.filter(col("reason").isNull()).select(
        "resort_id",
        col("resort").alias("resort_name"),
        "vendor_resort_id",
        *REQUEST_KEYS
    )


def rejected_requests(candidates: DataFrame) -> DataFrame:
    """Return the rejected candidates with their raw values and the first applicable rejection reason."""
    return candidates.filter(col("reason").isNotNull()).select(
        *DEMAND_COLUMNS, "reason"
    )


def request_payloads(plan: DataFrame) -> DataFrame:
    """Build the JSON payload for each planned request."""
    return plan.select(
        "resort_id",
        *REQUEST_KEYS,
        build_request_payload(*map(col, REQUEST_KEYS)).alias("payload")
    )


def refetch_backlog(
    plan: DataFrame, captures: DataFrame, fresh_since: date
) -> DataFrame:
    """Return the planned requests with no successful response in the parsed ``captures`` since ``fresh_since``."""
    success_timestamp = when(
        col("verdict").isin(ANSWERED_STATUSES), col("fetch_timestamp")
    )
    attempts = captures.groupBy(
        col("requested_product_id").alias("product_id"), "check_in", "check_out"
    ).agg(count("*").alias("attempts"), F.max(success_timestamp).alias("last_good"))
    reason = (
        when(col("attempts").isNull(), "never_fetched")
        .when(col("last_good").isNull(), "only_failures")
        .when(col("last_good") < timestamp_ntz_literal(fresh_since), "stale")
    )
    return (
        plan.select(*REQUEST_KEYS)
        .distinct()
        .join(attempts, REQUEST_KEYS, "left")
        .select(
            *REQUEST_KEYS,
            coalesce_zero(col("attempts")).alias("attempts"),
            "last_good",
            reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )
