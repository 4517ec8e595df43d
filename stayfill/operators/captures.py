"""Validate the vendor's nested JSON captures and flatten them into offer tables.

``parse_captures`` parses each file once, and the other operators consume its output. Flattening is done per
row, so it needs no shuffle and also supports streaming DataFrames.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exists,
    explode,
    from_json,
    inline,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    when,
)

from stayfill.functions.dates import (
    parse_iso_date,
    parse_iso_time,
    timestamp_ntz_literal,
)
from stayfill.functions.labels import coalesce_text
from stayfill.functions.nested import flatten_arrays, parse_json_object
from stayfill.functions.numbers import clamp_non_negative, coalesce_zero, parse_integer
from stayfill.functions.vendor import (
    max_offer_units,
    discount_percentage,
    min_units_for_stay,
)
from stayfill.operators.ordering import top_rows
from stayfill.operators.tables import with_column_evaluated_once
from stayfill.schemas import CAPTURE_DOCUMENT_SCHEMA

UNREADABLE = "unreadable"
FAILED = "failed"
NO_RESORTS = "no_resorts"
BAD_COUNT = "bad_count"
BAD_POINTS = "bad_points"
OK = "ok"

# The vendor returned a valid response, possibly with no offers.
ANSWERED_STATUSES = [OK, NO_RESORTS]
# The file is invalid and needs manual review.
QUARANTINE_STATUSES = [UNREADABLE, BAD_COUNT, BAD_POINTS]

UNKNOWN_RESORT = "Unknown Resort"
REQUESTED_STAY_KEYS = ["resort_id", "resort_name", "check_in", "check_out"]


def _any_non_integer(values: Column) -> Column:
    return exists(
        values, lambda value: value.isNotNull() & parse_integer(value).isNull()
    )


def _validation_status(document: Column, json_text: Column) -> Column:
    response = document["api_response"]
    resorts = response["resorts"]
    offerings = flatten_arrays(resorts["resortOfferings"])
    units = flatten_arrays(offerings["accomdationClasses"])
    days = flatten_arrays(units["calendarDays"])
    offers = flatten_arrays(days["inventoryOfferings"])
    points = concat(
        units["totalPointsBeforeDiscount"], units["totalPointsAfterDiscount"]
    )

    null_checks = array(
        *(exists(level, isnull) for level in (resorts, offerings, units, days, offers))
    )
    # A struct cannot distinguish {} from an object with only unknown fields. Only files without resorts are reparsed.
    response_fields = from_json(json_text, "api_response MAP<STRING, STRING>")[
        "api_response"
    ]
    return (
        when(document.isNull() | array_contains(null_checks, True), UNREADABLE)
        .when(
            response.isNull() | (resorts.isNull() & (size(response_fields) == 0)),
            FAILED,
        )
        .when(resorts.isNull() | (size(resorts) == 0), NO_RESORTS)
        .when(_any_non_integer(offers["availableCount"]), BAD_COUNT)
        .when(_any_non_integer(points), BAD_POINTS)
        .otherwise(OK)
    )


def parse_captures(files: DataFrame) -> DataFrame:
    """Parse each file into one row with its raw JSON, validation status, request fields and returned ``resorts``."""
    json_text = col("json_text")
    document = col("document")
    request = document["request_info"]
    parsed = with_column_evaluated_once(
        files, "document", parse_json_object(json_text, CAPTURE_DOCUMENT_SCHEMA)
    )
    return with_column_evaluated_once(
        parsed, "verdict", _validation_status(document, json_text)
    ).select(
        "file_name",
        "verdict",
        parse_integer(request["resort_id"]).alias("resort_id"),
        request["product_id"].alias("requested_product_id"),
        parse_iso_date(request["check_in"]).alias("check_in"),
        parse_iso_date(request["check_out"]).alias("check_out"),
        parse_iso_time(request["fetch_timestamp"]).alias("fetch_timestamp"),
        document["api_response"]["resorts"].alias("resorts"),
        "json_text",
    )


def select_capture_statuses(captures: DataFrame) -> DataFrame:
    """Return each file's validation status and request fields, without the payload."""
    return captures.drop("resorts", "json_text")


def filter_invalid_captures(captures: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their validation status and raw JSON."""
    invalid_captures = captures.filter(col("verdict").isin(QUARANTINE_STATUSES))
    return invalid_captures.select("file_name", "verdict", "json_text")


def drop_unquarantined_text(captures: DataFrame) -> DataFrame:
    """Keep the raw JSON only for quarantined files, to reduce the storage size of parsed captures."""
    is_invalid = col("verdict").isin(QUARANTINE_STATUSES)
    return captures.withColumn("json_text", when(is_invalid, col("json_text")))


def offered_units() -> Column:
    """Return a parsed capture's units as an array in document order, or null unless its status is ``OK``."""
    requested_id = coalesce_text(col("requested_product_id"))

    def build_unit(resort: Column, offering: Column, unit: Column) -> Column:
        offered_id = coalesce_text(resort["productId"])
        return struct(
            coalesce_text(resort["name"], UNKNOWN_RESORT).alias("resort_name"),
            coalesce_text(offering["offeringName"]).alias("offering_name"),
            coalesce_text(unit["unitType"]).alias("unit_type"),
            coalesce_text(unit["unitName"]).alias("unit_name"),
            offered_id.alias("product_id"),
            coalesce_zero(parse_integer(unit["totalPointsBeforeDiscount"])).alias(
                "original_points"
            ),
            coalesce_zero(parse_integer(unit["totalPointsAfterDiscount"])).alias(
                "current_points"
            ),
            min_units_for_stay(unit["calendarDays"]).alias("available_count"),
            (
                (offered_id != "") & (requested_id != "") & (offered_id != requested_id)
            ).alias("is_substitute"),
        )

    def extract_resort_units(resort: Column) -> Column:
        def extract_offering_units(offering: Column) -> Column:
            return transform(
                offering["accomdationClasses"],
                lambda unit: build_unit(resort, offering, unit),
            )

        return flatten_arrays(
            transform(resort["resortOfferings"], extract_offering_units)
        )

    return when(
        col("verdict") == OK, flatten_arrays(transform("resorts", extract_resort_units))
    )


def explode_units(captures: DataFrame) -> DataFrame:
    """Return one row per offered unit, with its position in the file and the request fields."""
    request_cols = [
        "resort_id",
        "requested_product_id",
        "check_in",
        "check_out",
        "fetch_timestamp",
    ]
    exploded = captures.select(
        "file_name", *request_cols, posexplode(offered_units()).alias("index", "unit")
    )
    return exploded.select(
        "file_name",
        (col("index").cast("long") + 1).alias("unit_no"),
        *request_cols,
        "unit.*"
    )


def unit_offers(captures: DataFrame, run_time: datetime) -> DataFrame:
    """Build the published unit table with each unit's price, discount and availability for the whole stay.

    ``resort_id`` comes from the request, while the resort name and product come from the vendor's response.
    """
    original_points = col("original_points")
    current_points = col("current_points")
    return explode_units(captures).select(
        "file_name",
        "unit_no",
        "resort_id",
        "check_in",
        "check_out",
        "resort_name",
        "offering_name",
        "unit_type",
        "unit_name",
        "product_id",
        "original_points",
        "current_points",
        "available_count",
        try_subtract(original_points, current_points).alias("savings"),
        discount_percentage(original_points, current_points).alias(
            "discount_percentage"
        ),
        "is_substitute",
        timestamp_ntz_literal(run_time).alias("extraction_date"),
        "fetch_timestamp",
    )


def consumer_type_availability(captures: DataFrame) -> DataFrame:
    """Compute whole-stay availability for each unit and consumer type.

    A unit's ``available_count`` uses each day's largest offer across all consumer types. ``needs_mixing`` is true
    when that count is positive but no single consumer type can book the whole stay.
    """
    days = col("unit.calendarDays.inventoryOfferings")
    types = array_distinct(
        transform(
            flatten_arrays(days)["consumerType"], lambda name: coalesce_text(name)
        )
    )

    def daily_counts(name: Column) -> Column:
        counts = transform(
            days,
            lambda day: max_offer_units(
                F.filter(day, lambda offer: coalesce_text(offer.consumerType) == name)
            ),
        )
        return struct(name.alias("consumer_type"), counts.alias("counts"))

    units = flatten_arrays(
        flatten_arrays(col("resorts.resortOfferings"))["accomdationClasses"]
    )
    exploded = captures.filter(col("verdict") == OK).select(
        "file_name", posexplode(units).alias("index", "unit")
    )
    return (
        with_column_evaluated_once(exploded, "types", transform(types, daily_counts))
        .withColumn("available_count", min_units_for_stay(col("unit.calendarDays")))
        .withColumn(
            "is_bookable", exists("types", lambda entry: array_min(entry.counts) > 0)
        )
        .select("*", inline("types"))
        .select(
            "file_name",
            (col("index").cast("long") + 1).alias("unit_no"),
            "consumer_type",
            "available_count",
            array_min("counts").alias("bookable"),
            size(F.filter("counts", lambda count: count == 0))
            .cast("long")
            .alias("short_days"),
            ((col("available_count") > 0) & ~col("is_bookable")).alias("needs_mixing"),
        )
    )


def explode_daily_offers(captures: DataFrame) -> DataFrame:
    """Return one row per unit, night and consumer type. Prices are unused, so ``BAD_POINTS`` files are included."""
    return (
        captures.filter(col("verdict").isin(OK, BAD_POINTS))
        .withColumn("resort", explode("resorts"))
        .withColumn("resort_name", coalesce_text(col("resort.name"), UNKNOWN_RESORT))
        .withColumn("product_id", col("resort.productId"))
        .withColumn(
            "unit",
            explode(flatten_arrays(col("resort.resortOfferings.accomdationClasses"))),
        )
        .withColumns(
            {
                "unit_type": col("unit.unitType"),
                "unit_name": coalesce_text(col("unit.unitName")),
            }
        )
        .withColumn("day", explode("unit.calendarDays"))
        .withColumn("stay_date", parse_iso_date(col("day.date")))
        .withColumn("offer", explode("day.inventoryOfferings"))
        .select(
            "file_name",
            "resort_id",
            "check_in",
            "check_out",
            "fetch_timestamp",
            "resort_name",
            "product_id",
            "stay_date",
            "unit_type",
            "unit_name",
            coalesce_text(col("offer.consumerType")).alias("consumer_type"),
            coalesce_zero(parse_integer(col("offer.availableCount"))).alias(
                "available_count"
            ),
        )
    )


def daily_offers(captures: DataFrame) -> DataFrame:
    """Return the published columns of ``explode_daily_offers``."""
    return explode_daily_offers(captures).drop(
        "fetch_timestamp", "product_id", "unit_type"
    )


def extraction_totals(captures: DataFrame) -> DataFrame:
    """Return a single row with counts of files processed and units found."""
    return captures.select(
        clamp_non_negative(size(offered_units())).alias("units")
    ).agg(
        F.count("*").alias("files_processed"),
        count_if(col("units") > 0).alias("files_with_units"),
        coalesce_zero(F.sum("units")).alias("units_found"),
    )


def capture_stay_summary(units: DataFrame) -> DataFrame:
    """Summarize each requested stay: available units, unit types in order of first appearance, and price range.

    Offers are pre-aggregated by unit type to keep the collected list small for frequently captured stays.
    """
    type_stats = units.groupBy(*REQUESTED_STAY_KEYS, "unit_type").agg(
        F.min(struct("file_name", "unit_no")).alias("first_seen"),
        try_sum("available_count").alias("units"),
        F.min("current_points").alias("cheapest"),
        F.max("current_points").alias("dearest"),
        F.count("*").alias("options"),
    )
    ordered_types = sort_array(collect_list(struct("first_seen", "unit_type")))[
        "unit_type"
    ]
    return type_stats.groupBy(*REQUESTED_STAY_KEYS).agg(
        try_sum("units").alias("total_available_units"),
        array_join(ordered_types, ", ").alias("unit_types_available"),
        F.min("cheapest").alias("min_points_required"),
        F.max("dearest").alias("max_points_required"),
        F.sum("options").alias("accommodation_options"),
    )


def top_stays(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` requested stays by total available units."""
    sort_keys = [
        desc("total_available_units"),
        *map(asc_nulls_last, REQUESTED_STAY_KEYS),
    ]
    return top_rows(summary, sort_keys, limit).select(
        "place",
        "resort_name",
        "check_in",
        "check_out",
        "total_available_units",
        "accommodation_options",
    )
