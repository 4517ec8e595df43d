"""Vendor offers over time: current offers, price and stock changes, and substitutions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    try_add,
    when,
)

from stayfill.functions.beds import BED_TYPES, bedroom_count, bed_type_of_unit
from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.captures import ANSWERED_STATUSES, offered_units
from stayfill.operators.graphs import nearest_targets
from stayfill.operators.ordering import with_previous
from stayfill.operators.requests import multi_unit_demand, resolve_demand
from stayfill.operators.tables import all_not_null, join_lookup
from stayfill.schemas import REQUEST_KEY, STAY_KEY

# Chronological sort keys for captures, with the file name as a tiebreaker.
CAPTURE_ORDER = ["fetch_timestamp", "file_name"]


def filter_valid_responses(captures: DataFrame) -> DataFrame:
    """Keep valid responses with a non-null request key and timestamp: one row per file, with an ``offers`` array."""
    is_valid = col("verdict").isin(ANSWERED_STATUSES) & all_not_null(
        [*REQUEST_KEY, "fetch_timestamp"]
    )
    return captures.filter(is_valid).select(
        *REQUEST_KEY, *CAPTURE_ORDER, offered_units().alias("offers")
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per request, even if it has no offers, since it supersedes earlier offers."""
    latest = max_by(struct(*CAPTURE_ORDER, "offers"), struct(*CAPTURE_ORDER))
    return (
        responses.groupBy(*REQUEST_KEY)
        .agg(latest.alias("newest"))
        .select(*REQUEST_KEY, "newest.*")
    )


def explode_offers(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per offered unit."""
    return responses.select("*", posexplode("offers").alias("index", "offer")).select(
        *REQUEST_KEY,
        (col("index").cast("long") + 1).alias("unit_no"),
        "file_name",
        "fetch_timestamp",
        "offer.product_id",
        "offer.unit_type",
        "offer.unit_name",
        "offer.current_points",
        "offer.available_count",
        "offer.is_substitute",
    )


def cheapest_offer_per_demand(
    demand: DataFrame, mapping: DataFrame, offers: DataFrame
) -> DataFrame:
    """For each multi-unit demand, find the cheapest of the current ``offers`` at its resort with enough units."""
    demand_keys = ["resort_id", "check_in", "check_out", "min_units"]
    valid_demand = (
        resolve_demand(multi_unit_demand(demand), mapping)
        .filter(col("reason").isNull())
        .select(*demand_keys, col("product_id").alias("requested_product_id"))
        .distinct()
    )
    priced_offers = offers.filter(
        ~col("is_substitute") & (col("current_points") > 0)
    ).select(
        *REQUEST_KEY,
        "available_count",
        struct("current_points", "unit_no", "unit_name").alias("offer"),
    )
    # A request's current offers all come from one file, so the join fan-out is small.
    eligible_offer = when(col("available_count") >= col("min_units"), col("offer"))
    return (
        join_lookup(valid_demand, priced_offers, REQUEST_KEY)
        .groupBy(*demand_keys)
        .agg(
            count(eligible_offer).alias("fitting_offers"),
            F.min(eligible_offer).alias("choice"),
        )
        .select(
            *demand_keys, "fitting_offers", "choice.unit_name", "choice.current_points"
        )
    )


def vendor_fallback_offers(
    bottlenecks: DataFrame, mapping: DataFrame, offers: DataFrame
) -> DataFrame:
    """Select the best of the current ``offers`` for each stay that the inventory cannot fill.

    The offered unit must be at least the stay's size. Offers at the requested resort rank ahead of
    substitutes, then by lowest price. Ranking runs once per request and bed type rather than per stay.
    """
    offered_bed_type = bed_type_of_unit(col("unit_type"))
    compatible_bed_types = F.slice(
        lit(BED_TYPES), 1, bedroom_count(offered_bed_type) + 1
    )
    rank_keys = ["is_substitute", "current_points", "unit_no"]
    offer = struct(
        *rank_keys,
        "product_id",
        "unit_type",
        "unit_name",
        "available_count",
        "fetch_timestamp",
    )
    best_offers = (
        offers.filter((col("available_count") > 0) & (col("current_points") > 0))
        .withColumn("bed_type", explode(compatible_bed_types))
        .groupBy(*REQUEST_KEY, "bed_type")
        .agg(F.min(offer).alias("offer"))
    )
    unfilled_stays = join_lookup(
        bottlenecks.filter(col("min_available") <= 0), mapping, ["resort_id"], "inner"
    )
    requests = unfilled_stays.withColumnsRenamed(
        dict(zip(["product_id", "arrival", "departure"], REQUEST_KEY))
    )
    return (
        join_lookup(requests, best_offers, [*REQUEST_KEY, "bed_type"], "inner")
        .select(*STAY_KEY, "offer.*")
        .drop("unit_no")
    )


def offer_price_changes(units: DataFrame) -> DataFrame:
    """Return each change in a unit's lowest price between consecutive captures of a stay."""
    series_keys = ["product_id", "check_in", "check_out", "unit_name"]
    prices = (
        units.filter((col("current_points") > 0) & (col("product_id") != ""))
        .filter(all_not_null(["check_in", "check_out", "fetch_timestamp"]))
        .groupBy(*series_keys, *CAPTURE_ORDER)
        .agg(F.min("current_points").alias("points"))
    )
    old_points = col("previous.points")
    new_points = col("points")
    return (
        with_previous(prices, ["points"], CAPTURE_ORDER, within=series_keys)
        .filter(new_points != old_points)
        .select(
            *series_keys,
            "file_name",
            "fetch_timestamp",
            old_points.alias("old_points"),
            new_points.alias("new_points"),
            ((new_points - old_points) / old_points * 100).alias("change_percent"),
        )
    )


def stock_levels(responses: DataFrame) -> DataFrame:
    """Sum the available ``units`` at the requested resort for each response."""
    direct_offers = F.filter("offers", lambda offer: ~offer["is_substitute"])
    total = aggregate(direct_offers["available_count"], lit(0).cast("long"), try_add)
    return responses.select(
        *REQUEST_KEY, *CAPTURE_ORDER, coalesce_zero(total).alias("units")
    )


def mark_restocks(levels: DataFrame) -> DataFrame:
    """Add ``last_sold_out``, the previous response's timestamp, where stock goes from zero to positive."""
    is_restocked = (col("units") > 0) & (col("previous.units") == 0)
    return with_previous(levels, ["units"], CAPTURE_ORDER, within=REQUEST_KEY).select(
        *levels.columns,
        when(is_restocked, col("previous.fetch_timestamp")).alias("last_sold_out"),
    )


def substitution_pairs(units: DataFrame) -> DataFrame:
    """Count the substitutes offered for each requested product, with their share of its responses with units."""
    pairs = (
        units.filter("is_substitute")
        .groupBy("requested_product_id", col("product_id").alias("offered_product_id"))
        .agg(count_distinct("file_name").alias("files"), count("*").alias("unit_rows"))
    )
    # Every file with units has exactly one row with unit_no 1, so this counts files.
    response_counts = units.groupBy("requested_product_id").agg(
        count_if(col("unit_no") == 1).alias("answers")
    )
    return (
        join_lookup(pairs, response_counts, ["requested_product_id"])
        .withColumn("share_of_answers", col("files") / col("answers"))
        .drop("answers")
    )


def nearest_available_substitute(units: DataFrame, as_of: date) -> DataFrame:
    """For each product unavailable on ``as_of``, find the nearest available one in the substitution graph."""
    edges = units.filter("is_substitute").select(
        col("requested_product_id").alias("node"), col("product_id").alias("neighbour")
    )
    is_available = (col("fetch_timestamp").cast("date") == as_of) & (
        col("available_count") > 0
    )
    available_products = units.filter(is_available).select(
        col("product_id").alias("target")
    )
    return nearest_targets(edges, available_products).toDF(
        "product_id", "open_product_id", "hops"
    )
