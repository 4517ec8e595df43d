"""Extract and validate open orders, with their requested units and stay nights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from stayfill.functions.beds import BED_FLAGS, bed_type
from stayfill.functions.dates import nights_between
from stayfill.operators.ordering import with_previous
from stayfill.operators.tables import all_not_null, join_lookup
from stayfill.schemas import STAY_KEY


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Return one lookup table from the order database, with the columns ``<name>_id`` and ``<name>``."""
    return code_lists.filter(col("list_name") == name).select(
        col("code_id").alias(f"{name}_id"), col("code_name").alias(name)
    )


def orders_in_status(orders: DataFrame, status_id: int) -> DataFrame:
    """Filter orders by their current status."""
    return orders.filter(col("status_id") == status_id)


def vendor_resorts(
    resorts: DataFrame, code_lists: DataFrame, vendor_id: int
) -> DataFrame:
    """Return a vendor's resorts with resort and vendor names. The vendor must exist in the code list."""
    return (
        resorts.filter(col("vendor_id") == vendor_id)
        .join(code_list(code_lists, "vendor"), "vendor_id")
        .withColumnRenamed("resort_name", "resort")
    )


def listing_units(
    mappings: DataFrame, resorts: DataFrame, code_lists: DataFrame, vendor_id: int
) -> DataFrame:
    """Return the distinct units mapped to each listing at the vendor's resorts, enriched with lookup names."""
    return (
        mappings.distinct()
        .join(vendor_resorts(resorts, code_lists, vendor_id), "resort_id")
        .join(code_list(code_lists, "property_type"), "property_type_id")
        .join(code_list(code_lists, "room_type"), "room_type_id")
    )


def open_orders(
    orders: DataFrame, units: DataFrame, code_lists: DataFrame, status_id: int
) -> DataFrame:
    """Build the order extract: one row per open order and unit of its listing, from ``listing_units``.

    Order ids are unique and the units are distinct, so the large joined table needs no deduplication.
    """
    return (
        orders_in_status(orders, status_id)
        .join(code_list(code_lists, "source"), "source_id", "left_semi")
        .join(code_list(code_lists, "status"), "status_id")
        .join(units, "property_ref")
        .select(
            "order_id",
            col("created_on").alias("dated"),
            "resort_id",
            "resort",
            "vendor_id",
            "vendor",
            "arrival",
            "departure",
            "property_type",
            "property_type_id",
            "room_type",
            "room_type_id",
            *BED_FLAGS,
            "status",
        )
    )


def orders_per_resort(extract: DataFrame) -> DataFrame:
    """Count extract rows per resort, excluding resorts with a null name."""
    with_resort_name = extract.filter(col("resort").isNotNull())
    return with_resort_name.groupBy("resort_id", "resort").agg(
        count("*").alias("order_count")
    )


def _invalid_date_reason() -> Column:
    arrival = col("arrival")
    departure = col("departure")
    return (
        when(arrival.isNull() | departure.isNull(), "missing_date")
        .when(departure == arrival, "zero_nights")
        .when(departure < arrival, "reversed")
    )


def valid_stays(orders: DataFrame) -> DataFrame:
    """Keep orders whose dates span at least one night."""
    return orders.filter(col("departure") > col("arrival"))


def invalid_stays(orders: DataFrame) -> DataFrame:
    """Return the orders that ``valid_stays`` rejects, each with its ``reason``."""
    return orders.withColumn("reason", _invalid_date_reason()).filter(
        col("reason").isNotNull()
    )


def skipped_stays(extract: DataFrame) -> DataFrame:
    """Return the extract rows excluded from matching because of invalid dates."""
    return invalid_stays(extract).select(
        "order_id", "resort_id", "arrival", "departure", "reason"
    )


def explode_stay_nights(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per ``stay_date``. Orders with no nights are dropped."""
    nights = nights_between(col("arrival"), col("departure"))
    return orders.select("*", explode(nights).alias("stay_date"))


def open_stays(extract: DataFrame) -> DataFrame:
    """Return one row per order and requested inventory pool, deduplicated across room types."""
    return (
        valid_stays(extract)
        .withColumn("bed_type", bed_type())
        .filter(col("bed_type").isNotNull())
        .select(*STAY_KEY, "dated", "arrival", "departure")
        .distinct()
    )


def demand_from_orders(extract: DataFrame) -> DataFrame:
    """Aggregate open stays by resort and dates into the demand export schema, counting one unit per order."""
    return (
        valid_stays(extract)
        .groupBy("resort_id", "resort", "arrival", "departure")
        .agg(count_distinct("order_id").alias("min_units"))
        .withColumns(
            {name: col(name).cast("string") for name in ("arrival", "departure")}
        )
    )


def find_duplicate_orders(orders: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Find orders created at most ``within_seconds`` after another with the same source, listing and dates."""
    duplicate_keys = ["property_ref", "source_id", "arrival", "departure"]
    complete_orders = orders.filter(all_not_null([*duplicate_keys, "created_on"]))
    return (
        with_previous(
            complete_orders, [], ["created_on", "order_id"], within=duplicate_keys
        )
        .select(
            "order_id",
            col("previous.order_id").alias("repeats_order_id"),
            *duplicate_keys,
            (col("created_on") - col("previous.created_on"))
            .cast("long")
            .alias("seconds_apart"),
        )
        .filter(col("seconds_apart") <= within_seconds)
    )


def _flag_known_codes(
    df: DataFrame, code_lists: DataFrame, *list_names: str
) -> DataFrame:
    """Add a ``known_<name>`` flag per code list: true if the row's id is in the list, otherwise null."""
    for name in list_names:
        known_ids = code_list(code_lists, name).select(
            f"{name}_id", lit(True).alias(f"known_{name}")
        )
        df = df.join(known_ids, f"{name}_id", "left")
    return df


def order_drop_audit(
    orders: DataFrame,
    mappings: DataFrame,
    resorts: DataFrame,
    code_lists: DataFrame,
    vendor_id: int,
) -> DataFrame:
    """Return the first failed check for each order dropped from the per-order report.

    A mapping check fails when none of the listing's mappings passes both it and all earlier checks. These are
    aggregated per listing before the join, so orders never fan out across their mappings.
    """
    has_unit = col("known_property_type") & col("known_room_type")
    has_resort = has_unit & col("known_resort")
    has_vendor = has_resort & col("known_vendor") & (col("vendor_id") == vendor_id)
    has_bed = has_vendor & bed_type().isNotNull()
    resort_mappings = mappings.join(
        resorts.withColumn("known_resort", lit(True)), "resort_id", "left"
    )
    listings = (
        _flag_known_codes(
            resort_mappings, code_lists, "property_type", "room_type", "vendor"
        )
        .groupBy("property_ref")
        .agg(
            count("*").alias("mappings"),
            bool_or(has_unit).alias("has_unit"),
            bool_or(has_resort).alias("has_resort"),
            bool_or(has_vendor).alias("has_vendor"),
            bool_or(has_bed).alias("has_bed"),
            bool_or(has_bed & col("resort_name").isNotNull()).alias("has_name"),
        )
    )
    checks = {
        "no_mapping": col("mappings") > 0,
        "unknown_order_code": col("known_source") & col("known_status"),
        "unknown_unit_code": col("has_unit"),
        "unknown_resort": col("has_resort"),
        "other_vendor": col("has_vendor"),
        "bad_dates": _invalid_date_reason().isNull(),
        "no_bed_type": col("has_bed"),
        "no_resort_name": col("has_name"),
    }
    reason = coalesce(
        *(when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
    return (
        join_lookup(
            _flag_known_codes(orders, code_lists, "source", "status"),
            listings,
            ["property_ref"],
        )
        .select(
            "order_id",
            reason.alias("reason"),
            coalesce("mappings", lit(0)).alias("mappings"),
        )
        .filter(col("reason").isNotNull())
    )
