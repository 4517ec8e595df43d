"""Data quality checks for the scraper: faulty runs, missed resorts and mismatches with vendor counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    when,
)

from stayfill.functions.beds import BED_FLAGS, bed_type, bed_type_of_unit
from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.inventory import (
    RUN_KEYS,
    RUN_SOURCE_COLUMNS,
    live_inventory,
    scraped_between,
    with_scrape_date,
)
from stayfill.operators.supply import ANY_BED, PROPERTY_KEYS, listed_units
from stayfill.operators.tables import all_not_null, join_lookup
from stayfill.runtime import checkpoint


def rows_missing_run_keys(inventory: DataFrame) -> DataFrame:
    """Return inventory rows with a null resort, creation time or run number."""
    return inventory.filter(~all_not_null(RUN_SOURCE_COLUMNS))


def scrape_run_audit(inventory: DataFrame) -> DataFrame:
    """Compute quality metrics per run. Runs with under half the previous run's nights are flagged ``cut_short``."""
    rows = with_scrape_date(inventory.filter(all_not_null(RUN_SOURCE_COLUMNS)))
    metrics = rows.groupBy(*RUN_KEYS).agg(
        count("*").alias("records"),
        count_if(coalesce("is_deleted", lit(True))).alias("not_live"),
        count_if(~all_not_null(BED_FLAGS)).alias("null_flags"),
        count_if(coalesce(col("available_count") < 0, lit(True))).alias("bad_counts"),
        count_distinct("stay_date").alias("nights"),
    )
    distinct_counts = (
        rows.distinct().groupBy(*RUN_KEYS).agg(count("*").alias("distinct_rows"))
    )
    # The window holds one row per run, regardless of the resort's inventory row count.
    run_window = Window.partitionBy("resort_id").orderBy("scrape_date", "run_count")
    return (
        metrics.join(distinct_counts, RUN_KEYS)
        .withColumn("previous_nights", lag("nights").over(run_window))
        .select(
            *RUN_KEYS,
            "records",
            "not_live",
            (col("records") - col("distinct_rows")).alias("repeated"),
            "null_flags",
            "bad_counts",
            "nights",
            "previous_nights",
            coalesce(col("nights") * 2 < col("previous_nights"), lit(False)).alias(
                "cut_short"
            ),
        )
    )


def stale_resorts(extract: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    """Return resorts with open orders but no live run on ``as_of``. Missing data makes those orders appear sold out."""
    demand = extract.groupBy("resort_id", "resort").agg(
        count_distinct("order_id").alias("open_orders")
    )
    latest_scrapes = (
        live_inventory(scraped_between(inventory, None, as_of))
        .groupBy("resort_id")
        .agg(F.max("creation_date").alias("last_scraped"))
    )
    return (
        demand.join(latest_scrapes, "resort_id", "left")
        .withColumn(
            "days_stale",
            datediff(lit(as_of), col("last_scraped").cast("date")).cast("long"),
        )
        .filter(~col("days_stale").eqNullSafe(0))
    )


def listing_mapping_audit(
    mappings: DataFrame, inventory: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return listings mapped to a unit type never seen in live inventory, with their order counts.

    These orders always appear sold out. Here a null bed flag does not count as a match for that bed type.
    """
    bed_types = array_compact(
        array(*(when(bool_or(flag), name) for flag, name in BED_FLAGS.items()))
    )
    seen = checkpoint(
        inventory.filter(~col("is_deleted"))
        .groupBy(*PROPERTY_KEYS)
        .agg(bed_types.alias("sizes"))
    )
    resorts = seen.select("resort_id", lit(True).alias("resort_seen")).distinct()
    listing_keys = ["property_ref", *PROPERTY_KEYS]
    units = (
        mappings.filter(all_not_null(listing_keys))
        .select(*listing_keys, bed_type().alias("bed_type"))
        .distinct()
    )
    reason = (
        when(isnull("resort_seen"), "resort_never_seen")
        .when(isnull("sizes"), "property_type_never_seen")
        .when(~array_contains("sizes", col("bed_type")), "bed_type_never_seen")
    )
    unmatched = (
        join_lookup(join_lookup(units, resorts, ["resort_id"]), seen, PROPERTY_KEYS)
        .select(
            *units.columns,
            reason.alias("reason"),
            concat_ws(", ", "sizes").alias("seen_bed_types"),
        )
        .filter(col("reason").isNotNull())
    )
    demand = orders.groupBy("property_ref").agg(count("*").alias("open_orders"))
    return join_lookup(unmatched, demand, ["property_ref"]).withColumn(
        "open_orders", coalesce_zero(col("open_orders"))
    )


def capture_inventory_reconciliation(
    daily_offers: DataFrame, mapping: DataFrame, supply: DataFrame
) -> DataFrame:
    """Reconcile vendor offers from ``explode_daily_offers`` with the same day's ``daily_supply``, per resort."""
    night_keys = ["as_of", "bed_type", "stay_date"]
    vendor_counts = (
        daily_offers.withColumn("as_of", col("fetch_timestamp").cast("date"))
        .withColumn("bed_type", bed_type_of_unit(col("unit_type")))
        .filter(all_not_null(night_keys))
        .groupBy("product_id", *night_keys)
        .agg(F.max("available_count").alias("shown"))
        .join(mapping, "product_id")
    )
    vendor_available = col("shown") > 0
    scrape_available = col("scraped") > 0
    join_keys = ["resort_id", "as_of", "stay_date"]
    # Every vendor row has a specific bed type, so the any-bed totals are not needed in the join.
    supply = supply.withColumn(ANY_BED, lit(None))
    # Repartition before aggregating to keep the aggregation's memory use out of the join tasks.
    return (
        join_lookup(vendor_counts, supply, join_keys, "inner")
        .select("resort_id", *night_keys, "shown", listed_units().alias("units"))
        .filter(col("units").isNotNull())
        .repartition(*join_keys)
        .groupBy("resort_id", *night_keys, "shown")
        .agg(F.sum("units").alias("scraped"))
        .groupBy("resort_id")
        .agg(
            count("*").alias("compared"),
            count_if(vendor_available & scrape_available).alias("both_open"),
            count_if(~vendor_available & ~scrape_available).alias("both_closed"),
            count_if(~vendor_available & scrape_available).alias("scrape_only_open"),
            count_if(vendor_available & ~scrape_available).alias("vendor_only_open"),
            avg(F.abs(col("shown").cast("double") - col("scraped"))).alias(
                "mean_abs_gap"
            ),
        )
    )
