"""Match orders to supply to compute each order's nightly and minimum availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stayfill.functions.beds import bed_type
from stayfill.functions.labels import clean_property_type
from stayfill.operators.orders import explode_stay_nights
from stayfill.operators.supply import with_free_units
from stayfill.operators.tables import all_not_null


def nightly_availability(extract: DataFrame, supply: DataFrame) -> DataFrame:
    """Return the available units for each extract row and night. Orders do not consume supply.

    Exploding stays into nights turns the date-range join into an equi-join.
    """
    nights = explode_stay_nights(extract.withColumn("bed_type", bed_type()))
    return with_free_units(nights, supply, "available_count").select(
        "order_id",
        "resort_id",
        "resort",
        "property_type_id",
        "room_type_id",
        "bed_type",
        "stay_date",
        "arrival",
        "departure",
        "available_count",
        "status",
    )


def aggregate_stay_metrics(nights: DataFrame) -> DataFrame:
    """Aggregate nights to one row per order, resort and bed type. All summaries can be derived from this grain."""
    units = col("available_count")
    return nights.groupBy(
        "order_id", "resort_id", "resort", "bed_type", "arrival", "departure"
    ).agg(
        count("*").alias("nights"),
        count_if(units == 0).alias("zero_nights"),
        F.sum(units).alias("units"),
        F.min(units).alias("least_units"),
        F.max(units).alias("most_units"),
    )


def reportable_nights(nights: DataFrame) -> DataFrame:
    """Keep nights or stays with a non-null resort name and bed type, which reports group by."""
    return nights.filter(all_not_null(["resort", "bed_type"]))


def attach_order_details(df: DataFrame, extract: DataFrame) -> DataFrame:
    """Join each row to every distinct combination of room type, property type and vendor for its order."""
    details = extract.select(
        "order_id",
        "room_type",
        clean_property_type(col("property_type")).alias("property_type"),
        "vendor",
    )
    return df.join(details.distinct(), "order_id")


def minimum_availability_per_order(
    nights: DataFrame, extract: DataFrame, units: str = "available_count"
) -> DataFrame:
    """Return the minimum of ``units`` over each order's nights. If it is positive, the whole stay can be filled."""
    min_availability = (
        reportable_nights(nights)
        .groupBy("order_id", "resort", "bed_type", "arrival", "departure")
        .agg(F.min(units).alias("min_available"))
    )
    return attach_order_details(min_availability, extract)
