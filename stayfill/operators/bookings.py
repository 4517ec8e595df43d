"""Join orders to their bookings and compute conversion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from stayfill.functions.dates import week_start


def orders_with_bookings(
    orders: DataFrame, links: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Left join orders to their booking links. ``booking_id`` is null for orphaned links.

    Linked and unlinked orders are computed separately because Spark cannot split a skewed key on the nullable side
    of an outer join, and one order may account for a large share of the links.
    """
    resolved_links = links.withColumnRenamed("booking_id", "linked_booking_id").join(
        bookings, col("linked_booking_id") == col("booking_id"), "left"
    )
    statuses = orders.select("order_id", "status_id")
    unlinked = statuses.join(
        links.select("order_id").distinct(), "order_id", "left_anti"
    )
    return statuses.join(resolved_links, "order_id").unionByName(
        unlinked, allowMissingColumns=True
    )


def filter_valid_links(links: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return links that reference an existing booking."""
    return links.join(bookings, "booking_id", "left_semi")


def with_booked_flag(
    orders: DataFrame, links: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Add a ``booked`` flag indicating whether the order is linked to an existing booking."""
    booked = (
        filter_valid_links(links, bookings)
        .select("order_id", lit(True).alias("booked"))
        .distinct()
    )
    return orders.join(booked, "order_id", "left").withColumn(
        "booked", col("booked").isNotNull()
    )


def booking_conversion(
    orders: DataFrame, links: DataFrame, bookings: DataFrame, status_id: int
) -> DataFrame:
    """Compute order, open order and booking counts and the conversion rate by source and order week.

    Order rows and link rows are unioned rather than joined, so only bookings need a distinct count.
    """
    group_keys = ["source_id", "order_week"]
    orders_with_week = orders.withColumn("order_week", week_start(col("created_on")))
    order_rows = with_booked_flag(orders_with_week, links, bookings).select(
        *group_keys, "status_id", "booked"
    )
    link_rows = orders_with_week.join(
        filter_valid_links(links, bookings), "order_id"
    ).select(*group_keys, "booking_id")
    return (
        order_rows.unionByName(link_rows, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("booked").alias("orders"),
            count_if(col("status_id") == status_id).alias("open_orders"),
            count_if("booked").alias("booked_orders"),
            count_distinct("booking_id").alias("unique_bookings"),
        )
        .withColumn("conversion_rate", col("booked_orders") / col("orders"))
    )
