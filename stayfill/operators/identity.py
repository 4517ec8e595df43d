"""Entity resolution for resort ids that share vendor numbers in the id map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from stayfill.functions.vendor import vendor_number
from stayfill.operators.graphs import connected_components
from stayfill.operators.tables import join_lookup


def find_duplicate_resort_groups(id_map: DataFrame) -> DataFrame:
    """Assign each resort to a group of probable duplicates, with the group's resort and vendor number counts.

    Resorts that share a vendor number are connected to the smallest resort id rather than pairwise, so the
    edge count never exceeds the row count of the map.
    """
    vendor_numbers = (
        id_map.filter(col("resort_id").isNotNull())
        .select(
            col("resort_id").alias("node"),
            vendor_number(col("vendor_resort_id")).alias("number"),
        )
        .distinct()
    )
    min_resort_ids = vendor_numbers.groupBy("number").agg(
        F.min("node").alias("neighbour")
    )
    components = connected_components(
        join_lookup(vendor_numbers, min_resort_ids, ["number"], "inner").drop("number")
    )
    members = join_lookup(vendor_numbers, components, ["node"]).withColumn(
        "group_id", coalesce("group_id", "node")
    )
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("node").alias("group_resorts"),
        count_distinct("number").alias("group_numbers"),
    )
    resorts = members.select(col("node").alias("resort_id"), "group_id").distinct()
    return join_lookup(resorts, group_sizes, ["group_id"])
