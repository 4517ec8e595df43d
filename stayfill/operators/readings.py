"""Line-level reconciliation of two readings of the same inventory.

The scraper delivers each run unvalidated and then reads it again. A few units may be sold or released in between,
but added or missing lines and widespread count changes indicate a faulty reading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from stayfill.functions.beds import BED_FLAGS
from stayfill.functions.numbers import clamp_non_negative, coalesce_zero
from stayfill.operators.inventory import RUN_KEYS
from stayfill.operators.tables import all_not_null

LINE_KEYS = ["property_type_id", "room_type_id", *BED_FLAGS, "stay_date"]

# Reconciliation tolerances: the fraction of missing or surplus rows, and the mean absolute unit difference per line.
MAX_ROW_DIFF = 0.02
MAX_UNIT_DIFF = 0.75


def align_readings(first: DataFrame, other: DataFrame) -> DataFrame:
    """Return each reading's ``rows`` and mean ``units`` per run and line, prefixing the second's with ``other_``.

    Uses a union and an aggregate instead of a join, so null keys match and duplicate lines cannot fan out.
    """
    columns = [
        *RUN_KEYS,
        *LINE_KEYS,
        clamp_non_negative(col("available_count")).alias("count"),
    ]
    combined = first.select(*columns, lit(True).alias("is_first")).union(
        other.select(*columns, lit(False))
    )

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        return [
            count_if(condition).alias(f"{prefix}rows"),
            avg(when(condition, col("count"))).alias(f"{prefix}units"),
        ]

    grouped = combined.filter(all_not_null(RUN_KEYS)).groupBy(*RUN_KEYS, *LINE_KEYS)
    return grouped.agg(
        *build_aggregates("", col("is_first")),
        *build_aggregates("other_", ~col("is_first")),
    )


def reconcile_readings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute missing rows, surplus rows and mean absolute unit difference for each run in the first reading.

    ``fault`` names the first failed check. ``is_faulty`` is null for runs without a second reading.
    """
    row_diff = col("rows") - col("other_rows")
    run_metrics = (
        align_readings(first, second)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("rows").alias("first_rows"),
            F.sum("other_rows").alias("second_rows"),
            F.sum(clamp_non_negative(-row_diff)).alias("missing_rows"),
            F.sum(clamp_non_negative(row_diff)).alias("surplus_rows"),
            coalesce_zero(avg(F.abs(col("units") - col("other_units")))).alias(
                "unit_gap"
            ),
        )
    )
    has_missing, has_surplus = (
        col(name) > MAX_ROW_DIFF * col("second_rows")
        for name in ("missing_rows", "surplus_rows")
    )
    fault = (
        when(has_missing & has_surplus, "rows_moved")
        .when(has_missing, "rows_missing")
        .when(has_surplus, "rows_repeated")
        .when(col("unit_gap") > MAX_UNIT_DIFF, "counts_wrong")
    )
    was_reread = col("second_rows") > 0
    fault_columns = {
        "fault": when(was_reread, fault),
        "is_faulty": when(was_reread, fault.isNotNull()),
    }
    return run_metrics.filter(col("first_rows") > 0).withColumns(fault_columns)
