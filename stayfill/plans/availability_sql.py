"""SQL equivalents of the order-to-inventory match and its availability reports."""

from stayfill.functions.labels import PLACEHOLDER_NAMES
from stayfill.plans.common_sql import UNNEST_STAY_NIGHTS, bed_type_flag, rounded
from stayfill.plans.inventory_sql import LATEST_INVENTORY_SNAPSHOT
from stayfill.plans.orders_sql import OPEN_ORDER_EXTRACT

_MEAN = rounded("avg(available_count)", 2)

ORDER_NIGHTS = f"""
SELECT *, {UNNEST_STAY_NIGHTS} AS stay_date,
       CASE WHEN studio THEN 'Studio' WHEN bed1 THEN 'Bed1' WHEN bed2 THEN 'Bed2' WHEN bed3 THEN 'Bed3'
            WHEN bed4 THEN 'Bed4' END AS bed_type
FROM (SELECT *, row_number() OVER () AS extract_row FROM ({OPEN_ORDER_EXTRACT}))
"""

NIGHTLY_AVAILABILITY = f"""
SELECT * EXCLUDE (extract_row)
FROM (
    SELECT extract_row, order_id, resort_id, resort, property_type_id, n.room_type_id, bed_type, stay_date,
           arrival, departure,
           coalesce(sum(line.available_count)
                    FILTER (bed_type IS NULL OR {bed_type_flag("bed_type", "line")} IS NOT FALSE), 0)::BIGINT
               AS available_count,
           status
    FROM ({ORDER_NIGHTS}) n
    LEFT JOIN ({LATEST_INVENTORY_SNAPSHOT}) line USING (resort_id, property_type_id, stay_date)
    GROUP BY ALL
)
"""

_NAMED_NIGHTS = f"({NIGHTLY_AVAILABILITY}) WHERE resort IS NOT NULL"
_REPORTABLE_NIGHTS = f"{_NAMED_NIGHTS} AND bed_type IS NOT NULL"

MINIMUM_AVAILABILITY_PER_ORDER = f"""
SELECT *
FROM (
    SELECT order_id, resort, bed_type, arrival, departure, min(available_count) AS min_available
    FROM {_REPORTABLE_NIGHTS} GROUP BY ALL
) JOIN (
    SELECT DISTINCT order_id, room_type,
           CASE WHEN e.property_type NOT IN {tuple(PLACEHOLDER_NAMES)} THEN e.property_type ELSE 'None' END
               AS property_type,
           vendor
    FROM ({OPEN_ORDER_EXTRACT}) e
) USING (order_id)
"""

NIGHTLY_TOTALS = f"""
SELECT count(*) AS records, count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT resort) AS unique_resorts, min(stay_date) AS earliest_date,
       max(stay_date) AS latest_date, {_MEAN} AS avg_available,
       coalesce(sum(available_count), 0)::BIGINT AS total_available,
       count(*) FILTER (available_count = 0) AS zero_records
FROM ({NIGHTLY_AVAILABILITY})
"""

NIGHTLY_REPORT_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY resort, bed_type, stay_date, order_id, available_count) AS place,
       resort, bed_type, stay_date, order_id, available_count
FROM ({NIGHTLY_AVAILABILITY}) QUALIFY place <= 15
"""

ORDER_AVAILABILITY_SUMMARY = f"""
SELECT order_id, resort, bed_type, sum(available_count)::BIGINT AS total_available, {_MEAN} AS avg_available,
       min(available_count) AS min_available, max(available_count) AS max_available, count(*) AS days_checked
FROM {_REPORTABLE_NIGHTS} GROUP BY ALL
"""

RESORT_BEDTYPE_SUMMARY = f"""
SELECT resort, bed_type, count(DISTINCT order_id) AS unique_orders, count(*) AS total_date_records,
       sum(available_count)::BIGINT AS total_available, {_MEAN} AS avg_available
FROM {_REPORTABLE_NIGHTS} GROUP BY ALL
"""

BED_TYPE_ANALYSIS = f"""
SELECT resort, bed_type, unique_orders, total_date_records AS total_records, total_available
FROM ({RESORT_BEDTYPE_SUMMARY})
"""

RESORT_SUMMARY = f"""
SELECT resort, count(DISTINCT order_id) AS unique_orders, count(DISTINCT bed_type) AS unique_bed_types,
       count(*) AS total_date_records, sum(available_count)::BIGINT AS total_available,
       {_MEAN} AS avg_available
FROM {_NAMED_NIGHTS} GROUP BY ALL
"""

RESORT_AVAILABILITY_ANALYSIS = f"""
SELECT resort_id, resort, sum(available_count)::BIGINT AS total_available, {_MEAN} AS avg_available,
       count(*) AS total_days, count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT bed_type) AS unique_bed_types
FROM {_NAMED_NIGHTS} GROUP BY ALL
"""

TOP_RESORTS_BY_AVAILABILITY = f"""
SELECT row_number() OVER (ORDER BY total_available DESC, resort, resort_id) AS place,
       resort, total_available, avg_available, unique_orders, unique_bed_types
FROM ({RESORT_AVAILABILITY_ANALYSIS}) QUALIFY place <= 10
"""

RESORT_MINIMUM_SUMMARY = f"""
SELECT resort, count(*) AS orders_count, {rounded("avg(min_available)", 2)} AS avg_min_available, vendor
FROM ({MINIMUM_AVAILABILITY_PER_ORDER}) GROUP BY ALL
"""

ORDER_RESULT_DISTRIBUTIONS = f"""
WITH per_order AS ({MINIMUM_AVAILABILITY_PER_ORDER})
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY orders DESC, label) AS place
FROM (
    SELECT 'property_type' AS dimension, property_type AS label, count(*) AS orders FROM per_order GROUP BY ALL
    UNION ALL
    SELECT 'vendor', vendor, count(*) FROM per_order WHERE vendor IS NOT NULL GROUP BY ALL
)
"""

PROBLEM_AND_FILLABLE_ORDERS = f"""
SELECT CASE WHEN min_available = 0 THEN 'problem' ELSE 'fillable' END AS shortlist,
       row_number() OVER (
           PARTITION BY min_available = 0
           ORDER BY resort, bed_type, min_available, arrival, departure, room_type, property_type, vendor
       ) AS place,
       * EXCLUDE (order_id)
FROM ({MINIMUM_AVAILABILITY_PER_ORDER}) WHERE min_available >= 0 QUALIFY place <= 10
"""

OVERALL_MINIMUM_AVAILABILITY = f"""
SELECT resort, bed_type, min(available_count) AS absolute_min_available,
       max(available_count) AS max_available, {_MEAN} AS avg_available, count(*) AS total_records,
       count(DISTINCT order_id) AS unique_orders, count(DISTINCT stay_date) AS unique_dates,
       min(stay_date) AS earliest_date, max(stay_date) AS latest_date,
       CASE WHEN absolute_min_available > 0 THEN 'Available' ELSE 'Not Available' END AS overall_status,
       CASE WHEN absolute_min_available = 0 THEN 'Critical' WHEN absolute_min_available <= 1 THEN 'High Risk'
            WHEN absolute_min_available <= 3 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level
FROM {_REPORTABLE_NIGHTS} GROUP BY resort, bed_type
"""

RESORT_OVERALL_MINIMUM_SUMMARY = f"""
SELECT resort, min(absolute_min_available) AS resort_min_of_mins,
       max(absolute_min_available) AS resort_max_min,
       {rounded("avg(absolute_min_available)", 2)} AS resort_avg_min, count(*) AS bed_type_count,
       sum(unique_orders)::BIGINT AS total_orders
FROM ({OVERALL_MINIMUM_AVAILABILITY}) GROUP BY resort
"""

RISK_DISTRIBUTION = f"""
SELECT risk_level, count(*) AS combinations,
       {rounded("count(*) / sum(count(*)) OVER () * 100", 1)} AS percent_of_total
FROM ({OVERALL_MINIMUM_AVAILABILITY}) GROUP BY risk_level
"""

SUCCESS_RATES = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS measured, count(*) AS total, count(*) FILTER ({min_col} > 0) AS available,
           count(*) FILTER ({min_col} = 0) AS not_available,
           {rounded("available / nullif(total, 0) * 100", 1)} AS success_percent
    FROM ({query})
    """
    for grain, query, min_col in [
        ("orders", MINIMUM_AVAILABILITY_PER_ORDER, "min_available"),
        ("combinations", OVERALL_MINIMUM_AVAILABILITY, "absolute_min_available"),
    ]
)

CRITICAL_COMBINATIONS = f"""
SELECT * EXCLUDE (total_records, earliest_date, latest_date)
FROM ({OVERALL_MINIMUM_AVAILABILITY}) WHERE absolute_min_available = 0
"""

BEST_COMBINATIONS = f"""
SELECT row_number() OVER (ORDER BY absolute_min_available DESC, resort, bed_type) AS place,
       * EXCLUDE (total_records, earliest_date, latest_date)
FROM ({OVERALL_MINIMUM_AVAILABILITY}) WHERE absolute_min_available > 0 QUALIFY place <= 10
"""


def _build_manifest_sql(label_col: str, reports: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS {label_col}, count(*) AS row_count, coalesce(sum({control_col}), 0)::BIGINT AS control_total
        FROM ({query}) HAVING EXISTS ({ORDER_NIGHTS})
        """ for name, query, control_col in reports)


SUMMARY_MANIFEST = _build_manifest_sql(
    "summary",
    [
        ("nightly_report_preview", NIGHTLY_REPORT_PREVIEW, "available_count"),
        ("resort_summary", RESORT_SUMMARY, "total_available"),
        ("top_resorts_by_availability", TOP_RESORTS_BY_AVAILABILITY, "total_available"),
        ("order_result_distributions", ORDER_RESULT_DISTRIBUTIONS, "orders"),
        ("problem_and_fillable_orders", PROBLEM_AND_FILLABLE_ORDERS, "min_available"),
        ("critical_combinations", CRITICAL_COMBINATIONS, "unique_orders"),
        ("best_combinations", BEST_COMBINATIONS, "absolute_min_available"),
    ],
)

REPORT_MANIFEST = _build_manifest_sql(
    "report",
    [
        ("nightly_availability", NIGHTLY_AVAILABILITY, "available_count"),
        ("order_availability_summary", ORDER_AVAILABILITY_SUMMARY, "total_available"),
        ("resort_bedtype_summary", RESORT_BEDTYPE_SUMMARY, "total_available"),
        (
            "resort_availability_analysis",
            RESORT_AVAILABILITY_ANALYSIS,
            "total_available",
        ),
        ("bed_type_analysis", BED_TYPE_ANALYSIS, "unique_orders"),
        (
            "minimum_availability_per_order",
            MINIMUM_AVAILABILITY_PER_ORDER,
            "min_available",
        ),
        ("resort_minimum_summary", RESORT_MINIMUM_SUMMARY, "orders_count"),
        (
            "overall_minimum_availability",
            OVERALL_MINIMUM_AVAILABILITY,
            "absolute_min_available",
        ),
        (
            "resort_overall_minimum_summary",
            RESORT_OVERALL_MINIMUM_SUMMARY,
            "total_orders",
        ),
    ],
)
