"""SQL equivalents of the order and booking queries."""

from stayfill.plans.common_sql import UNNEST_STAY_NIGHTS, OPEN_STATUS, VENDOR

DATABASE_EXTRACT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_values
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {table})
    """
    for table in [
        "stay_orders",
        "property_mappings",
        "resorts",
        "code_lists",
        "inventory",
    ]
)

OPEN_ORDER_EXTRACT = f"""
SELECT DISTINCT o.order_id, o.created_on AS dated, m.resort_id, r.resort_name AS resort, r.vendor_id,
       v.code_name AS vendor, o.arrival, o.departure, p.code_name AS property_type, m.property_type_id,
       t.code_name AS room_type, m.room_type_id, m.studio, m.bed1, m.bed2, m.bed3, m.bed4,
       s.code_name AS status
FROM stay_orders o
JOIN property_mappings m ON m.property_ref = o.property_ref
JOIN resorts r ON r.resort_id = m.resort_id
JOIN code_lists v ON v.list_name = 'vendor' AND v.code_id = r.vendor_id
JOIN code_lists p ON p.list_name = 'property_type' AND p.code_id = m.property_type_id
JOIN code_lists t ON t.list_name = 'room_type' AND t.code_id = m.room_type_id
JOIN code_lists s ON s.list_name = 'status' AND s.code_id = o.status_id
JOIN code_lists c ON c.list_name = 'source' AND c.code_id = o.source_id
WHERE o.status_id = {OPEN_STATUS} AND r.vendor_id = {VENDOR}
"""

ORDERS_PER_RESORT = f"""
SELECT resort_id, resort, count(*) AS order_count
FROM ({OPEN_ORDER_EXTRACT}) WHERE resort IS NOT NULL GROUP BY ALL
"""

SKIPPED_STAYS = f"""
SELECT order_id, resort_id, arrival, departure,
       CASE WHEN arrival IS NULL OR departure IS NULL THEN 'missing_date'
            WHEN arrival = departure THEN 'zero_nights' ELSE 'reversed' END AS reason
FROM ({OPEN_ORDER_EXTRACT}) WHERE (departure > arrival) IS NOT TRUE
"""

DUPLICATE_ORDERS = f"""
SELECT o.order_id, earlier.order_id AS repeats_order_id, property_ref, source_id, arrival, departure,
       date_sub('second', earlier.created_on, o.created_on) AS seconds_apart
FROM stay_orders o JOIN stay_orders earlier USING (status_id, property_ref, source_id, arrival, departure)
WHERE status_id = {OPEN_STATUS} AND seconds_apart <= 3600
  AND (earlier.created_on, earlier.order_id) < (o.created_on, o.order_id)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY earlier.created_on DESC, earlier.order_id DESC) = 1
"""

DEMAND_FROM_ORDERS = f"""
SELECT resort_id, resort, arrival::TEXT AS arrival, departure::TEXT AS departure,
       count(DISTINCT order_id) AS min_units
FROM ({OPEN_ORDER_EXTRACT}) e WHERE e.departure > e.arrival GROUP BY ALL
"""

EXACT_NIGHTLY_DEMAND = f"""
SELECT resort_id, stay_date, count(*) AS demands
FROM (SELECT resort_id, {UNNEST_STAY_NIGHTS} AS stay_date FROM ({OPEN_ORDER_EXTRACT})) GROUP BY ALL
"""


def _in_code_list_sql(column: str, list_name: str) -> str:
    return (
        f"{column} IN (SELECT code_id FROM code_lists WHERE list_name = '{list_name}')"
    )


ORDER_DROP_AUDIT = f"""
WITH tested AS (
    SELECT o.order_id, m.property_ref,
           CASE WHEN m.property_ref IS NULL THEN 1
                WHEN ({_in_code_list_sql("o.source_id", "source")} AND {_in_code_list_sql("o.status_id", "status")})
                     IS NOT TRUE THEN 2
                WHEN ({_in_code_list_sql("m.property_type_id", "property_type")}
                      AND {_in_code_list_sql("m.room_type_id", "room_type")}) IS NOT TRUE THEN 3
                WHEN r.resort_id IS NULL THEN 4
                WHEN (r.vendor_id = {VENDOR} AND {_in_code_list_sql("r.vendor_id", "vendor")}) IS NOT TRUE THEN 5
                WHEN (o.departure > o.arrival) IS NOT TRUE THEN 6
                WHEN (m.studio OR m.bed1 OR m.bed2 OR m.bed3 OR m.bed4) IS NOT TRUE THEN 7
                WHEN r.resort_name IS NULL THEN 8
                ELSE 9 END AS failed_step
    FROM stay_orders o
    LEFT JOIN property_mappings m ON m.property_ref = o.property_ref
    LEFT JOIN resorts r ON r.resort_id = m.resort_id
    WHERE o.status_id = {OPEN_STATUS}
)
SELECT order_id,
       (['no_mapping', 'unknown_order_code', 'unknown_unit_code', 'unknown_resort', 'other_vendor',
         'bad_dates', 'no_bed_type', 'no_resort_name'])[max(failed_step)] AS reason,
       count(property_ref) AS mappings
FROM tested GROUP BY order_id HAVING max(failed_step) < 9
"""

ORDERS_WITH_BOOKINGS = """
SELECT o.order_id, o.status_id, l.booking_id AS linked_booking_id, b.booking_id
FROM stay_orders o
LEFT JOIN order_bookings l ON l.order_id = o.order_id
LEFT JOIN bookings b ON b.booking_id = l.booking_id
"""

BOOKING_CONVERSION = f"""
SELECT *, booked_orders / orders AS conversion_rate
FROM (
    SELECT o.source_id, date_trunc('week', o.created_on)::DATE AS order_week,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (o.status_id = {OPEN_STATUS}) AS open_orders,
           count(DISTINCT order_id) FILTER (l.booking_id IS NOT NULL) AS booked_orders,
           count(DISTINCT l.booking_id) AS unique_bookings
    FROM stay_orders o JOIN ({ORDERS_WITH_BOOKINGS}) l USING (order_id)
    GROUP BY ALL
)
"""
