"""SQL equivalents of the inventory queries."""

from stayfill.plans.common_sql import (
    BED_TYPES,
    CELL_KEYS,
    OPEN_STATUS,
    POOL_KEYS,
    TODAY,
    bed_type_flag,
    rounded,
)
from stayfill.plans.orders_sql import OPEN_ORDER_EXTRACT

DAILY_SNAPSHOTS = """
SELECT creation_date::DATE AS as_of, * EXCLUDE (is_deleted)
FROM inventory
WHERE NOT is_deleted AND resort_id IS NOT NULL AND creation_date IS NOT NULL
QUALIFY run_count = max(run_count) OVER (PARTITION BY resort_id, creation_date::DATE)
"""

DAILY_CELLS = f"""
SELECT as_of, {CELL_KEYS}, coalesce(sum(available_count), 0)::BIGINT AS units
FROM (SELECT *, unnest({BED_TYPES}) AS bed_type FROM ({DAILY_SNAPSHOTS})) line
WHERE property_type_id IS NOT NULL AND stay_date IS NOT NULL AND {bed_type_flag("bed_type", "line")} IS NOT FALSE
GROUP BY ALL
"""

LATEST_INVENTORY_SNAPSHOT = (
    f"SELECT * EXCLUDE (as_of) FROM ({DAILY_SNAPSHOTS}) WHERE as_of = {TODAY}"
)

SUPPLY_CALENDAR = f"SELECT * EXCLUDE (as_of) FROM ({DAILY_CELLS}) WHERE as_of = {TODAY}"

INVENTORY_PROFILE = f"""
SELECT resort_id, min(run_count) AS min_run_count, max(run_count) AS max_run_count,
       count(DISTINCT run_count) AS unique_run_counts, min(stay_date) AS earliest_date,
       max(stay_date) AS latest_date, count(DISTINCT stay_date) AS unique_dates,
       count(available_count) AS total_records,
       coalesce(sum(available_count), 0)::BIGINT AS total_available_units
FROM ({LATEST_INVENTORY_SNAPSHOT}) GROUP BY resort_id
"""

INVENTORY_TOTALS = f"""
SELECT count(*) AS records, count(DISTINCT resort_id) AS resorts, min(stay_date) AS earliest_date,
       max(stay_date) AS latest_date, coalesce(sum(available_count), 0)::BIGINT AS total_units,
       {rounded("avg(available_count)", 2)} AS avg_units,
       count(*) FILTER (available_count > 0) AS records_available,
       {rounded("records_available / nullif(records, 0) * 100", 1)} AS percent_available
FROM ({LATEST_INVENTORY_SNAPSHOT})
"""

RUN_DISTRIBUTION = f"""
SELECT run_count, count(*) AS records
FROM ({LATEST_INVENTORY_SNAPSHOT}) GROUP BY run_count ORDER BY run_count LIMIT 10
"""

TOP_RESORTS_BY_RECORDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, resort_id) AS place, resort_id, count(*) AS records,
       max(run_count) AS max_run_count
FROM ({LATEST_INVENTORY_SNAPSHOT}) GROUP BY resort_id QUALIFY place <= 10
"""

SOLD_OUT_SPANS = f"""
WITH sold_out AS (
    SELECT *, lag(stay_date) OVER pool IS DISTINCT FROM stay_date - 1 AS is_first,
           lead(stay_date) OVER pool IS DISTINCT FROM stay_date + 1 AS is_last
    FROM ({SUPPLY_CALENDAR}) WHERE units <= 0
    WINDOW pool AS (PARTITION BY {POOL_KEYS} ORDER BY stay_date)
)
SELECT {POOL_KEYS}, a.stay_date AS first_night, min(z.stay_date) AS last_night,
       last_night - first_night + 1 AS nights
FROM sold_out a JOIN sold_out z USING ({POOL_KEYS})
WHERE a.is_first AND z.is_last AND z.stay_date >= a.stay_date
GROUP BY {POOL_KEYS}, a.stay_date
"""

LENGTH_OF_STAY_CALENDAR = f"""
WITH cells AS ({SUPPLY_CALENDAR}),
ahead AS (
    SELECT {POOL_KEYS}, a.stay_date AS arrival, n.stay_date - a.stay_date + 1 AS nights,
           count(*) OVER stay AS known_nights, min(n.units) OVER stay AS least_units
    FROM cells a JOIN cells n USING ({POOL_KEYS})
    WHERE n.stay_date >= a.stay_date
    WINDOW stay AS (PARTITION BY {POOL_KEYS}, a.stay_date ORDER BY n.stay_date)
)
SELECT {POOL_KEYS}, arrival,
       coalesce(max(least_units) FILTER (works AND nights = 3), 0) AS units_3_nights,
       coalesce(max(least_units) FILTER (works AND nights = 7), 0) AS units_7_nights,
       coalesce(max(nights) FILTER (works), 0) AS max_nights
FROM (SELECT *, known_nights = nights AND least_units > 0 AS works FROM ahead)
GROUP BY ALL
"""

STALE_RESORTS = f"""
SELECT *, {TODAY} - last_scraped::DATE AS days_stale
FROM (
    SELECT resort_id, resort, count(DISTINCT order_id) AS open_orders
    FROM ({OPEN_ORDER_EXTRACT})
    WHERE resort_id NOT IN (SELECT resort_id FROM ({LATEST_INVENTORY_SNAPSHOT}))
    GROUP BY ALL
) LEFT JOIN (
    SELECT resort_id, max(creation_date) AS last_scraped
    FROM inventory WHERE NOT is_deleted AND run_count IS NOT NULL AND creation_date < {TODAY}
    GROUP BY ALL
) USING (resort_id)
"""

SCRAPE_RUN_AUDIT = """
SELECT *, lag(nights) OVER (PARTITION BY resort_id ORDER BY scrape_date, run_count) AS previous_nights,
       coalesce(nights < previous_nights / 2, false) AS cut_short
FROM (
    SELECT resort_id, creation_date::DATE AS scrape_date, run_count, count(*) AS records,
           count(*) FILTER (is_deleted IS NOT FALSE) AS not_live,
           count(*) - count(DISTINCT line) AS repeated,
           count(*) FILTER (list_count([studio, bed1, bed2, bed3, bed4]) < 5) AS null_flags,
           count(*) FILTER (available_count IS NULL OR available_count < 0) AS bad_counts,
           count(DISTINCT stay_date) AS nights
    FROM inventory line
    WHERE resort_id IS NOT NULL AND creation_date IS NOT NULL AND run_count IS NOT NULL
    GROUP BY ALL
)
"""

EXACT_SCRAPE_COVERAGE = """
WITH live AS (
    SELECT creation_date::DATE AS scrape_date,
           (resort_id, property_type_id, room_type_id, stay_date) AS unit_night
    FROM inventory WHERE NOT is_deleted AND creation_date IS NOT NULL
)
SELECT scrape_date, count(*) AS records, count(DISTINCT unit_night) AS on_day,
       (SELECT count(DISTINCT unit_night) FROM live e WHERE e.scrape_date <= d.scrape_date) AS so_far
FROM live d GROUP BY scrape_date
"""

LISTING_MAPPING_AUDIT = f"""
WITH units AS (
    SELECT DISTINCT property_ref, resort_id, property_type_id,
           {BED_TYPES}[list_position([studio, bed1, bed2, bed3, bed4], true)] AS bed_type
    FROM property_mappings WHERE property_ref IS NOT NULL AND resort_id IS NOT NULL AND property_type_id IS NOT NULL
),
evidence AS (FROM inventory WHERE NOT is_deleted),
sizes AS (
    SELECT DISTINCT {POOL_KEYS}
    FROM (SELECT *, unnest({BED_TYPES}) AS bed_type FROM evidence) line WHERE {bed_type_flag("bed_type", "line")}
),
judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM evidence e WHERE e.resort_id = u.resort_id) THEN 'resort_never_seen'
                WHEN NOT EXISTS (
                    FROM evidence e WHERE e.resort_id = u.resort_id AND e.property_type_id = u.property_type_id
                ) THEN 'property_type_never_seen'
                WHEN bed_type IS NOT NULL AND NOT EXISTS (
                    FROM sizes s
                    WHERE s.resort_id = u.resort_id AND s.property_type_id = u.property_type_id
                      AND s.bed_type = u.bed_type
                ) THEN 'bed_type_never_seen' END AS reason,
           coalesce((
               SELECT string_agg(s.bed_type, ', ' ORDER BY list_position({BED_TYPES}, s.bed_type))
               FROM sizes s WHERE s.resort_id = u.resort_id AND s.property_type_id = u.property_type_id
           ), '') AS seen_bed_types,
           (
               SELECT count(*) FROM stay_orders o WHERE o.property_ref = u.property_ref AND status_id = {OPEN_STATUS}
           ) AS open_orders
    FROM units u
)
FROM judged WHERE reason IS NOT NULL
"""

DAILY_EXTRACT_FIGURES = f"""
SELECT resort_id, coalesce(order_rows, 0) AS order_rows, coalesce(orders, 0) AS orders,
       coalesce(inventory_rows, 0) AS inventory_rows, coalesce(units, 0)::BIGINT AS total_units, run_count
FROM (
    SELECT resort_id, count(*) AS order_rows, count(DISTINCT order_id) AS orders
    FROM ({OPEN_ORDER_EXTRACT}) GROUP BY ALL
)
FULL JOIN (
    SELECT resort_id, run_count, count(*) AS inventory_rows, sum(available_count) AS units
    FROM ({LATEST_INVENTORY_SNAPSHOT}) GROUP BY ALL
) USING (resort_id)
"""
