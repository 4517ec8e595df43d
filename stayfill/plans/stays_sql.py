"""SQL equivalents of the stay-level queries."""

from stayfill.plans.availability_sql import NIGHTLY_AVAILABILITY
from stayfill.plans.common_sql import (
    BED_TYPES,
    CELL_KEYS,
    UNNEST_STAY_NIGHTS,
    STAY_KEYS,
    TODAY,
    bed_type_flag,
)
from stayfill.plans.inventory_sql import (
    DAILY_CELLS,
    LATEST_INVENTORY_SNAPSHOT,
    SUPPLY_CALENDAR,
)

STAY_BOTTLENECKS = f"""
SELECT {STAY_KEYS}, o.created_on AS dated, n.arrival, n.departure, min(available_count) AS min_available,
       first(stay_date ORDER BY available_count, stay_date) AS bottleneck_date,
       count(DISTINCT stay_date) FILTER (available_count <= 0) AS short_nights
FROM ({NIGHTLY_AVAILABILITY}) n JOIN stay_orders o USING (order_id)
WHERE bed_type IS NOT NULL GROUP BY ALL
"""

STAY_NIGHTS = f"SELECT *, {UNNEST_STAY_NIGHTS} AS stay_date FROM ({STAY_BOTTLENECKS})"

DEMAND_PRESSURE = f"""
SELECT *, greatest(stays - units, 0) AS shortfall
FROM (
    SELECT {CELL_KEYS}, count(*) AS stays, greatest(c.units, 0) AS units
    FROM ({STAY_NIGHTS}) LEFT JOIN ({SUPPLY_CALENDAR}) c USING ({CELL_KEYS}) GROUP BY ALL
)
"""

ALTERNATIVE_ARRIVALS = f"""
WITH short AS (SELECT * FROM ({STAY_BOTTLENECKS}) WHERE min_available <= 0),
moves AS (SELECT *, unnest(range(-7, 8)) AS shift_days FROM short),
moved_nights AS (
    SELECT *, arrival + shift_days::INT AS new_arrival, {UNNEST_STAY_NIGHTS} + shift_days::INT AS stay_date
    FROM moves WHERE shift_days <> 0
),
working AS (
    SELECT {STAY_KEYS}, shift_days, new_arrival, min(coalesce(units, 0)) AS new_min_available
    FROM moved_nights LEFT JOIN ({SUPPLY_CALENDAR}) USING ({CELL_KEYS})
    WHERE new_arrival >= {TODAY} GROUP BY ALL HAVING new_min_available > 0
)
SELECT {STAY_KEYS}, shift_days, new_arrival, new_min_available
FROM short LEFT JOIN working USING ({STAY_KEYS})
QUALIFY row_number() OVER (PARTITION BY {STAY_KEYS} ORDER BY abs(shift_days), shift_days) = 1
"""

BED_UPGRADE_OPTIONS = f"""
SELECT *
FROM (
    SELECT order_id, resort_id, n.property_type_id, n.bed_type, c.property_type_id AS option_property_type_id,
           c.bed_type AS option_bed_type, min(units) AS option_min_available
    FROM ({STAY_NIGHTS}) n JOIN ({SUPPLY_CALENDAR}) c USING (resort_id, stay_date)
    WHERE min_available <= 0 AND units > 0
      AND list_position({BED_TYPES}, c.bed_type) >= list_position({BED_TYPES}, n.bed_type)
    GROUP BY ALL HAVING count(*) = max(departure - arrival)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY {STAY_KEYS}
    ORDER BY list_position({BED_TYPES}, option_bed_type), option_property_type_id <> property_type_id,
             option_property_type_id
)
"""

FILL_RATE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(resort_id, bed_type, arrival_week)))::BIGINT AS depth,
       resort_id, bed_type, arrival_week, count(*) AS stays, count(*) FILTER (min_available > 0) AS fillable,
       sum(short_nights)::BIGINT AS short_nights, fillable / stays AS fill_rate
FROM (SELECT *, date_trunc('week', arrival)::DATE AS arrival_week FROM ({STAY_BOTTLENECKS}))
GROUP BY ROLLUP (resort_id, bed_type, arrival_week) HAVING stays > 0
"""

NULL_FLAG_IMPACT = f"""
SELECT {STAY_KEYS}, min_available, min(units) AS strict_min_available,
       min_available > 0 AND strict_min_available <= 0 AS false_alert
FROM (
    SELECT {STAY_KEYS}, min_available, stay_date,
           coalesce(sum(available_count) FILTER ({bed_type_flag("bed_type", "line")}), 0)::BIGINT AS units
    FROM ({STAY_NIGHTS})
    LEFT JOIN ({LATEST_INVENTORY_SNAPSHOT}) line USING (resort_id, property_type_id, stay_date)
    GROUP BY ALL
)
GROUP BY {STAY_KEYS}, min_available HAVING strict_min_available <> min_available
"""

ALERT_CHANGES = f"""
SELECT *, CASE WHEN min_today > 0 THEN 'opened' ELSE 'closed' END AS change_kind
FROM (
    SELECT {STAY_KEYS}, min(coalesce(units, 0)) AS min_yesterday, min_available AS min_today
    FROM ({STAY_NIGHTS}) LEFT JOIN (SELECT * FROM ({DAILY_CELLS}) WHERE as_of = {TODAY} - 1) USING ({CELL_KEYS})
    GROUP BY ALL
)
WHERE (min_yesterday > 0) <> (min_today > 0)
"""

SPLIT_STAY_OPTIONS = f"""
WITH stuck AS (
    SELECT * FROM ({STAY_BOTTLENECKS}) ANTI JOIN ({BED_UPGRADE_OPTIONS}) USING ({STAY_KEYS}) WHERE min_available <= 0
),
moves AS (SELECT *, arrival + unnest(range(1, departure - arrival))::INT AS move_date FROM stuck),
parts AS (
    SELECT {STAY_KEYS}, move_date, 1 AS half, arrival AS begins, move_date AS ends FROM moves
    UNION ALL
    SELECT {STAY_KEYS}, move_date, 2, move_date, departure FROM moves
),
options AS (
    SELECT p.*, c.property_type_id AS option_type, c.bed_type AS option_bed, min(units) AS least_units
    FROM parts p JOIN ({SUPPLY_CALENDAR}) c USING (resort_id)
    WHERE stay_date >= begins AND stay_date < ends AND units > 0
      AND list_position({BED_TYPES}, c.bed_type) >= list_position({BED_TYPES}, p.bed_type)
    GROUP BY ALL HAVING count(*) = max(ends - begins)
),
chosen AS (
    FROM options
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {STAY_KEYS}, move_date, half
        ORDER BY list_position({BED_TYPES}, option_bed), option_type <> property_type_id, option_type
    )
)
SELECT {STAY_KEYS}, move_date,
       a.option_type AS first_property_type_id, a.option_bed AS first_bed_type, a.least_units AS first_min_available,
       b.option_type AS second_property_type_id, b.option_bed AS second_bed_type, b.least_units AS second_min_available
FROM chosen a JOIN chosen b USING ({STAY_KEYS}, move_date) WHERE a.half = 1 AND b.half = 2
"""
