"""SQL equivalents of the historical queries spanning multiple scrape dates."""

from stayfill.plans.common_sql import (
    CELL_KEYS,
    UNNEST_STAY_NIGHTS,
    STAY_KEYS,
    bed_type_flag,
)
from stayfill.plans.inventory_sql import DAILY_CELLS
from stayfill.plans.stays_sql import STAY_BOTTLENECKS, STAY_NIGHTS

SUPPLY_BACKFILL = DAILY_CELLS

LAST_KNOWN_UNITS = f"""
SELECT {CELL_KEYS}, arg_max(units, as_of) AS units, min(as_of) AS first_seen, max(as_of) AS last_seen
FROM ({DAILY_CELLS}) GROUP BY ALL
"""

SUPPLY_HISTORY = f"""
SELECT {CELL_KEYS}, as_of AS valid_from, lead(as_of) OVER cell AS valid_to, units,
       units - lag(units) OVER cell AS units_change
FROM (
    SELECT * FROM ({DAILY_CELLS})
    QUALIFY units IS DISTINCT FROM lag(units) OVER (PARTITION BY {CELL_KEYS} ORDER BY as_of)
)
WINDOW cell AS (PARTITION BY {CELL_KEYS} ORDER BY as_of)
"""

PICKUP_CURVE = f"""
WITH cells AS (SELECT * REPLACE (greatest(units, 0) AS units) FROM ({DAILY_CELLS}))
SELECT bed_type, stay_date - as_of AS lead_days, count(*) AS cells, avg(c.units) AS avg_units,
       avg((c.units = 0)::INT) AS sold_out_share, avg(day_before.units - c.units) AS avg_pickup
FROM cells c LEFT JOIN (SELECT * REPLACE (as_of + 1 AS as_of) FROM cells) day_before USING (as_of, {CELL_KEYS})
WHERE stay_date >= as_of GROUP BY ALL
"""

FILL_RATE_BACKFILL = f"""
WITH cells AS ({DAILY_CELLS}),
replayed AS (
    SELECT as_of, {STAY_KEYS}, min(coalesce(units, 0)) > 0 AS is_fillable
    FROM ({STAY_NIGHTS}) JOIN (SELECT DISTINCT as_of FROM cells) ON as_of BETWEEN dated::DATE AND arrival
    LEFT JOIN cells USING (as_of, {CELL_KEYS})
    GROUP BY ALL
)
SELECT as_of, bed_type, count(*) AS stays, count(*) FILTER (is_fillable) AS fillable,
       fillable / stays AS fill_rate
FROM replayed GROUP BY as_of, bed_type
"""

AVAILABILITY_AT_ORDER_TIME = f"""
WITH live AS (
    SELECT *, creation_date::DATE AS scrape_date FROM inventory WHERE NOT is_deleted AND run_count IS NOT NULL
),
placed AS (
    SELECT s.*, max(run_count) AS run_count
    FROM (SELECT *, dated::DATE AS scrape_date FROM ({STAY_BOTTLENECKS})) s
    JOIN live USING (resort_id, scrape_date)
    WHERE creation_date <= dated GROUP BY ALL
),
nights AS (
    SELECT {STAY_KEYS}, run_count, min_available, stay_date,
           sum(available_count) FILTER (creation_date <= dated AND {bed_type_flag("bed_type", "live")} IS NOT FALSE)
               AS units
    FROM (SELECT *, {UNNEST_STAY_NIGHTS} AS stay_date FROM placed)
    LEFT JOIN live USING (resort_id, scrape_date, run_count, property_type_id, stay_date)
    GROUP BY ALL
)
SELECT {STAY_KEYS}, run_count, min(coalesce(units, 0))::BIGINT AS min_then, min_available AS min_today
FROM nights GROUP BY ALL
"""

FILLABLE_WINDOWS = f"""
WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY resort_id ORDER BY creation_date::DATE, run_count) AS run_no
    FROM inventory WHERE NOT is_deleted AND creation_date IS NOT NULL AND run_count IS NOT NULL
),
scrapes AS (SELECT resort_id, run_no, max(creation_date) AS run_time FROM lines GROUP BY ALL),
nights AS (
    SELECT {STAY_KEYS}, run_no, run_time, stay_date,
           coalesce(sum(available_count) FILTER ({bed_type_flag("bed_type", "line")} IS NOT FALSE), 0)::BIGINT AS units
    FROM ({STAY_NIGHTS}) JOIN scrapes USING (resort_id)
    LEFT JOIN lines line USING (resort_id, property_type_id, stay_date, run_no)
    GROUP BY ALL
),
worst AS (SELECT {STAY_KEYS}, run_no, run_time, min(units) AS units FROM nights GROUP BY ALL),
series AS (
    SELECT *, count(*) FILTER (units <= 0) OVER in_order AS failures, lead(run_time) OVER in_order AS next_time
    FROM worst WINDOW in_order AS (PARTITION BY {STAY_KEYS} ORDER BY run_no)
)
SELECT {STAY_KEYS}, row_number() OVER (PARTITION BY {STAY_KEYS} ORDER BY failures) AS window_no, count(*) AS runs,
       min(units) AS least_units, first(run_time ORDER BY run_no) AS opened_at,
       last(next_time ORDER BY run_no) AS closed_at
FROM series WHERE units > 0 GROUP BY {STAY_KEYS}, failures
"""
