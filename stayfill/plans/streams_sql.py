"""Reference SQL for the expected final output of the streaming jobs."""

from stayfill.plans.captures_sql import CAPTURE_VALIDATION, DAILY_OFFERS, UNIT_OFFERS
from stayfill.plans.common_sql import STAY_KEYS
from stayfill.plans.inventory_sql import DAILY_SNAPSHOTS
from stayfill.plans.offers_sql import VALID_CAPTURE_FILES
from stayfill.plans.requests_sql import IS_VALID_RESPONSE
from stayfill.plans.stays_sql import STAY_BOTTLENECKS

INGESTED_FILES = f"""
SELECT file_name, verdict, coalesce(u.n, 0) AS unit_rows, coalesce(d.n, 0) AS daily_rows,
       coalesce(u.units, 0)::BIGINT AS available_units
FROM ({CAPTURE_VALIDATION})
LEFT JOIN (SELECT file_name, count(*) AS n, sum(available_count) AS units FROM ({UNIT_OFFERS}) GROUP BY ALL) u
    USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM ({DAILY_OFFERS}) GROUP BY ALL) d USING (file_name)
"""

LATEST_RUNS = f"""
SELECT resort_id, as_of AS scrape_date, run_count, count(*) AS records,
       coalesce(sum(available_count), 0)::BIGINT AS total_units, max(creation_date) AS last_stored
FROM ({DAILY_SNAPSHOTS}) GROUP BY ALL
"""

FILLABLE_STAYS = f"""
SELECT {STAY_KEYS}, arrival, departure, min_available FROM ({STAY_BOTTLENECKS}) WHERE min_available > 0
"""

FAILURE_WINDOWS = f"""
SELECT window_start, count(*) AS calls, count(*) FILTER (NOT answered) AS failed, failed / calls AS failure_rate
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, fetch_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           {IS_VALID_RESPONSE} AS answered
    FROM responses
)
GROUP BY window_start
"""

RESTOCK_ALERTS = f"""
SELECT *, lag(fetch_timestamp) OVER request AS last_sold_out
FROM (
    SELECT file_name, requested_product_id, f.check_in, f.check_out,
           coalesce(sum(available_count) FILTER (NOT is_substitute), 0)::BIGINT AS units, f.fetch_timestamp
    FROM ({VALID_CAPTURE_FILES}) f LEFT JOIN ({UNIT_OFFERS}) USING (file_name) GROUP BY ALL
)
WINDOW request AS (PARTITION BY requested_product_id, check_in, check_out ORDER BY fetch_timestamp, file_name)
QUALIFY units > 0 AND lag(units) OVER request = 0
"""
