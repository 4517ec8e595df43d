"""SQL equivalents of the vendor offer queries."""

from stayfill.plans.captures_sql import CAPTURE_VALIDATION, DAILY_ROWS, UNIT_ROWS
from stayfill.plans.common_sql import BED_TYPES, STAY_KEYS, TODAY
from stayfill.plans.inventory_sql import DAILY_CELLS
from stayfill.plans.requests_sql import FIRST_RESORT_MAPPING, RESOLVED_DEMAND
from stayfill.plans.stays_sql import STAY_BOTTLENECKS

_UNIT_TYPES = "['STU', '1BR', '2BR', '3BR', '4BR']"

VALID_CAPTURE_FILES = f"""
SELECT * FROM ({CAPTURE_VALIDATION})
WHERE verdict IN ('ok', 'no_resorts') AND requested_product_id IS NOT NULL AND check_in IS NOT NULL
  AND check_out IS NOT NULL AND fetch_timestamp IS NOT NULL
"""

CURRENT_OFFERS = f"""
SELECT requested_product_id, check_in, check_out, unit_no, file_name, fetch_timestamp, product_id, unit_type,
       unit_name, current_points, available_count, is_substitute
FROM ({UNIT_ROWS})
WHERE file_name IN (
    SELECT last(file_name ORDER BY fetch_timestamp, file_name)
    FROM ({VALID_CAPTURE_FILES}) GROUP BY requested_product_id, check_in, check_out
)
"""

CHEAPEST_OFFER_PER_DEMAND = f"""
SELECT d.resort_id, d.check_in, d.check_out, d.min_units, count(o.unit_no) AS fitting_offers,
       first(o.unit_name ORDER BY o.current_points, o.unit_no) AS unit_name,
       min(o.current_points) AS current_points
FROM (
    SELECT DISTINCT resort_id, product_id, check_in, check_out, min_units
    FROM ({RESOLVED_DEMAND}) WHERE reason IS NULL
) d
LEFT JOIN ({CURRENT_OFFERS}) o
       ON o.requested_product_id = d.product_id AND o.check_in = d.check_in AND o.check_out = d.check_out
      AND NOT o.is_substitute AND o.current_points > 0 AND o.available_count >= d.min_units
GROUP BY ALL
"""

VENDOR_RESCUE_OFFERS = f"""
SELECT {STAY_KEYS}, is_substitute, current_points, o.product_id, unit_type, unit_name, available_count, fetch_timestamp
FROM ({STAY_BOTTLENECKS}) JOIN ({FIRST_RESORT_MAPPING}) m USING (resort_id)
JOIN ({CURRENT_OFFERS}) o ON requested_product_id = m.product_id AND check_in = arrival AND check_out = departure
WHERE min_available <= 0 AND available_count > 0 AND current_points > 0
  AND list_position({_UNIT_TYPES}, unit_type) >= list_position({BED_TYPES}, bed_type)
QUALIFY row_number() OVER (PARTITION BY {STAY_KEYS} ORDER BY is_substitute, current_points, unit_no) = 1
"""

OFFER_PRICE_CHANGES = f"""
SELECT *, (new_points - old_points) / old_points * 100 AS change_percent
FROM (
    SELECT product_id, check_in, check_out, unit_name, file_name, fetch_timestamp,
           lag(min(current_points)) OVER (
               PARTITION BY product_id, check_in, check_out, unit_name ORDER BY fetch_timestamp, file_name
           ) AS old_points,
           min(current_points) AS new_points
    FROM ({UNIT_ROWS})
    WHERE current_points > 0 AND product_id <> '' AND check_in IS NOT NULL AND check_out IS NOT NULL
      AND fetch_timestamp IS NOT NULL
    GROUP BY product_id, check_in, check_out, unit_name, file_name, fetch_timestamp
)
WHERE new_points <> old_points
"""

SUBSTITUTION_PAIRS = f"""
SELECT requested_product_id, product_id AS offered_product_id, count(DISTINCT file_name) AS files,
       count(*) AS unit_rows, files / max(answers) AS share_of_answers
FROM (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY requested_product_id) AS answers FROM ({UNIT_ROWS}))
WHERE is_substitute GROUP BY requested_product_id, product_id
"""

NEAREST_OPEN_SUBSTITUTE = f"""
WITH RECURSIVE links AS ({SUBSTITUTION_PAIRS}),
nearest (product_id, open_product_id, hops) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id, 0::BIGINT
    FROM ({UNIT_ROWS}) WHERE fetch_timestamp::DATE = {TODAY} AND available_count > 0
    UNION ALL
    SELECT requested_product_id, min(open_product_id), min(hops) + 1
    FROM links JOIN nearest ON offered_product_id = product_id
    WHERE requested_product_id NOT IN (SELECT product_id FROM recurring.nearest)
    GROUP BY requested_product_id
)
SELECT *
FROM (SELECT DISTINCT requested_product_id AS product_id FROM links) LEFT JOIN nearest USING (product_id)
WHERE hops IS DISTINCT FROM 0
"""

CAPTURE_INVENTORY_RECONCILIATION = f"""
SELECT resort_id, count(*) AS compared, count(*) FILTER (shown > 0 AND scraped > 0) AS both_open,
       count(*) FILTER (shown <= 0 AND scraped <= 0) AS both_closed,
       count(*) FILTER (shown <= 0 AND scraped > 0) AS scrape_only_open,
       count(*) FILTER (shown > 0 AND scraped <= 0) AS vendor_only_open,
       avg(abs(shown - scraped)) AS mean_abs_gap
FROM (
    SELECT m.resort_id, fetch_timestamp::DATE AS as_of, stay_date, max(available_count) AS shown,
           ({BED_TYPES})[list_position({_UNIT_TYPES}, unit_type)] AS bed_type
    FROM ({DAILY_ROWS}) JOIN ({FIRST_RESORT_MAPPING}) m USING (product_id) GROUP BY ALL
) JOIN (
    SELECT resort_id, as_of, bed_type, stay_date, sum(units) AS scraped FROM ({DAILY_CELLS}) GROUP BY ALL
) USING (resort_id, as_of, bed_type, stay_date)
GROUP BY resort_id
"""

EXACT_NIGHTLY_PRICES = f"""
SELECT unit_type, date_trunc('month', check_in)::DATE AS check_in_month,
       list_sort(list(current_points / (check_out - check_in))) AS prices
FROM ({UNIT_ROWS}) WHERE current_points > 0 AND check_out > check_in GROUP BY ALL
"""
