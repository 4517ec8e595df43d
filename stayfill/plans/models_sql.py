"""SQL queries for the models' scoring datasets and ground-truth labels."""

from stayfill.plans.captures_sql import UNIT_OFFERS
from stayfill.plans.common_sql import CELL_KEYS, OPEN_STATUS, TODAY
from stayfill.plans.inventory_sql import DAILY_CELLS, SUPPLY_CALENDAR

SELLOUT_LABELS = f"""
SELECT {CELL_KEYS}, yesterday.units, today.units <= 0 AS sold_out
FROM ({DAILY_CELLS}) yesterday LEFT JOIN ({SUPPLY_CALENDAR}) today USING ({CELL_KEYS})
WHERE as_of = {TODAY} - 1 AND yesterday.units > 0 AND stay_date > as_of
"""

RECENT_ORDER_OUTCOMES = f"""
SELECT order_id,
       CASE WHEN status_id <> {OPEN_STATUS}
            THEN EXISTS (FROM order_bookings l JOIN bookings USING (booking_id) WHERE l.order_id = o.order_id)
       END AS booked
FROM stay_orders o WHERE created_on >= date_trunc('week', {TODAY}) - INTERVAL 2 WEEK
"""

FLAT_RATE_QUOTES = f"""
WITH cases AS (
    SELECT *, check_out - check_in AS nights FROM ({UNIT_OFFERS}) WHERE original_points > 0 AND nights > 0
)
SELECT file_name, unit_no, original_points,
       nights * (SELECT sum(original_points) / sum(nights) FROM cases WHERE fetch_timestamp < {TODAY} - 1)
           AS flat_quote
FROM cases WHERE fetch_timestamp >= {TODAY} - 1
"""

_WEEKDAY_MEANS = ", ".join(
    f"coalesce(avg(greatest(units, 0)) FILTER (isodow(stay_date) = {weekday}), 0)"
    for weekday in range(1, 8)
)

WEEKDAY_PROFILES = f"""
SELECT resort_id, [mean / list_sum(means) FOR mean IN means] AS profile
FROM (SELECT resort_id, [{_WEEKDAY_MEANS}] AS means FROM ({SUPPLY_CALENDAR}) GROUP BY resort_id)
WHERE list_sum(means) > 0
"""
