"""SQL equivalents of the alert queries."""

from stayfill.plans.availability_sql import MINIMUM_AVAILABILITY_PER_ORDER
from stayfill.plans.common_sql import rounded
from stayfill.settings import DEFAULT_SETTINGS

DAILY_ALERTS = f"""
SELECT coalesce(vendor, '{DEFAULT_SETTINGS.default_vendor}') AS vendor, resort, arrival, departure,
       property_type, room_type, bed_type,
       CASE WHEN bed_type = 'Studio' THEN bed_type ELSE right(bed_type, 1) || ' Bedroom' END
           AS room_type_description,
       min_available AS inventory_count, 'Available' AS status
FROM ({MINIMUM_AVAILABILITY_PER_ORDER}) WHERE min_available > 0
"""

ALERT_TOTALS = f"""
SELECT count(DISTINCT resort) AS total_resorts, count(*) AS total_orders,
       {rounded("avg(inventory_count)", 1)} AS avg_inventory, max(inventory_count) AS max_inventory
FROM ({DAILY_ALERTS})
"""

ALERT_FRAGMENTS = f"""
WITH fields AS (
    SELECT alert, resort, bed_type, inventory_count, unnest(range(7)) AS field_no,
           unnest(['Vendor', 'Resort', 'Arrival', 'Departure', 'PropertyType', 'RoomType', 'BedType'])
               AS label,
           unnest([vendor, resort, arrival::TEXT, departure::TEXT, property_type, coalesce(room_type, ''),
                   bed_type]) AS shown
    FROM (SELECT *, row_number() OVER () AS alert FROM ({DAILY_ALERTS}))
),
escaped AS (
    SELECT *, shown.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
                  AS safe
    FROM fields
)
SELECT resort, bed_type, inventory_count,
       '<tr>' || string_agg('<td>' || safe || '</td>', '' ORDER BY field_no)
           || '<td><strong>' || inventory_count || '</strong></td><td>Available</td></tr>' AS html_row,
       string_agg(label || ': ' || shown || chr(10), '' ORDER BY field_no)
           || 'Min Availability: ' || inventory_count || chr(10) || chr(10) AS text_block
FROM escaped GROUP BY alert, resort, bed_type, inventory_count
"""
