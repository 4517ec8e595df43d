"""SQL equivalents of the vendor request queries."""

from stayfill.plans.captures_sql import CAPTURE_VALIDATION
from stayfill.plans.common_sql import RUN_TIME, TODAY

IS_VALID_RESPONSE = """
CASE WHEN json_valid(response_body)
     THEN json_type(response_body) = 'OBJECT' AND len(json_keys(response_body)) > 0 ELSE false END
"""

_VENDOR_NUMBERS = r"""
SELECT row_no, resort_id, CASE WHEN n >= 0 AND n < 1e15 THEN trunc(n)::BIGINT END AS vendor_resort_id
FROM (
    SELECT row_no, resort_id,
           CASE WHEN regexp_full_match(vendor_resort_id, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(vendor_resort_id AS DOUBLE) END AS n
    FROM resort_id_map WHERE resort_id IS NOT NULL
)
"""

FIRST_RESORT_MAPPING = f"""
SELECT resort_id, vendor_resort_id, printf('PI|R%012d', vendor_resort_id) AS product_id
FROM ({_VENDOR_NUMBERS})
QUALIFY row_number() OVER (PARTITION BY resort_id ORDER BY row_no) = 1 AND vendor_resort_id IS NOT NULL
"""

RESORT_IDENTITY_GROUPS = f"""
WITH RECURSIVE numbers AS ({_VENDOR_NUMBERS}),
reachable AS (
    SELECT resort_id, resort_id AS other FROM numbers
    UNION
    SELECT r.resort_id, b.resort_id
    FROM reachable r JOIN numbers a ON a.resort_id = r.other JOIN numbers b USING (vendor_resort_id)
),
members AS (SELECT resort_id, min(other) AS group_id FROM reachable GROUP BY resort_id)
SELECT *
FROM members JOIN (
    SELECT group_id, count(DISTINCT resort_id) AS group_resorts,
           count(DISTINCT vendor_resort_id) AS group_numbers
    FROM members JOIN numbers USING (resort_id) GROUP BY group_id
) USING (group_id)
"""


def _parse_date_sql(column: str) -> str:
    text = f"trim({column}, ' ')"
    return rf"""
    CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_cast(left({text}, 10) AS DATE)
         WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')::DATE END
    """


RESOLVED_DEMAND = f"""
SELECT *, {_parse_date_sql("arrival")} AS check_in, {_parse_date_sql("departure")} AS check_out,
       CASE WHEN resort_id IS NULL THEN 'bad_resort_id' WHEN product_id IS NULL THEN 'no_mapping'
            WHEN check_in IS NULL OR check_out IS NULL THEN 'bad_date' END AS reason
FROM order_demand LEFT JOIN ({FIRST_RESORT_MAPPING}) USING (resort_id) WHERE min_units > 1
"""

_CANDIDATES = f"SELECT DISTINCT * EXCLUDE (min_units) FROM ({RESOLVED_DEMAND})"

REQUEST_PLAN = f"""
SELECT resort_id, resort AS resort_name, vendor_resort_id, product_id, check_in, check_out
FROM ({_CANDIDATES}) WHERE reason IS NULL
"""

REJECTED_REQUESTS = f"""
SELECT resort_id, resort, arrival, departure, reason FROM ({_CANDIDATES}) WHERE reason IS NOT NULL
"""

REQUEST_PAYLOADS = f"""
SELECT resort_id, product_id, check_in, check_out,
       json_object(
           'productId', product_id, 'checkInDate', check_in, 'checkOutDate', check_out,
           'filters', json_array(
               json_object('filterType', 'include-accessable-units', 'filterValues', false),
               json_object('filterType', 'include-clubpass-resorts', 'filterValues', 'true')
           ),
           'purchaseType', false
       )::TEXT AS payload
FROM ({REQUEST_PLAN})
"""

FETCH_LOG = rf"""
WITH calls AS (
    SELECT * FROM responses
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, check_in, check_out ORDER BY fetch_timestamp DESC, call_id DESC
    )
)
SELECT p.*, CASE WHEN {IS_VALID_RESPONSE} THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'resort_' || resort_id || '_'
           || regexp_replace(resort_name, '[^\pL\pN _-]', '', 'g').rtrim(' ').replace(' ', '_')
           || '_' || check_in || '_to_' || check_out || '_'
           || strftime(coalesce(calls.fetch_timestamp, {RUN_TIME}), '%Y%m%d_%H%M%S') || '.json' AS capture_name,
       coalesce(calls.fetch_timestamp, {RUN_TIME}) AS fetch_timestamp
FROM ({REQUEST_PLAN}) p LEFT JOIN calls USING (product_id, check_in, check_out)
"""

SUCCESSFUL_FETCH_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY fetch_timestamp, resort_name, check_in, check_out) AS place,
       fetch_timestamp, resort_name, check_in, check_out
FROM ({FETCH_LOG}) WHERE status = 'SUCCESS' QUALIFY place <= 3
"""

FETCH_TOTALS = f"""
SELECT *, failed + rejected AS errors
FROM (
    SELECT count(*) AS total_requests, count(*) FILTER (status = 'SUCCESS') AS successful,
           count(*) FILTER (status = 'FAILED') AS failed,
           (SELECT count(*) FROM ({REJECTED_REQUESTS})) AS rejected
    FROM ({FETCH_LOG})
)
"""

REFETCH_BACKLOG = f"""
SELECT product_id, check_in, check_out, count(file_name) AS attempts,
       max(fetch_timestamp) FILTER (verdict IN ('ok', 'no_resorts')) AS last_good,
       CASE WHEN attempts = 0 THEN 'never_fetched' WHEN last_good IS NULL THEN 'only_failures' ELSE 'stale' END
           AS reason
FROM (SELECT DISTINCT product_id, check_in, check_out FROM ({REQUEST_PLAN}))
LEFT JOIN (SELECT *, requested_product_id AS product_id FROM ({CAPTURE_VALIDATION}))
    USING (product_id, check_in, check_out)
GROUP BY product_id, check_in, check_out HAVING (last_good >= {TODAY} - 1) IS NOT TRUE
"""
