"""SQL equivalents of the capture queries."""

from stayfill.plans.common_sql import RUN_TIME, rounded

_RESORTS = "$.api_response.resorts"
_OFFERINGS = f"{_RESORTS}[*].resortOfferings"
_UNITS = f"{_OFFERINGS}[*].accomdationClasses"
_DAYS = f"{_UNITS}[*].calendarDays"
_OFFERS = f"{_DAYS}[*].inventoryOfferings"


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(({expr}), '{pattern}') THEN try_cast(({expr}) AS {sql_type}) END"


def _parse_integer(expr: str) -> str:
    return _cast_if_matches(expr, r" *[+-]?\d+ *", "BIGINT")


def _parse_date(expr: str) -> str:
    return _cast_if_matches(expr, r"\d{4}-\d\d-\d\d", "DATE")


def _parse_timestamp(expr: str) -> str:
    return _cast_if_matches(
        expr, r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?", "TIMESTAMP"
    )


def _has_only_json_types(path: str, *json_types: str) -> str:
    return f"list_has_all({list(json_types)}, json_type(wrapped, '$[*]{path[1:]}'))"


def _any_non_integer(path: str) -> str:
    is_non_integer = f"lambda v: v IS NOT NULL AND {_parse_integer('v')} IS NULL"
    return f"len(list_filter(json_extract_string(doc, '{path}'), {is_non_integer})) > 0"


_MATCHES_SCHEMA = " AND ".join(
    [
        _has_only_json_types("$", "OBJECT"),
        _has_only_json_types("$.request_info", "OBJECT", "NULL"),
        _has_only_json_types("$.api_response", "OBJECT", "NULL"),
        *(
            _has_only_json_types(path, "ARRAY", "NULL")
            for path in [_RESORTS, _OFFERINGS, _UNITS, _DAYS, _OFFERS]
        ),
        *(
            _has_only_json_types(f"{path}[*]", "OBJECT")
            for path in [_RESORTS, _OFFERINGS, _UNITS, _DAYS, _OFFERS]
        ),
    ]
)

_FILES = f"""
WITH texts AS (
    SELECT file_name, CASE WHEN json_valid(json_text) THEN ('[' || json_text || ']')::JSON END AS wrapped
    FROM captures
),
documents AS (SELECT file_name, CASE WHEN {_MATCHES_SCHEMA} THEN wrapped -> '$[0]' END AS doc FROM texts)
SELECT file_name,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(len(json_keys(doc, '$.api_response')), 0) = 0 THEN 'failed'
            WHEN coalesce(json_array_length(doc, '{_RESORTS}'), 0) = 0 THEN 'no_resorts'
            WHEN {_any_non_integer(f"{_OFFERS}[*].availableCount")} THEN 'bad_count'
            WHEN {_any_non_integer(f"{_UNITS}[*].totalPointsBeforeDiscount")}
              OR {_any_non_integer(f"{_UNITS}[*].totalPointsAfterDiscount")} THEN 'bad_points'
            ELSE 'ok' END AS verdict,
       {_parse_integer("doc ->> '$.request_info.resort_id'")} AS resort_id,
       doc ->> '$.request_info.product_id' AS requested_product_id,
       {_parse_date("doc ->> '$.request_info.check_in'")} AS check_in,
       {_parse_date("doc ->> '$.request_info.check_out'")} AS check_out,
       {_parse_timestamp("doc ->> '$.request_info.fetch_timestamp'")} AS fetch_timestamp,
       doc
FROM documents
"""

CAPTURE_VALIDATION = f"SELECT * EXCLUDE (doc) FROM ({_FILES})"

_UNIT_ENTRIES = f"""
WITH files AS (SELECT * EXCLUDE (doc), doc -> '{_RESORTS}[*]' AS entries FROM ({_FILES})),
answered AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS resort, generate_subscripts(entries, 1) AS resort_no
    FROM files
),
offerings AS (
    SELECT * EXCLUDE (resort), coalesce(resort ->> 'name', 'Unknown Resort') AS resort_name,
           coalesce(resort ->> 'productId', '') AS product_id,
           unnest(resort -> '$.resortOfferings[*]') AS offering,
           generate_subscripts(json_extract(resort, '$.resortOfferings[*]'), 1) AS offering_no
    FROM answered
)
SELECT * EXCLUDE (offering), coalesce(offering ->> 'offeringName', '') AS offering_name,
       unnest(offering -> '$.accomdationClasses[*]') AS unit,
       generate_subscripts(json_extract(offering, '$.accomdationClasses[*]'), 1) AS class_no
FROM offerings
"""

_POINTS_SAVED = "(original_points::HUGEINT - current_points)"

UNIT_ROWS = f"""
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY resort_no, offering_no, class_no) AS unit_no,
       resort_id, check_in, check_out, resort_name, offering_name,
       coalesce(unit ->> 'unitType', '') AS unit_type, coalesce(unit ->> 'unitName', '') AS unit_name,
       product_id,
       coalesce({_parse_integer("unit ->> 'totalPointsBeforeDiscount'")}, 0) AS original_points,
       coalesce({_parse_integer("unit ->> 'totalPointsAfterDiscount'")}, 0) AS current_points,
       coalesce(list_min([
           greatest(0, list_max(json_extract_string(d, '$.inventoryOfferings[*].availableCount')::BIGINT[]))
           FOR d IN json_extract(unit, '$.calendarDays[*]')
       ]), 0) AS available_count,
       try_cast({_POINTS_SAVED} AS BIGINT) AS savings,
       CASE WHEN original_points > 0 THEN {rounded(f"{_POINTS_SAVED} / original_points * 100", 1)} ELSE 0 END
           AS discount_percentage,
       coalesce(product_id <> '' AND requested_product_id NOT IN ('', product_id), false) AS is_substitute,
       {RUN_TIME} AS extraction_date, fetch_timestamp, requested_product_id
FROM ({_UNIT_ENTRIES}) WHERE verdict = 'ok'
"""

UNIT_OFFERS = f"SELECT * EXCLUDE (requested_product_id) FROM ({UNIT_ROWS})"

DAILY_ROWS = f"""
WITH days AS (
    SELECT * EXCLUDE (unit), unit ->> 'unitType' AS unit_type, coalesce(unit ->> 'unitName', '') AS unit_name,
           unnest(unit -> '$.calendarDays[*]') AS entry
    FROM ({_UNIT_ENTRIES}) WHERE verdict IN ('ok', 'bad_points')
)
SELECT file_name, resort_id, check_in, check_out, resort_name, {_parse_date("entry ->> 'date'")} AS stay_date,
       unit_name, coalesce(offer ->> 'consumerType', '') AS consumer_type,
       coalesce({_parse_integer("offer ->> 'availableCount'")}, 0) AS available_count,
       fetch_timestamp, product_id, unit_type
FROM (SELECT *, unnest(entry -> '$.inventoryOfferings[*]') AS offer FROM days)
"""

DAILY_OFFERS = (
    f"SELECT * EXCLUDE (fetch_timestamp, product_id, unit_type) FROM ({DAILY_ROWS})"
)

EXTRACTION_TOTALS = f"""
SELECT (SELECT count(*) FROM captures) AS files_processed, count(DISTINCT file_name) AS files_with_units,
       count(*) AS units_found
FROM ({UNIT_OFFERS})
"""

STAY_SUMMARY = f"""
SELECT resort_id, resort_name, check_in, check_out, sum(available_count)::BIGINT AS total_available_units,
       string_agg(unit_type, ', ' ORDER BY file_name, unit_no) FILTER (appearance = 1)
           AS unit_types_available,
       min(current_points) AS min_points_required, max(current_points) AS max_points_required,
       count(*) AS accommodation_options
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY resort_id, resort_name, check_in, check_out, unit_type ORDER BY file_name, unit_no
    ) AS appearance
    FROM ({UNIT_OFFERS})
)
GROUP BY ALL
"""

TOP_STAYS = f"""
SELECT row_number() OVER (ORDER BY total_available_units DESC, resort_id, resort_name, check_in, check_out)
           AS place,
       resort_name, check_in, check_out, total_available_units, accommodation_options
FROM ({STAY_SUMMARY}) QUALIFY place <= 5
"""

CAPTURE_FIELD_CENSUS = rf"""
SELECT regexp_replace(member.fullkey[3:], '\[\d+\]', '[]', 'g').replace('"', '') AS field_path,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT file_name) AS files, min(fetch_timestamp) AS first_seen,
       max(fetch_timestamp) AS last_seen
FROM ({_FILES}) f, LATERAL json_tree(f.doc) member
WHERE verdict <> 'unreadable' AND member.fullkey <> '$' AND NOT ends_with(member.fullkey, ']')
GROUP BY ALL
"""

CONSUMER_TYPE_AVAILABILITY = f"""
WITH units AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY resort_no, offering_no, class_no) AS unit_no,
           json_extract(unit, '$.calendarDays[*]') AS calendar
    FROM ({_UNIT_ENTRIES}) WHERE verdict = 'ok'
),
days AS (
    SELECT file_name, unit_no, len(calendar) AS all_days, unnest(calendar) AS entry,
           generate_subscripts(calendar, 1) AS day_no
    FROM units
),
counts AS (
    SELECT file_name, unit_no, all_days, day_no, coalesce(offer ->> 'consumerType', '') AS consumer_type,
           greatest(max({_parse_integer("offer ->> 'availableCount'")}), 0) AS units
    FROM (SELECT *, unnest(entry -> '$.inventoryOfferings[*]') AS offer FROM days) GROUP BY ALL
),
types AS (
    SELECT file_name, unit_no, consumer_type, if(count(*) < max(all_days), 0, min(units)) AS bookable,
           max(all_days) - count(*) FILTER (units > 0) AS short_days
    FROM counts GROUP BY file_name, unit_no, consumer_type
)
SELECT file_name, unit_no, consumer_type, available_count, bookable, short_days,
       available_count > 0 AND max(bookable) OVER (PARTITION BY file_name, unit_no) = 0 AS needs_mixing
FROM types JOIN ({UNIT_ROWS}) USING (file_name, unit_no)
"""
