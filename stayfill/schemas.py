"""Schemas for input tables and intermediate files, and the key columns shared by the operators."""

# Identifies a pool: units of one size and property type at one resort. Stays compete for units only within a pool.
POOL_KEY = ["resort_id", "property_type_id", "bed_type"]
# Identifies one night of inventory in a pool.
CELL_KEY = [*POOL_KEY, "stay_date"]
# Identifies an order's demand for a unit from a pool.
STAY_KEY = ["order_id", *POOL_KEY]
# Identifies a vendor API request, as recorded in its capture.
REQUEST_KEY = ["requested_product_id", "check_in", "check_out"]

_BED_FLAG_FIELDS = (
    "studio BOOLEAN, bed1 BOOLEAN, bed2 BOOLEAN, bed3 BOOLEAN, bed4 BOOLEAN"
)

ORDER_EXTRACT_SCHEMA = f"""
    order_id BIGINT, dated TIMESTAMP_NTZ, resort_id BIGINT, resort STRING, vendor_id BIGINT, vendor STRING,
    arrival DATE, departure DATE, property_type STRING, property_type_id BIGINT, room_type STRING,
    room_type_id BIGINT, {_BED_FLAG_FIELDS}, status STRING
"""

INVENTORY_SNAPSHOT_SCHEMA = f"""
    resort_id BIGINT, property_type_id BIGINT, room_type_id BIGINT, {_BED_FLAG_FIELDS}, stay_date DATE,
    available_count BIGINT, run_count BIGINT, creation_date TIMESTAMP_NTZ
"""

PER_ORDER_REPORT_SCHEMA = """
    resort STRING, bed_type STRING, arrival DATE, departure DATE, min_available BIGINT, room_type STRING,
    property_type STRING, vendor STRING
"""

MESSAGE_SCHEMA = """
    page BIGINT, recipients STRING, alerts BIGINT, subject STRING, report_time STRING, text_body STRING,
    html_body STRING
"""

TABLE_SCHEMAS = {
    "code_lists": "list_name STRING, code_id BIGINT, code_name STRING",
    "resorts": "resort_id BIGINT, resort_name STRING, vendor_id BIGINT",
    "property_mappings": f"""
        property_ref BIGINT, resort_id BIGINT, property_type_id BIGINT, room_type_id BIGINT, {_BED_FLAG_FIELDS}
    """,
    "stay_orders": """
        order_id BIGINT, created_on TIMESTAMP_NTZ, arrival DATE, departure DATE, property_ref BIGINT,
        source_id BIGINT, status_id BIGINT
    """,
    "order_bookings": "order_id BIGINT, booking_id BIGINT",
    "bookings": "booking_id BIGINT",
    "inventory": f"{INVENTORY_SNAPSHOT_SCHEMA}, is_deleted BOOLEAN",
    "unchecked_scrapes": f"""
        resort_id BIGINT, scrape_date DATE, run_count BIGINT, property_type_id BIGINT, room_type_id BIGINT, {_BED_FLAG_FIELDS},
        stay_date DATE, available_count BIGINT
    """,
    "order_demand": "resort_id BIGINT, resort STRING, arrival STRING, departure STRING, min_units BIGINT",
    "resort_id_map": "row_no BIGINT, resort_id BIGINT, vendor_resort_id STRING",
    "responses": """
        call_id BIGINT, product_id STRING, check_in DATE, check_out DATE, fetch_timestamp TIMESTAMP_NTZ,
        response_body STRING
    """,
    "captures": "file_name STRING, json_text STRING",
}

# The capture file fields used by the jobs, with the vendor's original spelling. Every leaf field is read as a
# string, so that an invalid number or date can be distinguished from a malformed document structure.
CAPTURE_DOCUMENT_SCHEMA = """
    request_info STRUCT<
        resort_id STRING, product_id STRING, check_in STRING, check_out STRING, fetch_timestamp STRING>,
    api_response STRUCT<resorts ARRAY<STRUCT<
        name STRING, productId STRING,
        resortOfferings ARRAY<STRUCT<
            offeringName STRING,
            accomdationClasses ARRAY<STRUCT<
                unitType STRING, unitName STRING,
                totalPointsBeforeDiscount STRING, totalPointsAfterDiscount STRING,
                calendarDays ARRAY<STRUCT<
                    date STRING,
                    inventoryOfferings ARRAY<STRUCT<consumerType STRING, availableCount STRING>>
                >>
            >>
        >>
    >>>
"""
