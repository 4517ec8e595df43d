"""Helpers for building small test inputs and comparing results."""

import csv
import json
import os
from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stayfill.functions.beds import BED_FLAGS
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.settings import DEFAULT_SETTINGS
from stayfill.sources.tables import table_path

TODAY = DEFAULT_SETTINGS.as_of
RUN_TIME = DEFAULT_SETTINGS.run_time
RUN_FOLDER = "run=20260311_210000"


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def moment(offset: int, hours: float = 12) -> datetime:
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(hours=hours)


def flags(*true_flags, **overrides):
    return {flag: flag in true_flags for flag in BED_FLAGS} | overrides


def write_tables(data_dir, **tables) -> str:
    """Write Parquet tables to ``data_dir`` from lists of dicts. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    with duckdb.connect() as conn:
        for name, ddl in TABLE_SCHEMAS.items():
            conn.execute(
                f"CREATE TABLE {name} ({ddl.replace('TIMESTAMP_NTZ', 'TIMESTAMP')})"
            )
            schema = conn.table(name).arrow().schema
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                table_path(data_dir, name),
            )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_multiset(data) -> Counter:
    """Return the rows of a DataFrame or Arrow table as a multiset, rounding floats to 12 significant digits."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is None, value) for value in row],
    )


def read_report(report_dir) -> list[dict]:
    """Read the rows of a CSV report in published order, as a downstream consumer would."""
    rows = []
    for path in sorted(report_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def inventory_line(night, count, *true_flags, **changes):
    row = {
        "resort_id": 1,
        "property_type_id": 1,
        "room_type_id": 1,
        **flags(*true_flags),
        "stay_date": day(night),
        "available_count": count,
        "run_count": 2,
        "creation_date": moment(0),
        "is_deleted": False,
    }
    return row | changes


def make_order_tables(*stays):
    """Build tables for open orders at one resort, with IDs from 1. Each stay is (true flags, arrival, departure)."""
    codes = [
        ("vendor", 2, "Club"),
        ("property_type", 1, "Villa"),
        ("room_type", 1, "King"),
        ("status", 34, "Searching"),
        ("source", 1, "Site"),
    ]
    unit_key = {"resort_id": 1, "property_type_id": 1, "room_type_id": 1}
    order_defaults = {"created_on": moment(0), "source_id": 1, "status_id": 34}
    return {
        "code_lists": [
            dict(zip(["list_name", "code_id", "code_name"], code)) for code in codes
        ],
        "resorts": [{"resort_id": 1, "resort_name": "Palm Bay", "vendor_id": 2}],
        "property_mappings": [
            {"property_ref": i, **unit_key, **flags(*true_flags)}
            for i, (true_flags, _, _) in enumerate(stays, 1)
        ],
        "stay_orders": [
            {
                "order_id": i,
                "property_ref": i,
                "arrival": day(arrival),
                "departure": day(departure),
                **order_defaults,
            }
            for i, (_, arrival, departure) in enumerate(stays, 1)
        ],
    }


def make_unit_entry(
    *daily_counts, before="1000", after="1000", unit_type="1BR", name="Classic One"
):
    """Build a vendor unit entry. Each item in ``daily_counts`` lists the available counts for that day's offers."""
    return {
        "unitType": unit_type,
        "unitName": name,
        "totalPointsBeforeDiscount": before,
        "totalPointsAfterDiscount": after,
        "calendarDays": [
            {
                "date": str(day(night)),
                "inventoryOfferings": [
                    {"consumerType": "MEMBER", "availableCount": count}
                    for count in counts
                ],
            }
            for night, counts in enumerate(daily_counts, 1)
        ],
    }


def make_resort_entry(*units, product="P1", name="Palm Bay"):
    offering = {"offeringName": "Main", "accomdationClasses": list(units)}
    return {"name": name, "productId": product, "resortOfferings": [offering]}


def make_capture_json(response, fetched=RUN_TIME, **changes) -> str:
    request = {
        "resort_id": 1,
        "resort_name": "Palm Bay",
        "product_id": "P1",
        "check_in": str(day(1)),
        "check_out": str(day(3)),
        "fetch_timestamp": fetched.isoformat(),
        "success": response is not None,
    }
    return json.dumps(
        {"request_info": request | changes, "api_response": response}, indent=2
    )


def make_offer_capture(*units, fetched=RUN_TIME, **changes) -> str:
    """Build capture JSON for an API response that offers the given units at the requested resort."""
    return make_capture_json(
        {"resorts": [make_resort_entry(*units)]}, fetched, **changes
    )
