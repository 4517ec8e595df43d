"""Tests that table merges are idempotent and independent of batch boundaries and arrival order."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, input_file_name, lit

from stayfill.jobs.offer_table import upsert_current_offers
from stayfill.jobs.supply_tables import (
    backfill_supply,
    merge_history,
    upsert_last_known,
)
from stayfill.operators.captures import parse_captures
from stayfill.operators.offers import filter_valid_responses
from stayfill.operators.supply import daily_supply, unpivot_supply
from stayfill.operators.tables import collect_distinct_dates
from stayfill.plans.history import supply_history_merge
from stayfill.plans.history_sql import LAST_KNOWN_UNITS, SUPPLY_BACKFILL, SUPPLY_HISTORY
from stayfill.plans.offers_sql import CURRENT_OFFERS
from stayfill.runtime import checkpoint
from stayfill.schemas import TABLE_SCHEMAS
from stayfill.sources.folders import Folder
from stayfill.sources.tables import replace_days
from tests.support import (
    make_offer_capture,
    to_multiset,
    make_capture_json,
    day,
    moment,
    run_sql,
    collect_sorted_tuples,
    make_unit_entry,
)
from tests.test_scale import explain_plan

CELL_SCHEMA = "as_of DATE, resort_id LONG, property_type_id LONG, bed_type STRING, stay_date DATE, units LONG"


@pytest.fixture(scope="module")
def cells_of(awkward):
    supply_df = checkpoint(unpivot_supply(awkward.daily_supply))
    return lambda *offsets: supply_df.filter(
        col("as_of").isin([day(offset) for offset in offsets])
    )


@pytest.fixture
def bucket_writes(monkeypatch):
    """Lower the bucketing thresholds so test tables are bucketed, and record the query plan of each bucketed write."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def record_and_insert(writer, table_name):
        plans.append(explain_plan(writer._df))
        original_insert(writer, table_name)

    monkeypatch.setattr("stayfill.sources.merged_table.ROWS_PER_BUCKET", 300)
    monkeypatch.setattr("stayfill.sources.merged_table.MIN_BUCKETS", 2)
    monkeypatch.setattr(DataFrameWriter, "insertInto", record_and_insert)
    return plans


def test_single_day_backfill_preserves_other_partitions(awkward, output):
    inventory_df = awkward.table("inventory")
    backfill_supply(inventory_df, str(output))

    result_df = backfill_supply(
        inventory_df.filter("resort_id = 1"), str(output), day(-1), day(-1)
    )

    expected_sql = (
        f"FROM ({SUPPLY_BACKFILL}) WHERE as_of <> '{day(-1)}' OR resort_id = 1"
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, expected_sql)
    )


def test_backfill_clears_partitions_when_all_rows_are_soft_deleted(awkward, output):
    inventory_df = awkward.table("inventory")
    backfill_supply(inventory_df, str(output))

    result_df = backfill_supply(
        inventory_df.withColumn("is_deleted", lit(True)), str(output), day(-1), day(0)
    )

    assert collect_sorted_tuples(result_df.select("as_of").distinct()) == [
        (day(-3),),
        (day(-2),),
        (day(1),),
    ]


def test_upsert_last_known_handles_out_of_order_batches(awkward, cells_of, output):
    for offset in [0, -3, 1, -1, 0, -2]:
        result_df = upsert_last_known(cells_of(offset), str(output))
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, LAST_KNOWN_UNITS)
    )


def test_bucketed_upsert_shuffles_only_incoming_batch(
    spark, awkward, cells_of, bucket_writes, output
):
    path = str(output / "it's 100% here")
    upsert_last_known(cells_of(-2, 0, 1), path)
    assert [plan.count(") Exchange") for plan in bucket_writes[1:]] == [1, 1]

    result_df = upsert_last_known(cells_of(-3, -1, 0), path)
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, LAST_KNOWN_UNITS)
    )
    assert not spark.catalog.listTables(pattern="stayfill_*")


def test_upsert_handles_null_and_duplicate_keys_across_failure_and_rebucketing(
    spark, bucket_writes, output, monkeypatch
):
    def upsert_batch(offset, resort_count):
        rows = [
            (day(offset), resort_id, 1, None, day(5), offset)
            for resort_id in [None, *range(resort_count)]
        ]
        return upsert_last_known(
            spark.createDataFrame(rows * 2, CELL_SCHEMA), str(output)
        )

    upsert_batch(0, 100)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        upsert_batch(2, 100)
    upsert_batch(1, 400)
    result_df = upsert_last_known(spark.createDataFrame([], CELL_SCHEMA), str(output))

    first_seen = {
        resort_id: day(0 if resort_id < 100 else 1) for resort_id in range(400)
    } | {None: day(0)}
    assert collect_sorted_tuples(result_df) == [
        (resort_id, 1, None, day(5), 1, first_date, day(1))
        for resort_id, first_date in first_seen.items()
    ]
    assert {
        path.name.rpartition("-")[2] for path in output.glob("*/data/*-buckets-*")
    } == {"2", "8"}


def test_same_day_rerun_updates_last_known_units(cells_of, output):
    upsert_last_known(cells_of(0), str(output))
    result_df = upsert_last_known(
        cells_of(0).withColumn("units", lit(-99).cast("long")), str(output)
    )
    assert collect_sorted_tuples(result_df.select("units").distinct()) == [(-99,)]


def test_merge_history_handles_overlapping_batches(awkward, cells_of, output):
    for offsets in [(-3,), (-3,), (-3, -2, -1), (-2,), (0,), (0, 1)]:
        result_df = merge_history(cells_of(*offsets), str(output))
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, SUPPLY_HISTORY)
    )


def test_merge_history_handles_late_arriving_data(awkward, cells_of, output):
    for offsets in [(-2, 0, 1), (-1,), (-3,)]:
        result_df = merge_history(cells_of(*offsets), str(output))
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, SUPPLY_HISTORY)
    )


def test_merge_history_applies_same_day_corrections_and_rerun_writes_no_rows(
    spark, awkward, cells_of, output
):
    partial_inventory_df = awkward.table("inventory").filter(
        f"creation_date < '{day(0)}' OR run_count = 1"
    )
    initial_rows = to_multiset(
        merge_history(unpivot_supply(daily_supply(partial_inventory_df)), str(output))
    )
    corrected_rows = to_multiset(merge_history(cells_of(0, 1), str(output)))
    rerun_rows = to_multiset(merge_history(cells_of(0, 1), str(output)))

    assert (
        initial_rows
        != corrected_rows
        == rerun_rows
        == to_multiset(run_sql(awkward.data_dir, SUPPLY_HISTORY))
    )
    assert spark.read.parquet(str(max(output.glob("supply_history/data/*")))).isEmpty()


def test_history_query_merges_each_day_once_and_is_idempotent(
    spark, awkward_dir, output, monkeypatch
):
    replace_days_spy = Mock(wraps=replace_days)
    monkeypatch.setattr("stayfill.jobs.supply_tables.replace_days", replace_days_spy)
    initial_rows = to_multiset(
        supply_history_merge(spark, awkward_dir, output_dir=str(output))
    )
    batch_dates = [
        collect_distinct_dates(call.args[0], "as_of")
        for call in replace_days_spy.call_args_list
    ]
    rerun_rows = to_multiset(
        supply_history_merge(spark, awkward_dir, output_dir=str(output))
    )

    assert batch_dates == [[day(-3), day(-2), day(-1)], [day(0), day(1)]]
    assert (
        initial_rows == rerun_rows == to_multiset(run_sql(awkward_dir, SUPPLY_HISTORY))
    )


def test_upsert_current_offers_handles_out_of_order_batches(awkward, output):
    responses_df = checkpoint(filter_valid_responses(awkward.captures))
    for offset in [0, -1, -3, -1, -2]:
        batch_df = responses_df.filter(
            col("fetch_timestamp").cast("date") == day(offset)
        )
        result_df = upsert_current_offers(batch_df, str(output))
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward.data_dir, CURRENT_OFFERS)
    )


def test_only_newer_valid_responses_update_current_offers(spark, output):
    def upsert_capture(file_name, raw_json):
        responses_df = filter_valid_responses(
            parse_captures(
                spark.createDataFrame(
                    [(file_name, raw_json)], TABLE_SCHEMAS["captures"]
                )
            )
        )
        return [
            row.unit_name
            for row in upsert_current_offers(responses_df, str(output))
            .sort("unit_no")
            .collect()
        ]

    first_unit = make_unit_entry(["1"], name="First")
    second_unit = make_unit_entry(["1"], name="Second")
    assert upsert_capture(
        "both", make_offer_capture(first_unit, second_unit, fetched=moment(-5))
    ) == ["First", "Second"]
    assert upsert_capture(
        "one", make_offer_capture(second_unit, fetched=moment(-4))
    ) == ["Second"]
    assert upsert_capture("failed", make_capture_json(None, moment(-3))) == ["Second"]
    assert upsert_capture("none", make_capture_json({"resorts": []}, moment(-1))) == []
    assert (
        upsert_capture("late", make_offer_capture(first_unit, fetched=moment(-2))) == []
    )


def test_upsert_last_known_drops_old_versions_without_rewriting_past_stay_dates(
    spark, output
):
    def upsert_batch(offset):
        rows = [
            (day(offset), 1, 1, "Bed1", day(offset + lead_days), offset)
            for lead_days in range(3)
        ]
        schema = "as_of DATE, resort_id LONG, property_type_id LONG, bed_type STRING, stay_date DATE, units LONG"
        return upsert_last_known(spark.createDataFrame(rows, schema), str(output))

    upsert_batch(0)
    (past_stay_file,) = (
        upsert_batch(2)
        .filter(col("stay_date") == day(0))
        .select(input_file_name())
        .first()
    )
    assert past_stay_file in upsert_batch(3).inputFiles()

    result_df = upsert_batch(1)
    assert [
        units
        for _, units in collect_sorted_tuples(result_df.select("stay_date", "units"))
    ] == [0, 1, 2, 3, 3, 3]
    assert spark.read.parquet(*result_df.inputFiles()).count() == 6
