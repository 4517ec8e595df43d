"""Tests for physical plan properties that determine whether the jobs scale on a large cluster."""

import io
import os
import re
from contextlib import redirect_stdout
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from stayfill import runtime
from stayfill.jobs.inventory_ingest import ingest_inventory
from stayfill.jobs.supply_tables import MAX_OPEN_DAYS, backfill_supply, merge_history
from stayfill.models.sellout_risk import _build_cell_features
from stayfill.operators import captures
from stayfill.operators.bookings import orders_with_bookings
from stayfill.operators.history import with_adjacent_day
from stayfill.operators.inventory import latest_inventory, with_scrape_date
from stayfill.operators.stays import stay_bottlenecks
from stayfill.operators.supply import daily_supply, unpivot_supply
from stayfill.operators.tables import join_lookup
from stayfill.plans import availability, inventory, offers, requests, stays
from stayfill.plans.offers_sql import CAPTURE_INVENTORY_RECONCILIATION
from stayfill.schemas import CELL_KEY, TABLE_SCHEMAS
from stayfill.sources.tables import read_table, replace_days, table_path, write_table
from tests.support import (
    RUN_TIME,
    TODAY,
    to_multiset,
    day,
    inventory_line,
    moment,
    run_sql,
    collect_sorted_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower Spark's size thresholds so that small test tables are partitioned like large ones.
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        availability.success_rates,
        stays.stay_bottlenecks,
        stays.alternative_arrivals,
        stays.bed_upgrade_options,
    ],
)
def test_matching_uses_only_equi_joins_without_forced_broadcast(
    spark, awkward_dir, configure, query
):
    broadcast_result = to_multiset(query(spark, awkward_dir))
    configure(NO_BROADCAST_CONF)
    result_df = query(spark, awkward_dir)

    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Window", explain_plan(result_df)
    )
    assert to_multiset(result_df) == broadcast_result


@pytest.mark.parametrize(
    "query", [inventory.supply_calendar, stays.null_flag_impact, stays.alert_changes]
)
def test_inventory_is_scanned_once(spark, awkward_dir, query):
    assert (
        len(
            re.findall(
                "ReadSchema: .*is_deleted", explain_plan(query(spark, awkward_dir))
            )
        )
        == 1
    )


def test_fetch_totals_does_not_shuffle_response_bodies(spark, awkward_dir):
    exchanges = [
        node
        for node in explain_plan(requests.fetch_totals(spark, awkward_dir)).split(
            "\n\n"
        )
        if ") Exchange" in node
    ]
    assert exchanges and not any("response" in node for node in exchanges)


def test_distinct_counts_do_not_expand_nightly_rows(spark, awkward_dir):
    assert "Expand" not in explain_plan(
        availability.overall_minimum_availability(spark, awkward_dir)
    )
    nodes = explain_plan(availability.nightly_totals(spark, awkward_dir)).split("\n\n")
    assert not any(") Expand" in node and "available_count" in node for node in nodes)


def test_order_scan_uses_predicate_pushdown_and_column_pruning(awkward):
    plan = explain_plan(awkward.nights)
    assert "EqualTo(status_id,34)" in plan and "EqualTo(vendor_id,2)" in plan
    assert "created_on" not in plan


def test_latest_inventory_prunes_date_partitions(spark, awkward, tmp_path):
    write_table(
        with_scrape_date(awkward.table("inventory")),
        table_path(tmp_path, "inventory"),
        "scrape_date",
    )
    for file in tmp_path.glob(f"*/scrape_date={day(-1)}/*.parquet"):
        file.write_text("made-up damage, which fails any job that opens this file")

    assert to_multiset(
        latest_inventory(read_table(spark, str(tmp_path), "inventory"), TODAY)
    ) == to_multiset(awkward.snapshot)


@pytest.mark.parametrize(
    "flatten",
    [
        captures.daily_offers,
        lambda parsed_df: captures.unit_offers(parsed_df, RUN_TIME),
    ],
)
def test_captures_are_parsed_once_without_shuffle(awkward, flatten):
    plan = explain_plan(
        flatten(captures.parse_captures(awkward.table("captures"))).filter(
            "check_in IS NOT NULL"
        )
    )
    assert plan.count('{"framed_text":[') == 1
    assert not re.search("Exchange|Python", plan)


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    facts_df = spark.range(0, 100_000, numPartitions=8).select(
        "id", least("id", lit(5000)).alias("key")
    )
    lookup_df = spark.range(6000).groupBy(col("id").alias("key")).count()
    joined_df = (
        join_lookup(facts_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("count"), F.max("id"))
    )

    assert len(joined_df.collect()) == 5001
    assert "skew=true" in explain_plan(joined_df)


def test_skew_join_applies_to_order_with_many_booking_links(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    orders_df = spark.range(6000).selectExpr("id AS order_id", "34L AS status_id")
    links_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "least(id, 5000) AS order_id", "id AS booking_id"
    )
    joined_df = orders_with_bookings(
        orders_df, links_df, spark.range(10).toDF("booking_id")
    )

    assert len(joined_df.collect()) == 100_000 + 999
    assert "skew=true" in explain_plan(joined_df)


def test_skew_join_applies_to_stay_with_many_orders(spark, awkward, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    key_exprs = [
        "greatest(id - 30000, 1) AS resort_id",
        "1L AS property_type_id",
        "'Bed1' AS bed_type",
    ]
    date_exprs = [f"DATE '{day(1)}' AS arrival", f"DATE '{day(3)}' AS departure"]
    skewed_orders_df = spark.range(0, 32_000, numPartitions=8).selectExpr(
        "id AS order_id", *key_exprs, *date_exprs
    )
    matched_df = stay_bottlenecks(skewed_orders_df, awkward.supply)

    assert len(matched_df.collect()) == 32_000
    assert "skew=true" in explain_plan(matched_df)


def test_join_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_lookup(
            spark.range(3), spark.range(3).select(col("id").cast("int")), ["id"]
        )


def test_keys_are_broadcast_only_within_row_limit(spark, configure, monkeypatch):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)
    for num_keys, is_broadcast in [(5, True), (6, False)]:
        joined_df = join_lookup(
            spark.range(100),
            runtime.broadcast_if_small(spark.range(num_keys)),
            ["id"],
            "left_semi",
        )
        assert ("Broadcast" in explain_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            num_keys,
        )


def test_spread_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        runtime.spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in explain_plan(
        runtime.spread(spark.range(0, 100, numPartitions=parallelism))
    )


def test_input_splits_scale_with_inventory_size(spark, awkward, configure, monkeypatch):
    configure({"spark.sql.files.openCostInBytes": "1"})
    baseline_df = awkward.table("inventory")
    num_splits = 3 * spark.sparkContext.defaultParallelism
    split_bytes = (
        os.path.getsize(table_path(awkward.data_dir, "inventory")) // num_splits
    )
    monkeypatch.setattr("stayfill.sources.tables.INVENTORY_SPLIT_BYTES", split_bytes)
    inventory_df = awkward.table("inventory")

    assert (
        inventory_df.sparkSession is spark
        and inventory_df.filter("NOT is_deleted").rdd.getNumPartitions() >= num_splits
    )
    assert to_multiset(inventory_df) == to_multiset(baseline_df)


def test_shuffle_partitions_scale_with_backfill_size(
    spark, awkward, configure, monkeypatch, output
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    inventory_df = awkward.table("inventory")
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", inventory_df.count() // 10)
    cells_df = backfill_supply(inventory_df, str(output))

    assert len({re.search(r"part-\d+", file)[0] for file in cells_df.inputFiles()}) > 1
    assert (
        cells_df.sparkSession is spark
        and spark.conf.get("spark.sql.shuffle.partitions") == "1"
    )
    assert to_multiset(cells_df) == to_multiset(unpivot_supply(awkward.daily_supply))


@pytest.mark.parametrize(
    ("days", "shuffles"), [(MAX_OPEN_DAYS - 1, 2), (MAX_OPEN_DAYS, 3)]
)
def test_backfill_repartitions_by_day_only_for_long_date_ranges(
    spark, monkeypatch, output, days, shuffles
):
    write_spy = Mock(wraps=replace_days)
    monkeypatch.setattr("stayfill.jobs.supply_tables.replace_days", write_spy)
    rows = [
        inventory_line(1, 2, "bed1", creation_date=created_at)
        for created_at in [None, *map(moment, range(days))]
    ]
    cells_df = backfill_supply(
        spark.createDataFrame(rows * 2, TABLE_SCHEMAS["inventory"]), str(output)
    )

    assert explain_plan(write_spy.call_args.args[0]).count(") Exchange") == shuffles
    assert collect_sorted_tuples(cells_df) == [
        (day(offset), 1, 1, "Bed1", day(1), 4) for offset in range(days)
    ]


@pytest.mark.parametrize(
    ("days", "shuffles"), [(MAX_OPEN_DAYS - 1, 0), (MAX_OPEN_DAYS, 1)]
)
def test_history_merge_repartitions_by_day_only_for_long_date_ranges(
    spark, monkeypatch, output, days, shuffles
):
    write_spy = Mock(wraps=replace_days)
    monkeypatch.setattr("stayfill.jobs.supply_tables.replace_days", write_spy)
    cells = [
        (as_of, 1, 1, "Bed1", day(1), 4) for as_of in [None, *map(day, range(days))]
    ]
    history_df = merge_history(
        spark.createDataFrame(cells * 2, ["as_of", *CELL_KEY, "units"]), str(output)
    )

    assert explain_plan(write_spy.call_args.args[0]).count(") Exchange") == shuffles
    assert collect_sorted_tuples(history_df) == [
        (1, 1, "Bed1", day(1), day(0), None, 4, None)
    ]


def test_daily_supply_shuffles_only_required_aggregates(awkward):
    nodes = explain_plan(unpivot_supply(awkward.daily_supply)).split("\n\n")
    assert len([node for node in nodes if ") Exchange" in node]) == 2
    assert not any("collect_list" in node or "any_bed" in node for node in nodes)
    assert to_multiset(awkward.daily_supply) == to_multiset(
        daily_supply(awkward.table("inventory"), in_order=False)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_latest_run_without_nights_supersedes_older_runs_and_duplicates_are_summed(
    spark, in_order
):
    superseded = [
        inventory_line(1, 5, "bed1", run_count=1),
        inventory_line(1, 5, "bed1", stay_date=None),
    ]
    duplicates = [
        inventory_line(1, count, "bed1", resort_id=2) for count in (3, 3, None)
    ]
    null_key_rows = [
        inventory_line(1, 9, "bed1", resort_id=None),
        inventory_line(1, 9, "bed1", resort_id=2, run_count=None),
    ]
    inventory_df = spark.createDataFrame(
        [*superseded, *duplicates, *null_key_rows], TABLE_SCHEMAS["inventory"]
    )

    assert collect_sorted_tuples(
        unpivot_supply(daily_supply(inventory_df, in_order=in_order))
    ) == [(TODAY, 2, 1, "Bed1", day(1), 6)]
    assert daily_supply(inventory_df.limit(0), in_order=in_order).isEmpty()


def test_reconciliation_join_reuses_supply_partitioning(
    spark, awkward_dir, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    checkpoint_spy = Mock(wraps=runtime.checkpoint)
    monkeypatch.setattr(offers, "checkpoint", checkpoint_spy)
    result_df = offers.capture_inventory_reconciliation(spark, awkward_dir)
    # select("*") creates an unexecuted plan, which lists each node only once.
    plan = explain_plan(checkpoint_spy.call_args.args[0].select("*"))

    assert (
        len(
            [
                node
                for node in plan.split("\n\n")
                if ") Exchange\n" in node and "studio_units" in node
            ]
        )
        == 1
    )
    assert "Broadcast" not in plan and result_df.sparkSession is spark
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward_dir, CAPTURE_INVENTORY_RECONCILIATION)
    )


def test_sellout_features_use_one_scan_and_two_shuffles(awkward, configure):
    configure(NO_BROADCAST_CONF)
    features_df = _build_cell_features(awkward.table("inventory"), null_flag=True)
    plan = explain_plan(with_adjacent_day(features_df, "units_after", 1))
    supply_df = unpivot_supply(awkward.daily_supply)

    assert (plan.count("ReadSchema"), plan.count(") Exchange")) == (1, 2)
    assert to_multiset(features_df.select(*supply_df.columns)) == to_multiset(supply_df)


def test_history_read_shuffles_once_by_property_without_sort(awkward, output):
    cells_df = runtime.checkpoint_to_parquet(unpivot_supply(awkward.daily_supply))
    merge_history(cells_df.filter(col("as_of") < TODAY), str(output))
    plan = explain_plan(merge_history(cells_df, str(output)))

    assert plan.count(") Exchange") == 1 and "Sort" not in plan
    assert re.search(
        r"hashpartitioning\(resort_id#\w+, property_type_id#\w+, \d+\)", plan
    )


def test_inventory_ingest_writes_date_partitions_without_sort(
    spark, awkward, output, monkeypatch
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_spy = Mock(wraps=replace_days)
    monkeypatch.setattr("stayfill.sources.tables.replace_days", write_spy)
    ingested_df = ingest_inventory(awkward.table("inventory"), str(output))

    assert int(
        write_spy.call_args.args[0].sparkSession.conf.get(max_writers_key)
    ) > len(list(output.glob("*/scrape_date=*")))
    assert spark.conf.get(max_writers_key) == "0"
    assert ingested_df.sparkSession is spark and to_multiset(
        ingested_df.drop("scrape_date")
    ) == to_multiset(awkward.table("inventory"))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or runtime.get_shared_dir(
        spark
    )
    first_path = runtime.new_scratch_path(spark)
    second_path = runtime.new_scratch_path(spark)
    assert first_path != second_path and shared_dir in first_path


def test_local_session_without_shared_dir_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert [shared_dir] == checkpoint_dirs == [str(path) for path in tmp_path.iterdir()]


def test_cluster_session_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
