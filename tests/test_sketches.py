"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from stayfill.jobs.scrape_quality import store_coverage_sketches
from stayfill.operators.inventory import scraped_between
from stayfill.operators.sketches import UNIT_NIGHT_KEYS, coverage_estimate, hot_nights
from stayfill.plans import inventory, inventory_sql, offers, offers_sql
from tests.support import day, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scrape_coverage(spark, data_dir):
    estimates = {
        row.scrape_date: row
        for row in inventory.approx_scrape_coverage(spark, data_dir).collect()
    }
    exact_rows = run_sql(data_dir, inventory_sql.EXACT_SCRAPE_COVERAGE).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["scrape_date"]]
        assert estimate.records == exact["records"]
        assert estimate.day_estimate == pytest.approx(exact["on_day"], rel=0.03, abs=2)
        assert estimate.running_estimate == pytest.approx(
            exact["so_far"], rel=0.03, abs=2
        )


def test_stored_sketches_support_date_range_queries(awkward, output):
    inventory_df = awkward.table("inventory")
    store_coverage_sketches(scraped_between(inventory_df, None, day(-1)), str(output))
    sketches_df = store_coverage_sketches(
        scraped_between(inventory_df, day(-1), None), str(output)
    )

    estimate = coverage_estimate(
        sketches_df.filter(col("scrape_date").between(day(-2), day(0)))
    ).first()

    exact_df = (
        scraped_between(inventory_df, day(-2), day(0))
        .filter("NOT is_deleted")
        .select(*UNIT_NIGHT_KEYS)
        .distinct()
    )
    assert sketches_df.count() == 5
    assert estimate.unit_nights == pytest.approx(exact_df.count(), rel=0.03)


def test_points_quantiles(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in offers.approx_points_quantiles(spark, data_dir).collect()
    }
    groups = run_sql(data_dir, offers_sql.EXACT_NIGHTLY_PRICES).to_pylist()
    assert len(estimates) == len(groups)
    for group in groups:
        estimate, prices = (
            estimates[group["unit_type"], group["check_in_month"]],
            group["prices"],
        )
        assert estimate.offers == len(prices)
        for quantile, price in {
            0.1: estimate.p10,
            0.5: estimate.p50,
            0.9: estimate.p90,
        }.items():
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert (
                min(abs(rank - quantile * len(prices)) for rank in ranks)
                <= len(prices) / 100 + 1
            )


def check_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(row.resort_id, row.stay_date): row.demand_estimate for row in rows}
    assert {row.total_demands for row in rows} == {total}
    assert {
        night for night, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for night, estimate in estimates.items():
        assert exact_counts[night] >= 0.001 * total
        assert abs(estimate - exact_counts[night]) <= 0.001 * total


def test_hot_nights_when_cardinality_exceeds_sketch_capacity(spark):
    resort_expr = when(col("id") % 5 == 0, -floor(sqrt(col("id") / 12))).otherwise(
        col("id")
    )
    orders_df = spark.range(0, 300_000, numPartitions=12).select(
        resort_expr.alias("resort_id"),
        lit(day(1)).alias("arrival"),
        lit(day(2)).alias("departure"),
    )
    counts = orders_df.groupBy("resort_id").count().toArrow().to_pydict()
    exact_counts = {
        (resort_id, day(1)): count
        for resort_id, count in zip(counts["resort_id"], counts["count"])
    }
    check_heavy_hitters(hot_nights(orders_df).collect(), exact_counts)
