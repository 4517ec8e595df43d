"""Tests for sorting and running aggregates over groups that span many partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, least, lit, when

from stayfill.operators.ordering import (
    number_rows,
    preview,
    running_max,
    running_sum,
    sort_rows,
    with_previous,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def events():
    """Return time-ordered (group, time, amount) tuples, including a skewed group and a null group."""
    rng = random.Random(3)
    return [
        (rng.choice(["busy"] * 7 + ["a", "z", None]), time, rng.randint(-5, 9))
        for time in range(600)
    ]


@pytest.fixture
def rows(spark, events):
    return spark.createDataFrame(events[::-1], "grp STRING, time BIGINT, amount BIGINT")


def test_running_sum_accumulates_across_partitions(rows, events):
    totals, expected = defaultdict(int), {}
    for group, time, amount in events:
        totals[group] += amount
        expected[time] = totals[group]

    result_df = running_sum(rows, "total", col("amount"), ["time"], within=["grp"])

    assert dict(result_df.select("time", "total").collect()) == expected


def test_running_max_skips_nulls(rows, events):
    latest_times, expected = {}, {}
    for group, time, amount in events:
        if amount == 9:
            latest_times[group] = time
        expected[time] = latest_times.get(group)

    result_df = running_max(
        rows, "peak", when(col("amount") == 9, col("time")), ["time"], within=["grp"]
    )

    assert dict(result_df.select("time", "peak").collect()) == expected


def test_previous_row_is_found_across_partitions(rows, events):
    previous_amounts, expected = {}, {}
    for group, time, amount in events:
        expected[time] = previous_amounts.get(group)
        previous_amounts[group] = amount

    result_df = with_previous(rows, ["amount"], ["time"], within=["grp"])

    assert dict(result_df.select("time", "previous.amount").collect()) == expected


def test_duplicate_rows_get_unique_row_numbers(spark):
    duplicates_df = spark.range(0, 500, numPartitions=10).select(
        lit("same").alias("text")
    )
    assert collect_sorted_tuples(
        number_rows(duplicates_df, "n", ["text"]).select("n")
    ) == [(n,) for n in range(1, 501)]


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 8000, numPartitions=16).select(
        least("id", lit(100)).alias("key")
    )
    partitions = sort_rows(skewed_df, ["key"]).rdd.glom().collect()
    assert [row.key for partition in partitions for row in partition] == [
        *range(100),
        *[100] * 7900,
    ]
    assert max(map(len, partitions)) <= 2000


def test_null_ordering_and_string_collation(spark):
    names_df = spark.createDataFrame(
        [("a",), (None,), ("🌴",), ("Ｚ",), (" z",), ("B",)], "name STRING"
    )
    by_code_point = [" z", "B", "a", "Ｚ", "🌴"]
    assert [row.name for row in sort_rows(names_df, ["name"]).collect()] == [
        *by_code_point,
        None,
    ]
    assert [
        row.name for row in sort_rows(names_df, ["name"], nulls_first=True).collect()
    ] == [None, *by_code_point]
    assert collect_sorted_tuples(preview(names_df, ["name"], 2)) == [
        (1, " z"),
        (2, "B"),
    ]
