"""Tests for model accuracy on holdout data and for data leakage from the holdout period."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stayfill.models.booking_propensity import predict_bookings
from stayfill.models.points_price import predict_prices
from stayfill.models.scrape_faults import previous_runs
from stayfill.models.sellout_risk import predict_sellouts
from stayfill.operators.bookings import with_booked_flag
from stayfill.operators.inventory import scraped_between
from stayfill.plans import models, models_sql
from tests.support import (
    to_multiset,
    day,
    inventory_line,
    moment,
    make_order_tables,
    read_report,
    run_sql,
    write_tables,
)


def area_under_roc(rows, score_col, label_col):
    positives = np.array([row[score_col] for row in rows if row[label_col] is True])[
        :, None
    ]
    negatives = np.array([row[score_col] for row in rows if row[label_col] is False])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def collect_scores(df, score_col, *key_cols):
    return {tuple(row[key] for key in key_cols): row[score_col] for row in df.collect()}


def test_sellout_risk_ranks_next_day_sellouts(spark, larger_sample_dir, output):
    result_df = models.sellout_risk_model(
        spark, larger_sample_dir, output_dir=str(output)
    )
    rows = result_df.collect()

    assert to_multiset(result_df.drop("risk")) == to_multiset(
        run_sql(larger_sample_dir, models_sql.SELLOUT_LABELS)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    auc = area_under_roc(rows, "risk", "sold_out")
    assert auc >= 0.75
    (metrics,) = read_report(output / "sellout_risk/quality")
    assert float(metrics["area_under_roc"]) == pytest.approx(auc, abs=0.01)


def test_sellout_risk_ignores_future_scrapes(awkward, output):
    inventory_df = awkward.table("inventory")
    key_cols = ["resort_id", "property_type_id", "bed_type", "stay_date"]
    with_future_df = predict_sellouts(inventory_df, day(-1), f"{output}/a")
    without_future_df = predict_sellouts(
        scraped_between(inventory_df, None, day(-1)), day(-1), f"{output}/b"
    )

    assert to_multiset(with_future_df.drop("risk")) == to_multiset(
        run_sql(awkward.data_dir, models_sql.SELLOUT_LABELS)
    )
    assert collect_scores(with_future_df, "risk", *key_cols) == pytest.approx(
        collect_scores(without_future_df, "risk", *key_cols)
    )


def test_booking_propensity_ranks_booked_orders(spark, larger_sample_dir, output):
    result_df = models.booking_propensity_model(
        spark, larger_sample_dir, output_dir=str(output)
    )

    assert to_multiset(result_df.drop("propensity")) == to_multiset(
        run_sql(larger_sample_dir, models_sql.RECENT_ORDER_OUTCOMES)
    )
    auc = area_under_roc(result_df.collect(), "propensity", "booked")
    assert auc >= 0.68
    (metrics,) = read_report(output / "booking_propensity/quality")
    assert float(metrics["area_under_roc"]) == pytest.approx(auc, abs=0.01)


def test_booking_propensity_ignores_holdout_labels(awkward, output):
    orders_df = with_booked_flag(
        *map(awkward.table, ["stay_orders", "order_bookings", "bookings"])
    )
    is_before_cutoff = col("created_on").cast("date") < day(-2)
    masked_df = orders_df.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in ["status_id", "booked"]}
    )

    scores = collect_scores(
        predict_bookings(orders_df, 34, day(-2), f"{output}/a"),
        "propensity",
        "order_id",
    )
    masked_scores = collect_scores(
        predict_bookings(masked_df, 34, day(-2), f"{output}/b"),
        "propensity",
        "order_id",
    )

    assert all(0 <= probability <= 1 for probability in scores.values())
    assert scores == pytest.approx(masked_scores)


def test_booking_propensity_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_order_tables((["bed1"], 1, 3)))
    assert models.booking_propensity_model(spark, data_dir).collect() == [
        (1, pytest.approx(0.5), None)
    ]


def test_price_model_outperforms_flat_rate_baseline(spark, larger_sample_dir, output):
    result_df = models.points_price_model(
        spark, larger_sample_dir, output_dir=str(output)
    )
    baseline = run_sql(larger_sample_dir, models_sql.FLAT_RATE_QUOTES)

    assert to_multiset(result_df.drop("predicted_points")) == to_multiset(
        baseline.drop("flat_quote")
    )
    model_mae = np.mean(
        [abs(row.predicted_points - row.original_points) for row in result_df.collect()]
    )
    baseline_mae = np.abs(
        baseline["flat_quote"].to_numpy() - baseline["original_points"].to_numpy()
    ).mean()
    assert model_mae <= 0.3 * baseline_mae
    (metrics,) = read_report(output / "points_price/quality")
    assert float(metrics["model_error"]) == pytest.approx(model_mae)
    assert float(metrics["baseline_error"]) == pytest.approx(baseline_mae)


def test_price_model_scores_unseen_units_without_target_leakage(awkward, output):
    is_holdout = col("fetch_timestamp").cast("date") >= day(-1)
    unseen_df = awkward.units.withColumn(
        "product_id", when(is_holdout, "new").otherwise(col("product_id"))
    )
    inflated_df = unseen_df.withColumn(
        "original_points", col("original_points") * when(is_holdout, 9).otherwise(1)
    )

    predictions, inflated_predictions = (
        collect_scores(
            predict_prices(units_df, day(-1), f"{output}/{name}"),
            "predicted_points",
            "file_name",
            "unit_no",
        )
        for name, units_df in [("a", unseen_df), ("b", inflated_df)]
    )

    assert predictions and all(0 < points < math.inf for points in predictions.values())
    assert predictions == pytest.approx(inflated_predictions)


def test_price_model_predicts_null_without_training_data(awkward, output):
    predictions_df = predict_prices(awkward.units, day(-30), str(output))
    assert {row.predicted_points for row in predictions_df.collect()} == {None}


def test_segments_explain_most_variance(spark, larger_sample_dir, output):
    result = (
        models.resort_segments(spark, larger_sample_dir, output_dir=str(output))
        .orderBy("resort_id")
        .toArrow()
    )
    expected = run_sql(larger_sample_dir, models_sql.WEEKDAY_PROFILES).sort_by(
        "resort_id"
    )
    profiles = np.array(expected["profile"].to_pylist())
    segments = result["segment"].to_numpy()

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert result["resort_id"].to_pylist() == expected["resort_id"].to_pylist()
    assert result["weekend_share"].to_numpy() == pytest.approx(
        profiles[:, 4] + profiles[:, 5]
    )
    assert set(segments) == {0, 1, 2, 3}
    assert sum(
        sum_of_squares(profiles[segments == segment]) for segment in range(4)
    ) <= 0.4 * sum_of_squares(profiles)
    for row in read_report(output / "resort_segments/profiles"):
        members = profiles[segments == int(row["segment"])]
        assert (int(row["resorts"]), float(row["sunday"])) == (
            len(members),
            pytest.approx(members[:, 6].mean()),
        )


def test_all_identical_profiles_form_single_segment(spark, tmp_path, output):
    stale_model_dir = output / "resort_segments/model/metadata"
    stale_model_dir.mkdir(parents=True)
    inventory = [
        inventory_line(2, units, "bed1", resort_id=resort)
        for resort, units in enumerate([3, 8, 0, -1])
    ]
    rows = models.resort_segments(
        spark, write_tables(tmp_path, inventory=inventory), output_dir=str(output)
    ).collect()
    assert sorted(rows) == [(0, 1.0, 0), (1, 1.0, 0)]
    assert not stale_model_dir.exists()


def test_anomaly_scores_flag_only_injected_faults(spark, tmp_path):
    rng = random.Random(6)
    faults = {
        3: "too_few_nights",
        6: "counts_too_high",
        9: "counts_too_low",
        12: "too_many_rows",
    }
    inventory = []
    for resort, size in [(1, 4), (2, 40)]:
        for run in range(16):
            fault = faults.get(run)
            factor = {"counts_too_high": 10, "counts_too_low": 0.25}.get(fault, 1)
            for night in range(5 if fault == "too_few_nights" else 30):
                count = math.ceil(rng.randint(size, 2 * size) * factor)
                record = inventory_line(
                    night,
                    count,
                    "bed1",
                    resort_id=resort,
                    run_count=run,
                    creation_date=moment(-run),
                )
                inventory += [record] * (2 if fault == "too_many_rows" else 1)
    inventory += [
        inventory_line(1, count, "bed1", resort_id=3, run_count=count)
        for count in (1, 1000)
    ]

    rows = models.scrape_anomaly_scores(
        spark, write_tables(tmp_path, inventory=inventory)
    ).collect()

    flagged_runs = {
        (row.resort_id, row.run_count): row.likely_fault
        for row in rows
        if row.is_suspect
    }
    assert flagged_runs == {
        (resort, run): fault for resort in (1, 2) for run, fault in faults.items()
    }
    assert {row.resort_id for row in rows if row.is_suspect is None} == {3}


def test_anomaly_scores_are_finite_for_edge_cases(spark, awkward_dir):
    rows = models.scrape_anomaly_scores(spark, awkward_dir).collect()
    assert rows and all(0 <= row.anomaly_score < math.inf for row in rows)


def test_fault_model_detects_faulty_runs_before_rescrape(spark, larger_sample_dir):
    rows = models.scrape_fault_model(spark, larger_sample_dir).collect()
    assert min(row.scrape_date for row in rows) == day(0)
    assert area_under_roc(rows, "fault_chance", "is_faulty") >= 0.95


def test_previous_runs_matches_only_strictly_earlier_runs(spark):
    runs = [
        (1, day(-1), 7, "yesterday"),
        (1, day(0), 1, "morning"),
        (1, day(0), 2, "noon"),
        (2, day(0), 1, "first"),
    ]
    confirmed_df = spark.createDataFrame(
        runs, "resort_id BIGINT, scrape_date DATE, run_count BIGINT, note STRING"
    )
    result_df = previous_runs(confirmed_df, confirmed_df).select(*confirmed_df.columns)
    assert sorted(result_df.collect()) == [
        (1, day(0), 1, "yesterday"),
        (1, day(0), 2, "morning"),
    ]
