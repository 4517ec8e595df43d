"""Predict the probability that a scrape run is faulty at ingestion, before its confirmation scrape arrives.

Features compare each run with the resort's last confirmed run. Confirmation scrapes from earlier days provide the
labels that distinguish scrape faults from real booking activity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, struct, try_divide, when

from stayfill.functions.numbers import coalesce_zero
from stayfill.models.fitting import (
    evaluate_classifier,
    train_classifier,
    with_probability,
)
from stayfill.operators.inventory import RUN_KEYS, with_scrape_date
from stayfill.operators.readings import reconcile_readings, align_readings
from stayfill.operators.tables import all_not_null, join_lookup
from stayfill.runtime import broadcast_if_small, checkpoint
from stayfill.sources.csv_files import write_report

MODEL_PATH = "scrape_faults/model"
METRICS_PATH = "scrape_faults/quality"

_DIFF_FEATURES = ["lost", "gained", "thinned", "repeated", "changed", "gap", "drift"]


def previous_runs(unconfirmed: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return the rows of the last confirmed run before each unconfirmed run, keyed by the unconfirmed run."""
    run = struct("scrape_date", "run_count")
    timeline = (
        unconfirmed.select(*RUN_KEYS, lit(False).alias("is_confirmed"))
        .union(confirmed.select(*RUN_KEYS, lit(True)))
        .filter(all_not_null(RUN_KEYS))
        .distinct()
    )
    # The window holds at most two rows per run, with the unconfirmed row sorted before the confirmed one.
    history_window = Window.partitionBy("resort_id").orderBy(
        "scrape_date", "run_count", "is_confirmed"
    )
    run_pairs = (
        timeline.withColumn(
            "previous", F.max(when(col("is_confirmed"), run)).over(history_window)
        )
        .filter(~col("is_confirmed"))
        .select("resort_id", "previous.*", run.alias("later"))
    )
    previous_rows = join_lookup(
        confirmed, broadcast_if_small(run_pairs), RUN_KEYS, "inner"
    )
    return previous_rows.withColumns(
        {name: col("later")[name] for name in ("scrape_date", "run_count")}
    )


def compute_run_diff_features(
    unconfirmed: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Compare each run with the previous confirmed run on current and future nights. All features are ratios."""
    rows, previous_rows, units, previous_units = map(
        col, ["rows", "other_rows", "units", "other_units"]
    )
    in_both = (rows > 0) & (previous_rows > 0)

    def fraction_matching(condition: Column, row_filter: Column) -> Column:
        return avg(when(row_filter, condition.cast("int")))

    baseline = previous_runs(unconfirmed, confirmed).filter(
        col("stay_date") >= col("scrape_date")
    )
    return (
        align_readings(unconfirmed, baseline)
        .groupBy(*RUN_KEYS)
        .agg(
            fraction_matching(rows == 0, previous_rows > 0).alias("lost"),
            when(
                F.max(previous_rows) > 0,
                fraction_matching(previous_rows == 0, rows > 0),
            ).alias("gained"),
            fraction_matching(rows < previous_rows, in_both).alias("thinned"),
            fraction_matching(rows > previous_rows, in_both).alias("repeated"),
            fraction_matching(F.abs(units - previous_units) > 1, in_both).alias(
                "changed"
            ),
            try_divide(
                F.sum(F.abs(units - previous_units)), F.sum(units + previous_units)
            ).alias("gap"),
            try_divide(
                F.abs(F.sum(units - previous_units)), F.sum(units + previous_units)
            ).alias("drift"),
        )
    )


def predict_faults(
    unconfirmed: DataFrame, inventory: DataFrame, split_date: date, output_dir: str
) -> DataFrame:
    """Train on runs before ``split_date`` and return the rest with ``fault_chance`` and the ``is_faulty`` label."""
    confirmed = with_scrape_date(inventory)
    labels = reconcile_readings(unconfirmed, confirmed).select(*RUN_KEYS, "is_faulty")
    runs = checkpoint(
        compute_run_diff_features(unconfirmed, confirmed).join(labels, RUN_KEYS)
    )
    # Scale and clip each feature at several caps so a linear model can learn where a difference becomes anomalous.
    features = [
        least(coalesce_zero(col(name)) / cap, lit(1))
        for name in _DIFF_FEATURES
        for cap in (0.1, 0.3, 1)
    ]
    model_path = f"{output_dir}/{MODEL_PATH}"
    train_classifier(
        runs.filter(col("scrape_date") < split_date), features, "is_faulty", model_path
    )
    scored = with_probability(
        runs.filter(col("scrape_date") >= split_date),
        features,
        "fault_chance",
        model_path,
    )
    write_report(
        evaluate_classifier(scored, "fault_chance", "is_faulty"),
        f"{output_dir}/{METRICS_PATH}",
    )
    return scored.select(*RUN_KEYS, "fault_chance", "is_faulty")
