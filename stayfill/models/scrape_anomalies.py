"""Detect scrape runs whose metrics suggest a scraper fault, before they trigger false alerts.

Each resort's baseline uses the median and interquartile range (IQR) of its run metrics, so it is robust to a few
faulty runs. A run's anomaly score is its largest absolute robust z-score across those metrics.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from stayfill.functions.numbers import clamp_non_negative
from stayfill.operators.inventory import RUN_KEYS, live_inventory
from stayfill.runtime import checkpoint
from stayfill.sources.tables import write_table

MODEL_PATH = "scrape_anomalies/model"

ANOMALY_THRESHOLD = 4.0
# Resorts with fewer runs have no reliable baseline, so their runs are not classified.
MIN_RUNS = 4
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


class _Signal(NamedTuple):
    """A run metric, its minimum spread, and the fault labels for abnormally low and high values."""

    measure: str
    on_log_scale: bool
    least_spread: float
    too_low: str
    too_high: str

    def value(self) -> Column:
        return log1p(self.measure) if self.on_log_scale else col(self.measure)


_SIGNALS = [
    _Signal("nights", True, 0.08, "too_few_nights", "too_many_nights"),
    _Signal("records", True, 0.10, "too_few_rows", "too_many_rows"),
    _Signal("mean_units", True, 0.12, "counts_too_low", "counts_too_high"),
    _Signal("sold_out_share", False, 0.08, "too_few_sold_out", "too_many_sold_out"),
    _Signal(
        "bad_count_share", False, 0.04, "too_few_bad_counts", "too_many_bad_counts"
    ),
]


def compute_run_metrics(inventory: DataFrame) -> DataFrame:
    """Aggregate metrics for each scrape run, excluding withdrawn rows."""
    count = col("available_count")
    return (
        live_inventory(inventory)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("records"),
            count_distinct("stay_date").alias("nights"),
            avg(clamp_non_negative(count)).alias("mean_units"),
            (count_if(count == 0) / F.count("*")).alias("sold_out_share"),
            (count_if(count.isNull() | (count < 0)) / F.count("*")).alias(
                "bad_count_share"
            ),
        )
    )


def fit_baselines(runs: DataFrame) -> DataFrame:
    """Compute each resort's run count and the median and IQR-based spread of every metric."""

    def compute_baseline(signal: _Signal) -> Column:
        quartiles = percentile_approx(signal.value(), [0.25, 0.5, 0.75])
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR,
            lit(signal.least_spread),
        )
        return struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(
            f"normal_{signal.measure}"
        )

    return runs.groupBy("resort_id").agg(
        F.count("*").alias("known_runs"), *map(compute_baseline, _SIGNALS)
    )


def score_runs(runs: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_suspect`` (null with too little history) and, for suspect runs, ``likely_fault``."""

    def compute_deviation(signal: _Signal) -> Column:
        baseline = col(f"normal_{signal.measure}")
        z_score = (signal.value() - baseline["centre"]) / baseline["spread"]
        fault = when(z_score < 0, signal.too_low).otherwise(signal.too_high)
        return struct(F.abs(z_score).alias("score"), fault.alias("fault"))

    score = coalesce(col("worst.score"), lit(0.0))
    is_suspect = when(col("known_runs") >= MIN_RUNS, score >= ANOMALY_THRESHOLD)
    return (
        runs.join(baselines, "resort_id", "left")
        .withColumn("worst", greatest(*map(compute_deviation, _SIGNALS)))
        .select(
            *runs.columns,
            score.alias("anomaly_score"),
            is_suspect.alias("is_suspect"),
            when(is_suspect, col("worst.fault")).alias("likely_fault"),
        )
    )


def find_scrape_anomalies(inventory: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save per-resort baselines, then score all runs against them."""
    runs = checkpoint(compute_run_metrics(inventory))
    return score_runs(
        runs, write_table(fit_baselines(runs), f"{output_dir}/{MODEL_PATH}")
    )
