"""Predict the points price of a stay, to quote stays that were not fetched and to detect price anomalies.

The nightly price is a base rate multiplied by factors for unit size, share of weekend nights, resort, season
and individual unit. The factors are fitted in that order on the log price, each to the residuals of the
previous ones. Unseen categories get a factor of 1.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_add,
    datediff,
    exp,
    lit,
    log,
    pmod,
    rint,
    weekday,
)

from stayfill.functions.dates import WEEKEND_NIGHTS, timestamp_ntz_literal, week_start
from stayfill.models.fitting import fit_group_effects, with_group_effect
from stayfill.runtime import checkpoint
from stayfill.sources.csv_files import write_report
from stayfill.sources.tables import write_table

MODEL_PATH = "points_price/model"
METRICS_PATH = "points_price/quality"

FACTORS = {
    "size": ["unit_type"],
    "weekend": ["weekend_tenths"],
    "resort": ["product_id"],
    "season": ["stay_week"],
    "unit": ["product_id", "unit_type", "unit_name"],
}
_PRIOR_WEIGHT = 0.5


def _nights() -> Column:
    return datediff("check_out", "check_in")


def _with_calendar_features(stays: DataFrame) -> DataFrame:
    """Add the share of weekend nights, in tenths, and the week containing the stay's midpoint."""
    first_weekday = weekday("check_in")
    weekend_nights = sum(
        ceil((_nights() - pmod(night - first_weekday, lit(7))) / 7)
        for night in WEEKEND_NIGHTS
    )
    midpoint = date_add("check_in", (_nights() / 2).cast("int"))
    return stays.withColumns(
        {
            "weekend_tenths": rint(10 * weekend_nights / _nights()).cast("int"),
            "stay_week": week_start(midpoint),
        }
    )


def _apply_factor(stays: DataFrame, effects: DataFrame) -> DataFrame:
    with_factor = with_group_effect(stays, effects, "log_factor")
    return with_factor.withColumn("log_rate", col("log_rate") + col("log_factor")).drop(
        "log_factor"
    )


def train_price_model(stays: DataFrame, path: str) -> None:
    """Fit the base rate and factors on priced stays, and save each as a table under ``path``."""
    observed = log(col("original_points") / _nights())
    base = write_table(stays.agg(avg(observed).alias("log_rate")), f"{path}/base")
    fitted = _with_calendar_features(stays).withColumn(
        "log_rate", lit(base.first().log_rate).cast("double")
    )
    for name, keys in FACTORS.items():
        effects = fit_group_effects(
            fitted, keys, observed - col("log_rate"), _PRIOR_WEIGHT
        )
        fitted = _apply_factor(fitted, write_table(effects, f"{path}/{name}"))


def apply_price_model(stays: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_points`` from the saved model, using only the product, unit and stay dates."""
    read_parquet = stays.sparkSession.read.parquet
    base_rate = lit(read_parquet(f"{path}/base").first().log_rate).cast("double")
    predictions = _with_calendar_features(stays).withColumn("log_rate", base_rate)
    for name in FACTORS:
        predictions = _apply_factor(predictions, read_parquet(f"{path}/{name}"))
    return predictions.select(
        *stays.columns, (exp("log_rate") * _nights()).alias("predicted_points")
    )


def predict_prices(units: DataFrame, cutoff_date: date, output_dir: str) -> DataFrame:
    """Train on units fetched before ``cutoff_date`` and predict prices for units fetched on or after it.

    Reports the mean absolute error of both the model and a flat nightly rate baseline.
    """
    points = col("original_points")
    attribute_cols = [
        "product_id",
        "unit_type",
        "unit_name",
        "check_in",
        "check_out",
        "fetch_timestamp",
    ]
    priced = units.filter((points > 0) & (_nights() > 0))
    examples = checkpoint(
        priced.select("file_name", "unit_no", points, *attribute_cols)
    )
    is_recent = col("fetch_timestamp") >= timestamp_ntz_literal(cutoff_date)

    model_path = f"{output_dir}/{MODEL_PATH}"
    train_price_model(examples.filter(~is_recent), model_path)
    predictions = checkpoint(apply_price_model(examples.filter(is_recent), model_path))

    flat_rate = (
        examples.filter(~is_recent)
        .agg(F.sum(points.cast("double")) / F.sum(_nights()))
        .scalar()
    )
    metrics = predictions.withColumn("baseline_points", flat_rate * _nights()).agg(
        count("*").alias("cases"),
        avg(F.abs(col("predicted_points") - points)).alias("model_error"),
        avg(F.abs(col("baseline_points") - points)).alias("baseline_error"),
    )
    write_report(metrics, f"{output_dir}/{METRICS_PATH}")
    return predictions.select(
        "file_name", "unit_no", "original_points", "predicted_points"
    )
