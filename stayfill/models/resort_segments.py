"""Cluster resorts by weekly availability pattern, such as sold out at weekends or sold out midweek."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, weekday, when

from stayfill.functions.dates import WEEKEND_NIGHTS
from stayfill.functions.numbers import clamp_non_negative, coalesce_zero
from stayfill.runtime import checkpoint, run_concurrently
from stayfill.sources.csv_files import write_report

MODEL_PATH = "resort_segments/model"
SEGMENT_PROFILES_PATH = "resort_segments/profiles"

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
# k-means can converge to a poor local optimum, so train with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def weekly_profiles(availability: DataFrame) -> DataFrame:
    """Return each resort's mean available units per weekday, normalized to sum to 1.

    Resorts with no available units are excluded.
    """
    units = clamp_non_negative(col("units"))
    means = [
        coalesce_zero(avg(when(weekday("stay_date") == index, units))).alias(day)
        for index, day in enumerate(WEEKDAYS)
    ]
    weekly_total = sum(map(col, WEEKDAYS))
    shares = [(col(day) / weekly_total).alias(day) for day in WEEKDAYS]
    return (
        availability.groupBy("resort_id")
        .agg(*means)
        .filter(weekly_total > 0)
        .select("resort_id", *shares)
    )


def segment_resorts(
    availability: DataFrame, output_dir: str, num_segments: int = 4
) -> DataFrame:
    """Assign each resort a ``segment``, and write a report of each segment's size and mean profile."""
    profiles = checkpoint(weekly_profiles(availability)).withColumn(
        "features", array_to_vector(array(*WEEKDAYS))
    )
    if len(profiles.select(*WEEKDAYS).distinct().take(2)) < 2:
        # There is nothing to cluster, and Spark's k-means fails on a single point. Overwrite the model path with
        # the profile so that a stale model is not mistaken for this run's output.
        profiles.select(*WEEKDAYS).distinct().write.parquet(
            f"{output_dir}/{MODEL_PATH}", mode="overwrite"
        )
        clustered = profiles.withColumn("segment", lit(0))
    else:
        estimators = [
            KMeans(k=num_segments, seed=seed, predictionCol="segment")
            for seed in _SEEDS
        ]
        models = run_concurrently(
            availability.sparkSession,
            *(partial(estimator.fit, profiles) for estimator in estimators),
        )
        min(
            models, key=lambda model: model.summary.trainingCost
        ).write().overwrite().save(f"{output_dir}/{MODEL_PATH}")
        clustered = KMeansModel.load(f"{output_dir}/{MODEL_PATH}").transform(profiles)

    mean_profile = [avg(day).alias(day) for day in WEEKDAYS]
    segment_summary = clustered.groupBy("segment").agg(
        count("*").alias("resorts"), *mean_profile
    )
    write_report(segment_summary, f"{output_dir}/{SEGMENT_PROFILES_PATH}")
    weekend_share = sum(col(WEEKDAYS[night]) for night in WEEKEND_NIGHTS)
    return clustered.select(
        "resort_id", weekend_share.alias("weekend_share"), col("segment").cast("long")
    )
