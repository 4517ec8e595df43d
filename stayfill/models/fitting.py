"""Shared model utilities: logistic regression training and scoring, group effects and holdout evaluation."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
)

from stayfill.functions.numbers import coalesce_zero
from stayfill.operators.tables import join_lookup
from stayfill.runtime import checkpoint

_REGULARIZATION = 1e-4
# Number of equal-width probability bins used to approximate ROC AUC.
_PROBABILITY_BINS = 10_000


def _feature_array(features: Sequence[Column]) -> Column:
    return array(*(coalesce_zero(feature.cast("double")) for feature in features))


def train_classifier(
    df: DataFrame, features: Sequence[Column], label_col: str, path: str
) -> None:
    """Fit a logistic regression on rows with a non-null boolean ``label_col`` and save it to ``path``.

    Identical examples are aggregated into one weighted row. One all-zero example per class is added as a prior,
    so training succeeds even when a class is missing from the data. Null features are imputed as 0.
    """
    weighted = (
        df.filter(col(label_col).isNotNull())
        .groupBy(
            _feature_array(features).alias("features"),
            col(label_col).cast("long").alias("label"),
        )
        .agg(count("*").alias("weight"))
    )
    zero_features = array_repeat(lit(0.0), len(features))
    prior = df.sparkSession.range(0, 2, numPartitions=1).select(
        zero_features, "id", lit(1)
    )
    training = checkpoint(weighted.union(prior)).withColumn(
        "features", array_to_vector("features")
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=_REGULARIZATION
    )
    estimator.fit(training).write().overwrite().save(path)


def with_probability(
    df: DataFrame, features: Sequence[Column], output_col: str, path: str
) -> DataFrame:
    """Add the positive-class probability as ``output_col``, using the classifier saved at ``path``."""
    vectors = df.withColumn("features", array_to_vector(_feature_array(features)))
    scored = LogisticRegressionModel.load(path).transform(vectors)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return a single row with the positive and negative label counts and the ROC AUC."""
    bins = scored.groupBy(
        floor(col(probability_col) * _PROBABILITY_BINS).alias("band")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("band")) - col("negatives") / 2
    )
    positives = coalesce_zero(F.sum("positives"))
    negatives = coalesce_zero(F.sum("negatives"))
    concordant_pairs = F.sum(col("positives") * col("outranked"))
    return bins.withColumn("outranked", negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def fit_group_effects(
    df: DataFrame, keys: Sequence[str], value: Column, prior_cases: float
) -> DataFrame:
    """Compute each group's ``effect``: its mean ``value``, shrunk toward 0 by ``prior_cases`` pseudo-observations."""
    return df.groupBy(*keys).agg(
        (F.sum(value) / (count(value) + prior_cases)).alias("effect")
    )


def with_group_effect(df: DataFrame, effects: DataFrame, output_col: str) -> DataFrame:
    """Add each row's group effect as ``output_col``, defaulting to 0 for groups not seen in training."""
    joined = join_lookup(df, effects, effects.drop("effect").columns)
    return joined.select(*df.columns, coalesce_zero(col("effect")).alias(output_col))
