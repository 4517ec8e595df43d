"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds.

The classifier is trained on a bounded sample of the labelled rows. Scoring and calibration cover all rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stayfill.llm import arrays, text_cnn
from stayfill.llm.tables import (
    DOCUMENT_KEY,
    null_safe_join,
    prepare_join_side,
    select_keyed_texts,
    exclude_documents,
)
from stayfill.operators.tables import union_batches
from stayfill.runtime import spread, checkpoint_to_parquet

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document belongs to the 20% test split. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 32 << 20,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and score every document using only its text.

    Returns one row per input row: the document key, ``lang``, ``score`` (0 to 1), the language's ``threshold`` and
    ``rejected`` (``score >= threshold``). Null and empty texts score the same as fully out-of-vocabulary texts.
    Labels other than 0 or 1 and labels with null ids are ignored, and conflicting labels resolve to 1. Nothing is
    rejected if there are no toxic examples. A null ``lang`` is treated as its own language, duplicate rows get
    identical results, and other columns are ignored.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = checkpoint_to_parquet(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    scores = checkpoint_to_parquet(
        score_texts(docs, fit_classifier(docs, doc_labels, sample_rows, sample_bytes))
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return null_safe_join(
        scores, prepare_join_side(language_thresholds(scores, doc_labels)), ["lang"]
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out rows rejected by ``score_toxicity``, preserving all columns."""
    return exclude_documents(
        docs,
        score_toxicity(docs, labels).filter("rejected").select(*DOCUMENT_KEY, "lang"),
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> text_cnn.Model:
    """Train on full texts sampled by key hash, reserving 25% of the row and byte limits for toxic examples."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    sizes = texts.groupBy(*DOCUMENT_KEY).agg(F.max(octet_length("text")).alias("size"))
    labelled = checkpoint_to_parquet(sizes.join(labels, "doc_id"))
    class_samples = []
    for label, fraction in ((1, 0.25), (0, 0.75)):
        eligible = labelled.filter(
            (col("toxic") == label) & (col("size") <= fraction * sample_bytes)
        )
        candidates = (
            eligible.orderBy(xxhash64(*DOCUMENT_KEY))
            .limit(int(fraction * sample_rows))
            .toArrow()
        )
        sample = candidates.filter(
            np.cumsum(candidates["size"].to_numpy(), dtype=np.int64)
            <= fraction * sample_bytes
        )
        class_samples.append(spark.createDataFrame(sample, labelled.schema))
    sample_df = texts.join(
        broadcast(union_batches(class_samples)), DOCUMENT_KEY
    ).distinct()
    model = text_cnn.train(*_collect_sample(sample_df))
    pa.default_memory_pool().release_unused()
    return model


def _collect_sample(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    sample = sample_df.sort(*DOCUMENT_KEY).toArrow()
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy().copy()


def score_texts(docs: DataFrame, model: text_cnn.Model) -> DataFrame:
    """Return each row's document key, ``lang`` and ``score`` in a single pass without a shuffle."""
    texts = select_keyed_texts(docs, "lang")
    schema = texts.drop("text").withColumn("score", lit(0.0)).schema
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return spread(texts).mapInArrow(
        partial(_score_batches, model=broadcast_model), schema
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, 1 << 18):
        # Round the scores because floating-point error in matrix products varies with a text's position in the batch.
        scores = text_cnn.predict(text_cnn.Model(*model.value), batch["text"]).round(9)
        yield batch.drop_columns("text").append_column("score", pa.array(scores))


def language_thresholds(
    scores: DataFrame, labels: DataFrame, regularization: float = 8.0
) -> DataFrame:
    """Choose the ``threshold``, in steps of 0.01, that minimizes misclassifications for each labelled ``lang``.

    Thresholds are penalized by ``regularization`` errors per unit of distance from 0.5, so languages with few
    labels keep the default.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).cast("int")
    histograms = (
        scores.join(labels, "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .groupBy("lang")
        .agg(collect_list(struct("step", "toxic", "clean")).alias("histogram"))
    )
    cutoff = col("cut")
    errors = aggregate(
        "histogram",
        lit(0.0),
        lambda acc, x: acc + when(x.step < cutoff, x.toxic).otherwise(x.clean),
    )
    cost = errors + regularization * F.abs(
        cutoff / _THRESHOLD_STEPS - DEFAULT_THRESHOLD
    )
    return (
        histograms.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy(cost, cutoff))
        )
        .filter(col("place") == 1)
        .select("lang", (cutoff / _THRESHOLD_STEPS).alias("threshold"))
    )
