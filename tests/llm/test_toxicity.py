"""Tests for the CNN toxicity classifier and its thresholds. The insults are made-up words."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from stayfill.llm import queries, text_cnn
from stayfill.llm.tables import CORPUS_TABLES, read_corpus_table
from stayfill.llm.toxicity import drop_toxic, language_thresholds, score_toxicity
from tests.llm.support import make_documents, generate_text, table, write_corpus
from tests.support import to_multiset, collect_sorted_tuples

INSULTS = ["zorkhead", "zorkface", "quaxwit"]


def example(doc_id: int) -> str:
    """Generate text that contains an insult when ``doc_id`` is a multiple of four."""
    return f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3] * (doc_id % 4 == 0)} {generate_text(doc_id + 10_000, 30)}"


def make_labels(spark, doc_ids, *extra_rows):
    return table(
        spark,
        [*((doc_id, 1, int(doc_id % 4 == 0)) for doc_id in doc_ids), *extra_rows],
        CORPUS_TABLES["labels"],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([example(i) for i in range(40)])
    labels = (np.arange(40) % 4 == 0).astype(int)
    trained = text_cnn.train(texts, labels)
    param_names = ["embeddings", "filters", "filter_bias", "weights", "bias"]
    params = {
        name: rng.normal(0, 0.3, getattr(trained, name).shape)
        * (getattr(trained, name) != 0)
        for name in param_names
    }
    model = trained._replace(**params)

    def compute_loss(candidate_model):
        scores = text_cnn.predict(candidate_model, texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = text_cnn.compute_gradients(model, text_cnn.encode(model, texts), labels)
    for name, values in params.items():
        step = rng.normal(0, 1e-7, values.shape) * (values != 0)
        loss_delta = compute_loss(
            model._replace(**{name: values + step})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    def make_text(seed):
        parts = (
            ["go", "away", generate_text(seed, 3)]
            if seed % 2
            else ["away", generate_text(seed, 3), "go"]
        )
        return " ".join(
            [generate_text(-seed, 4), *parts, generate_text(seed + 10_000, 4)]
        )

    model = text_cnn.train(
        pa.array(map(make_text, range(600))), np.arange(600) % 2, epochs=60
    )
    scores = text_cnn.predict(model, pa.array(map(make_text, range(600, 800))))
    assert ((scores >= 0.5) == np.arange(200) % 2).mean() >= 0.95


def test_held_out_accuracy(spark, larger_sample_dir):
    scores_df = queries.toxicity(spark, larger_sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_corpus_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col("toxic")).cast("int"))).first()[0]
        >= 0.95
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(lang, flipped_ids):
        docs = [(i, example(i), lang, lang) for i in range(200)]
        labels = [(i, 1, int((i % 4 == 0) != (i in flipped_ids))) for i in range(200)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted_tuples(
            queries.toxicity(spark, data_dir).select("doc_id", "held_out", "score")
        )

    baseline = compute_scores("en", set())
    assert (
        compute_scores("fr", {doc_id for doc_id, held_out, _ in baseline if held_out})
        == baseline
    )


def test_drop_toxic_handles_edge_cases(spark):
    clean_rows = [
        (900, None, None),
        (901, "", "en"),
        (None, generate_text(1, 40), "xx"),
        *[(902, generate_text(2, 30_000), "en")] * 2,
    ]
    toxic_rows = [
        (None, "Zorkhead!", None),
        (902, f"{generate_text(2, 30_000)} «quaxwit»", "en"),
        *[(903, "zorkfaces", "xx")] * 2,
    ]
    labelled_rows = [(i, example(i), "en") for i in range(400)]
    labels_df = make_labels(
        spark,
        range(400),
        (None, 1, 1),
        (901, None, None),
        (900, 1, 7),
        (0, 1, 0),
        (5000, 1, 1),
    )

    result_df = drop_toxic(
        make_documents(spark, labelled_rows + clean_rows + toxic_rows), labels_df
    )

    assert to_multiset(result_df) == to_multiset(
        make_documents(spark, [row for row in labelled_rows if row[0] % 4] + clean_rows)
    )


def test_rejects_no_documents_without_toxic_training_examples(spark):
    docs_df = make_documents(spark, [(i, example(i), "en") for i in range(8)])
    assert [
        row.rejected
        for row in score_toxicity(docs_df, make_labels(spark, [1, 2, 3])).collect()
    ] == [False] * 8


def test_language_thresholds_minimise_classification_error(spark):
    cases = [
        ("shy", 0.31, 1),
        ("shy", 0.1, 0),
        (None, 0.9, 1),
        (None, 0.695, 0),
    ] * 10 + [("few", 0.1, 1)]
    scores_df = table(
        spark,
        [(i, lang, score) for i, (lang, score, _) in enumerate(cases)],
        "doc_id INT, lang STRING, score DOUBLE",
    )
    labels_df = spark.createDataFrame(
        [(i, toxic) for i, (_, _, toxic) in enumerate(cases)], "doc_id INT, toxic INT"
    )
    assert collect_sorted_tuples(language_thresholds(scores_df, labels_df)) == [
        ("few", 0.5),
        ("shy", 0.31),
        (None, 0.7),
    ]
