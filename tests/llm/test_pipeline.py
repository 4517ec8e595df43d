"""Tests for the five-stage pipeline and all corpus queries on empty and sample tables. All text is synthetic."""

import hashlib
import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stayfill.llm import queries
from stayfill.llm.tokenization import default_tokenizer_path
from stayfill.runtime import checkpoint_to_parquet
from stayfill.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.support import make_documents, generate_text, write_corpus
from tests.support import collect_sorted_tuples

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pq.read_table(table_path(sample_dir, "documents"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(-1, 30)
    toxic_rows = [
        (i, f"{generate_text(i, 40)} zorkhead", "en") for i in range(100, 150)
    ]
    clean_rows = [(i, generate_text(i, 40), "en") for i in range(150, 300)] + [
        (None, generate_text(1, 30_000), None),
        (1, None, "en"),
    ]
    duplicate_rows = [
        (2, "", "en"),
        (400, generate_text(150, 40).title(), "de"),
        clean_rows[5],
    ]
    contaminated_row = (401, f"{generate_text(2, 40)} {benchmark_text}", "en")
    pii_row = (402, "write to someone@example.com today", "en")
    rows = [*toxic_rows, *clean_rows, *duplicate_rows, contaminated_row, pii_row]
    data_dir = write_corpus(
        tmp_path,
        labels=[(i, 1, int(i < 150)) for i in range(100, 300)],
        benchmark=[(1, benchmark_text)],
    )

    docs_df = make_documents(spark, rows)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_dtypes = (
            checkpoint_to_parquet(stage(spark, docs_df, data_dir)),
            docs_df.dtypes,
        )
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).sort("start").collect()
    )

    assert row_counts == [len(clean_rows) + extra for extra in (5, 2, 1, 1)]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text, _ in [*clean_rows, (402, "write to [EMAIL] today", "en")]:
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == (text or "")


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, data_dir).collect(),
                [corpus_pipeline.run, *QUERIES],
            )
        )


def test_substring_dedup_returns_hashes_of_deduplicated_text(spark, sample_dir, texts):
    expected = [
        (num_words, num_removed, sha256(deduped_text))
        for num_words, num_removed, deduped_text in brute_force.remove_duplicate_spans(
            texts, 35
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(queries.substring_dedup(spark, sample_dir))
    ] == expected


def test_simhash_dedup_returns_hex_fingerprints(spark, sample_dir, texts):
    actual = [
        row[1]
        for row in collect_sorted_tuples(queries.simhash_dedup(spark, sample_dir))
    ]
    assert actual == [f"{brute_force.simhash(text):016x}" for text in texts]


def test_pii_query_returns_span_counts_and_hashes(spark, sample_dir, texts):
    for row, text in zip(
        sorted(queries.personal_data(spark, sample_dir).collect()), texts, strict=True
    ):
        spans = ",".join(
            ":".join(map(str, span)) for span in brute_force.personal_spans(text)
        )
        assert row[1:6] == (
            *map(spans.count, ["email", "ip", "card", "phone"]),
            sha256(spans),
        )
        assert row.spans.startswith(spans)


def test_decontamination_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    benchmark_items = pq.read_table(table_path(sample_dir, "benchmark"))[
        "text"
    ].to_pylist()
    actual = [
        row[1]
        for row in collect_sorted_tuples(queries.decontamination(spark, sample_dir))
    ]
    assert any(actual) and actual == [
        any(item in text for item in benchmark_items) for text in texts
    ]


def test_sharding_returns_document_sizes_and_checksums(spark, sample_dir, texts):
    actual = [
        row[1:4] for row in collect_sorted_tuples(queries.sharding(spark, sample_dir))
    ]
    assert actual == [
        (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes") for text in texts
    ]
