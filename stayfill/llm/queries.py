"""Queries that run each corpus operator on its full table with production settings. Long outputs are hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from stayfill.llm import packing, pii_patterns
from stayfill.llm.decontamination import flag_contamination
from stayfill.llm.embedding_dedup import find_near_duplicate_vectors
from stayfill.llm.html_extraction import extract_main_text
from stayfill.llm.licenses import scan_licenses
from stayfill.llm.pii import sanitise
from stayfill.llm.sharding import assign_shards, record_size
from stayfill.llm.simhash import group_near_duplicates
from stayfill.llm.substring_dedup import remove_duplicate_substrings
from stayfill.llm.tables import read_corpus_table
from stayfill.llm.tokenization import tokenize
from stayfill.llm.toxicity import DEFAULT_THRESHOLD, is_held_out, score_toxicity
from stayfill.runtime import checkpoint_to_parquet


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows. Return total and removed word counts and the remaining text's SHA-256."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's smallest id (Hamming distance <= 3)."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle=3, max_distance=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), its group, and whether it is the representative."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match and a comma-separated list of all its detected licences."""
    matches = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return matches.withColumn("licenses", array_join("licenses", ","))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 and at the language-specific threshold."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    return scores.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans, and all spans (revealing terms last)."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        *map(count_spans, pii_patterns.PATTERNS),
        sha2(pii_patterns.format_spans(col("base")), 256).alias("base_sha256"),
        pii_patterns.format_spans(concat("base", "terms")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a packed 1,024-token sequence and the CRC-32 of its token ids."""
    tokens = checkpoint_to_parquet(
        tokenize(read_corpus_table(spark, data_dir, "documents"), end_id=0)
    )
    plan = packing.plan_packing(tokens, capacity=1024)
    digests = (
        packing.split_into_chunks(tokens, plan)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    assigned = packing.assign_chunks(digests, plan)
    return assigned.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, in id order, to a position in one of 24 shards of roughly equal byte size."""
    text = coalesce("text", lit(""))
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", record_size(text).alias("size"), crc32(text).alias("text_crc32")
    )
    return assign_shards(digests, 24, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )
