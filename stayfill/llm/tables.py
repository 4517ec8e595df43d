"""Corpus table schemas and shared helpers for checkpointing, keying and joining their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from stayfill.runtime import checkpoint_to_parquet
from stayfill.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Ids may be null or non-unique, so results are joined back to documents on a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

MAX_BROADCAST_BYTES = 16 << 20
# Maximum Bloom filter size in 64-bit words, which is ample for ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its files' schema, which is expected to include the columns listed in ``CORPUS_TABLES``."""
    return spark.read.parquet(table_path(data_dir, name))


def to_valid_utf8(column: str) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to the Unicode replacement character."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text`` cleaned with ``to_valid_utf8``, and any extra columns."""
    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        to_valid_utf8("text").alias("text"),
        *extra_columns,
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    df = checkpoint_to_parquet(df)
    estimated_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast") if estimated_bytes <= MAX_BROADCAST_BYTES else df


def possible_matches(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` occurs in ``lookup``, plus a few false positives, using a bounded-size Bloom filter.

    Prefiltering avoids shuffling most rows in a subsequent exact join, even if ``lookup`` is too large to broadcast.
    """
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(bitmask).alias("bloom_bits")
    )
    all_bits_set = (word_index == col("bloom_word")) & (
        col("bloom_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), all_bits_set, "left_semi")


def null_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality and append the non-key columns of ``lookup``.

    A null-safe join never reuses the partitioning of an upstream aggregation, so Spark can split skewed partitions.
    """
    join_conditions = [
        col(f"facts.{key}").eqNullSafe(col(f"lookup.{key}")) for key in keys
    ]
    lookup_columns = [f"lookup.{name}" for name in lookup.columns if name not in keys]
    return (
        facts.alias("facts")
        .join(lookup.alias("lookup"), join_conditions, how)
        .select("facts.*", *lookup_columns)
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions``, matching null-safely on its document key and any other columns."""
    doc_columns = {name: col(f"docs.{name}") for name in exclusions.columns} | {
        "text_hash": xxhash64("docs.text")
    }
    join_conditions = [
        column.eqNullSafe(col(f"unwanted.{name}"))
        for name, column in doc_columns.items()
    ]
    return docs.alias("docs").join(
        prepare_join_side(exclusions.distinct()).alias("unwanted"),
        join_conditions,
        "left_anti",
    )
