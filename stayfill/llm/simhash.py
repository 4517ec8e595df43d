"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact vantage-point tree search.

The top levels of a tree are fitted on a sample and partition the distinct fingerprints into shards. A fingerprint near
a boundary is also routed to the neighbouring shards as a query, and each shard builds its own subtree locally.

The triangle inequality prunes poorly when the search radius is as large as the spread of the distances. Two
fingerprints within Hamming distance ``d`` are within ``d // 2`` on at least one half, so there is one tree per half,
searched with that smaller radius. The sample affects only the partitioning, never the results.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from stayfill.llm import arrays, vantage_tree
from stayfill.llm.links import spanning_links
from stayfill.llm.tables import DOCUMENT_KEY, null_safe_join, select_keyed_texts
from stayfill.llm.vantage_tree import ALL_BITS, HammingMetric
from stayfill.operators.graphs import connected_components
from stayfill.runtime import spread, checkpoint_to_parquet

SHARD_SIZE = 1 << 19
SAMPLE_PER_SHARD = 16
MAX_SAMPLE = 1 << 21

_HALF_MASKS = (ALL_BITS >> 32, ALL_BITS >> 32 << 32)
_LINKS_SCHEMA = "node BIGINT, neighbour BIGINT"


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each row's document key and SimHash ``fingerprint``: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by frequency and hashed
    with XXH64, seed 42. Text with fewer than ``shingle`` words is one shingle; null or blank text has fingerprint 0.
    """
    return spread(select_keyed_texts(docs)).mapInArrow(
        partial(_fingerprint_batches, shingle=shingle),
        "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs of distinct fingerprints within ``max_distance`` bits as ``low``, ``high`` and ``distance``."""
    points = checkpoint_to_parquet(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    links = _search_shards(points, max_distance, shard_size, _concat_links)
    return links.select(
        least("node", "neighbour").alias("low"),
        greatest("node", "neighbour").alias("high"),
        bit_count(col("node").bitwiseXOR(col("neighbour"))).alias("distance"),
    ).distinct()


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns one row per input row: its document key, ``fingerprint``, ``component_id`` (the component's smallest id) and
    ``kept``, which marks the representative, chosen by smallest id and then smallest text hash. Duplicate rows get
    identical results. Null ids sort last, so ``component_id`` is null only if all ids in the component are null. Null
    and blank texts are linked like any other. Other columns are ignored.
    """
    fingerprints = checkpoint_to_parquet(compute_fingerprints(docs, shingle))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    first_per_fingerprint = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    links = _search_shards(
        first_per_fingerprint.select("fingerprint"),
        max_distance,
        shard_size,
        spanning_links,
    )
    components = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = checkpoint_to_parquet(
        null_safe_join(first_per_fingerprint, components, ["fingerprint"]).withColumn(
            "group_id", coalesce("group_id", "fingerprint")
        )
    )
    representatives = members.groupBy("group_id").agg(F.min("first").alias("leader"))
    representative_lookup = null_safe_join(
        members, representatives, ["group_id"]
    ).select("fingerprint", "leader")
    return null_safe_join(fingerprints, representative_lookup, ["fingerprint"]).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, with all its columns unchanged."""
    representative_keys = (
        group_near_duplicates(docs, shingle, max_distance)
        .filter("kept")
        .select(struct(*DOCUMENT_KEY).alias("key"))
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    # Spark keeps only each task's first row per key before the shuffle, so heavily duplicated rows do not cause skew.
    is_first = (
        row_number().over(
            Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
        )
        == 1
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.withColumn("first", is_first)
        .filter("first")
        .join(representative_keys.distinct(), "key", "left_semi")
        .select("row.*")
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        fingerprints = [
            _compute_simhash(text, shingle)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        columns = [
            batch["doc_id"].cast(pa.int64()),
            batch["text_hash"],
            np.concatenate(fingerprints).view(np.int64),
        ]
        yield pa.record_batch(columns, [*DOCUMENT_KEY, "fingerprint"])


def _compute_simhash(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2)


def _build_metrics(half: int, max_distance: int) -> list[HammingMetric]:
    """Return the metric for one fingerprint half, plus a full-width fallback for when many share that half."""
    return [
        HammingMetric(_HALF_MASKS[half], max_distance // 2),
        HammingMetric(ALL_BITS, max_distance),
    ]


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_pairs: Callable[[Iterator[np.ndarray]], np.ndarray],
) -> DataFrame:
    """Find links between distinct, checkpointed fingerprints. ``reduce_pairs`` reduces a shard's pairs to links."""
    spark = points.sparkSession
    n_points = points.count()
    n_shards = max(
        n_points // shard_size,
        min(spark.sparkContext.defaultParallelism, n_points // 1024),
        1,
    )
    sample_size = min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sampled_points = points.filter(
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < sample_size
    ).limit(MAX_SAMPLE)
    sample = np.sort(sampled_points.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    trees = [
        vantage_tree.fit_tree(
            sample, _build_metrics(half, max_distance), SAMPLE_PER_SHARD
        )
        for half in range(2)
    ]

    def search_shard(shard: pa.Table) -> pa.Table:
        queries = shard["fingerprint"].to_numpy().view(np.uint64)
        indexed_points = np.sort(queries[shard["resident"].to_numpy()])
        pairs = vantage_tree.search(
            indexed_points,
            queries,
            _build_metrics(shard["half"][0].as_py(), max_distance),
            max_distance,
        )
        return pa.table(
            list(reduce_pairs(block.view(np.int64) for block in pairs)),
            ["node", "neighbour"],
        )

    routed = points.mapInArrow(
        partial(_route_batches, trees=trees),
        "half BIGINT, shard BIGINT, fingerprint BIGINT, resident BOOLEAN",
    )
    return routed.groupBy("half", "shard").applyInArrow(search_shard, _LINKS_SCHEMA)


def _route_batches(
    batches: Iterator[pa.RecordBatch], trees: list[dict]
) -> Iterator[pa.RecordBatch]:
    # A partition of fingerprints is small, and routing it in one pass visits each tree node only once.
    points = (
        pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
        .to_numpy()
        .view(np.uint64)
    )
    for half, tree in enumerate(trees):
        for shard, indexed_points, query_only_points in vantage_tree.route_to_leaves(
            tree, points
        ):
            shard_points = np.concatenate([indexed_points, query_only_points]).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "half": np.full(len(shard_points), half),
                    "shard": np.full(len(shard_points), shard),
                    "fingerprint": shard_points,
                    "resident": np.arange(len(shard_points)) < len(indexed_points),
                }
            )


def _concat_links(blocks: Iterator[np.ndarray]) -> np.ndarray:
    return np.hstack([np.empty((2, 0), np.int64), *blocks])
