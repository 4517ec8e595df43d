"""Tests for byte-balanced sharding, validated against a sequential cumulative sum."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from stayfill.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import make_documents, get_executed_plan, generate_text


def test_shard_assignment_matches_cumulative_sum_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (-2, None),
        (-1, ""),
        *((i, generate_text(i, i % 30)) for i in range(300)),
        (300, "é" * 9000),
    ]
    rows += [(301, "one row, very often")] * 200 + [(None, "no id")] * 3
    sizes = [len((text or "").encode()) + 8 for _, text in rows]
    expected = []
    slots = Counter()
    offsets = Counter()
    for (doc_id, _), size in zip(rows, sizes):
        shard = (2 * offsets.total() + size) * 7 // (2 * sum(sizes))
        expected.append((shard, slots[shard], offsets[shard], doc_id, size))
        slots[shard] += 1
        offsets[shard] += size

    result_df = assign_shards(
        make_documents(spark, reversed(rows)), 7, record_size(col("text"))
    )

    assert (
        sorted(
            result_df.select("shard", "slot", "byte_offset", "doc_id", "size").collect()
        )
        == expected
    )
    assert result_df.first()["position"] == "clash"
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_written_shards_are_ordered_and_balanced(spark, output):
    rows = [(i, generate_text(i, 20)) for i in range(200)]
    manifest = write_shards(make_documents(spark, rows), str(output), 4).collect()

    files = sorted(output.glob("shard=*/*.parquet"))
    assert len(files) == 4
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == [text for _, text in rows]
    assert max(row.bytes for row in manifest) - min(row.bytes for row in manifest) < 300
