"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Each document is split into full sequences and a shorter remainder. Only the histogram of chunk lengths is collected
to the driver. The resulting patterns reserve slots for each length, and chunks of that length fill them in rank order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    rpad,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from stayfill.llm.arrays import counts_to_offsets
from stayfill.llm.cutting_stock import plan_patterns
from stayfill.llm.tokenization import ID_BYTES, tokenize
from stayfill.runtime import checkpoint_to_parquet

_SALTS_PER_PARTITION = 8
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


@dataclass(frozen=True)
class PackingPlan:
    """Patterns and their repeat counts. A document's remainder is split again at the last multiple of ``grain``."""

    capacity: int
    grain: int
    patterns: list[tuple[np.ndarray, int]]

    @property
    def sequences(self) -> int:
        return sum(repeats for _, repeats in self.patterns)


def pack_documents(
    docs_df: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every row and assign each token to exactly one chunk of one sequence.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, ``start`` (token offset in the document), ``length``,
    ``ids``, ``sequence_id`` and ``offset`` (both contiguous from 0). A null or empty text yields one chunk containing
    ``end_id``. Duplicate rows are each packed, document ids may be null or non-unique, and extra columns are ignored.
    """
    tokens_df = checkpoint_to_parquet(tokenize(docs_df, tokenizer_path, end_id))
    plan = plan_packing(tokens_df, capacity)
    return assign_chunks(split_into_chunks(tokens_df, plan), plan)


def plan_packing(
    tokens_df: DataFrame, capacity: int, max_padding: float = 0.01
) -> PackingPlan:
    """Plan from ``doc_tokens``, keeping remainders whole unless padding exceeds ``max_padding`` plus one sequence.

    Remainders pack poorly if, for example, most are just over half the capacity. They are then split at progressively
    finer granularity until the padding is small enough.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    grouped = tokens_df.groupBy(col("doc_tokens") % capacity)
    remainder_counts = np.zeros(capacity + 1, np.int64)
    total_full = 0
    for remainder, num_docs, num_full in grouped.agg(
        F.count("*"), expr(f"sum(doc_tokens DIV {capacity})")
    ).collect():
        remainder_counts[remainder], total_full = num_docs, total_full + num_full
    lengths = np.arange(capacity + 1)
    max_sequences = (total_full + remainder_counts @ lengths / capacity) * (
        1 + max_padding
    ) + 1
    granularity = capacity
    while True:
        demand = np.zeros(capacity + 1, np.int64)
        np.add.at(demand, lengths % granularity, remainder_counts)
        np.add.at(demand, lengths - lengths % granularity, remainder_counts)
        demand[0], demand[capacity] = 0, total_full
        plan = PackingPlan(capacity, granularity, plan_patterns(demand))
        if plan.sequences <= max_sequences or granularity <= 2:
            return plan
        granularity //= 2


def split_into_chunks(tokens_df: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split each document's ``ids`` into the chunks that the plan expects."""
    total = col("doc_tokens")
    full_ends = sequence(lit(0).cast("long"), total, lit(plan.capacity).cast("long"))
    split_points = array_distinct(
        concat(full_ends, array(total - total % plan.capacity % plan.grain, total))
    )
    start = col("cuts")[col("index")]
    length = col("end") - col("cuts")[col("index")]
    return (
        tokens_df.withColumn("cuts", split_points)
        .select("*", posexplode(F.slice("cuts", 2, size("cuts"))).alias("index", "end"))
        .select(
            "doc_id",
            "doc_tokens",
            start.alias("start"),
            length.alias("length"),
            substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )
    )


def assign_chunks(chunks_df: DataFrame, plan: PackingPlan) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk, based on its rank among chunks of the same length.

    Lengths can be heavily skewed, so each is salted (the ``lane`` column) in proportion to its count. Chunks are ranked
    within each salt, then offset to get a global rank. There are a few salts per shuffle partition plus one per length.
    """
    spark = chunks_df.sparkSession
    demand = sum(
        (repeats * pattern for pattern, repeats in plan.patterns),
        np.zeros(plan.capacity + 1),
    )
    shares = (
        _SALTS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions"))
        * demand
        / max(demand.sum(), 1)
    )
    num_salts = from_json(lit(str((shares.astype(int) + 1).tolist())), "array<bigint>")[
        col("length")
    ]
    salted_df = chunks_df.withColumn(
        "lane", pmod(xxhash64("doc_id", "doc_tokens", "start"), num_salts)
    )
    offsets_df = broadcast(
        spark.createDataFrame(
            _compute_salt_offsets(salted_df.groupBy("length", "lane").count().toArrow())
        )
    )
    salt_window = Window.partitionBy("length", "lane").orderBy(
        *chunks_df.drop("length").columns
    )
    rank = col("before") + row_number().over(salt_window) - 1
    ranked_df = salted_df.join(offsets_df, ["length", "lane"]).withColumn("rank", rank)

    # There are at most two patterns per length, so the capacity bounds the size of the placement table.
    placements_df = spark.createDataFrame(
        _build_placement_table(plan)
    ).withColumnRenamed("length", "place_length")
    join_condition = expr(
        "length = place_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked_df.join(broadcast(placements_df), join_condition).select(
        *chunks_df.columns,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def _compute_salt_offsets(salt_counts: pa.Table) -> pa.Table:
    """Compute each salt's rank offset (``before``): the number of chunks of the same length in lower salts."""
    salt_counts = salt_counts.sort_by([("length", "ascending"), ("lane", "ascending")])
    lengths = salt_counts["length"].to_numpy()
    starts = counts_to_offsets(salt_counts["count"].to_numpy())[:-1]
    offsets = starts - starts[np.searchsorted(lengths, lengths)]
    return salt_counts.drop_columns("count").append_column("before", pa.array(offsets))


def _build_placement_table(plan: PackingPlan) -> pa.Table:
    """Build one row per pattern and chunk length, mapping a range of ranks to its target sequences and offsets."""
    rows = []
    sequence_id = 0
    next_rank = np.zeros(plan.capacity + 1, np.int64)
    for pattern, repeats in plan.patterns:
        offset = 0
        for length in np.flatnonzero(pattern)[::-1]:
            count = pattern[length]
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + repeats * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += length * count
        next_rank += repeats * pattern
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T.copy()),
        _PLACEMENT_COLUMNS,
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, plus its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                capacity * ID_BYTES,
                lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
