"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content instead. The
*anchor* of a window is its minimizer (the smallest hash among its word n-grams), and a *passage* is a run of
consecutive windows with the same anchor. Identical windows have identical anchors, so a passage is routed only to its
anchor's shard, and a passage whose anchor occurs only once need not be indexed. Each shard indexes its passages,
queries the index with them and reports the intervals whose matching statistic is at least the window length.

Duplicate passages are indexed once. A skewed anchor with many distinct passages, as in a common footer, is split
into individual windows that are distributed across all shards. This bounds the index size for any corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from stayfill.llm import arrays
from stayfill.llm.expressions import find_all, let
from stayfill.llm.fm_index import FMIndex
from stayfill.llm.tables import DOCUMENT_KEY, null_safe_join, select_keyed_texts
from stayfill.runtime import spread, checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_WORD_BYTE = ~arrays.build_byte_lookup(b" \t\n\v\f\r")

# A passage is identified by two independent 64-bit hashes: its anchor and the hash of all its words.
_PASSAGE_KEY = ["anchor", "wording"]
_ENTRY_KEY = ["route", "entry"]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, shard_words: int = 1 << 18, crowd: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and repeats within a document count. Words are split on ASCII
    whitespace and compared without normalisation. ``shard_words`` is the target index size, and ``crowd`` is the number
    of distinct passages above which an anchor is treated as skewed; neither affects the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by
    single spaces) and ``removed`` (zero-based, end-exclusive word ranges). Null or empty text has no words. Identical
    rows count as duplicates of each other, ids may be null or non-unique, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    spans = find_duplicate_spans(texts, window, shard_words, crowd)
    spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return null_safe_join(texts, spans_by_document, DOCUMENT_KEY).mapInArrow(
        _remove_spans_in_batches,
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, removed ARRAY<STRUCT<start: INT, end: INT>>",
    )


def find_duplicate_spans(
    texts: DataFrame, window: int, shard_words: int, crowd: int
) -> DataFrame:
    """Return duplicate word ranges in keyed texts as ``start`` and ``end``. Ranges within a document may overlap."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    occurrences = _find_candidate_passages(texts, window)
    distinct_passages = checkpoint_to_parquet(
        occurrences.groupBy(*_PASSAGE_KEY).agg(
            count("*").alias("copies"),
            F.min(struct(*DOCUMENT_KEY, "start", "length")).alias("example"),
        )
    )
    skewed_anchors = checkpoint_to_parquet(
        distinct_passages.groupBy("anchor")
        .count()
        .filter(col("count") > crowd)
        .select("anchor")
    )
    unskewed_passages = null_safe_join(
        distinct_passages, skewed_anchors, ["anchor"], "left_anti"
    )
    skewed_windows = _explode_windows(
        _join_passage_text(
            null_safe_join(distinct_passages, skewed_anchors, ["anchor"], "left_semi"),
            texts,
        ),
        window,
    )

    entry_key_columns = [col("anchor").alias("route"), col("wording").alias("entry")]
    entries = (
        _join_passage_text(unskewed_passages, texts)
        .select(*entry_key_columns, "text", "copies")
        .unionByName(
            skewed_windows.groupBy(*_ENTRY_KEY, "text").agg(
                F.sum("copies").alias("copies")
            )
        )
    )
    matches = (
        entries.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, window=window, shard_words=shard_words),
            "route BIGINT, entry BIGINT, first INT, matched INT",
        )
    )
    passage_entries = unskewed_passages.select(
        *_PASSAGE_KEY, *entry_key_columns, lit(0).alias("offset")
    ).unionByName(skewed_windows.drop("text", "copies"))
    passage_matches = null_safe_join(
        passage_entries, matches, _ENTRY_KEY, "inner"
    ).select(*_PASSAGE_KEY, (col("offset") + col("first")).alias("first"), "matched")
    start = col("start") + col("first")
    return null_safe_join(occurrences, passage_matches, _PASSAGE_KEY, "inner").select(
        *DOCUMENT_KEY, start.alias("start"), (start + col("matched")).alias("end")
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the positions and hashes, but not the text, of passages whose anchor occurs more than once."""
    passages = checkpoint_to_parquet(
        spread(texts).mapInArrow(
            partial(_split_passages, window=window),
            "doc_id BIGINT, text_hash BIGINT, start INT, length INT, anchor BIGINT, wording BIGINT, anchors INT",
        )
    )
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("anchors").alias("n"))
        .filter(col("n") > 1)
        .select("anchor")
    )
    return checkpoint_to_parquet(
        null_safe_join(
            passages.drop("anchors"), repeated_anchors, ["anchor"], "left_semi"
        )
    )


def _split_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Assign each window to exactly one passage. ``anchors`` counts the anchor's occurrences within the passage."""
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    for batch in arrays.split_text_batches(batches):
        data, text_bounds = arrays.get_text_buffers(batch["text"])
        word_starts, word_lengths, bounds = arrays.find_words(
            _IS_WORD_BYTE[data], text_bounds
        )
        window_starts = arrays.concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
        )
        if not len(window_starts):
            continue
        rolling_hash = _RollingHash(arrays.hash_words(data, word_starts, word_lengths))
        ngram_hashes = rolling_hash.of(
            slice(None, -ngram_size), slice(ngram_size, None)
        )
        window_anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[
            window_starts
        ]

        run_starts = np.flatnonzero(
            np.insert(
                (window_anchors[1:] != window_anchors[:-1])
                | (np.diff(window_starts) != 1),
                0,
                True,
            )
        )
        run_starts = np.union1d(
            run_starts,
            np.searchsorted(window_starts, bounds[bounds <= window_starts[-1]]),
        )
        # Periodic text can keep the same anchor indefinitely, so also split long runs.
        first_windows = np.flatnonzero(
            arrays.concat_ranges(0, np.diff(run_starts, append=len(window_starts)))
            % ngrams_per_window
            == 0
        )
        starts = window_starts[first_windows]
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        anchors = window_anchors[first_windows]
        ngram_counts = lengths - ngram_size + 1
        is_anchor = ngram_hashes[
            arrays.concat_ranges(starts, ngram_counts)
        ] == np.repeat(anchors, ngram_counts)
        row_indices = np.searchsorted(bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices).cast(pa.int64()),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": (starts - bounds[row_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "wording": rolling_hash.of(starts, starts + lengths).view(np.int64),
                "anchors": np.add.reduceat(
                    is_anchor,
                    arrays.counts_to_offsets(ngram_counts)[:-1],
                    dtype=np.int32,
                ),
            }
        )


class _RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any contiguous range of a sequence."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(words), arrays.GOLDEN_GAMMA))
        self.sums = np.insert(np.cumsum(words * powers), 0, 0)
        self.inverses = np.cumprod(
            np.full(
                len(words) + 1, pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64), np.uint64
            )
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return arrays.mix64(
            (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _join_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each passage's ``text`` from its example occurrence. All joins to ``texts`` reuse one shuffle of it."""
    passages_by_document = passages.groupBy("example.doc_id", "example.text_hash").agg(
        collect_list(
            struct(*_PASSAGE_KEY, "copies", "example.start", "example.length")
        ).alias("wanted")
    )
    passages_with_text = let(
        find_all(col("text"), WORD_PATTERN),
        lambda words: transform(
            "wanted",
            lambda passage: passage.withField(
                "text",
                array_join(F.slice(words, passage.start + 1, passage.length), " "),
            ),
        ),
    )
    return null_safe_join(texts, passages_by_document, DOCUMENT_KEY, "inner").select(
        inline(passages_with_text)
    )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one row per window, using the hash of the window's text as its routing key."""
    text = array_join(F.slice("words", col("offset") + 1, window), " ")
    return (
        passages.withColumn("words", split("text", " "))
        .withColumn("offset", explode(sequence(lit(0), col("length") - window)))
        .select(*_PASSAGE_KEY, "offset", "copies", text.alias("text"))
        .withColumns({"route": xxhash64("text"), "entry": xxhash64("anchor", "text")})
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch entries sorted by ``route`` into shards of about ``target_rows`` rows, without splitting a route."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        routes = batch["route"].to_numpy()
        while len(routes) > target_rows and (
            end := np.searchsorted(routes, routes[target_rows - 1], "right")
        ) < len(routes):
            yield batch[:end]
            batch, routes = batch[end:], routes[end:]
        pending = [batch]
    yield from pending


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index per shard, query it with the shard's entries and yield their maximal duplicate spans."""
    for shard in _rebatch_into_shards(batches, max(shard_words // (2 * window), 1)):
        word_lists = pc.split_pattern(shard["text"].cast(pa.large_string()), " ")
        words = word_lists.flatten().dictionary_encode()
        symbols = words.indices.to_numpy()
        bounds = word_lists.offsets.to_numpy()
        # Every entry matches itself, which counts as a duplicate only if the entry represents multiple copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        match_lengths = FMIndex(
            symbols, bounds, len(words.dictionary)
        ).matching_statistics(symbols, bounds, min_occurrences)
        match_starts = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        row_indices = np.searchsorted(bounds, match_starts, "right") - 1
        yield pa.record_batch(
            {
                "route": shard["route"].take(row_indices),
                "entry": shard["entry"].take(row_indices),
                "first": (match_starts - bounds[row_indices]).astype(np.int32),
                "matched": match_lengths[match_starts].astype(np.int32),
            }
        )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "text": pa.string(),
            "removed": pa.list_(span_type),
        }
    )
    for batch in arrays.split_text_batches(batches):
        rows = map(
            _remove_spans,
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["spans"].to_pylist(),
        )
        result_batch = pa.RecordBatch.from_struct_array(
            pa.array(list(rows), result_type)
        )
        yield result_batch.add_column(0, "doc_id", batch["doc_id"].cast(pa.int64()))


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, bytes, list[tuple[int, int]]]:
    words = text.split()
    remaining_words = []
    removed_spans = []
    position = 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        remaining_words += words[position:start]
        if removed_spans and start <= position:
            start = removed_spans.pop()[0]
        position = max(position, end)
        removed_spans.append((start, position))
    remaining_words += words[position:]
    return (
        len(words),
        len(words) - len(remaining_words),
        b" ".join(remaining_words),
        removed_spans,
    )
