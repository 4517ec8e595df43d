"""Token ids of whole texts from a byte-level BPE tokenizer, which sees each distinct word of a batch only once."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stayfill.llm import arrays
from stayfill.llm.tables import select_keyed_texts
from stayfill.runtime import spread

# Ids travel as binary values: unsigned 32-bit integers, little-endian.
ID_BYTES = 4

_BATCH_BYTES = 12 << 20
_OUTPUT_BATCH_IDS = 1 << 18
_WORDS_PER_CALL = 256
# The last byte but one of every white space character beyond ASCII, in UTF-8.
_IS_UNICODE_SPACE_BYTE = arrays.build_byte_lookup(
    chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()
)


def default_tokenizer_path() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """For every row: ``doc_id``, its ``ids`` with ``end_id`` after them, and their number ``doc_tokens``.

    The ids are those of the tokenizer for the whole text, without added special tokens. A null or empty text has
    only the end id. The tokenizer file is read where the job starts and is sent to the executors.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    _require_word_boundaries(json.loads(definition))
    vocabulary = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    encode = partial(_tokenize_batches, vocabulary=vocabulary, end_id=end_id)
    texts = spread(select_keyed_texts(docs).drop("text_hash"))
    return texts.mapInArrow(encode, "doc_id BIGINT, doc_tokens BIGINT, ids BINARY")


def _require_word_boundaries(definition: dict) -> None:
    """Refuse a tokenizer whose ids for a text could differ from its ids for the words of that text."""
    splitter = definition["pre_tokenizer"] or {}
    byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    spanning = [
        token
        for token in definition["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or set(token["content"]) & set(" \n,.")
    ]
    if (
        not byte_level
        or spanning
        or any(definition[step] for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE that splits at words"
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    # A task owns one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
        tokenized = _tokenize_batch(
            batch, *_get_cached_tokenizer(vocabulary.value), end_id
        )
        pa.default_memory_pool().release_unused()
        for rows in arrays.slice_by_size(
            tokenized["doc_tokens"].to_numpy(), _OUTPUT_BATCH_IDS
        ):
            yield tokenized[rows]


def _get_cached_tokenizer(vocabulary: dict) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer and the bytes of each token, kept in the worker's copy of the broadcast for its later tasks.

    A discarded tokenizer does not give all its memory back, so one per task would grow a worker without bound.
    """
    if "loaded" not in vocabulary:
        tokenizer = Tokenizer.from_str(vocabulary["definition"])
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_) or "")
                for id_ in range(tokenizer.get_vocab_size())
            ]
        )
        vocabulary["loaded"] = tokenizer, token_bytes
    return vocabulary["loaded"]


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, token_bytes: np.ndarray, end_id: int
) -> pa.RecordBatch:
    words, word_bounds = _dictionary_encode_words(batch["text"])
    pa.default_memory_pool().release_unused()
    encoded = _encode_words(words.dictionary, tokenizer, token_bytes)
    end = end_id.to_bytes(ID_BYTES, "little")
    ids = [
        encoded.take(words.indices[first:last])
        .values.to_numpy()
        .astype("<u4", copy=False)
        .tobytes()
        + end
        for first, last in pairwise(word_bounds.tolist())
    ]
    counts = [len(one) // ID_BYTES for one in ids]
    return pa.record_batch(
        {"doc_id": batch["doc_id"].cast(pa.int64()), "doc_tokens": counts, "ids": ids}
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, end to end, and the bounds of each text among them."""
    data, text_bounds = arrays.get_text_buffers(texts)
    cuts = _find_word_boundaries(data, text_bounds)
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(cuts, text_bounds)


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Byte positions that no token can span: where white space begins, and before a comma or stop after a letter."""
    is_cut = np.zeros(len(data) + 1, bool)
    byte, previous = data[1:], data[:-1]
    space_begins = ((byte == ord(" ")) | (byte == ord("\n"))) & (previous > ord(" "))
    after_wide = np.flatnonzero(space_begins & (previous >= 0x80))
    space_begins[after_wide] = ~_IS_UNICODE_SPACE_BYTE[data[after_wide - 1]]
    mark_follows = (
        ((byte == ord(",")) | (byte == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_cut[1:-1] = space_begins | mark_follows
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.LargeListArray:
    """The ids of each word. Words are encoded in groups and told apart again by the bytes that the tokens cover."""
    groups = (
        words[first : first + _WORDS_PER_CALL]
        for first in range(0, len(words), _WORDS_PER_CALL)
    )
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    encodings = (
        encode([group.to_numpy(zero_copy_only=False).tolist()])[0].ids
        for group in groups
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
    bounds = np.searchsorted(
        arrays.counts_to_offsets(token_bytes[ids]), arrays.get_text_buffers(words)[1]
    )
    return pa.LargeListArray.from_arrays(bounds, ids)
