"""Tests for tokenization, the cutting-stock solver, and round-tripping documents through sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayfill.llm.cutting_stock import find_best_pattern, plan_patterns
from stayfill.llm.packing import assemble_sequences, pack_documents, plan_packing
from stayfill.llm.tokenization import (
    _tokenize_batches,
    default_tokenizer_path,
    tokenize,
)
from stayfill.runtime import checkpoint
from tests.llm.support import make_documents, generate_text, table


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def test_token_ids_match_full_text_encoding(spark, ids_of):
    rng = random.Random(0)
    fragments = [
        *"ab Z9,.'!é星🌴  \n\t\r\x1c\x85  　",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)),
    ]
    actual = sorted(tokenize(make_documents(spark, enumerate(texts))).collect())
    assert [row.ids for row in actual] == list(map(ids_of, texts))


def test_worker_reuses_tokenizer_across_tasks(monkeypatch):
    mock_tokenizer_cls = Mock(wraps=Tokenizer)
    monkeypatch.setattr("stayfill.llm.tokenization.Tokenizer", mock_tokenizer_cls)
    mock_broadcast = Mock(
        value={"definition": Tokenizer.from_file(default_tokenizer_path()).to_str()}
    )
    batch = pa.record_batch({"doc_id": [1], "text": ["a made-up text"]})

    first, second = (
        list(_tokenize_batches(iter([batch]), mock_broadcast, 0)) for _ in range(2)
    )

    assert first == second and mock_tokenizer_cls.from_str.call_count == 1


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(
            make_documents(spark, []),
            default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"),
        )


@given(st.lists(st.floats(-1, 1), min_size=3, max_size=3))
def test_knapsack_finds_highest_value_pattern(prices):
    lengths = np.array([2, 3, 7])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=3) if lengths @ counts <= 12
    ]
    pattern = find_best_pattern(lengths, np.array(prices), 12)[lengths]
    assert lengths @ pattern <= 12 and pattern @ prices == pytest.approx(
        (np.array(feasible_patterns) @ prices).max()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**6, 10**11]), min_size=1, max_size=24)
)
def test_patterns_respect_capacity_and_meet_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = plan_patterns(demand)
    assert all(
        repeats > 0 and 0 < pattern @ np.arange(len(demand)) <= len(counts)
        for pattern, repeats in plan
    )
    assert (sum(pattern * repeats for pattern, repeats in plan) == demand).all()


def test_column_generation_outperforms_greedy_packing():
    # Greedy longest-first packing needs 11,000 sequences here; the optimum is 9,000 with no padding.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert sum(repeats for _, repeats in plan_patterns(demand)) == 9000


def test_splits_remainders_only_when_packing_is_inefficient(spark):
    def build_plan(*lengths):
        return plan_packing(table(spark, zip(lengths * 100), "doc_tokens BIGINT"), 64)

    assert (build_plan(40, 24).grain, build_plan(40, 24).sequences) == (64, 100)
    assert (build_plan(40).grain, build_plan(40).sequences) == (32, 63)


@pytest.mark.parametrize("copies", [0, 900])
def test_packs_every_token_exactly_once(spark, ids_of, copies):
    rows = [(i, generate_text(i, i % 50)) for i in range(1, 200)] + [
        (1000 + i, " a" * 39) for i in range(copies)
    ]
    rows += [
        (-1, None),
        (-2, " a" * 63),
        (-3, " a" * 127),
        (-4, generate_text(0, 5000)),
        (None, "no id"),
        *[(-5, "twice")] * 2,
    ]
    chunks_df = checkpoint(pack_documents(make_documents(spark, rows), capacity=64))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, 64, pad_id=7).collect()
    }

    seq_lengths = Counter()
    chunks_by_doc = defaultdict(Counter)
    for chunk in chunks_df.sort("sequence_id", "offset").collect():
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        chunks_by_doc[chunk.doc_id][
            chunk.start,
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length],
        ] += 1

    for (doc_id, text), count in Counter(rows).items():
        assert b"".join(ids for _, ids in sorted(chunks_by_doc[doc_id])) == ids_of(
            text
        ) and set(chunks_by_doc[doc_id].values()) == {count}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and len(seq_lengths) <= 1.01 * seq_lengths.total() / 64 + 1
    )
    assert all(
        row.ids[4 * seq_lengths[seq_id] :] == b"\7\0\0\0" * (64 - seq_lengths[seq_id])
        for seq_id, row in sequences.items()
    )
