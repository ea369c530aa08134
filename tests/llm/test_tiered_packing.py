"""Tests for tiered packing: tokenizer parity, hand-computed window plans, and the round trip."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from linemill.llm.subwords import BatchEncoder, load_tokenizer
from linemill.llm.tiered_packing import balance_steps, pack_tiers
from linemill.llm.tiers import TierConfig, plan_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)
TIERS = TierConfig((8, 16, 32), min_cut=4)
TEXT_FRAGMENTS = [*"  \n\t\xa0 \x1c'sa1.,!é😀", "'ll", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(0), vocabulary(0, 200)
    sentences = [
        random_sentence(rng, words, 1 + int(rng.expovariate(0.2))) for _ in range(3000)
    ]
    return [*sentences, *EDGE_CASE_TEXTS, "a <|endoftext|> b"]


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def batch_token_ids(tokenizer, input_texts):
    ids, offsets = BatchEncoder(tokenizer, 0)(pa.array(input_texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_fragment_encoding_matches_whole_text_encoding(tokenizer, input_texts):
    assert batch_token_ids(tokenizer, input_texts) == [
        reference_token_ids(tokenizer, text) for text in input_texts
    ]


def test_context_sensitive_tokenizers_fall_back_to_whole_text_encoding(tokenizer):
    strip_tokenizer, phrase_tokenizer = (
        Tokenizer.from_str(tokenizer.to_str()) for _ in range(2)
    )
    strip_tokenizer.normalizer = normalizers.Strip()
    phrase_tokenizer.add_tokens(["new york"])
    for variant in (strip_tokenizer, phrase_tokenizer):
        assert batch_token_ids(variant, ["in new york "]) == [
            reference_token_ids(variant, "in new york ")
        ]


def get_window_layout(doc_lengths, tiers=TIERS):
    windows = plan_windows(doc_lengths, tiers)
    return [
        (window.capacity, [piece.length for piece in window.pieces])
        for window in windows
    ]


def test_routes_documents_to_tiers_and_fills_long_windows_from_shorter_tiers():
    expected = [
        (32, [32]),
        (32, [27, 5]),
        (32, [20, 12]),
        (16, [16]),
        (16, [10, 6]),
        (8, [4, 4]),
    ]
    assert get_window_layout([4, 10, 52, 5, 16, 6, 27, 12, 4]) == expected


def test_splits_documents_to_fill_large_gaps_and_pads_small_gaps():
    assert get_window_layout([20, 20, 20, 30]) == [
        (32, [30]),
        (32, [20, 12]),
        (32, [20, 8]),
    ]


def test_promotes_underfilled_short_windows_to_longer_tier():
    assert get_window_layout([15, 15]) == [(32, [15, 15])]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 80), max_size=60))
def test_plan_assigns_each_token_exactly_once_with_minimal_padding(doc_lengths):
    windows = plan_windows(doc_lengths, TIERS)
    pieces = [piece for window in windows for piece in window.pieces]
    assigned_tokens = sorted(
        (doc, start + offset)
        for doc, start, length in pieces
        for offset in range(length)
    )
    assert assigned_tokens == [
        (doc, offset)
        for doc, length in enumerate(doc_lengths)
        for offset in range(length)
    ]
    assert all(piece.length > 0 for piece in pieces)
    for window in windows:
        padding = window.capacity - sum(piece.length for piece in window.pieces)
        assert padding == window.room >= 0 and (window.capacity == 32 or padding == 0)
    assert sum(window.room >= TIERS.min_cut for window in windows) <= 2


def test_packing_round_trips_all_documents_without_shuffle(spark, tokenizer, texts):
    documents_df = with_conflicting_columns(
        corpus(spark, texts), "ids", "pieces", "sequence_id"
    )
    packed_df = pack_tiers(documents_df.coalesce(2), tokenizer, 0, TIERS, shard_bytes=1)
    assert "Exchange" not in get_physical_plan(packed_df)
    sequences = packed_df.collect()
    actual = defaultdict(dict)
    for row in sequences:
        ids, end_offsets = np.frombuffer(row.input_ids, "<u4"), accumulate(
            p.length for p in row.pieces
        )
        assert [piece.offset for piece in row.pieces] + [len(ids)] == [0, *end_offsets]
        assert len(ids) == row.n_tokens <= row.capacity
        for piece in row.pieces:
            piece_token_ids = ids[piece.offset : piece.offset + piece.length].tolist()
            actual[piece.doc_id, piece.doc_tokens].update(
                enumerate(piece_token_ids, piece.start)
            )
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert actual == {
        (doc_id, len(ids)): dict(enumerate(ids)) for doc_id, ids in enumerate(expected)
    }
    assert sum(row.n_tokens for row in sequences) == sum(map(len, expected))
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert {row.capacity for row in sequences} == set(TIERS.lengths)
    assert sum(map(len, expected)) > 0.99 * sum(row.capacity for row in sequences)


def test_steps_have_equal_token_counts_and_balanced_attention_cost(
    spark, tokenizer, texts, as_if_large
):
    sequences_df = pack_tiers(corpus(spark, texts[:3000]), tokenizer, 0, TIERS)
    costs_by_step = defaultdict(lambda: defaultdict(list))
    for row in balance_steps(sequences_df, n_ranks=4, rank_tokens=64).collect():
        assert row.attention_cost == sum(piece.length**2 for piece in row.pieces)
        costs_by_step[row.capacity, row.step][row.rank].append(row.attention_cost)
    straggler_cost = total_cost = 0
    for (capacity, step), costs_by_rank in costs_by_step.items():
        if (capacity, step + 1) in costs_by_step:
            assert [len(costs_by_rank[rank]) * capacity for rank in range(4)] == [
                64
            ] * 4
            straggler_cost += max(map(sum, costs_by_rank.values()))
            total_cost += sum(map(sum, costs_by_rank.values()))
    assert (
        sum(
            len(costs)
            for costs_by_rank in costs_by_step.values()
            for costs in costs_by_rank.values()
        )
        == sequences_df.count()
    )
    assert total_cost <= 4 * straggler_cost < 1.01 * total_cost


def test_handles_skewed_document_lengths_null_ids_and_empty_input(spark, tokenizer):
    input_rows = [(1, " a" * 17)] * 1600 + [(None, None)]
    documents_df = frame(spark, "doc_id bigint, text string", input_rows).coalesce(1)
    sequences = pack_tiers(documents_df, tokenizer, 0, TIERS).collect()
    tokens_by_doc = Counter(
        p.doc_id for row in sequences for p in row.pieces for _ in range(p.length)
    )
    assert (
        tokens_by_doc == {1: 1600 * 18, None: 1}
        and len(sequences) == 1600 * 18 // 32 + 1
    )
    assert (
        balance_steps(pack_tiers(documents_df.limit(0), tokenizer, 0), 8, 4096).count()
        == 0
    )
