"""Tests for tokenization, fixed- and variable-length packing, and the round trip back to text."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import packing
from linemill.llm.bins import best_fit_decreasing, variable_best_fit
from linemill.llm.tokens import load_encoding, make_text_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import frame, rows

BIN_COSTS = {16: 24.0, 32: 36.0, 64: 90.0}
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(0), vocabulary(0, 200)
    sentences = [random_sentence(rng, words, rng.randint(1, 60)) for _ in range(300)]
    return [
        *sentences,
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        "same",
        "same",
        "😀" * 200,
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(" \n\t\xa0\u2003\x1c'sa1.é😀", max_size=30), min_size=1, max_size=5
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoding, input_texts):
    ids, offsets = make_text_encoder(encoding)(pa.array(input_texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        [*encoding.encode_ordinary(text), encoding.eot_token] for text in input_texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 32), max_size=80))
def test_segment_tree_best_fit_matches_linear_search(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 32), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins, capacities = best_fit_decreasing(np.array(sizes, int), 32)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads) and len(capacities) == len(
        loads
    )


def pack_by_linear_search(sizes, costs):
    """Pack by scanning every bin for each item and return the sorted ``(capacity, sizes)`` bins."""
    bins, remaining = [], sum(sizes)
    for size in sorted(sizes, reverse=True):
        candidates = [bin_ for bin_ in bins if sum(bin_[1]) + size <= bin_[0]]
        if candidates:
            # Break ties on free space in favour of the most recently used bin.
            best_bin = min(
                reversed(candidates), key=lambda bin_: bin_[0] - sum(bin_[1])
            )
        else:
            unit_costs = {
                n: cost / min(n, remaining) for n, cost in costs.items() if n >= size
            }
            best_bin = (min(unit_costs, key=unit_costs.get), [])
        bins = [
            *(bin_ for bin_ in bins if bin_ is not best_bin),
            (best_bin[0], [*best_bin[1], size]),
        ]
        remaining -= size
    return sorted(
        (min((n for n in costs if n >= sum(items)), key=costs.get), items)
        for _, items in bins
    )


def brute_force_min_cost(sizes, loads=()):
    """Return the minimum cost over all assignments of items to bins with ``loads`` or to new bins."""
    if not sizes:
        return sum(
            min(cost for n, cost in BIN_COSTS.items() if n >= load) for load in loads
        )
    options = (
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    return min(
        brute_force_min_cost(sizes[1:], option)
        for option in options
        if max(option) <= max(BIN_COSTS)
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 64), max_size=60))
def test_variable_best_fit_matches_linear_search(sizes):
    sizes = np.array(sorted(sizes, reverse=True), int)
    bins, capacities = variable_best_fit(sizes, BIN_COSTS)
    actual = [
        (capacity, sizes[bins == bin_id].tolist())
        for bin_id, capacity in enumerate(capacities)
    ]
    assert sorted(actual) == pack_by_linear_search(sizes.tolist(), BIN_COSTS)


def test_variable_best_fit_cost_is_near_optimal():
    ratios = []
    for sizes in np.random.default_rng(1).integers(1, 45, (150, 7)):
        cost = sum(
            BIN_COSTS[capacity] for capacity in variable_best_fit(sizes, BIN_COSTS)[1]
        )
        ratios.append(cost / brute_force_min_cost(sizes.tolist()))
    assert min(ratios) == 1 and np.mean(ratios) < 1.02 and max(ratios) < 11 / 9


def test_variable_best_fit_opens_cheapest_bins_reuses_free_space_and_downsizes():
    bins, capacities = variable_best_fit(np.array([40, 20, 18, 14, 10, 4]), BIN_COSTS)
    assert bins.tolist() == [0, 0, 1, 1, 2, 0] and capacities.tolist() == [64, 32, 16]
    # The larger bin has the lower unit cost, but no second item fits, so it is downsized.
    _, capacities = variable_best_fit(np.array([17, 17, 17]), {20: 30.0, 32: 36.0})
    assert capacities.tolist() == [20, 20, 20]
    with pytest.raises(ValueError, match="sizes"):
        variable_best_fit(np.array([65]), BIN_COSTS)


def unpack(sequences, encoding, max_length):
    """Validate the layout of each sequence and return the decoded texts, ordered by document ID."""
    segments_by_doc = defaultdict(dict)
    for row in sequences:
        ids, positions = (
            np.frombuffer(data, "<u2") for data in (row.input_ids, row.position_ids)
        )
        assert len(ids) == len(positions) == row.capacity
        assert (
            row.cu_seqlens[0] == 0
            and row.cu_seqlens[-1] == row.n_tokens <= row.capacity
        )
        assert set(ids[row.n_tokens :]) <= {encoding.eot_token}
        assert not positions[row.n_tokens :].any()
        segments = zip(
            row.doc_ids, row.token_starts, pairwise(row.cu_seqlens), strict=True
        )
        for doc_id, token_start, (start, end) in segments:
            assert positions[start:end].tolist() == list(range(end - start))
            assert (
                token_start % max_length == 0
                and token_start not in segments_by_doc[doc_id]
            )
            segments_by_doc[doc_id][token_start] = ids[start:end]
    doc_token_ids = (
        np.concatenate([parts[offset] for offset in sorted(parts)])
        for _, parts in sorted(segments_by_doc.items())
    )
    return [
        encoding.decode(ids.tolist()).removesuffix("<|endoftext|>")
        for ids in doc_token_ids
    ]


def test_fixed_length_sequences_round_trip_through_files(
    spark, encoding, texts, tmp_path
):
    documents_df = with_conflicting_columns(
        corpus(spark, texts), "shard", "ids", "n_tokens"
    )
    packed_df = packing.pack_fixed_length(
        documents_df, encoding, length=64, shard_bytes=60_000
    )
    packing.write_sequences(packed_df, str(tmp_path / "out"))
    reloaded_df = packing.read_sequences(spark, str(tmp_path / "out"))
    sequences = reloaded_df.collect()
    assert unpack(sequences, encoding, 64) == [text or "" for text in texts]
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) == 3
    assert sum(row.n_tokens for row in sequences) > 0.97 * 64 * len(sequences)
    matrix = packing.as_matrix(reloaded_df.toArrow()["input_ids"].combine_chunks(), 64)
    assert matrix.shape == (len(sequences), 64) and matrix.max() == encoding.eot_token


def test_variable_length_packing_is_lossless_and_cheaper_than_fixed_length(
    spark, encoding, texts
):
    documents_df = corpus(spark, texts)
    sequences = packing.pack_variable_length(
        documents_df, encoding, BIN_COSTS
    ).collect()
    assert unpack(sequences, encoding, 64) == [text or "" for text in texts]
    short_docs_df = documents_df.filter("length(text) < 60")
    variable_sequences = packing.pack_variable_length(
        short_docs_df, encoding, BIN_COSTS
    ).collect()
    fixed_length_cost = (
        packing.pack_fixed_length(short_docs_df, encoding, 64).count() * BIN_COSTS[64]
    )
    assert (
        sum(BIN_COSTS[row.capacity] for row in variable_sequences) < fixed_length_cost
    )


def test_corpus_packing_matches_linear_search(spark, encoding, texts):
    sample_texts = texts[:300] + texts[-3:]
    lengths = [len(encoding.encode_ordinary(text)) + 1 for text in sample_texts]
    sizes = [
        min(64, length - start) for length in lengths for start in range(0, length, 64)
    ]
    for packed_df, costs in [
        (
            packing.pack_fixed_length(corpus(spark, sample_texts), encoding, 64),
            {64: 1.0},
        ),
        (
            packing.pack_variable_length(
                corpus(spark, sample_texts), encoding, BIN_COSTS
            ),
            BIN_COSTS,
        ),
    ]:
        actual = [
            (row.capacity, sorted(np.diff(row.cu_seqlens))[::-1])
            for row in packed_df.collect()
        ]
        assert sorted(actual) == pack_by_linear_search(sizes, costs)


def test_packing_is_independent_of_partitioning(spark, encoding, texts):
    single_partition_df, multi_partition_df = (
        packing.pack_variable_length(
            corpus(spark, texts).repartition(n), encoding, BIN_COSTS, 30_000
        )
        for n in (1, 5)
    )
    assert sorted(rows(single_partition_df)) == sorted(rows(multi_partition_df))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, encoding):
    documents_df = frame(
        spark, "doc_id bigint, text string", [(1, "a"), (1, "a"), (None, None)]
    )
    [sequence] = packing.pack_fixed_length(documents_df, encoding, 8).collect()
    assert Counter(sequence.doc_ids) == {1: 2, None: 1} and sequence.n_tokens == 5
    assert (
        packing.pack_variable_length(documents_df.limit(0), encoding, BIN_COSTS).count()
        == 0
    )


def test_skewed_duplicate_rows_are_spread_across_shards(spark, encoding):
    input_rows = (
        [(1, "a b c")] * 2000 + [(None, "d")] * 1000 + [(2, "e"), (2, "e"), (3, "f")]
    )
    documents_df = frame(spark, "doc_id bigint, text string", input_rows)
    single_partition_rows, multi_partition_rows = (
        packing.pack_fixed_length(
            documents_df.repartition(n), encoding, 16, 10_000
        ).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    segments = [
        (row.sequence_id >> 32, doc_id)
        for row in single_partition_rows
        for doc_id in row.doc_ids
    ]
    assert Counter(doc_id for _, doc_id in segments) == {
        1: 2000,
        None: 1000,
        2: 2,
        3: 1,
    }
    assert sum(row.n_tokens for row in single_partition_rows) == 2000 * 4 + 1003 * 2
    assert max(Counter(segments).values()) <= 10_000 / packing.ROW_OVERHEAD_BYTES


@pytest.mark.parametrize("character", " \na")
def test_long_single_character_runs_are_encoded_losslessly(encoding, character):
    text = character * 2_000_000 + "end"
    ids, _ = make_text_encoder(encoding)(pa.array([text]))
    assert encoding.decode(ids[:-1].tolist()) == text
