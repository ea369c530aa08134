"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm import minhash as minhash_module
from linemill.llm import prefix_join, scratch
from linemill.llm.minhash import (
    MinHashConfig,
    circulant_signatures,
    drop_near_duplicates,
    find_near_duplicates,
)
from linemill.llm.scratch import ScratchStorage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    corpus,
    reference_connected_components,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, rows, settings

WORDS = vocabulary(0, 3000)
PAIR_SCHEMA = "node bigint, pivot bigint"


def are_near_duplicates(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def brute_force_clusters(texts, width):
    def get_shingles(text):
        words = re.findall(rb"[^ \x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    sets = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_near_duplicates(sets[a], sets[b])
    ]
    roots = reference_connected_components(range(len(sets)), edges)
    return [(node, len(sets[node]), root, node == root) for node, root in roots.items()]


def apply_random_edits(generator, words, n_edits):
    words = list(words)
    for position in generator.sample(range(len(words)), n_edits):
        words[position] = generator.choice(WORDS)
    return words


def make_near_duplicate_texts():
    """Return copies near the similarity threshold, a chain of successive edits, and texts sharing a long passage."""
    generator = random.Random(1)
    base, passage, chain = (generator.sample(WORDS, 60) for _ in range(3))
    texts = [
        apply_random_edits(generator, base, generator.randint(0, 5)) for _ in range(120)
    ]
    texts += [
        passage + generator.sample(WORDS, generator.randint(6, 25)) for _ in range(120)
    ]
    texts += [chain := apply_random_edits(generator, chain, 1) for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a b",
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.shuffle(texts)
    return texts


def test_five_word_shingle_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert_rows(
        find_near_duplicates(corpus(spark, texts)), brute_force_clusters(texts, 5)
    )


def test_two_word_shingle_clusters_match_brute_force_on_large_input_path(
    spark, as_if_large
):
    texts = make_near_duplicate_texts()
    clusters_df = find_near_duplicates(
        corpus(spark, texts), MinHashConfig(shingle_words=2)
    )
    assert_rows(clusters_df, brute_force_clusters(texts, 2))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = " ".join(WORDS * 60)
    texts = [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        long_text,
        f"{long_text} {long_text[::-1]}",
    ]
    clusters_df = find_near_duplicates(
        corpus(spark, texts), MinHashConfig(shingle_words=2)
    ).orderBy("doc_id")
    assert [row.component_id for row in clusters_df.collect()] == [0, 0, 2, 3, 4, 5]


def test_handles_skew_from_duplicates_and_blank_texts_without_auto_broadcast(spark):
    generator = random.Random(3)
    near_duplicates = [
        " ".join(apply_random_edits(generator, WORDS[:40], 1)) for _ in range(1200)
    ]
    texts = [
        *near_duplicates,
        *[near_duplicates[-1]] * 1200,
        *[" ", None] * 600,
        "all alone",
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        clusters_df = find_near_duplicates(
            corpus(spark, texts), MinHashConfig(shingle_words=2)
        )
    assert collect_column(clusters_df, "component_id") == [0] * 2400 + [
        *range(2400, 3601)
    ]


def test_size_filter_prunes_pairs_before_verification(spark, monkeypatch):
    original_verify = minhash_module._verify
    candidate_pairs = set()

    def spy_verify(pairs_df, *args):
        candidate_pairs.update(map(frozenset, rows(pairs_df)))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(minhash_module, "_verify", spy_verify)
    texts = [" ".join(WORDS[:size]) for size in (100, 80, 79, 126)]
    clusters_df = find_near_duplicates(
        corpus(spark, texts), MinHashConfig(shingle_words=1)
    )
    assert_rows(clusters_df, brute_force_clusters(texts, 1))
    assert candidate_pairs == {frozenset({0, 1}), frozenset({1, 2})}


def test_circulant_signatures_match_definition_and_estimate_jaccard():
    config = MinHashConfig(shingle_words=1, bands=100, rows=10)
    first_permutation, second_permutation = config.permutations()
    sets = config.hashed_shingles(
        pa.array([" ".join(WORDS[:900]), " ".join(WORDS[300:1200])])
    )
    a, b = circulant_signatures(sets, first_permutation, second_permutation)
    indices = first_permutation[sets[0] % len(first_permutation)]
    permutation = second_permutation[: len(first_permutation)]
    assert all(
        a[shift] == np.roll(permutation, -shift)[indices].min() for shift in (0, 1, 999)
    )
    assert (a == b).mean() == pytest.approx(0.5, abs=0.05)


def complete(spark, sets):
    """Run ``add_prefix_join_links`` with no initial links and return the components and compared pairs."""
    compared_pairs = []

    def verify(pairs_df):
        batch = rows(pairs_df.distinct())
        compared_pairs.extend(batch)
        return frame(
            spark,
            PAIR_SCHEMA,
            [(a, b) for a, b in batch if are_near_duplicates(sets[a], sets[b])],
        )

    sets_df = frame(
        spark, "node bigint, elements array<bigint>", enumerate(map(sorted, sets))
    )
    empty_roots_df = frame(spark, "node bigint, root bigint", [])
    with ScratchStorage(spark) as scratch:
        roots_df = prefix_join.add_prefix_join_links(
            sets_df, empty_roots_df, MinHashConfig().exact_threshold, verify, scratch
        )
        return {node: node for node in range(len(sets))} | dict(
            rows(roots_df)
        ), compared_pairs


def test_prefix_join_finds_exact_components_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(prefix_join, "FIRST_PIVOTS", 6)
    generator = random.Random(2)
    sets = [
        set(generator.sample(range(16), generator.randint(7, 11))) for _ in range(150)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if are_near_duplicates(sets[a], sets[b])
    ]
    assert len(edges) > 5 and complete(spark, sets)[
        0
    ] == reference_connected_components(range(150), edges)


def test_prefix_join_limits_comparisons_for_shared_passage_and_dense_cluster(spark):
    shared_passage_sets = [
        {*range(100), *range(1000 + 20 * n, 1014 + 20 * n)} for n in range(1000)
    ]
    dense_cluster_sets = [{*range(-100, 0), -1000 - n} for n in range(1000)]
    roots, compared_pairs = complete(spark, shared_passage_sets + dense_cluster_sets)
    assert len(set(roots.values())) == 1001
    assert len(compared_pairs) < 60 * 1000 and min(map(min, compared_pairs)) >= 1000


@pytest.mark.parametrize("max_broadcast_ids", [100, 0])
def test_drop_near_duplicates_keeps_one_row_per_cluster(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_IDS", max_broadcast_ids)
    input_rows = [
        (5, "x y"),
        (3, "X y"),
        (3, "X y"),
        (7, None),
        (8, None),
        (None, "x y"),
        (9, "other"),
    ]
    documents_df = frame(spark, "doc_id bigint, text string", input_rows)
    documents_df = with_conflicting_columns(documents_df, "kept", "node", "count")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in input_rows[2:]],
    )
    assert drop_near_duplicates(documents_df.limit(0)).count() == 0
