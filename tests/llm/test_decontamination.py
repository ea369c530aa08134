"""Tests for benchmark n-gram decontamination, checked against a brute-force search."""

import random
import re

import pytest

from linemill.llm import words
from linemill.llm.decontamination import (
    replace_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import frame, get_physical_plan, rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, width):
    def tokenize(raw_text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (raw_text or "").encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(width, len(tokenize(item_text)))
        ngrams = [
            tokenize(item_text)[start : start + size]
            for start in range(len(tokenize(item_text)) - size + 1)
        ]
        for start in range(len(doc_words) - size + 1) if size else ():
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, **options):
    generator = random.Random(0)

    def random_text(n_words):
        return " ".join(
            generator.choices(["a", "B,", "c-", "É", "é", "7", "😀"], k=n_words)
        )

    items = [(item_id, random_text(generator.randint(2, 7))) for item_id in range(25)]
    items += [items[0], (30, items[1][1]), (31, None), (32, "?!"), (None, "lone")]
    texts = [random_text(generator.randint(1, 30)) for _ in range(150)] + [
        "a LONE b",
        *EDGE_CASE_TEXTS,
    ]
    actual = find_contamination(
        corpus(spark, texts), frame(spark, ITEM_SCHEMA, items), 4, **options
    )
    actual = rows(actual.orderBy("doc_id").select("n_words", "hit_words", "item_ids"))
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]
    assert 30 < sum(bool(hits) for _, hits, _ in actual) < 150


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 1500}])
def test_matches_brute_force_in_single_and_multiple_passes(spark, options):
    assert_matches_brute_force(spark, **options)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(words, "HASH_MULTIPLIER", words.HASH_MULTIPLIER * 0)
    assert_matches_brute_force(spark)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = frame(
        spark, "item_id string, text string", [("q", "the cat sat down")]
    )
    long_prefix = "x " * 600_000
    texts = [
        "😀 THE cat,\nsat. Then: cat sat down!",
        "the cat",
        long_prefix + "the cat sat",
        None,
    ]
    documents_df = with_conflicting_columns(
        corpus(spark, texts * 2), "spans", "n_words", "item_ids"
    )
    redacted_df = replace_contaminated_spans(documents_df, benchmark_df, width=3)
    expected_texts = [
        "😀 [removed]. Then: [removed]!",
        "the cat",
        long_prefix + "[removed]",
        None,
    ]
    assert [text for text, in rows(redacted_df.select("text"))] == expected_texts * 2
    filtered_df = drop_contaminated(documents_df, benchmark_df, width=3)
    assert rows(filtered_df.select("doc_id", "spans")) == [
        (doc_id, "mine") for doc_id in (1, 3, 5, 7)
    ]
    assert (
        redacted_df.columns == filtered_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert drop_contaminated(redacted_df, benchmark_df, width=3).count() == 8


def test_handles_empty_inputs(spark):
    documents_df = corpus(spark, ["a b"])
    benchmark_df = frame(spark, ITEM_SCHEMA, [(1, "a")])
    assert rows(find_contamination(documents_df, benchmark_df.limit(0))) == [
        (0, "a b", 2, [], [], [])
    ]
    assert find_contamination(documents_df.limit(0), benchmark_df).count() == 0
