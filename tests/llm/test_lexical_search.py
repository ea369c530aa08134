"""Tests for BM25 search against brute-force scoring, and for posting blocks and their score bounds."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm import lexical_search
from linemill.llm.lexical_search import (
    Bm25Config,
    build_index,
    ranked_search,
    search_index,
)
from linemill.llm.posting_blocks import (
    IMPACT_STEP,
    BlockedPostingLists,
    BlockingConfig,
    build_blocked_lists,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan

DOCUMENTS = "doc_id bigint, text string"
QUERIES = "item_id bigint, text string"
SMALL_BLOCKING = BlockingConfig(block_size=3, summary_width=16, segment_documents=40)
TOPIC_VOCABULARIES = [vocabulary(0, 10) + vocabulary(seed, 60) for seed in range(1, 5)]


def brute_force_bm25_search(documents, queries, k, bm25=Bm25Config()):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    def score(query_terms, doc_terms):
        length_norm = (
            100
            - bm25.b_percent
            + bm25.b_percent * doc_terms.total() * len(tokenized_docs) // n_terms
        )
        return sum(
            query_freq
            * math.floor(
                1000
                * math.log((2 * len(tokenized_docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * doc_terms[term]
                // (1000 * doc_terms[term] + bm25.k1_tenths * length_norm)
            )
            for term, query_freq in query_terms.items()
            if term in doc_terms
        )

    tokenized_docs = [
        (doc_id, count_terms(text)) for doc_id, text in documents if count_terms(text)
    ]
    n_terms = sum(doc_terms.total() for _, doc_terms in tokenized_docs)
    doc_freqs = Counter(term for _, doc_terms in tokenized_docs for term in doc_terms)
    for item_id, text in queries:
        query_terms = count_terms(text)
        ranked = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in tokenized_docs
        )
        for rank, (negated_score, doc_id) in enumerate(ranked[:k], 1):
            if negated_score < 0:
                yield item_id, rank, doc_id, -negated_score


@pytest.fixture(scope="module")
def texts():
    generator = random.Random(0)
    topic_texts = [
        random_sentence(generator, topic, generator.randint(1, 60))
        for topic in TOPIC_VOCABULARIES * 150
    ]
    return generator.sample(topic_texts + topic_texts[:1] * 300, 900)


@pytest.fixture(scope="module")
def questions(texts):
    generator = random.Random(1)
    random_queries = [
        random_sentence(generator, topic, generator.randint(1, 12))
        for topic in TOPIC_VOCABULARIES * 8
    ]
    return list(enumerate([*random_queries, *texts[::20], " ".join(texts)]))


@pytest.mark.parametrize(
    ("k", "bm25", "blocking"),
    [(20, Bm25Config(), BlockingConfig()), (3, Bm25Config(9, 75), SMALL_BLOCKING)],
)
def test_ranked_search_matches_brute_force(spark, texts, questions, k, bm25, blocking):
    results_df = ranked_search(
        corpus(spark, texts), frame(spark, QUERIES, questions), k, bm25, blocking
    )
    assert_rows(
        results_df, brute_force_bm25_search(enumerate(texts), questions, k, bm25)
    )


def test_stored_index_handles_queries_exceeding_broadcast_limit(
    spark, texts, questions, tmp_path, as_if_large, monkeypatch
):
    index_df = build_index(
        corpus(spark, texts[:200]).coalesce(2), blocking=SMALL_BLOCKING
    )
    assert "Exchange" not in get_physical_plan(index_df)
    index_df.write.parquet(str(tmp_path / "index"))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "PILOT_SHARE", 0.5)
    stored_index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = frame(spark, QUERIES, questions)
    expected = brute_force_bm25_search(enumerate(texts[:200]), questions, 5)
    assert_rows(search_index(stored_index_df, queries_df, 5), expected)


def test_handles_edge_case_rows(spark):
    document_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "Don't É é", "x_X-x 1"]),
        (8, "x_X-x 1"),
    ]
    query_rows = list(enumerate([*EDGE_CASE_TEXTS, "DON t", "É", "unknown", "x x 1"]))
    documents_df = frame(spark, DOCUMENTS, [*document_rows, (None, "x")])
    queries_df = frame(
        spark, QUERIES, [*query_rows, *query_rows, (None, "x"), (10, "1")]
    )
    documents_df, queries_df = (
        with_conflicting_columns(df, "term", "score", "rank", "n")
        for df in (documents_df, queries_df)
    )
    assert_rows(
        ranked_search(documents_df, queries_df),
        brute_force_bm25_search(document_rows, query_rows, 20),
    )
    assert_rows(ranked_search(documents_df.limit(0), queries_df), [])
    assert_rows(ranked_search(documents_df, queries_df.limit(0)), [])


def build_blocked_postings(impacts, blocking):
    """Build blocked posting lists, rarest term first, from a document-by-term-rank impact matrix."""
    slots, ranks = np.nonzero(impacts)
    postings = pa.table(
        build_blocked_lists(ranks, slots, impacts[slots, ranks], blocking)
    )
    return postings.sort_by([("rank", "descending")])


@pytest.fixture(scope="module")
def impacts():
    """Return impacts for 400 documents cycling through four ten-term topics. All contain the last term."""
    generator = np.random.default_rng(2)
    on_topic = np.arange(400)[:, None] % 4 == np.arange(40) // 10
    has_term = np.column_stack(
        [on_topic & (generator.random((400, 40)) < 0.7), np.ones(400, bool)]
    )
    return has_term * generator.integers(1, 1_000_001, has_term.shape)


def test_blocks_cluster_similar_documents_and_store_max_impacts(impacts):
    common_term_postings = build_blocked_postings(
        impacts, BlockingConfig(block_size=9)
    ).to_pylist()[0]
    blocks = np.split(
        common_term_postings["slots"],
        np.cumsum(common_term_postings["block_sizes"])[:-1],
    )
    assert sorted(common_term_postings["slots"]) == list(range(400))
    assert all(len(set(block % 4)) == 1 for block in blocks)
    block_maxima = np.ceil(
        np.array([impacts[block].max(axis=0) for block in blocks]) / IMPACT_STEP
    )
    assert list(common_term_postings["summaries"]) == block_maxima.ravel().tolist()


@pytest.mark.parametrize("width", [1, 6, 2048])
def test_document_scores_never_exceed_block_upper_bound(impacts, width):
    table = build_blocked_postings(
        impacts, BlockingConfig(block_size=9, summary_width=width)
    )
    posting_lists = BlockedPostingLists(table, np.arange(400))
    weights = np.arange(1, 42)
    for term_index, slots in enumerate(table["slots"].to_pylist()):
        scores = impacts[slots, ::-1][:, term_index:] @ weights[term_index:]
        assert (
            posting_lists.bounds(np.arange(term_index, 41), weights[term_index:])
            >= scores
        ).all()


def test_search_prunes_off_topic_blocks(impacts):
    posting_lists = BlockedPostingLists(
        build_blocked_postings(impacts, BlockingConfig(block_size=9)), np.arange(400)
    )
    scores = impacts[:, 30:].sum(axis=1)
    expected_ids = np.argsort(-scores)[:5]
    ids, _ = posting_lists.best(
        np.arange(11), np.ones(11, np.int64), scores[expected_ids[-1]], 5
    )
    assert ids.tolist() == expected_ids.tolist() and posting_lists.n_scored <= 100
