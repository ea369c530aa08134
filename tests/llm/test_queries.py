"""Integration tests for the operators (with production settings) and pipeline on the sample tables."""

from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linemill.llm import queries
from linemill.llm.pii_candidates import PII_KINDS
from linemill.llm.subwords import load_tokenizer
from linemill.llm.tokens import load_encoding
from linemill.sources.tables import load_table
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.llm.test_chat import expected_digests
from tests.llm.test_minhash import brute_force_clusters
from tests.llm.test_packing import unpack
from tests.llm.test_pii import certain_spans
from tests.llm.test_tiered_packing import reference_token_ids
from tests.support import assert_matches_sql, assert_rows, rows


@pytest.fixture(scope="module")
def documents(spark, sample_tables):
    return load_table(spark, sample_tables, "documents")


@pytest.fixture(scope="module")
def texts(documents):
    return [text for text, in rows(documents.orderBy("doc_id").select("text"))]


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_predicts_held_out_labels(
    spark, sample_tables, texts, query, label, modulus, remainder, threshold
):
    labels = dict(
        rows(load_table(spark, sample_tables, "labels").select("doc_id", label))
    )
    scored_rows = query(spark, sample_tables).collect()
    correct_by_class = {0: [], 1: []}
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % modulus == remainder)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        if row.held_out and row.doc_id in labels:
            correct_by_class[labels[row.doc_id]].append(
                row.predicted == labels[row.doc_id]
            )
    assert all(
        sum(correct) > 0.85 * len(correct) for correct in correct_by_class.values()
    )


def test_predicts_held_out_languages(spark, sample_tables, documents):
    held_out_df = queries.predicted_languages(spark, sample_tables).filter("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert (
        held_out_df.join(documents, "doc_id").agg(F.avg(is_correct)).first()[0] > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_tables, documents, tmp_path
):
    labels_df = load_table(spark, sample_tables, "labels")
    for label_col, fold in [
        ("toxic", queries.TOXICITY_HELD_OUT),
        ("quality", queries.QUALITY_HELD_OUT),
    ]:
        flipped_label = F.when(fold.holds(), 1 - F.col(label_col)).otherwise(
            F.col(label_col)
        )
        labels_df = labels_df.withColumn(label_col, flipped_label)
    masked_lang = F.when(queries.LANGUAGE_HELD_OUT.holds(), "xx").otherwise(
        F.col("lang")
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for query in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.predicted_languages,
    ):
        before_df, after_df = (
            query(spark, tables_dir) for tables_dir in (sample_tables, str(tmp_path))
        )
        assert_rows(
            after_df.select("doc_id", "score"),
            rows(before_df.select("doc_id", "score")),
        )


def test_pii_counts_and_digests_match_reference(spark, sample_tables, texts):
    for row in queries.pii_spans(spark, sample_tables).collect():
        spans = certain_spans(texts[row.doc_id])
        expected_entries = [f"{kind}:{start}:{end}" for start, kind, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(expected_entries).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in expected_entries
        ] == expected_entries
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in PII_KINDS
        )


def test_near_duplicate_documents_match_brute_force(spark, sample_tables):
    small_tables_dir = sample_tables.replace("sf0.01", "sf0.001")
    document_rows = (
        load_table(spark, small_tables_dir, "documents").orderBy("doc_id").collect()
    )
    expected = brute_force_clusters([row.text for row in document_rows], 2)
    assert_rows(queries.near_duplicate_documents(spark, small_tables_dir), expected)


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "benchmark_search", "hard_negative_triples"]
)
def test_queries_match_reference_sql(spark, sample_tables, name):
    result_df = getattr(queries, name)(spark, sample_tables)
    assert result_df.count() > 50
    assert_matches_sql(
        result_df, getattr(queries, f"{name.upper()}_SQL"), sample_tables
    )


def test_formatted_conversations_match_expected_digests(spark, sample_tables):
    turns_by_conv = defaultdict(list)
    for row in sorted(load_table(spark, sample_tables, "conversations").collect()):
        turns_by_conv[row.conv_id].append((row.role, row.text or ""))
    result_df = queries.formatted_conversations(spark, sample_tables)
    assert_rows(
        result_df.select(result_df.columns[:5]),
        [expected_digests(*conv) for conv in turns_by_conv.items()],
    )


def test_tiered_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, sample_tables, texts
):
    tokenizer = load_tokenizer()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    expected_ids = [
        np.array(reference_token_ids(tokenizer, text), "<u4") for text in texts
    ]
    pieces = queries.tiered_sequence_pieces(spark, sample_tables).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected_ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_by_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_by_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_by_sequence[piece.sequence_id]
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert (
        tokens_by_doc == dict(enumerate(map(len, expected_ids)))
        and max(tokens_by_sequence.values()) == 1024
    )
    total_capacity = sum(
        length if length in (256, 512) else 1024
        for length in tokens_by_sequence.values()
    )
    assert (
        512 in tokens_by_sequence.values()
        and tokens_by_sequence.total() > 0.99 * total_capacity
    )


@pytest.mark.parametrize(
    ("query", "longest"),
    [(queries.packed_token_matrices, 2048), (queries.variable_length_sequences, 4096)],
)
def test_packed_sequences_round_trip_with_minimal_padding(
    spark, sample_tables, texts, query, longest
):
    sequences = query(spark, sample_tables).collect()
    assert unpack(sequences, load_encoding(), longest) == texts
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )


def test_pipeline_packs_documents_that_pass_all_filters(spark, sample_tables, texts):
    def collect_doc_ids(df):
        return {doc_id for doc_id, in rows(df.select("doc_id"))}

    high_quality_ids = collect_doc_ids(
        queries.quality_scores(spark, sample_tables).filter("predicted = 1")
    )
    clusters = brute_force_clusters(
        [text if i in high_quality_ids else None for i, text in enumerate(texts)], 5
    )
    contaminated_ids = collect_doc_ids(
        queries.benchmark_overlap(spark, sample_tables).filter("contaminated")
    )
    expected_ids = sorted(
        high_quality_ids
        & {doc_id for doc_id, *_, is_kept in clusters if is_kept} - contaminated_ids
    )
    sequences = corpus_pipeline.run(spark, sample_tables).collect()
    assert (
        sorted({doc_id for row in sequences for doc_id in row.doc_ids}) == expected_ids
    )
    for doc_id, decoded_text in zip(
        expected_ids, unpack(sequences, load_encoding(), 4096), strict=True
    ):
        assert not certain_spans(decoded_text)
        assert decoded_text == texts[doc_id] or any(
            f"[{kind.upper()}]" in decoded_text for kind in PII_KINDS
        )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        ("quality", 4),
        ("near_duplicates", 6),
        ("decontamination", 12),
        ("personal_data", 12),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, sample_tables, stage, n_kept
):
    # The email address is synthetic.
    input_texts = [
        *EDGE_CASE_TEXTS[:3],
        "We met, and all was well.",
        "$$$ ###",
        "Write to a@example.com.",
    ]
    documents_df = corpus(spark, input_texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    documents_df = with_conflicting_columns(
        documents_df.union(documents_df), "quality", "kept", "spans", "pii_spans"
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result_df = run_stage(spark, documents_df, sample_tables)
    result_rows = result_df.collect()
    assert result_df.dtypes == documents_df.dtypes and len(result_rows) == n_kept
    assert all(
        row.spans == "mine" and (row.n_chars or 0) == len(row.text or "")
        for row in result_rows
    )
    assert run_stage(spark, documents_df.limit(0), sample_tables).count() == 0


def test_packing_stage_handles_edge_case_rows(spark, sample_tables):
    pack = dict(corpus_pipeline.STAGES)["packing"]
    encoding = load_encoding()
    documents_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_TEXTS), "shard", "ids", "capacity"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert (
        unpack(pack(spark, documents_df, sample_tables).collect(), encoding, 4096)
        == texts
    )
    tripled_df = documents_df.union(documents_df).union(
        documents_df.withColumn("doc_id", F.lit(None))
    )
    n_tokens = sum(len(encoding.encode_ordinary(text)) + 1 for text in texts)
    assert (
        pack(spark, tripled_df, sample_tables).agg(F.sum("n_tokens")).first()[0]
        == 3 * n_tokens
    )
    assert pack(spark, documents_df.limit(0), sample_tables).count() == 0
