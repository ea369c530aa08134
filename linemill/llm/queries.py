"""Queries that run the operators with production settings, as ``(spark, tables) -> DataFrame``.

``tables`` is a directory containing the Parquet tables ``documents``, ``labels``, ``benchmark``,
``conversations`` and ``embeddings``. The classifiers hold out a fixed fraction of the documents,
selected by a checksum of their ids, so that the results show performance on unseen rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import packing
from linemill.llm.chat import ChatTemplate, format_conversations
from linemill.llm.chat_audit import audit_conversations
from linemill.llm.decontamination import find_contamination
from linemill.llm.descent import NNDescentConfig
from linemill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from linemill.llm.language import fit_language_id, identify_languages
from linemill.llm.lexical_search import Bm25Config, ranked_search
from linemill.llm.minhash import MinHashConfig, find_near_duplicates
from linemill.llm.near_vectors import find_near_duplicate_vectors
from linemill.llm.pii import find_pii, fit_pii_model
from linemill.llm.pii_candidates import PII_KINDS
from linemill.llm.pii_examples import generate_synthetic_examples
from linemill.llm.quality import QualityModel, fit_quality_model, score_quality
from linemill.llm.subwords import TOKEN_ID_DTYPE, load_tokenizer
from linemill.llm.tiered_packing import balance_steps, pack_tiers
from linemill.llm.tiers import TierConfig
from linemill.llm.tokens import load_encoding
from linemill.llm.toxicity import fit_toxicity, score_toxicity
from linemill.plans.lineage import new_scratch_path
from linemill.sources.tables import load_table


@dataclass(frozen=True)
class Fold:
    """A holdout fold: the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return a boolean column that is true if the row's ``doc_id`` is in this fold."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus == self.remainder).alias("held_out")


TOXICITY_HELD_OUT = Fold(3, 1)
LANGUAGE_HELD_OUT = Fold(4, 2)
QUALITY_HELD_OUT = Fold(5, 0)
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SEQUENCE_COSTS = {
    length: packing.training_cost(length) for length in (512, 1024, 2048, 4096)
}


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and the underlying log-likelihoods."""
    documents = load_table(spark, tables, "documents")
    model = fit_toxicity(
        documents, _training_labels(spark, tables, "toxic", TOXICITY_HELD_OUT)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        TOXICITY_HELD_OUT.holds(),
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    documents = load_table(spark, tables, "documents")
    model = fit_language_id(documents.filter(~LANGUAGE_HELD_OUT.holds()))
    return identify_languages(documents, model).select(
        "doc_id",
        LANGUAGE_HELD_OUT.holds(),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_token_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, write them to a new path and read them back."""
    output_dir = new_scratch_path(spark, "token-matrices")
    documents = load_table(spark, tables, "documents")
    packing.write_sequences(
        packing.pack_fixed_length(documents, load_encoding(), 2048), output_dir
    )
    return packing.read_sequences(spark, output_dir)


def train_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout fold."""
    labels = _training_labels(spark, tables, "quality", QUALITY_HELD_OUT)
    return fit_quality_model(load_table(spark, tables, "documents"), labels)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score: the expected fraction of its text in good lines."""
    scored = score_quality(
        load_table(spark, tables, "documents"), train_quality_model(spark, tables)
    )
    return scored.select(
        "doc_id",
        QUALITY_HELD_OUT.holds(),
        *_prediction_columns("quality", QUALITY_THRESHOLD),
    )


def pii_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    certain_spans = F.filter("pii_spans", lambda span: span["certain"])
    annotated = find_pii(
        load_table(spark, tables, "documents"),
        fit_pii_model(generate_synthetic_examples(spark)),
    )
    return annotated.select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.8 Jaccard similarity of word bigrams."""
    config = MinHashConfig(shingle_words=2, threshold=0.8)
    return find_near_duplicates(load_table(spark, tables, "documents"), config)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark: words covered and items hit."""
    documents, benchmark = (
        load_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return find_contamination(documents, benchmark, width=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'item' AS side, item_id AS id, text FROM benchmark
    UNION ALL SELECT 'document', doc_id, text FROM documents
), cut AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id, width, unnest(
        [array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS gram
    FROM (SELECT *, least(len(words), 10) AS width FROM cut WHERE side = 'item' AND len(words) > 0)
), document_words AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM cut WHERE side = 'document'
), document_windows AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM document_words
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM (
        SELECT id, place, width, array_to_string(words[1 : width], ' ') AS gram
        FROM document_windows, (SELECT DISTINCT width FROM item_windows)
    ) d JOIN item_windows i ON d.gram = i.gram AND d.width = i.width
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM cut LEFT JOIN totals USING (id) WHERE side = 'document'
"""


def variable_length_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the corpus into sequences of 512 to 4,096 tokens, keeping total training cost low."""
    documents = load_table(spark, tables, "documents")
    return packing.pack_variable_length(documents, load_encoding(), SEQUENCE_COSTS)


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Return digests of each conversation, derived from its formatted text, ids and loss mask."""
    return conversation_digests(load_table(spark, tables, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Compute ``formatted_conversations`` for any ``(conv_id, turn, role, text)`` table."""
    template = ChatTemplate()
    encoding = load_encoding(markers=template.markers)
    return audit_conversations(
        format_conversations(turns, template, encoding), template, encoding
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at 0.93 cosine similarity."""
    embeddings = load_table(spark, tables, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, NNDescentConfig(threshold=0.93), within="label"
    )


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item's text."""
    documents, benchmark = (
        load_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return ranked_search(
        documents, benchmark, k=20, bm25=Bm25Config(k1_tenths=12, b_percent=25)
    )


BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT 'item' AS side, item_id AS id, max(text) AS text FROM benchmark GROUP BY item_id
    UNION ALL SELECT 'document', doc_id, text FROM documents
), terms AS (
    SELECT side, id, term, count(*) AS tf FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts WHERE id IS NOT NULL
    ) GROUP BY side, id, term
), postings AS (
    SELECT id, term, tf, (sum(tf) OVER (PARTITION BY id))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE side = 'document'
), totals AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), scores AS (
    SELECT item.id AS item_id, p.id AS doc_id, sum(
        item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM terms item JOIN postings p USING (term), totals
    WHERE item.side = 'item' GROUP BY item.id, p.id
)
SELECT * FROM (
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
           doc_id, score
    FROM scores WHERE score > 0
) WHERE rank <= 20
"""


def tiered_sequence_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the location of each document piece in sequences of 256, 512 and 1,024 tokens.

    Documents end with token id 0. ``ids_crc32`` is computed from the packed ids. ``step`` and
    ``rank`` schedule the sequence across eight ranks that each process 4,096 tokens per step.
    """

    def with_checksum(piece: Column) -> Column:
        byte_offset, n_bytes = (
            piece[name] * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
        )
        token_bytes = F.substring(
            "input_ids", (byte_offset + 1).cast("int"), n_bytes.cast("int")
        )
        return piece.withField("ids_crc32", F.crc32(token_bytes))

    documents = load_table(spark, tables, "documents")
    sequences = pack_tiers(
        documents, load_tokenizer(), end_id=0, tiers=TierConfig((256, 512, 1024))
    )
    sequences = sequences.withColumn("pieces", F.transform("pieces", with_checksum))
    pieces = balance_steps(sequences, n_ranks=8, rank_tokens=4096).select(
        "*", F.inline("pieces")
    )
    return pieces.select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("capacity", "step", "rank"),
    )


def hard_negative_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Mine (anchor, positive, negative) triples, using every hundredth vector as an anchor.

    Each anchor gets up to five positives, each with up to five negatives that score 80 to 100% of
    the positive's score.
    """
    return mine_training_triples(load_table(spark, tables, "embeddings"))


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Compute ``hard_negative_triples`` for any ``(vec_id, embedding, label)`` table."""
    config = MiningConfig(
        positives=5, negatives=5, low_percent=80, high_percent=100, scale=256
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0, config)


HARD_NEGATIVE_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_same,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE is_same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT * FROM (
    SELECT p.anchor_id, p.vec_id AS positive_id,
           (row_number() OVER (
               PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
           n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scores n ON n.anchor_id = p.anchor_id AND NOT n.is_same
    WHERE 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
) WHERE rank <= 5
"""


def _training_labels(
    spark: SparkSession, tables: str, column: str, held_out: Fold
) -> DataFrame:
    labels = load_table(spark, tables, "labels").filter(~held_out.holds())
    return labels.select("doc_id", F.col(column).alias("label"))


def _prediction_columns(score: str, threshold: float) -> tuple[Column, Column]:
    return F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias(
        "predicted"
    )
