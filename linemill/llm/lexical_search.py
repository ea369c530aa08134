"""Exact top-k search by BM25, in integers, over an index of blocked posting lists.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Of ``N``
documents with terms, ``L`` terms in all, let ``df`` hold a term and one of ``n`` terms hold it
``tf`` times. With ``//`` rounding down, the document scores ``w * impact`` for each time that a
query has the term:

    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m = 100 - b_percent + b_percent * n * N // L
    impact = 10**9 * tf // (1000 * tf + k1_tenths * m)

The index is divided by documents. A task turns what it reads into segments of bounded size, so no
text is shuffled, and the list of the commonest word is as many short lists as there are segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    coalesce_batches,
    list_array,
    map_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
)
from linemill.llm.columns import draw, sanitized_text
from linemill.llm.posting_blocks import (
    POSTING_LIST_FIELDS,
    MAX_IMPACT,
    BlockedPostingLists,
    BlockingConfig,
    build_blocked_lists,
)
from linemill.llm.scratch import ScratchStorage
from linemill.llm.words import BLANK_PUNCTUATION, split_words
from linemill.operators.joins import join_inner
from linemill.operators.ordering import require_positive, top_k_per_group
from linemill.plans.lineage import checkpoint

INDEX_SCHEMA = (
    f"segment bigint, term string, {POSTING_LIST_FIELDS}, doc_ids array<bigint>"
)
# Each segment has one row for this non-term. It holds the ``doc_ids`` of the ``n`` slots.
ROSTER = ""
# The query terms that are broadcast, or that one task takes; and what one takes beside its text.
QUERY_BYTES = 8 << 20
QUERY_TERM_BYTES = 48
# This share of the segments is searched first. What it finds sets the bar for all others.
PILOT_SHARE = 1 / 8


@dataclass(frozen=True)
class Bm25Config:
    """How soon repeats of a term stop counting, and how much a document's length weighs."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1_tenths >= 0 and 0 <= b_percent <= 100")


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bm25: Bm25Config = Bm25Config(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """What ``search_index`` finds in ``build_index(documents)``, for queries that are asked once.

    If the queries are small enough to broadcast, only the lists of their terms are built.
    """
    with ScratchStorage(documents.sparkSession) as scratch:
        asked = scratch.save(_extract_query_terms(queries))
        terms = None
        if _count_query_batches(asked) == 1:
            terms = asked.select("term").distinct().toArrow()["term"].to_pylist()
        index = scratch.save(build_index(documents, bm25, blocking, terms))
        return _search_query_batches(index, asked, k, scratch)


def build_index(
    documents: DataFrame,
    bm25: Bm25Config = Bm25Config(),
    blocking: BlockingConfig = BlockingConfig(),
    terms: Iterable[str] | None = None,
) -> DataFrame:
    """A row of ``INDEX_SCHEMA`` per segment and term. Write it out before you search it.

    The whole of every text is indexed, however long. Rows with a null id, and null or empty texts,
    are left out; a repeated row is a further document, and other columns are ignored. With
    ``terms``, only those get lists, while all still count towards the lengths.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    ).dropna()
    lengths = texts.select(map_text(_count_terms, "bigint").alias("n"))
    n_documents, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    wanted = None if terms is None else pa.array(list(terms), pa.large_binary())

    def damping(length: int) -> int:
        relative = bm25.b_percent * length * n_documents // n_terms
        return bm25.k1_tenths * (100 - bm25.b_percent + relative)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = split_batches(batches, max_rows=blocking.segment_documents)
        vectors = (_build_term_vectors(part, wanted) for part in parts)
        segments = coalesce_batches(
            vectors, blocking.segment_bytes, blocking.segment_documents
        )
        for number, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            dampings = np.array([*map(damping, segment["length"].to_pylist())])
            yield from _index_segment(number, segment, dampings, blocking).to_batches()

    return texts.mapInArrow(index, INDEX_SCHEMA)


def search_index(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each ``(item_id, text)``.

    ``rank`` counts from 1, equal scores go by rising ``doc_id``, and only scores above 0 count. A
    query without such a document, as one with a null text, gives no rows, and so do empty tables.
    Queries with a null id are left out, and those with the same id are one: the greatest text.
    """
    with ScratchStorage(index.sparkSession) as scratch:
        return _search_query_batches(
            index, scratch.save(_extract_query_terms(queries)), k, scratch
        )


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_words(texts, BLANK_PUNCTUATION).offsets))


def _build_term_vectors(
    batch: pa.RecordBatch, wanted: pa.Array | None
) -> pa.RecordBatch:
    """Per text with terms, its ``length``, and its distinct ``terms`` with their ``counts``."""
    words = split_words(batch["text"], BLANK_PUNCTUATION)
    cells = offsets_to_parent_indices(words.offsets) << 32 | words.codes
    lengths = np.diff(words.offsets)
    if wanted is not None:
        is_wanted = pc.is_in(words.vocabulary, wanted).to_numpy(zero_copy_only=False)
        cells = cells[is_wanted[words.codes]]
    cells, counts = np.unique(cells, return_counts=True)
    offsets = np.searchsorted(cells >> 32, np.arange(len(batch) + 1))
    columns = {
        "doc_id": batch["doc_id"],
        "length": lengths,
        "terms": list_array(words.vocabulary.take(cells & 0xFFFFFFFF), offsets),
        "counts": list_array(counts, offsets),
    }
    return pa.record_batch(columns).filter(lengths > 0)


def _index_segment(
    number: int, segment: pa.RecordBatch, dampings: np.ndarray, blocking: BlockingConfig
) -> pa.Table:
    terms = segment["terms"].flatten().dictionary_encode()
    codes = terms.indices.to_numpy()
    counts = segment["counts"].flatten().to_numpy()
    by_rank = np.argsort(-np.bincount(codes), kind="stable")
    slots = pc.list_parent_indices(segment["counts"]).to_numpy()
    impacts = 1000 * MAX_IMPACT * counts // (1000 * counts + dampings[slots])
    lists = {
        "segment": np.full(len(by_rank), number),
        "term": terms.dictionary.take(by_rank).cast(pa.string()),
        **build_blocked_lists(np.argsort(by_rank)[codes], slots, impacts, blocking),
    }
    roster = {
        "segment": [number],
        "term": [ROSTER],
        "n": pa.array([len(segment)], pa.int32()),
        "doc_ids": list_array(segment["doc_id"], np.array([0, len(segment)])),
    }
    return pa.concat_tables(
        [pa.table(lists), pa.table(roster)], promote_options="default"
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term, repeats)`` for the distinct terms of each query."""

    def as_terms(texts: pa.Array) -> pa.Array:
        words = split_words(texts, BLANK_PUNCTUATION)
        return list_array(
            words.vocabulary.cast(pa.string()).take(words.codes), words.offsets
        )

    items = queries.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).dropna()
    items = items.groupBy("item_id").agg(F.max("text").alias("text"))
    cut = items.select("item_id", map_text(as_terms, "array<string>").alias("terms"))
    terms = cut.select("item_id", F.explode("terms").alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _count_query_batches(asked: DataFrame) -> int:
    n_bytes = asked.agg(F.sum(F.octet_length("term") + QUERY_TERM_BYTES)).first()[0]
    return math.ceil((n_bytes or 1) / QUERY_BYTES)


def _search_query_batches(
    index: DataFrame, asked: DataFrame, k: int, scratch: ScratchStorage
) -> DataFrame:
    """Bring each batch of queries together with the lists of its terms, segment by segment."""
    require_positive(k)
    n_batches = _count_query_batches(asked)

    def join_terms(lists: DataFrame, terms: DataFrame) -> DataFrame:
        if n_batches == 1:
            return lists.join(F.broadcast(terms), "term")
        return join_inner(lists, scratch.save(terms), "term")

    def search_segment(lists: pa.Table) -> pa.Table:
        return _search_segment(lists, k)

    def hits(segments: DataFrame, terms: DataFrame) -> DataFrame:
        batch = F.pmod(F.xxhash64("item_id"), F.lit(n_batches)).alias("batch")
        asking = F.collect_list(F.struct("item_id", "weight", "floor")).alias("asking")
        rosters = index.sparkSession.range(n_batches).select(
            "id", F.lit(ROSTER), F.array()
        )
        lists = join_terms(
            segments, terms.groupBy(batch, "term").agg(asking).union(rosters)
        )
        by_segment = lists.drop("term").groupBy("batch", "segment")
        return by_segment.applyInArrow(
            search_segment, "item_id long, doc_id long, score long"
        )

    def best(found: DataFrame) -> DataFrame:
        ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), "doc_id"], k)
        return ranked.withColumnRenamed("place", "rank")

    n_documents = index.filter(F.col("term") == ROSTER).agg(F.sum("n")).first()[0] or 0
    rarity = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.sum("n") + 1)))
    sizes = join_terms(index.select("term", "n"), asked.select("term").distinct())
    rarities = scratch.save(
        sizes.groupBy("term").agg(rarity.alias("rarity")).filter("rarity > 0")
    )
    weight = (F.col("rarity") * F.col("repeats")).alias("weight")
    terms = join_inner(asked, rarities, "term").select("item_id", "term", weight)

    is_pilot = draw("segment") < PILOT_SHARE
    first = scratch.save(
        best(hits(index.filter(is_pilot), terms.withColumn("floor", F.lit(1))))
    )
    floors = first.filter(F.col("rank") == k).select(
        "item_id", F.col("score").alias("floor")
    )
    others = hits(
        index.filter(~is_pilot),
        terms.join(floors, "item_id", "left").fillna(1, "floor"),
    )
    return checkpoint(best(others.union(first.drop("rank"))))


def _search_segment(rows: pa.Table, k: int) -> pa.Table:
    """The best documents of one segment for each query that is ``asking`` for one of its lists."""
    doc_ids = pc.list_flatten(rows["doc_ids"]).to_numpy()
    lists = rows.filter(pc.is_null(rows["doc_ids"])).sort_by([("rank", "descending")])
    found = [np.empty((3, 0), np.int64)]
    if len(lists):
        blocked = BlockedPostingLists(lists, doc_ids)
        asking = lists["asking"].combine_chunks()
        items, weights, floors = (
            field.to_numpy() for field in asking.flatten().flatten()
        )
        numbers = pc.list_parent_indices(asking).to_numpy()
        order = np.argsort(items, kind="stable")
        for start, end in pairwise(
            lengths_to_offsets(np.unique(items, return_counts=True)[1])
        ):
            own = order[start:end]
            ids, scores = blocked.best(numbers[own], weights[own], floors[own[0]], k)
            found.append(np.stack([np.full(len(ids), items[own[0]]), ids, scores]))
    return pa.table(list(np.hstack(found)), ["item_id", "doc_id", "score"])
