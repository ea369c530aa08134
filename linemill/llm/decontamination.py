"""Detect and remove benchmark contamination in a training corpus.

Texts are compared word by word: A-Z is lowercased, and any non-alphanumeric ASCII character is a
word separator. The hashes of the benchmark's word n-grams are broadcast, every document n-gram is
looked up in them, and each match is verified against the actual words to rule out hash collisions.
The corpus is never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import map_text, offsets_to_parent_indices, struct_array
from linemill.llm.columns import (
    replace_spans,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from linemill.llm.scratch import ScratchStorage
from linemill.llm.words import (
    BLANK_PUNCTUATION,
    EncodedWords,
    split_words,
    iter_window_hashes,
)
from linemill.plans.lineage import checkpoint

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 128 << 20
# Broadcast overhead per n-gram, in addition to its text and item id.
NGRAM_OVERHEAD_BYTES = 48
# Slots per n-gram in the single-hash Bloom filter that lets most lookups skip the binary search.
FILTER_SLOTS_PER_NGRAM = 16

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``spans`` and ``item_ids`` describing benchmark matches.

    ``benchmark`` is an ``(item_id, text)`` table. An n-gram is ``width`` consecutive words of an
    item, or all words of a shorter item. ``hit_words`` holds the zero-based indices of document
    words covered by a matching n-gram. ``spans`` holds each contiguous run of those words as code
    point offsets (end exclusive), and ``item_ids`` the sorted, distinct ids of the matched items.
    Null text has no words, items with a null id match but are not listed, and duplicate documents
    are each scanned. If the n-grams exceed ``max_broadcast_bytes``, the benchmark is applied in
    multiple passes with the same result.

    Very long texts are scanned in full, and existing columns with those four names are replaced.
    Empty input produces empty output, and an empty benchmark matches nothing.
    """
    matches_col = temp_column_name()
    scanned = _scan(documents, matches_col, benchmark, width, max_broadcast_bytes)
    return with_struct_fields(scanned, F.col(matches_col)).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the columns unchanged."""
    matches_col = temp_column_name()
    scanned = _scan(documents, matches_col, benchmark, width, max_broadcast_bytes)
    return scanned.filter(F.size(F.col(matches_col)["spans"]) == 0).drop(matches_col)


def replace_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    replacement: str = "[removed]",
) -> DataFrame:
    """Replace each ``find_contamination`` span in ``text`` with ``replacement``, keeping all rows.

    A replacement that contains a word prevents the surrounding text from joining into a new match.
    """
    matches_col = temp_column_name()
    scanned = _scan(documents, matches_col, benchmark, width, max_broadcast_bytes)
    cleaned = replace_spans(F.col(matches_col)["spans"], lambda _: F.lit(replacement))
    return scanned.withColumn("text", cleaned).drop(matches_col)


def _scan(
    documents: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    width: int,
    max_bytes: int,
) -> DataFrame:
    """Add the struct column ``matches_col`` with all benchmark matches for each document."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    id_type = benchmark.select("item_id").dtypes[0][1]
    empty_matches = F.struct(
        F.array().cast("array<int>").alias("hit_words"),
        F.array().cast(f"array<{id_type}>").alias("item_ids"),
    )
    scanned = documents.withColumn(matches_col, empty_matches)
    ngrams_bc = None
    with ScratchStorage(documents.sparkSession) as scratch:
        for shard in _split_for_broadcast(
            scratch.save(_windows(benchmark, width)), max_bytes
        ):
            if ngrams_bc is not None:
                # Materialise the previous pass first so two shards are never in memory at once.
                scanned = checkpoint(scanned)
                ngrams_bc.destroy()
            ngrams_bc = _broadcast_ngrams(shard)
            scanned = scanned.withColumn(
                matches_col, _accumulate_matches(F.col(matches_col), ngrams_bc, id_type)
            )
    return scanned


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct ``(item_id, text, width)`` n-grams, with words joined by single spaces."""
    lowered = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    n_words = F.size("words")
    ngram_width = F.least(n_words, F.lit(width))
    ngram = F.array_join(F.slice("words", F.col("first"), ngram_width), " ")
    return (
        benchmark.select("item_id", words)
        .filter(n_words > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - ngram_width + 1)))
        .select("item_id", ngram.alias("text"), ngram_width.alias("width"))
        .distinct()
    )


def _split_for_broadcast(ngrams: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition n-grams into shards measured to fit ``max_bytes``, plus at most one n-gram."""
    size = F.octet_length(F.concat_ws("", "text", "item_id")) + NGRAM_OVERHEAD_BYTES
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("text", "item_id"), F.lit(n_shards))
        sizes = ngrams.groupBy(shard_id).agg((F.sum(size) - F.max(size)).alias("size"))
        max_shard_bytes = sizes.agg(F.max("size")).first()[0] or 0
        if max_shard_bytes <= max_bytes:
            return [ngrams.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * max_shard_bytes / max_bytes)


def _broadcast_ngrams(ngrams: DataFrame) -> Broadcast:
    """Broadcast the n-grams sorted by hash, a Bloom filter of their hashes, and their widths."""
    table = (
        ngrams.groupBy("text", "width")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .withColumn("hash", map_text(_hash_ngrams, "bigint"))
        .toArrow()
        .sort_by("hash")
    )
    bloom_filter = np.zeros(
        1 << (FILTER_SLOTS_PER_NGRAM * len(table) // 2).bit_length(), bool
    )
    bloom_filter[table["hash"].to_numpy() & (len(bloom_filter) - 1)] = True
    widths = set(table["width"].unique().to_pylist())
    return ngrams.sparkSession.sparkContext.broadcast((table, bloom_filter, widths))


def _accumulate_matches(
    prev_matches: Column, ngrams_bc: Broadcast, id_type: str
) -> Column:
    """Merge previous matches with occurrences of the broadcast n-grams in ``text``."""
    return map_text(
        lambda texts, previous: _match_ngrams(texts, previous, *ngrams_bc.value),
        "n_words bigint, hit_words array<int>, spans array<struct<start: int, end: int>>, "
        f"item_ids array<{id_type}>",
        prev_matches,
    )


def _hash_ngrams(texts: pa.Array) -> pa.Array:
    words = split_words(texts, BLANK_PUNCTUATION)
    starts = words.offsets[:-1]
    widths = np.diff(words.offsets)
    hashes = np.zeros(len(texts), np.uint64)
    for width, ngram_hashes in enumerate(
        iter_window_hashes(words.hashes(), widths.max()), 1
    ):
        hashes[widths == width] = ngram_hashes[starts[widths == width]]
    return pa.array(hashes.view(np.int64))


def _match_ngrams(
    texts: pa.Array,
    prev_matches: pa.Array,
    table: pa.Table,
    bloom_filter: np.ndarray,
    widths: set[int],
) -> pa.Array:
    words = split_words(texts, BLANK_PUNCTUATION)
    hit_words, item_ids = (
        prev_matches.field(name).to_pylist() for name in ("hit_words", "item_ids")
    )
    candidates = defaultdict(lambda: defaultdict(list))
    for row, ngram_idx, start in _iter_hash_matches(
        words, table["hash"].to_numpy(), bloom_filter, widths
    ):
        candidates[row][ngram_idx].append(start)
    for row, starts_by_ngram in candidates.items():
        doc_words = texts[row].as_py().encode().translate(BLANK_PUNCTUATION).split()
        hits, items = set(hit_words[row]), set(item_ids[row])
        for ngram_idx, starts in starts_by_ngram.items():
            ngram = table["text"][ngram_idx].as_py().encode().split()
            confirmed = [
                start
                for start in starts
                if doc_words[start : start + len(ngram)] == ngram
            ]
            hits.update(*(range(start, start + len(ngram)) for start in confirmed))
            items.update(table["item_ids"][ngram_idx].as_py() if confirmed else ())
        hit_words[row], item_ids[row] = sorted(hits), sorted(items)
    spans = [
        _words_to_char_spans(text.as_py(), hits) if hits else []
        for text, hits in zip(texts, hit_words)
    ]
    return struct_array(
        n_words=np.diff(words.offsets),
        hit_words=pa.array(hit_words, pa.list_(pa.int32())),
        spans=pa.array(spans, SPANS_TYPE),
        item_ids=pa.array(item_ids, prev_matches.field("item_ids").type),
    )


def _iter_hash_matches(
    words: EncodedWords,
    benchmark_hashes: np.ndarray,
    bloom_filter: np.ndarray,
    widths: set[int],
) -> Iterator[tuple[int, int, int]]:
    """Yield the row index, benchmark n-gram index and starting word index of each hash match."""
    parent_indices = offsets_to_parent_indices(words.offsets)
    for width, ngram_hashes in enumerate(
        iter_window_hashes(words.hashes(), max(widths, default=1)), 1
    ):
        if width in widths:
            hashes = ngram_hashes.view(np.int64)
            positions = np.flatnonzero(bloom_filter[hashes & (len(bloom_filter) - 1)])
            low, high = (
                np.searchsorted(benchmark_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            rows = parent_indices[positions]
            matches = np.column_stack(
                [rows, positions - words.offsets[rows], low, high]
            )[low < high]
            for row, word_idx, start, stop in matches.tolist():
                yield from (
                    (row, ngram_idx, word_idx) for ngram_idx in range(start, stop)
                )


def _words_to_char_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    word_spans = [match.span() for match in re.finditer(WORD_PATTERN, text)]
    hits = set(hit_words)
    starts = (
        word_spans[word_idx][0] for word_idx in hit_words if word_idx - 1 not in hits
    )
    ends = (
        word_spans[word_idx][1] for word_idx in hit_words if word_idx + 1 not in hits
    )
    return list(zip(starts, ends))
