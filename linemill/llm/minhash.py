"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

1. A single pass computes each document's shingle set digest and band keys. Documents with identical
   sets collapse into one node, so exact duplicates add no further cost.
2. Each node is compared with the pivot (the smallest node id) of every band bucket it shares. This
   takes one comparison per member and resolves a bucket of near-duplicates of any size.
3. Members of buckets that still span several components go to ``add_prefix_join_links``, which
   finds the remaining links exactly, without an all-pairs comparison.

Skewed digests, buckets and pivots are salted wherever they are used as join keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import map_text, matrix_to_list_array, struct_array
from linemill.llm.columns import temp_column_name, sanitized_text
from linemill.llm.components import connected_components, with_component
from linemill.llm.prefix_join import add_prefix_join_links
from linemill.llm.scratch import (
    ScratchStorage,
    join_with_group_sizes,
    filter_by_ids,
    exclude_ids,
)
from linemill.llm.words import (
    HASH_MULTIPLIER,
    KEEP_PUNCTUATION,
    split_words,
    iter_window_hashes,
)
from linemill.operators.joins import join_inner
from linemill.plans.lineage import checkpoint
from linemill.plans.skew import find_hot_keys

# Size of the permutation domain. Slot collisions between shingles can only add candidates.
N_SLOTS = 1 << 20
# Shingles processed per step, chosen so that their signature coordinates fit in the CPU cache.
SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Similarity is computed on shingle sets. A shingle is ``shingle_words`` consecutive words, or all
    words of a shorter text. Words are split on ASCII whitespace, with A-Z lowercased. A pair with
    similarity s shares no band with probability about ``(1 - s ** rows) ** bands``, which is 5 in a
    million at 0.8 with the defaults.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "counts must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text as sorted 64-bit hashes."""
        words = split_words(texts, KEEP_PUNCTUATION)
        hashes_by_width = list(iter_window_hashes(words.hashes(), self.shingle_words))
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            width_index = max(min(self.shingle_words, end - start) - 1, 0)
            hashes = np.sort(
                hashes_by_width[width_index][start : end - width_index].view(np.int64)
            )
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two permutations, with the second wrap-padded to support circular shifts."""
        rng = np.random.default_rng(self.seed)
        first, second = (rng.permutation(N_SLOTS).astype(np.int32) for _ in range(2))
        return first, np.concatenate([second, second[: self.bands * self.rows - 1]])


def circulant_signatures(
    shingle_sets: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a signature per set, with coordinate ``k`` the minimum ``second[first[shingle] + k]``.

    All shifts of a shingle are contiguous in memory, so they are read rather than computed
    (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022).
    """
    shifts = sliding_window_view(second, len(second) - len(first) + 1)
    signatures = np.full((len(shingle_sets), shifts.shape[1]), len(first), second.dtype)
    for signature, shingles in zip(signatures, shingle_sets):
        slots = first[shingles % len(first)]
        for start in range(0, len(slots), SHINGLES_PER_STEP):
            chunk_min = shifts[slots[start : start + SHINGLES_PER_STEP]].min(axis=0)
            np.minimum(signature, chunk_min, out=signature)
    return signatures


def find_near_duplicates(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document
    with that id. Texts that are null or have no words are never linked. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the text with the smallest hash. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    with ScratchStorage(documents.sparkSession) as scratch:
        sketches = scratch.save(_compute_sketches(documents, minhash))
        nodes = scratch.save(
            sketches.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("n_rows"),
                F.any_value("buckets").alias("buckets"),
            )
        )
        has_words = F.col("n_shingles") > 0
        components = _find_components(
            nodes.filter(has_words), documents, minhash, scratch
        )
        digest_components = with_component(
            nodes.select("digest", "node", "n_rows"), components
        )
        has_rows_to_drop = (F.col("n_rows") > 1) | (F.col("component") != F.col("node"))
        digest_components = scratch.save(
            digest_components.filter(has_rows_to_drop).drop("node")
        )
        component = F.coalesce(F.when(has_words, F.col("component")), "doc_id")
        groups = join_with_group_sizes(
            sketches.drop("buckets"), digest_components, "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return checkpoint(groups)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row that ``find_near_duplicates`` selects for each group.

    All columns are preserved. Rows with a null id belong to no group and are retained.
    """
    groups = find_near_duplicates(documents, minhash)
    row_col = temp_column_name()
    ids = documents.select("doc_id").dropna()
    duplicate_ids = checkpoint(
        ids.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    retained = exclude_ids(documents, groups.filter(~F.col("kept")))
    if duplicate_ids.isEmpty():
        return retained
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias(row_col)
    deduplicated = (
        filter_by_ids(retained, duplicate_ids)
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select(f"{row_col}.*")
    )
    return exclude_ids(retained, duplicate_ids).union(deduplicated)


def _compute_sketches(documents: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``(doc_id, n_shingles, digest, buckets)``, with one bucket per band."""
    permutations = documents.sparkSession.sparkContext.broadcast(minhash.permutations())

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.hashed_shingles(texts)
        signatures = circulant_signatures(shingle_sets, *permutations.value).astype(
            np.uint64
        )
        band_keys = np.arange(minhash.bands, dtype=np.uint64)
        for row in np.split(signatures, minhash.rows, axis=1):
            band_keys = (band_keys ^ (band_keys >> 29)) * HASH_MULTIPLIER + row
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            buckets=matrix_to_list_array(band_keys.view(np.int64)),
        )

    sketch_col = map_text(
        sketch_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketches = documents.select(
        "doc_id", sketch_col.alias("sketch"), F.xxhash64("text").alias("version")
    )
    deduplicated = sketches.groupBy("doc_id").agg(
        F.min_by("sketch", "version").alias("sketch")
    )
    return deduplicated.select("doc_id", "sketch.*")


def _find_components(
    nodes: DataFrame,
    documents: DataFrame,
    minhash: MinHashConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the connected components of the graph of verified links between nodes."""
    bands = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_pivots = bands.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_rows")
    )
    members = scratch.save(
        join_with_group_sizes(
            bands, scratch.save(bucket_pivots.filter("n_rows > 1")), "bucket"
        )
    )
    sizes = nodes.select("node", "n_shingles").join(
        members.select("node").distinct(), "node"
    )
    sizes = scratch.save(sizes)
    texts = scratch.save(
        filter_by_ids(documents, sizes.select(F.col("node").alias("doc_id")))
        .groupBy(F.col("doc_id").alias("node"))
        .agg(F.min_by(sanitized_text(), F.xxhash64("text")).alias("text"))
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = _filter_pairs_by_size(
            scratch.save(pairs.distinct()), sizes, minhash.exact_threshold
        )
        return _verify(scratch.save(candidates), texts, minhash)

    def hash_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(minhash.hashed_shingles(batch), pa.list_(pa.int64()))

    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    components = connected_components(
        verify_pairs(non_pivots.select("node", "pivot")), scratch
    )

    non_pivots = with_component(non_pivots, components)
    buckets = non_pivots.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        F.count("*").alias("n_rows"),
    )
    mixed_buckets = scratch.save(buckets.filter("mixed"))
    unresolved = join_with_group_sizes(
        non_pivots.select("bucket", "node"), mixed_buckets, "bucket"
    )
    unresolved = unresolved.select("node").distinct()
    elements = map_text(hash_shingles, "array<bigint>").alias("elements")
    shingle_sets = texts.join(unresolved, "node", "left_semi").select("node", elements)
    return add_prefix_join_links(
        shingle_sets, components, minhash.exact_threshold, verify_pairs, scratch
    )


def _filter_pairs_by_size(
    pairs: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep ``(node, pivot)`` pairs whose size ratio, a Jaccard upper bound, meets the threshold."""
    pairs = join_inner(pairs, sizes.toDF("pivot", "of_pivot"), "pivot")
    smaller = F.least("n_shingles", "of_pivot")
    larger = F.greatest("n_shingles", "of_pivot")
    can_meet_threshold = smaller * threshold.denominator >= larger * threshold.numerator
    return pairs.join(sizes, "node").filter(can_meet_threshold).select("node", "pivot")


def _verify(pairs: DataFrame, texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Filter saved ``(node, pivot)`` pairs by exact Jaccard similarity, using words, not hashes."""
    threshold = minhash.exact_threshold

    def meets_threshold(node_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        results = []
        for node_text, pivot_text in zip(node_texts, pivot_texts):
            pivot_set = get_shingles(pivot_text.as_py())
            node_set = get_shingles(node_text.as_py())
            overlap = len(node_set & pivot_set)
            results.append(
                overlap >= threshold * (len(node_set) + len(pivot_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    texts = texts.select("node", F.col("text").cast("binary"))
    pivots = texts.toDF("pivot", "pivot_text")
    return (
        find_hot_keys(pairs, pivots, ["pivot"], "left")
        .join(pairs.join(texts, "node"), pivots)
        .filter(
            F.arrow_udf(meets_threshold, "boolean").asNondeterministic()(
                "text", "pivot_text"
            )
        )
        .select("node", "pivot")
    )
