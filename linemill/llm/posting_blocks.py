"""Posting lists for one index segment, partitioned into blocks of similar documents.

The layout follows Bruch, Nardini, Rulli and Venturini ("Efficient Inverted Indexes for Approximate
Retrieval over Learned Sparse Representations", 2024), without their approximations: lists are not
truncated, summaries are not pruned, and a block is skipped only if its upper bound proves that none
of its documents can reach the top k.

A document is a vector of impacts, one per term. Terms are ranked by descending frequency in the
segment. A search visits query terms from rarest to most frequent, so a document first seen in a
list contains none of the terms already visited. That list's summaries therefore only need the terms
up to its own rank.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.batches import (
    find_sorted,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
)

MAX_IMPACT = 1_000_000
# Block summaries quantize each impact to one byte, rounding up to a multiple of this step.
IMPACT_STEP = -(-MAX_IMPACT // 255)
# Number of principal directions of the segment used to compare documents.
SKETCH_DIMENSIONS = 32

POSTING_LIST_FIELDS = (
    "rank int, coordinate int, n int, slots array<int>, impacts array<int>, "
    "block_sizes array<int>, summaries binary"
)


@dataclass(frozen=True)
class BlockingConfig:
    """Index layout settings. None of them affect search results.

    A segment holds about ``segment_documents`` documents, or fewer if their postings reach
    ``segment_bytes``. Lists longer than ``block_size`` are clustered into blocks of about that
    size; shorter lists are as cheap to score as to bound. A summary has at most ``summary_width``
    coordinates. Any additional terms share the upper half of them, which can only raise a bound.
    """

    block_size: int = 32
    summary_width: int = 2048
    segment_documents: int = 4096
    segment_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.block_size,
                self.summary_width,
                self.segment_documents,
                self.segment_bytes,
            )
            < 1
        ):
            raise ValueError("all sizes must be at least 1")

    def coordinates(self, n_terms: int) -> np.ndarray:
        """Return the summary coordinate for each term rank."""
        ranks = np.arange(n_terms, dtype=np.int32)
        n_dedicated = self.summary_width // 2
        return np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + (ranks - n_dedicated) % (self.summary_width - n_dedicated),
        )


def build_blocked_lists(
    ranks: np.ndarray, slots: np.ndarray, impacts: np.ndarray, config: BlockingConfig
) -> dict[str, np.ndarray | pa.Array]:
    """Build the ``POSTING_LIST_FIELDS`` columns, with one posting list per term rank.

    ``slots`` holds the segment-local document index of each posting.
    """
    order = np.argsort(ranks, kind="stable")
    ranks = ranks[order]
    slots = slots[order]
    impacts = impacts[order]
    list_sizes = np.bincount(ranks)
    offsets = lengths_to_offsets(list_sizes)
    coordinates = config.coordinates(len(list_sizes))
    doc_vectors = np.zeros(
        (slots.max(initial=0) + 1, coordinates.max(initial=0) + 1), np.uint8
    )
    quantized = (-(-impacts // IMPACT_STEP)).astype(np.uint8)
    np.maximum.at(
        doc_vectors.reshape(-1),
        slots * doc_vectors.shape[1] + coordinates[ranks],
        quantized,
    )

    sketches = _sketch_documents(doc_vectors)
    block_sizes = [[] for _ in list_sizes]
    summaries = [b""] * len(list_sizes)
    for rank in np.flatnonzero(list_sizes > config.block_size):
        span = slice(offsets[rank], offsets[rank + 1])
        clusters = _cluster_sketches(sketches[slots[span]], config.block_size)
        order = np.argsort(clusters, kind="stable")
        slots[span], impacts[span] = slots[span][order], impacts[span][order]
        block_sizes[rank] = np.unique(clusters, return_counts=True)[1].tolist()
        list_vectors, blocks = doc_vectors[slots[span], : rank + 1], pairwise(
            lengths_to_offsets(block_sizes[rank])
        )
        summaries[rank] = b"".join(
            list_vectors[start:end].max(axis=0) for start, end in blocks
        )
    return {
        "rank": np.arange(len(list_sizes), dtype=np.int32),
        "coordinate": coordinates,
        "n": list_sizes.astype(np.int32),
        "slots": list_array(slots.astype(np.int32), offsets),
        "impacts": list_array(impacts.astype(np.int32), offsets),
        "block_sizes": pa.array(block_sizes, pa.list_(pa.int32())),
        "summaries": pa.array(summaries, pa.binary()),
    }


def _sketch_documents(doc_vectors: np.ndarray) -> np.ndarray:
    """Project documents to low-dimensional unit vectors that approximate cosine similarity."""
    vectors = _normalize_rows(doc_vectors.astype(np.float32))
    random_matrix = np.random.default_rng(0).normal(
        size=(len(vectors), SKETCH_DIMENSIONS)
    )
    basis, _ = np.linalg.qr(
        vectors.T @ (vectors @ (vectors.T @ random_matrix.astype(np.float32)))
    )
    return _normalize_rows(vectors @ basis)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(min=1e-9)[:, None]
    return matrix


def _cluster_sketches(sketches: np.ndarray, block_size: int) -> np.ndarray:
    """Run one k-means assignment step, using evenly spaced documents as centroids."""
    return np.argmax(sketches @ sketches[::block_size].T, axis=1)


class BlockedPostingLists:
    """A subset of one segment's posting lists, ordered rarest term first.

    ``n_scored`` counts the documents scored so far.
    """

    def __init__(self, posting_lists: pa.Table, doc_ids: np.ndarray) -> None:
        self._doc_ids = doc_ids
        self._coordinates = posting_lists["coordinate"].to_numpy()
        self._offsets = lengths_to_offsets(posting_lists["n"].to_numpy())
        self._slots = pc.list_flatten(posting_lists["slots"]).to_numpy()
        self._block_offsets = lengths_to_offsets(
            pc.list_value_length(posting_lists["block_sizes"]).to_numpy()
        )
        self._block_sizes = pc.list_flatten(posting_lists["block_sizes"]).to_numpy()
        self._summaries, self._summary_offsets = to_byte_buffer(
            posting_lists["summaries"].combine_chunks()
        )
        impacts = pc.list_flatten(posting_lists["impacts"]).to_numpy().astype(np.int64)
        self._greatest = np.maximum.reduceat(impacts, self._offsets[:-1])
        posting_keys = (
            offsets_to_parent_indices(self._offsets) * len(doc_ids) + self._slots
        )
        order = np.argsort(posting_keys)
        self._cells = posting_keys[order]
        self._impacts = np.append(impacts[order], 0)
        self.n_scored = 0

    def best(
        self, list_indices: np.ndarray, weights: np.ndarray, min_score: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents scoring at least ``min_score``.

        ``list_indices`` must be ascending, and ``weights`` holds the query weight of each list.
        A block whose upper bound ties the lowest score so far is not skipped, because it may
        contain a smaller id that wins the tie.
        """
        ids, scores = np.empty((2, 0), np.int64)
        is_seen = np.zeros(len(self._doc_ids), bool)
        upper_bounds = np.cumsum((weights * self._greatest[list_indices])[::-1])[::-1]
        for i, list_index in enumerate(list_indices):
            if upper_bounds[i] < min_score:
                break
            slots = self._slots[
                self._offsets[list_index] : self._offsets[list_index + 1]
            ]
            is_candidate = ~is_seen[slots] & (
                self.bounds(list_indices[i:], weights[i:]) >= min_score
            )
            is_seen[slots] = True
            slots = slots[is_candidate]
            candidate_scores = self._scores(slots, list_indices[i:], weights[i:])
            if (meets_threshold := candidate_scores >= min_score).any():
                ids = np.append(ids, self._doc_ids[slots[meets_threshold]])
                scores = np.append(scores, candidate_scores[meets_threshold])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(scores) == k else min_score
        return ids, scores

    def bounds(self, list_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each posting in the first list, return its block's score bound over these lists."""
        list_index = list_indices[0]
        max_impacts = self._greatest[list_indices]
        block_sizes = self._block_sizes[
            self._block_offsets[list_index] : self._block_offsets[list_index + 1]
        ]
        if len(block_sizes) == 0:
            return np.full(
                self._offsets[list_index + 1] - self._offsets[list_index],
                max_impacts @ weights,
            )
        start, end = self._summary_offsets[list_index : list_index + 2]
        summaries = self._summaries[start:end].reshape(len(block_sizes), -1)[
            :, self._coordinates[list_indices]
        ]
        return np.repeat(
            np.minimum(summaries * np.int64(IMPACT_STEP), max_impacts) @ weights,
            block_sizes,
        )

    def _scores(
        self, slots: np.ndarray, list_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        self.n_scored += len(slots)
        posting_keys = list_indices[:, None] * len(self._doc_ids) + slots
        return weights @ self._impacts[
            find_sorted(self._cells, posting_keys.ravel())
        ].reshape(posting_keys.shape)
