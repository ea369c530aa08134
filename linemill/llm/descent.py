"""Approximate k-nearest-neighbour (k-NN) graph over unit vectors, refined by NN-descent.

The method is that of Dong, Charikar and Li ("Efficient K-Nearest Neighbor Graph Construction for
Generic Similarity Measures", 2011): the neighbours of a vector are likely to be neighbours of each
other. Vectors are passed as ``codes``, a DataFrame of ``(node, space, code)`` where ``code`` is the
float16-encoded vector. Only vectors in the same ``space`` are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.batches import (
    KeyGroup,
    binary_array,
    list_array,
    map_sorted_groups,
    lengths_to_offsets,
    matrix_to_list_array,
)
from linemill.llm.components import to_star_edges
from linemill.llm.scratch import ScratchStorage, filter_by_ids

EDGES = "node bigint, neighbour bigint, similarity double"
# float16 has a relative error of at most 2^-11 per component, so cosine error is about half this.
CODE_ERROR = 2e-3
TREE_DEPTH = 40
# NN-descent stops once an iteration grows the match count by less than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Two vectors match if their cosine similarity is at least ``threshold``.

    Each vector keeps its ``neighbours`` nearest neighbours. A neighbour list that contains only
    matches is saturated, and doubles in size up to ``max_neighbours``. Lists are initialised from
    the leaves of ``trees`` random-projection trees. Recall is estimated on a sample of
    ``audit_queries`` vectors. If fewer than ``audit_linked`` of them have true matches, each also
    gets a synthetic neighbour at the threshold. While recall is below ``min_recall``, the search is
    extended with twice as many trees, up to ``max_attempts`` attempts in total.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 8
    leaf_size: int = 1024
    audit_queries: int = 2048
    min_recall: float = 0.97
    max_attempts: int = 6
    audit_linked: int = 200

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "need 0 < threshold <= 1 and 1 <= neighbours <= max_neighbours"
            )
        if min(self.audit_queries, self.audit_linked) < 1:
            raise ValueError("need audit_queries >= 1 and audit_linked >= 1")

    @property
    def horizon(self) -> float:
        """Minimum cosine similarity across two matching hops. Less similar vectors are pruned."""
        return math.cos(2 * math.acos(self.threshold)) - CODE_ERROR


def normalize_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalise non-zero vectors as doubles, rescaling first so that squares cannot overflow."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    return list_array(values, offsets)


def encode_float16(vector_col: str) -> Column:
    """Normalise the vectors in ``vector_col`` and encode them as float16 bytes."""

    def encode(vectors: pa.Array) -> pa.Array:
        normalized = normalize_vectors(vectors)
        values = normalized.flatten().to_numpy().astype("<f2")
        offsets = normalized.offsets.to_numpy()
        return binary_array(values, offsets * values.itemsize).cast(pa.binary())

    return F.arrow_udf(encode, "binary")(vector_col)


def filter_edge_endpoints(
    points: DataFrame, edges: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Keep the points whose ``node`` has an edge. The rest, usually most, are not shuffled."""
    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    return filter_by_ids(points, scratch.save(endpoints), "node")


def projection_tree_paths(code: Column | str, n_trees: int, seed: int) -> Column:
    """Return one bitmask per tree, recording the code's side of each random hyperplane."""

    def compute_paths(batch: pa.Array) -> pa.Array:
        sizes = pc.binary_length(batch).to_numpy()
        paths = np.zeros((len(batch), n_trees), np.int64)
        for size in np.unique(sizes):
            vectors = _decode_float16(
                batch.filter(sizes == size).to_numpy(zero_copy_only=False)
            )
            rng = np.random.default_rng(seed)
            for tree in range(n_trees):
                sign_bits = (
                    vectors @ rng.normal(size=(vectors.shape[1], TREE_DEPTH)) > 0
                )
                paths[sizes == size, tree] = sign_bits @ (1 << np.arange(TREE_DEPTH))
        return matrix_to_list_array(paths)

    return F.arrow_udf(compute_paths, "array<bigint>")(code)


def build_initial_edges(
    codes: DataFrame,
    descent: NNDescentConfig,
    attempt: int,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Return ``EDGES`` to the nearest neighbours within each leaf of a new set of projection trees.

    Each tree sorts the vectors by hyperplane path, and a leaf is a contiguous range of that order,
    so even a dense cluster is split into many small leaves. An edge with NaN similarity only
    records that its endpoints are connected by definite matches within a leaf. Such edges keep two
    clusters connected when their neighbour lists are filled by their own members. For the same
    reason, a pair within rounding error of the threshold is emitted regardless of rank, unless
    definite matches already connect it.

    ``probes`` are additional codes, each keyed by the ``node`` it is expected to find. A probe in
    the same leaf as that node emits a self-loop on the node, and has no other effect.
    """

    def build_leaf_edges(rows: KeyGroup) -> KeyGroup:
        leaf = {name: values[~rows["is_probe"]] for name, values in rows.items()}
        probe_hits = np.intersect1d(leaf["node"], rows["node"][rows["is_probe"]])
        parts = [
            {
                "node": probe_hits,
                "neighbour": probe_hits,
                "similarity": np.ones(len(probe_hits)),
            }
        ]
        is_candidate = _may_have_neighbour(leaf["code"], descent.horizon)
        if is_candidate.any():
            nodes = leaf["node"][is_candidate]
            similarities = _pairwise_similarities(leaf["code"][is_candidate])
            parts.append(
                _nearest(nodes, similarities, descent.neighbours, descent.horizon)
            )
            parts.append(
                _select_connecting_edges(nodes, similarities, descent.threshold)
            )
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    rows = codes.withColumn("is_probe", F.lit(False))
    if probes is not None:
        rows = rows.unionByName(probes.withColumn("is_probe", F.lit(True)))
    paths = projection_tree_paths("code", descent.trees << attempt, attempt)
    rows = rows.select("*", F.posexplode(paths).alias("tree", "path"))
    # Break path ties with a per-tree hash, or leaf boundaries would always split the same vectors.
    sort_keys = ["space", "tree", "path", F.xxhash64("node", "tree", F.lit(attempt))]
    leaves = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "is_probe"
    )
    return map_sorted_groups(
        leaves, sort_keys[:2], build_leaf_edges, EDGES, descent.leaf_size
    )


def run_nn_descent(
    edges: DataFrame,
    codes: DataFrame,
    descent: NNDescentConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Refine ``EDGES`` by comparing neighbours of neighbours until the match count converges.

    Each output edge has its 1-based ``rank`` in its node's neighbour list. An iteration compares
    only the neighbourhoods changed by the previous one, so converged groups are not searched again.
    """
    is_match = F.col("similarity") >= descent.threshold - CODE_ERROR
    codes = scratch.save(
        filter_edge_endpoints(codes.select("node", "code"), edges, scratch)
    )
    limit = descent.neighbours
    prev_n_matches = -1
    edge_cols = edges.columns
    edges = edges.withColumn("is_new", F.lit(True))
    while True:
        # Many neighbourhoods propose the same edges for a hub node, so deduplicate before ranking.
        deduplicated = edges.groupBy(edge_cols).agg(
            F.bool_and("is_new").alias("is_new")
        )
        ranked = deduplicated.withColumn("rank", _similarity_rank("node", "neighbour"))
        top_k = ranked.filter(F.col("rank") <= limit)
        graph = scratch.save(
            top_k.filter(is_match | (F.col("rank") <= descent.neighbours))
        )
        n_edges, n_matches, n_saturated = graph.agg(
            F.count("*"),
            F.count_if(is_match),
            F.count_if(is_match & (F.col("rank") == limit)),
        ).first()
        if n_saturated and limit < descent.max_neighbours:
            limit = min(2 * limit, descent.max_neighbours)
        elif n_edges == 0 or n_matches <= prev_n_matches * (1 + MIN_GAIN):
            return graph.drop("is_new")
        candidates = _local_join(graph, codes, descent, limit).withColumn(
            "is_new", F.lit(True)
        )
        edges = candidates.union(graph.select(*edge_cols, F.lit(False)))
        prev_n_matches = n_matches


def _local_join(
    graph: DataFrame, codes: DataFrame, descent: NNDescentConfig, limit: int
) -> DataFrame:
    """Compare all pairs in each neighbourhood: a node, its neighbours and its reverse neighbours.

    Only the nearest reverse neighbours are used, so hub nodes do not cause skew. A neighbourhood
    with no ``is_new`` edge has already been compared, and is filtered out before joining ``codes``.
    """

    def compare_members(members: KeyGroup) -> KeyGroup:
        return _nearest(
            members["node"],
            _pairwise_similarities(members["code"]),
            limit,
            descent.horizon,
        )

    reverse_edges = graph.withColumn("rank", _similarity_rank("neighbour", "node"))
    reverse_edges = reverse_edges.filter(F.col("rank") <= descent.neighbours)
    bidirectional_edges = graph.select("node", "neighbour", "is_new").union(
        reverse_edges.select("neighbour", "node", "is_new")
    )
    neighbourhoods = bidirectional_edges.groupBy(F.col("node").alias("centre")).agg(
        F.collect_set("neighbour").alias("others"),
        F.bool_or("is_new").alias("has_changed"),
    )
    members = neighbourhoods.filter("has_changed").select(
        "centre", F.explode(F.array_append("others", F.col("centre"))).alias("node")
    )
    member_codes = members.join(codes, "node").repartition("centre")
    member_codes = member_codes.sortWithinPartitions("centre", "node")
    return map_sorted_groups(member_codes, ["centre"], compare_members, EDGES)


def _similarity_rank(partition_col: str, other: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.desc("similarity"), other)
    )


def _decode_float16(codes: np.ndarray, dtype: type = float) -> np.ndarray:
    return np.frombuffer(b"".join(codes), "<f2").reshape(len(codes), -1).astype(dtype)


def _may_have_neighbour(codes: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return a float32 prefilter mask that is False for codes far from all others, as most are."""
    if len(codes) == 0:
        return np.zeros(0, bool)
    return (
        _pairwise_similarities(codes, np.float32).max(axis=1)
        >= min_similarity - CODE_ERROR
    )


def _pairwise_similarities(codes: np.ndarray, dtype: type = float) -> np.ndarray:
    """Return the similarity matrix. Float16 dot products are exact in float64, so deterministic."""
    vectors = _decode_float16(codes, dtype)
    # Given a view, NumPy computes one triangle and mirrors it, which is slower for short vectors.
    similarities = vectors @ vectors.T.copy()
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def _nearest(
    nodes: np.ndarray, similarities: np.ndarray, limit: int, min_similarity: float
) -> KeyGroup:
    rows = np.flatnonzero(similarities.max(axis=1) >= min_similarity)
    columns = np.argsort(-similarities[rows], axis=1)[:, :limit]
    values = similarities[rows[:, None], columns]
    is_near = values >= min_similarity
    return {
        "node": np.repeat(nodes[rows], is_near.sum(axis=1)),
        "neighbour": nodes[columns[is_near]],
        "similarity": values[is_near],
    }


def _select_connecting_edges(
    nodes: np.ndarray, similarities: np.ndarray, threshold: float
) -> KeyGroup:
    """Return star edges for components of definite matches, plus possible matches between them."""
    rows, columns = np.divmod(
        np.flatnonzero(similarities >= threshold - CODE_ERROR), len(nodes)
    )
    rows, columns = rows[rows < columns], columns[rows < columns]
    values = similarities[rows, columns]
    is_definite = values >= threshold + CODE_ERROR
    roots = np.arange(len(nodes))
    members, member_roots = to_star_edges(rows[is_definite], columns[is_definite])
    roots[members] = member_roots
    is_cross_component = roots[rows] != roots[columns]
    return {
        "node": nodes[np.append(members, rows[is_cross_component])],
        "neighbour": nodes[np.append(member_roots, columns[is_cross_component])],
        "similarity": np.append(
            np.full(len(members), np.nan), values[is_cross_component]
        ),
    }
