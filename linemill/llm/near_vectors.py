"""Near-duplicate detection for embeddings.

Identical vectors are deduplicated into one weighted point. NN-descent builds the k-nearest-neighbour
graph, and edges that meet the similarity threshold are called links. A neighbour list that contains
only links may be truncated, so links around such a point are counted exactly within its connected
component. Finally, the counts are audited against one brute-force search for a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import KeyGroup, map_sorted_groups
from linemill.llm.columns import draw, bind_once
from linemill.llm.components import connected_components, with_component
from linemill.llm.descent import (
    CODE_ERROR,
    NNDescentConfig,
    filter_edge_endpoints,
    run_nn_descent,
    encode_float16,
    build_initial_edges,
    projection_tree_paths,
    normalize_vectors,
)
from linemill.llm.scratch import ScratchStorage
from linemill.operators.joins import join_inner
from linemill.plans.lineage import checkpoint

# Approximate number of vectors per block in exact block-by-block comparisons.
BLOCK_ROWS = 1024
ROUNDING_MARGIN = 1e-9
# Near 0, an angle has only half the precision of the cosine it is computed from.
ANGLE_MARGIN = 1e-6
# Zones of a component: crowded points far from their centroid, those near it, and all other points.
FRINGE, CORE, LISTED = range(3)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    within: str | None = None,
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``(vec_id, n_links, component_id, kept, audited_recall)``. ``n_links`` counts the other
    vectors whose double-precision cosine similarity meets the threshold. ``component_id`` is the
    smallest id in the component, and ``kept`` flags the vector with that id. ``audited_recall`` is
    the recall on the audit sample's true links, or on the synthetic probes if that is lower. It is
    null if all vectors were audited and no two distinct ones link. Raises ``RuntimeError`` if
    recall stays below ``descent.min_recall``.

    Vectors are compared only if they have the same dimension and, when ``within`` is set, the same
    value in that column. A vector has no links if that value is null, or if the vector is null,
    empty, zero, or has a null or non-finite element. Rows with a null id are dropped, and duplicate
    ids resolve to the valid vector with the smallest hash. Tied neighbours, such as rescaled
    copies, all count. Other columns are ignored, and empty input gives empty output.
    """
    rows = _prepare_vectors(vectors, within)
    with ScratchStorage(vectors.sparkSession) as scratch:
        digests = scratch.save(
            rows.groupBy("vec_id").agg(F.min("digest").alias("digest"))
        )
        points = scratch.save(_deduplicate_vectors(rows, digests))
        linked, recall = _search_neighbours(points, descent, scratch)
        n_links = F.col("weight") - 1 + F.coalesce("n_linked", F.lit(0))
        by_digest = points.join(linked, "node", "left").select(
            "digest",
            n_links.alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        component = F.coalesce("component", "vec_id")
        groups = digests.join(by_digest, "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )
        return checkpoint(groups)


def _prepare_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return ``(vec_id, embedding, space, digest)``, with a null digest for invalid vectors."""
    embedding = F.col("embedding")
    group_key = F.col(within) if within else F.lit(0)
    is_valid = (
        group_key.isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < math.inf)
        & F.exists(embedding, lambda value: value != 0)
    )
    space = F.xxhash64(group_key, F.size(embedding))
    digest = F.struct(F.xxhash64(space, embedding), F.xxhash64(embedding, space))
    return vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"),
        embedding,
        space.alias("space"),
        F.when(is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct valid vector, with its number of copies as ``weight``."""
    weights = digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")
    )
    return rows.drop("vec_id").dropDuplicates(["digest"]).join(weights, "digest")


def _l2_normalize(vector: Column) -> Column:
    """Scale to unit length, dividing by the largest magnitude first so squares cannot overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor, lambda d: F.transform(values, lambda value: F.try_divide(value, d))
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles)))
    return bind_once(
        scaled, lambda values: divide(values, F.sqrt(_dot(values, values)))
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _search_neighbours(
    points: DataFrame, descent: NNDescentConfig, scratch: ScratchStorage
) -> tuple[DataFrame, float | None]:
    """Return ``(node, component, n_linked)`` for points that have links, and the audited recall."""
    codes = scratch.save(
        points.select("node", "space", encode_float16("embedding").alias("code"))
    )
    audit = _prepare_recall_audit(points, descent, scratch)
    probe_hits = codes.select("node").limit(0)
    is_chain = F.isnan("similarity")
    edges = None
    worst_recall = 0.0
    # A borderline edge may be the only bridge between two clusters, so keep it even if the
    # neighbour lists are full.
    is_borderline = F.col("similarity").between(
        descent.threshold - CODE_ERROR, descent.threshold + CODE_ERROR
    )
    for attempt in range(descent.max_attempts):
        seed_edges = scratch.save(
            build_initial_edges(codes, descent, attempt, audit.probes)
        )
        probe_hits = probe_hits.union(
            seed_edges.filter("node = neighbour").select("node")
        )
        seed_edges = seed_edges.filter("node != neighbour")
        edges = seed_edges if edges is None else edges.union(seed_edges)
        graph = run_nn_descent(edges.filter(~is_chain), codes, descent, scratch)
        edges = graph.drop("rank").union(edges.filter(is_chain | is_borderline))
        candidates = scratch.save(
            _select_candidate_points(points, edges, descent.threshold, scratch)
        )
        links = scratch.save(
            _verify_edges(edges.filter(~is_chain), candidates, descent.threshold)
        )
        chain_edges = edges.filter(is_chain).select(links.columns)
        components = connected_components(links.union(chain_edges), scratch)
        members = scratch.save(
            _get_component_members(candidates, components, graph, descent)
        )
        counts = _count_sparse_links(links, members)
        if not members.filter("crowded").isEmpty():
            counts = counts.union(
                _count_dense_links(members, descent.threshold, scratch)
            )
        totals = counts.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
        linked = scratch.save(
            members.select("node", "component").join(totals, "node", "left")
        )
        recall, macro_recall = audit.recalls(linked, probe_hits)
        if (
            recall is None
            or (worst_recall := min(recall, macro_recall)) >= descent.min_recall
        ):
            return linked, recall
    raise RuntimeError(
        f"recall is only {worst_recall:.3f} after {descent.max_attempts} attempts"
    )


def _select_candidate_points(
    points: DataFrame, edges: DataFrame, threshold: float, scratch: ScratchStorage
) -> DataFrame:
    """Return ``(node, weight, unit)`` for points that may link; only these need double precision."""
    may_link = F.isnan("similarity") | (F.col("similarity") - threshold >= -CODE_ERROR)
    candidates = filter_edge_endpoints(
        points.select("node", "weight", "embedding"), edges.filter(may_link), scratch
    )
    return candidates.select(
        "node", "weight", _l2_normalize(F.col("embedding")).alias("unit")
    )


def _verify_edges(edges: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return distinct edges that meet the threshold, rechecking borderline ones in double precision."""
    endpoints = ("node", "neighbour")
    margin = F.col("similarity") - threshold
    unit_vectors = points.select("node", "unit")
    confirmed = (
        edges.filter(F.abs(margin) <= CODE_ERROR)
        .distinct()
        .join(unit_vectors, "node")
        .join(unit_vectors.toDF("neighbour", "other"), "neighbour")
        .filter(_dot(F.col("unit"), F.col("other")) >= threshold)
    )
    links = (
        edges.filter(margin > CODE_ERROR)
        .select(*endpoints)
        .union(confirmed.select(*endpoints))
    )
    return (
        links.select(F.greatest(*endpoints), F.least(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _get_component_members(
    points: DataFrame, components: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return the points that have links, with their ``component`` and a ``crowded`` flag.

    A neighbour list that contains only links may be incomplete, however large it is: tied vectors
    all list the same few neighbours and are never compared with each other. Points that list a
    saturated point may be missing links for the same reason, so both are flagged.
    """
    is_link = F.col("similarity") >= descent.threshold - CODE_ERROR
    saturated = graph.filter(is_link & (F.col("rank") == descent.neighbours)).select(
        "node"
    )
    reverse_neighbours = graph.join(
        saturated.toDF("neighbour"), "neighbour", "left_semi"
    ).select("node")
    crowded = (
        saturated.union(reverse_neighbours)
        .distinct()
        .withColumn("crowded", F.lit(True))
    )
    nodes = components.select(
        F.explode(F.array("node", "root")).alias("node")
    ).distinct()
    members = (
        with_component(nodes, components).join(crowded, "node", "left").fillna(False)
    )
    return members.join(points.select("node", "weight", "unit"), "node")


def _count_sparse_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, n_linked)`` for both endpoints of each link between non-crowded points."""
    weights = members.filter(~F.col("crowded")).select("node", "weight")
    weighted_links = links.join(weights, "node").join(
        weights.toDF("neighbour", "other"), "neighbour"
    )
    endpoint_counts = F.stack(F.lit(2), "node", "other", "neighbour", "weight")
    return weighted_links.select(endpoint_counts.alias("node", "n_linked"))


def _count_dense_links(
    members: DataFrame, threshold: float, scratch: ScratchStorage
) -> DataFrame:
    """Count all links with a crowded endpoint exactly, as partial ``(node, n_linked)`` counts.

    A component's core is the crowded points within half the threshold angle of their centroid.
    They all link to each other, so a tight cluster of any size needs no pairwise comparisons.
    """
    centroids = scratch.save(_compute_centroids(members.filter("crowded")))
    core_cosine = math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    zone = (
        F.when(~F.col("crowded"), LISTED)
        .when(_dot(F.col("unit"), F.col("centre")) >= core_cosine, CORE)
        .otherwise(FRINGE)
    )
    members = join_inner(members, centroids, "component").withColumn("zone", zone)
    members = members.select("component", "zone", "node", "weight", "unit")
    path = projection_tree_paths(encode_float16("unit"), 1, 0)[0]
    members = scratch.save(
        _assign_blocks(scratch.save(members.withColumn("path", path)))
    )
    core = members.filter(F.col("zone") == CORE).select("component", "node", "weight")
    totals = scratch.save(core.groupBy("component").agg(F.sum("weight").alias("total")))
    core_counts = join_inner(core, totals, "component").select(
        "node", F.expr("total - weight")
    )
    return _compare_blocks(members, threshold, scratch).union(core_counts)


def _compute_centroids(members: DataFrame) -> DataFrame:
    elements = members.select("component", F.posexplode("unit"))
    sums = elements.groupBy("component", "pos").agg(F.sum("col").alias("total"))
    vector = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
        "centre"
    )
    return (
        sums.groupBy("component")
        .agg(vector)
        .withColumn("centre", _l2_normalize(F.col("centre")))
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` id that groups points of the same zone that are adjacent in ``path`` order.

    The block id is its first node, and only that row stores the block's ``centre``. ``radius`` is
    the angle from the centre to the block's farthest point.
    """

    def add_block_stats(group: KeyGroup) -> KeyGroup:
        unit_vectors = np.stack(group["unit"])
        n_rows = len(group["node"])
        centroids = np.full(n_rows, None)
        total = unit_vectors.sum(axis=0)
        centroids[0] = (
            total / np.linalg.norm(total)
            if np.linalg.norm(total) > 0.5
            else unit_vectors[0]
        )
        radius = np.arccos(np.clip((unit_vectors @ centroids[0]).min(), -1, 1))
        block_columns = {
            "block": np.full(n_rows, group["node"][0]),
            "radius": np.full(n_rows, radius),
        }
        return {**group, **block_columns, "centre": centroids}

    sort_keys = ["component", "zone", "path", "node"]
    input_schema = ", ".join(map(" ".join, members.dtypes))
    schema = f"{input_schema}, block bigint, radius double, centre array<double>"
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_sorted_groups(
        sorted_members, sort_keys[:2], add_block_stats, schema, BLOCK_ROWS
    )


def _block_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(first, second)`` block pairs close enough to have links not counted elsewhere."""
    block_stats = F.struct("block", "zone", "centre", "radius")
    blocks = members.filter(F.isnotnull("centre")).select(
        "component", block_stats.alias("one")
    )
    left, right = F.col("one"), F.col("other")
    pairs = join_inner(
        blocks.filter(left["zone"] != CORE),
        blocks.toDF("component", "other"),
        "component",
    )
    keep_fringe_pair = (right["zone"] != FRINGE) | (left["block"] <= right["block"])
    is_needed = F.when(left["zone"] == FRINGE, keep_fringe_pair).otherwise(
        right["zone"] == CORE
    )
    angle = F.acos(
        F.least(F.greatest(_dot(left["centre"], right["centre"]), F.lit(-1)), F.lit(1))
    )
    is_near = (
        angle - left["radius"] - right["radius"] <= math.acos(threshold) + ANGLE_MARGIN
    )
    return pairs.filter(is_needed & is_near).selectExpr(
        "one.block first", "other.block second"
    )


def _compare_blocks(
    members: DataFrame, threshold: float, scratch: ScratchStorage
) -> DataFrame:
    """Return partial link counts within the fringe and across zones.

    Links are aggregated inside each task, so pairs of points are never shuffled.
    """

    def count_links(tile: KeyGroup) -> KeyGroup:
        in_first = tile["block"] == tile["first"]
        in_second = tile["block"] == tile["second"]
        vectors = tile["unit"]
        nodes = tile["node"]
        weights = tile["weight"]
        links = _link_matrix(
            nodes[in_first],
            vectors[in_first],
            nodes[in_second],
            vectors[in_second],
            threshold,
        )
        n_linked = np.zeros(len(nodes), np.int64)
        n_linked[in_first], n_linked[in_second] = (
            links @ weights[in_second],
            weights[in_first] @ links,
        )
        return {"node": nodes, "n_linked": n_linked}

    tile_keys = ["first", "second"]
    block_id = F.explode(F.array_distinct(F.array("first", "second")))
    pairs_by_block = scratch.save(
        _block_pairs(members, threshold).withColumn("block", block_id)
    )
    tiles = members.select("block", "node", "weight", "unit").join(
        pairs_by_block, "block"
    )
    tiles = tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    return map_sorted_groups(
        tiles, tile_keys, count_links, "node bigint, n_linked bigint"
    )


def _link_matrix(
    nodes: np.ndarray,
    vectors: np.ndarray,
    other_nodes: np.ndarray,
    other_vectors: np.ndarray,
    threshold: float,
) -> np.ndarray:
    cosines = np.stack(vectors) @ np.stack(other_vectors).T
    return (cosines >= threshold) & (nodes[:, None] != other_nodes)


@dataclass(frozen=True)
class _RecallAudit:
    """Ground-truth ``(node, n_true)`` for sampled points with links, and encoded synthetic probes."""

    truth: DataFrame
    probes: DataFrame | None = None

    def recalls(
        self, linked: DataFrame, probe_hits: DataFrame
    ) -> tuple[float | None, float | None]:
        """Return micro and macro recall; the latter weights vectors equally, however few links they have."""
        n_found = F.least(F.zeroifnull("n_linked"), "n_true")
        micro_recall = F.sum(n_found) / F.sum("n_true")
        macro_recall = F.avg(n_found / F.col("n_true"))
        metrics = (
            self.truth.join(linked, "node", "left")
            .agg(micro_recall, macro_recall)
            .first()
        )
        if self.probes is None:
            return tuple(metrics)
        probe_recall = probe_hits.distinct().count() / self.probes.count()
        return tuple(
            probe_recall if recall is None else min(recall, probe_recall)
            for recall in metrics
        )


def _prepare_recall_audit(
    points: DataFrame, descent: NNDescentConfig, scratch: ScratchStorage
) -> _RecallAudit:
    """Compute ground truth for a random sample, adding synthetic probes if too few points link."""
    points = points.select("node", "space", "weight", "embedding")
    sample = points.orderBy(draw("node"), "node").limit(descent.audit_queries).toArrow()
    sample = sample.append_column(
        "unit", normalize_vectors(sample["embedding"].combine_chunks())
    )
    ground_truth = _true_link_counts(points, sample, descent.threshold)
    create_df = points.sparkSession.createDataFrame
    if len(ground_truth) >= descent.audit_linked or len(sample) < descent.audit_queries:
        return _RecallAudit(create_df(ground_truth))
    rotated = _rotate_randomly(sample["unit"].to_numpy(), descent.threshold)
    probes = create_df(sample.select(["node", "space"]).append_column("code", rotated))
    return _RecallAudit(
        create_df(ground_truth),
        scratch.save(probes.withColumn("code", encode_float16("code"))),
    )


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> pa.Array:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    rng = np.random.default_rng([len(unit_vectors), 1])
    sine = math.sqrt(1 - cosine**2)

    def rotate(vector: np.ndarray) -> np.ndarray:
        orthogonal = rng.normal(size=len(vector))
        orthogonal -= (orthogonal @ vector) * vector
        return (
            cosine * vector + sine * orthogonal / np.linalg.norm(orthogonal)
            if len(vector) > 1
            else vector
        )

    return pa.array([*map(rotate, unit_vectors)], pa.list_(pa.float64()))


def _true_link_counts(
    points: DataFrame, sample: pa.Table, threshold: float
) -> pa.Table:
    """Return ``(node, n_true)`` for the sampled points that have links, by brute-force search."""
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        tuple(sample[name].to_numpy() for name in ("node", "space", "unit"))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_nodes, query_spaces, query_vectors = broadcast_queries.value
        n_true = np.zeros(len(query_nodes), np.int64)
        for batch in batches:
            nodes, spaces, weights = (column.to_numpy() for column in batch.columns[:3])
            unit_vectors = normalize_vectors(batch["embedding"]).to_numpy(
                zero_copy_only=False
            )
            for space in np.intersect1d(spaces, query_spaces):
                query_mask = query_spaces == space
                row_indices = np.flatnonzero(spaces == space)
                queries = query_nodes[query_mask], query_vectors[query_mask]
                for block in np.array_split(
                    row_indices, math.ceil(len(row_indices) / BLOCK_ROWS)
                ):
                    links = _link_matrix(
                        *queries, nodes[block], unit_vectors[block], threshold
                    )
                    n_true[query_mask] += links @ weights[block]
        yield pa.record_batch({"node": query_nodes, "n_true": n_true}).filter(
            n_true > 0
        )

    partial_counts = points.mapInArrow(search_partition, "node bigint, n_true bigint")
    counts = (
        partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true")).toArrow()
    )
    broadcast_queries.destroy()
    return counts
