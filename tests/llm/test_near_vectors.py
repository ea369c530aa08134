"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import descent as graph_search
from linemill.llm import near_vectors, queries
from linemill.llm.columns import draw
from linemill.llm.descent import (
    NNDescentConfig,
    run_nn_descent,
    encode_float16,
    build_initial_edges,
)
from linemill.llm.near_vectors import find_near_duplicate_vectors
from linemill.llm.scratch import ScratchStorage
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows, frame

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_cluster(rng, centre, n, spread):
    return unit(centre) + rng.normal(size=(n, len(centre))) * spread / math.sqrt(
        len(centre)
    )


def table(spark, vectors, labels):
    return frame(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def brute_force_clusters(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in roots.items()
    ]


def test_matches_brute_force_on_duplicates_pairs_chains_and_dense_clusters(
    spark, as_if_large, monkeypatch
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    angles = np.linspace(0, 3, 12)[:, None]
    nearby_centres = sample_cluster(rng, base_vectors[0], 2, 0.2)
    vectors = np.vstack(
        [
            base_vectors,
            *(sample_cluster(rng, vector, 1, 0.38) for vector in base_vectors[10:70]),
            *(sample_cluster(rng, centre, 60, 0.02) for centre in nearby_centres),
            sample_cluster(rng, base_vectors[1], 200, 0.25),
            np.repeat(base_vectors[2:3], 150, axis=0),
            np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        ]
    )
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, labels), NNDescentConfig(leaf_size=400), "label"
    )
    assert_rows(
        result_df, [(*row, 1.0) for row in brute_force_clusters(vectors, labels)]
    )


def test_finds_bridge_edge_near_threshold_when_neighbour_lists_are_full(spark):
    def make_two_clusters(cosine):
        """Build two clusters whose centres have the given cosine similarity.

        No other pair reaches it across clusters, as members are offset from the centres' plane.
        """
        centres = np.pad(
            [[1, 0], [cosine, math.sqrt(1 - cosine**2)]], [(0, 0), (0, 22)]
        )
        offsets = np.pad(
            unit(np.random.default_rng(3).normal(size=(120, 22))), [(0, 0), (2, 0)]
        )
        return np.vstack([centres, np.repeat(centres, 60, axis=0) + 0.05 * offsets])

    vectors = np.vstack(
        [make_two_clusters(0.93 + 1e-6), make_two_clusters(0.93 - 1e-6)]
    )
    labels = np.repeat([0, 1], 122)
    expected = brute_force_clusters(vectors, labels)
    assert [node for node, *_, is_kept in expected if is_kept] == [0, 122, 123]
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, labels), within="label"
    )
    assert_rows(result_df.drop("audited_recall"), expected)


def test_nn_descent_finds_edges_missed_by_trees_and_grows_saturated_lists(spark):
    rng = np.random.default_rng(1)
    vectors = unit(
        np.vstack([sample_cluster(rng, axis, 13, 0.15) for axis in np.eye(16)])
    )
    points_df = frame(
        spark, "node bigint, unit array<double>", enumerate(vectors.tolist())
    )
    codes_df = points_df.select(
        "node", F.lit(0).alias("space"), encode_float16("unit").alias("code")
    )
    config = NNDescentConfig(neighbours=4, max_neighbours=16, trees=3, leaf_size=4)
    n_true_edges = 16 * 13 * 12
    with ScratchStorage(spark) as scratch:
        initial_edges_df = scratch.save(
            build_initial_edges(codes_df, config, 0)
        ).filter(~F.isnan("similarity"))
        assert initial_edges_df.distinct().count() < 0.5 * n_true_edges
        assert (
            0.95 * n_true_edges
            < run_nn_descent(initial_edges_df, codes_df, config, scratch).count()
            <= n_true_edges
        )


def test_nn_descent_skips_converged_neighbourhoods(spark, monkeypatch):
    rng = np.random.default_rng(6)
    pairs = [sample_cluster(rng, axis, 2, 0.1) for axis in np.eye(16)[1:]]
    vectors = unit(np.vstack([sample_cluster(rng, np.eye(16)[0], 8, 0.1), *pairs]))
    points_df = frame(
        spark, "node bigint, unit array<double>", enumerate(vectors.tolist())
    )
    quantized = vectors.astype("<f2").astype(float)
    # The cluster starts as a path graph and needs several iterations; the pairs start out converged.
    edges = [(node, node + 1) for node in (*range(7), *range(8, len(vectors), 2))]
    edges += [(dst, src) for src, dst in edges]
    initial_edges = [
        (src, dst, float(quantized[src] @ quantized[dst])) for src, dst in edges
    ]
    compared_nodes = []
    original_local_join = graph_search._local_join

    def spy_local_join(*args):
        compared_nodes.append(
            {row.node for row in original_local_join(*args).collect()}
        )
        return original_local_join(*args)

    monkeypatch.setattr(graph_search, "_local_join", spy_local_join)
    with ScratchStorage(spark) as scratch:
        codes_df = points_df.select("node", encode_float16("unit").alias("code"))
        graph_df = run_nn_descent(
            frame(spark, graph_search.EDGES, initial_edges),
            codes_df,
            NNDescentConfig(),
            scratch,
        )
        assert graph_df.count() == 8 * 7 + 2 * len(pairs)
    assert compared_nodes[0] == set(range(len(vectors)))
    assert len(compared_nodes) > 2 and all(
        nodes == set(range(8)) for nodes in compared_nodes[1:]
    )


def test_low_recall_search_retries_and_raises_after_max_attempts(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [sample_cluster(rng, centre, 2, 0.2) for centre in rng.normal(size=(60, 32))]
    )
    embeddings_df = table(spark, vectors, np.zeros(120, int))
    with pytest.raises(RuntimeError, match="recall is only"):
        find_near_duplicate_vectors(
            embeddings_df, NNDescentConfig(trees=1, leaf_size=30, max_attempts=1)
        )
    result_df = find_near_duplicate_vectors(
        embeddings_df, NNDescentConfig(trees=1, leaf_size=30, min_recall=0.9)
    )
    recall, n_links = result_df.agg(F.min("audited_recall"), F.sum("n_links")).first()
    n_true_links = sum(row[1] for row in brute_force_clusters(vectors, np.zeros(120)))
    assert recall >= 0.9 and recall == pytest.approx(n_links / n_true_links)


def test_synthetic_neighbours_detect_zero_recall_when_sample_has_no_links(spark):
    vectors = np.eye(24)
    duplicate_id, source_id = (
        row.id for row in spark.range(24).orderBy(draw("id")).tail(2)
    )
    vectors[duplicate_id] = vectors[source_id] + 0.1 * vectors[duplicate_id]
    # Single-vector leaves produce no candidates, and the linked pair is not in the audit sample.
    zero_recall_config = NNDescentConfig(leaf_size=1, audit_queries=8, max_attempts=1)
    with pytest.raises(RuntimeError, match="recall is only 0.000"):
        find_near_duplicate_vectors(
            table(spark, vectors, np.zeros(24, int)), zero_recall_config
        )


def make_equidistant_cluster(rng, kind, n):
    centre = unit(rng.normal(size=64))
    if kind == "rescaled":
        return centre * rng.uniform(0.5, 2, (n, 1))
    if kind == "noisy":
        return centre + 1e-6 * rng.normal(size=(n, 64))
    # Offset each vector along its own orthogonal axis, so every pair has cosine similarity ``kind``.
    axes, _ = np.linalg.qr(rng.normal(size=(64, 64)))
    return math.sqrt(kind) * axes[0] + math.sqrt(1 - kind) * axes[1 : n + 1]


@pytest.mark.parametrize("n_pairs", [0, 2000])
def test_query_counts_all_links_in_equidistant_clusters(spark, tmp_path, n_pairs):
    rng = np.random.default_rng(4)
    cluster_specs = [
        ("rescaled", 100),
        ("noisy", 100),
        ("rescaled", 12),
        (0.99, 40),
        (0.931, 40),
    ]
    vectors = np.vstack(
        [
            rng.normal(size=(500, 64)),
            *(
                sample_cluster(rng, centre, 2, 0.1)
                for centre in rng.normal(size=(n_pairs, 64))
            ),
            *(make_equidistant_cluster(rng, *spec) for spec in cluster_specs),
        ]
    )
    vectors, labels = rng.permutation(vectors), np.zeros(len(vectors), int)
    table(spark, vectors, labels).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_rows(
        result_df, [(*row, 1.0) for row in brute_force_clusters(vectors, labels)]
    )


def test_equidistant_cluster_spanning_many_leaves_is_not_split(spark):
    vectors = make_equidistant_cluster(np.random.default_rng(5), "rescaled", 400)
    result_df = find_near_duplicate_vectors(
        table(spark, vectors, np.zeros(400, int)), NNDescentConfig(leaf_size=50)
    )
    assert_rows(result_df, [(node, 399, 0, node == 0, 1.0) for node in range(400)])


def test_recall_is_measured_per_link_and_per_vector(spark):
    ground_truth_df = frame(
        spark, "node bigint, n_true bigint", [(0, 91), *((n, 1) for n in range(1, 10))]
    )
    link_counts_df = frame(
        spark, "node bigint, n_linked bigint", [(n, 1) for n in range(1, 10)]
    )
    assert near_vectors._RecallAudit(ground_truth_df).recalls(
        link_counts_df, None
    ) == pytest.approx((0.09, 0.9))


@pytest.mark.parametrize("n_vectors", [20_000, 80_000])
def test_unlinked_vectors_are_audited_in_one_pass_with_synthetic_links(
    spark, monkeypatch, n_vectors
):
    sample_sizes = []
    original_true_link_counts = near_vectors._true_link_counts

    def spy_true_link_counts(points, sample, threshold):
        sample_sizes.append(len(sample))
        return original_true_link_counts(points, sample, threshold)

    monkeypatch.setattr(near_vectors, "_true_link_counts", spy_true_link_counts)
    embedding_col = F.array(*map(F.randn, range(0, 6400, 100))).alias("embedding")
    result_df = find_near_duplicate_vectors(
        spark.range(n_vectors).select(F.col("id").alias("vec_id"), embedding_col)
    )
    n_kept, recall = result_df.agg(F.count_if("kept"), F.min("audited_recall")).first()
    assert sample_sizes == [2048] and n_kept == n_vectors and 0.97 <= recall <= 1


def test_prunes_distant_block_pairs_in_long_dense_component(spark, monkeypatch):
    angles = np.linspace(0, 5, 1000)[:, None]
    vectors = np.hstack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(1000, int)
    pair_counts = []
    original_block_pairs = near_vectors._block_pairs

    def spy_block_pairs(members, threshold):
        pair_counts.extend(
            original_block_pairs(members, min_cosine).count()
            for min_cosine in (threshold, -1)
        )
        return original_block_pairs(members, threshold)

    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 10)
    monkeypatch.setattr(near_vectors, "_block_pairs", spy_block_pairs)
    result_df = find_near_duplicate_vectors(table(spark, vectors, labels))
    assert_rows(result_df.drop("audited_recall"), brute_force_clusters(vectors, labels))
    assert pair_counts[0] < pair_counts[1] / 3


def test_recall_is_null_without_links(spark):
    result_df = find_near_duplicate_vectors(table(spark, np.eye(5), np.zeros(5, int)))
    assert_rows(result_df, [(node, 0, node, True, None) for node in range(5)])


def test_handles_edge_case_vectors_and_similarities_near_threshold(spark):
    def vector_with_cosine(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    input_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    input_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    input_rows += [
        (30, [1e200, 0.0], 1),
        (31, vector_with_cosine(0.93 + 1e-9), 1),
        (31, vector_with_cosine(0.93 + 1e-9), 1),
    ]
    input_rows += [
        (32, [1.0, 0.0, 0.0], 1),
        (40, [1e-200, 0.0], 2),
        (41, vector_with_cosine(0.93 - 1e-9), 2),
    ]
    embeddings_df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, input_rows), "node", "digest", "space"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 32, 40, 41)
    ]
    result_df = find_near_duplicate_vectors(embeddings_df, within="label").drop(
        "audited_recall"
    )
    assert_rows(result_df, [*singletons, (30, 1, 30, True), (31, 1, 30, False)])


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(frame(spark, VECTOR_SCHEMA, [])).count() == 0
