"""Tests for Strassen multiplication and hard-negative mining, checked against naive implementations."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import strassen
from linemill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, frame, settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def mine(embeddings_df, config=MiningConfig()):
    return mine_hard_negatives(embeddings_df, F.col("vec_id") % 5 == 0, config)


def brute_force_hard_negatives(input_rows, config):
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in input_rows
    }
    labels = {vec_id: label for vec_id, _, label in input_rows}
    for anchor in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [vec_id for vec_id in ranked if labels[vec_id] != labels[anchor]]
        for positive in [vec_id for vec_id in ranked if vec_id not in negatives][
            : config.positives
        ]:
            percents = config.low_percent, config.high_percent
            low, high = (scores[positive] * percent for percent in percents)
            hard_negatives = [
                vec_id for vec_id in negatives if low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (5, 3, 7), (33, 17, 9), (64, 64, 64), (70, 1, 2)]
)
def test_inner_products_are_exact_beyond_double_precision(shape):
    generator, (n_left, n_dims, n_right) = np.random.default_rng(0), shape
    left, right = (
        generator.integers(-(2**28), 2**28, (n, n_dims)) for n in (n_left, n_right)
    )
    expected = left.astype(object) @ right.astype(object).T
    assert (
        strassen.inner_products(left, right, leaf_side=2).tolist() == expected.tolist()
    )


def test_inner_products_tolerate_intermediate_overflow():
    diagonal = np.eye(4, dtype=np.int64) * 3_000_000_000
    assert (strassen.inner_products(diagonal, diagonal, 1) == diagonal * diagonal).all()


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    leaf_shapes, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args: leaf_shapes.append(args[1].shape) or original_einsum(*args),
    )
    strassen.inner_products(np.ones((15, 16), np.int64), np.ones((16, 16), np.int64), 2)
    assert leaf_shapes == [(2, 2)] * 7**3


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(
            3, 4, low_percent=33, high_percent=110, tile_rows=7, band_bytes=9000
        ),
    ],
)
def test_triplets_match_brute_force(spark, mining):
    generator = np.random.default_rng(1)
    # Low-cardinality components and many duplicates of one vector make most scores tie.
    vectors = np.vstack(
        [generator.integers(-2, 3, (200, 6)) / 3, np.full((100, 6), 0.4)]
    )
    labels = np.minimum(generator.geometric(0.5, 300), 6).tolist()
    input_rows = list(
        zip(range(-20, 280), generator.permutation(vectors).tolist(), labels)
    )
    expected = list(brute_force_hard_negatives(input_rows, mining))
    assert len(expected) > 500
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_rows(mine(frame(spark, VECTOR_SCHEMA, input_rows), mining), expected)


def test_score_range_is_inclusive_and_empty_below_zero(spark):
    positives = [10, 0, -10]
    negatives = [11, 10, 8, 7, 0, -8, -9, -10]
    labeled_scores = [
        (1, 0),
        *((score, 0) for score in positives),
        *((score, 1) for score in negatives),
    ]
    input_rows = [
        (vec_id, [float(score)], label)
        for vec_id, (score, label) in enumerate(labeled_scores)
    ]
    triplets_df = mine_hard_negatives(
        frame(spark, VECTOR_SCHEMA, input_rows),
        F.col("vec_id") == 0,
        MiningConfig(scale=1),
    )
    expected = [(10, 1, 10), (10, 2, 8), (0, 1, 0)]
    assert_rows(
        triplets_df.select("positive_score", "rank", "negative_score"), expected
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [0.9, 0.0, 7.0], 1),
        (3, [], 0),
        (4, [], 1),
    ]
    valid_rows += [(5, [-0.001, 1.0], 2)]
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    input_rows = [
        *valid_rows * 2,
        *((10 * i, vector, 0) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    input_rows += [(None, [1.0, 0.0], 1), (50, [1.0, 0.0], None), (2, [5.0], 0)]
    embeddings_df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, input_rows), "vector", "cell", "score"
    )
    expected = list(brute_force_hard_negatives(valid_rows, MiningConfig()))
    assert len(expected) == 3
    assert_rows(mine(embeddings_df), expected)
    assert_rows(mine(embeddings_df.limit(0)), [])


def test_rejects_int64_score_overflow_and_invalid_config(spark):
    with pytest.raises(ValueError, match="64-bit"):
        mine(frame(spark, VECTOR_SCHEMA, [(0, [1e30], 0)]))
    with pytest.raises(ValueError, match="low_percent"):
        replace(MiningConfig(), low_percent=101)
