"""Test matrix operators against NumPy."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from linemill.operators import factorization, matrix
from linemill.operators.factorization import compute_low_rank_factors
from tests.support import assert_rows, with_row_counter, frame, count_shuffled_rows

SCHEMA = "row_id bigint, col_id bigint, value bigint"


def cells(spark, dense: np.ndarray):
    return frame(
        spark, SCHEMA, [(*index, dense[index]) for index in zip(*dense.nonzero())]
    )


def to_dense(df, shape) -> np.ndarray:
    dense = np.zeros(shape, np.int64)
    for row_id, col_id, value in df.collect():
        dense[row_id, col_id] = value
    return dense


def random_sparse_matrix(seed: int, shape) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(-9, 10, shape) * (rng.random(shape) < 0.2)


def test_multiply_with_dense_column_and_dense_row(spark, as_if_large):
    a = random_sparse_matrix(1, (30, 20))
    b = random_sparse_matrix(2, (20, 25))
    a[:, 0], b[0, :] = 2**31 - 1, 2**31 - 1
    product = matrix.matrix_multiply(cells(spark, a), cells(spark, b))
    assert np.array_equal(to_dense(product, (30, 25)), a @ b)


@pytest.mark.parametrize(
    "scale", [1, 2**25 + 1, 2**28 + 1], ids=["float", "64 bits", "unbounded"]
)
def test_tiled_multiply_matches_untiled_multiply(spark, scale):
    a = cells(spark, random_sparse_matrix(1, (30, 20)) * scale).union(
        frame(spark, SCHEMA, [(-9, 3, 0)] * 2)
    )
    b = cells(spark, random_sparse_matrix(2, (20, 25)) * scale // 2)
    assert_rows(
        matrix.multiply_tiled(a, b, side=8), matrix.matrix_multiply(a, b).collect()
    )


def test_column_pairs_are_shuffled_once(spark, as_if_large):
    # Synthetic block-diagonal matrix: 20 rows, each with its own 50 non-zero columns.
    block_diagonal = cells(spark, np.kron(np.eye(20, dtype=np.int64), np.arange(1, 51)))
    n_pairs = 20 * 50 * 51 // 2

    def run_similarity():
        assert len(matrix.column_similarity(block_diagonal).collect()) == n_pairs

    assert count_shuffled_rows(spark, run_similarity) < 1.5 * n_pairs


def test_similarity_with_dense_row_and_dense_column(spark, as_if_large):
    dense = random_sparse_matrix(1, (30, 20))
    dense[0, :], dense[:, 0] = 7, -3
    dot_products = dense.T @ dense
    norms = np.linalg.norm(dense, axis=0)
    expected = [
        (
            a,
            b,
            int(dot_products[a, b]),
            float(dot_products[a, b] / (norms[a] * norms[b])),
        )
        for a in range(20)
        for b in range(a, 20)
    ]
    assert_rows(matrix.column_similarity(cells(spark, dense)), expected)


def test_similarity_handles_null_zero_and_duplicate_entries(spark):
    duplicates = [(0, 0, 1), (0, 0, 1), (0, 1, 5), (0, 1, -5), (0, 2, -3), (1, 2, 4)]
    nulls = [(None, 0, 9), (0, None, 9), (None, 4, 9), (1, 3, None)]
    expected = [
        *[
            (0, 0, 4, 1.0),
            (0, 1, 0, None),
            (0, 2, -6, -0.6),
            (1, 1, 0, None),
            (1, 2, 0, None),
        ],
        *[(2, 2, 25, 1.0), (2, 3, None, None), (3, 3, None, None)],
    ]
    assert_rows(
        matrix.column_similarity(frame(spark, SCHEMA, duplicates + nulls)), expected
    )
    assert_rows(matrix.column_similarity(frame(spark, SCHEMA, [])), [])


@pytest.mark.parametrize("shapes", [(2, 20, 20, 20), (20, 20, 20, 2)])
def test_chain_product_is_correct_for_either_association_order(spark, shapes):
    a, b, c = (random_sparse_matrix(seed, shapes[seed : seed + 2]) for seed in range(3))
    product = matrix.chain_product(*(cells(spark, dense) for dense in (a, b, c)))
    assert np.array_equal(to_dense(product, (shapes[0], shapes[3])), a @ b @ c)


@pytest.mark.parametrize(
    ("operation", "n_operands"),
    [(matrix.matrix_multiply, 2), (matrix.chain_product, 3), (matrix.gram_tiled, 1)],
)
def test_large_operands_are_scanned_once(spark, as_if_large, operation, n_operands):
    dense = random_sparse_matrix(1, (9, 9))
    operands, counters = zip(
        *(with_row_counter(cells(spark, dense)) for _ in range(n_operands))
    )
    operation(*operands).collect()
    assert {counter.value for counter in counters} == {np.count_nonzero(dense)}


def test_tiled_gram_matrix_is_exact_with_large_outlier(spark, as_if_large):
    dense = np.random.default_rng(7).integers(-300, 300, (50, 11))
    dense[3, 4] = 10**9 + 1
    gram = matrix.gram_tiled(cells(spark, dense), side=4)
    assert np.array_equal(to_dense(gram, (11, 11)), dense.T @ dense)


def test_sum_across_tiles_raises_on_int64_overflow(spark):
    column = frame(spark, SCHEMA, [(0, 0, 2**31), (1, 0, 2**31)])
    with pytest.raises(PySparkException, match="(?i)overflow"):
        matrix.gram_tiled(column, side=1).collect()


def test_multiply_sums_duplicate_entries_and_keeps_explicit_zeros(spark):
    a = frame(spark, SCHEMA, [(0, 0, 4), (0, 0, -4), (1, 5, 1)])
    b = frame(spark, SCHEMA, [(0, 7, 3), (2, 8, 1)])
    assert_rows(matrix.matrix_multiply(a, b), [(0, 7, 0)])
    assert_rows(
        matrix.multiply_dense(a, b), [(0, 7, 0), (0, 8, 0), (1, 7, 0), (1, 8, 0)]
    )


@pytest.mark.parametrize(
    "operation",
    [
        matrix.matrix_add,
        matrix.matrix_multiply,
        matrix.multiply_dense,
        matrix.multiply_tiled,
    ],
)
def test_operations_raise_on_int64_overflow(spark, operation):
    large_value_df = frame(spark, SCHEMA, [(0, 0, 2**62)])
    with pytest.raises(PySparkException, match="(?i)overflow"):
        operation(large_value_df, large_value_df).collect()


@pytest.mark.parametrize("scale", [1, 2**59])
def test_power_iteration_rescales_before_overflow(spark, scale):
    dense = (random_sparse_matrix(3, (12, 12)) + np.eye(12, dtype=np.int64)) * scale
    vector = np.ones(12)
    for _ in range(22):
        vector = np.abs(dense).astype(float) @ vector
        vector /= vector.max()
    assert_rows(
        matrix.power_iteration(cells(spark, dense), 22), enumerate(vector.tolist())
    )


def test_power_iteration_returns_zero_vector_for_nilpotent_matrix(spark):
    nilpotent = frame(spark, SCHEMA, [(0, 1, 3), (2, 2, 0)])
    assert_rows(matrix.power_iteration(nilpotent, 10), [(0, 0.0), (1, 0.0), (2, 0.0)])


def assert_near_optimal_factors(
    factors, records, rank: int, excess: float = 0.05
) -> None:
    """Assert the factors cover all rows and columns with relative excess squared error at most `excess`."""
    vectors = {(row.side, row.idx): row.factors for row in factors.collect()}
    row_ids, col_ids = (sorted({record[axis] for record in records}) for axis in (0, 1))
    assert set(vectors) == {("row", idx) for idx in row_ids} | {
        ("col", idx) for idx in col_ids
    }
    dense = np.zeros((len(row_ids), len(col_ids)))
    for row_id, col_id, value in records:
        dense[row_ids.index(row_id), col_ids.index(col_id)] += value
    left = np.reshape([vectors["row", idx] for idx in row_ids], (len(row_ids), rank))
    right = np.reshape([vectors["col", idx] for idx in col_ids], (len(col_ids), rank))
    optimal_error = np.square(np.linalg.svd(dense, compute_uv=False)[rank:]).sum()
    max_error = (1 + excess) * optimal_error + 1e-9 * np.square(dense).sum()
    assert np.square(dense - left @ right.T).sum() <= max_error


@pytest.mark.parametrize("width", [0, 1, 3, 16])
def test_factorization_of_narrow_matrix_is_near_optimal(spark, width):
    df = cells(spark, random_sparse_matrix(4, (40, width)))
    assert_near_optimal_factors(compute_low_rank_factors(df, 4), df.collect(), 4)


@pytest.mark.parametrize("rank", [2, 30])
def test_factorization_of_wide_matrix_is_near_optimal(spark, as_if_large, rank):
    df = cells(
        spark, random_sparse_matrix(5, (40, rank)) @ random_sparse_matrix(6, (rank, 50))
    )
    assert_near_optimal_factors(compute_low_rank_factors(df, 4), df.collect(), 4)


@pytest.mark.parametrize("limit", [40, 39], ids=["narrow", "wide"])
def test_narrow_and_wide_solvers_are_near_optimal_on_slowly_decaying_spectrum(
    spark, monkeypatch, limit
):
    rng = np.random.default_rng(8)
    left, right = (np.linalg.qr(rng.normal(size=(n, 40)))[0] for n in (60, 40))
    df = cells(spark, ((left * 1e6 * 0.98 ** np.arange(40)) @ right.T).astype(np.int64))
    monkeypatch.setattr(factorization, "MAX_NARROW_COLUMNS", limit)
    assert_near_optimal_factors(
        compute_low_rank_factors(df, 4), df.collect(), 4, excess=1e-5
    )


def test_factorization_raises_if_not_converged(spark, as_if_large):
    with pytest.raises(RuntimeError, match="not settled after 2 iterations"):
        compute_low_rank_factors(
            cells(spark, random_sparse_matrix(9, (40, 40))), 4, max_iterations=2
        )
