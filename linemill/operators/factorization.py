"""Low-rank approximation (truncated SVD) of a sparse matrix whose missing cells are 0.

The column factors are the matrix's leading right singular vectors, and a row's factors are its
projection onto them. This minimises the squared reconstruction error for the given rank.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.kernels import vectors
from linemill.operators.blocks import SLOT_SCHEMA, sum_partials
from linemill.operators.joins import join_inner
from linemill.operators.matrix import matrix_add, transpose
from linemill.operators.ordering import require_positive
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import collect_bounded

# Up to this width the Gram matrix fits in 8 MB, so singular vectors are computed from it directly.
MAX_NARROW_COLUMNS = 1024

SPARE_DIRECTIONS = 8
RANK_TOLERANCE = 1e-14
ROUNDING_TOLERANCE = 1e-12


def compute_low_rank_factors(
    matrix: DataFrame, rank: int, tolerance: float = 1e-6, max_iterations: int = 500
) -> DataFrame:
    """Return ``(side, idx, factors)`` for every ``row`` and ``col`` with at least one cell.

    A cell is approximated by the dot product of its row and column factors. Wide matrices are
    solved iteratively until the relative decrease in squared error is within ``tolerance``.
    Raises ``RuntimeError`` if the solver does not converge within ``max_iterations``.
    """
    require_positive(rank, "rank")
    cells = checkpoint(
        matrix_add(matrix).withColumn("value", F.col("value").cast("double"))
    )
    columns = cells.select(F.col("col_id").alias("idx")).distinct()
    collected_columns = collect_bounded(columns, MAX_NARROW_COLUMNS)
    if collected_columns is None:
        col_factors = _solve_wide(cells, columns, rank, tolerance, max_iterations)
    else:
        col_factors = _solve_narrow(
            cells, np.sort(collected_columns["idx"].to_numpy()), rank
        )
    row_factors = _multiply_thin(cells, col_factors, rank).select(
        F.lit("row").alias("side"), "idx", "factors"
    )
    return row_factors.union(col_factors.select(F.lit("col"), "idx", "factors"))


def _solve_narrow(cells: DataFrame, col_ids: np.ndarray, rank: int) -> DataFrame:
    """Compute exact column factors in one pass. The caller's width check bounds each row's list."""
    col_position = F.array_position(F.lit(col_ids), F.col("col_id")) - 1
    sparse_rows = cells.groupBy("row_id").agg(
        F.collect_list(F.struct(col_position.alias("place"), "value")).alias("cells")
    )
    _, eigenvectors = _decompose_gram_matrix(
        sparse_rows.select("cells.place", "cells.value"), len(col_ids)
    )
    factors = np.pad(eigenvectors, [(0, 0), (0, rank)])[:, :rank]
    table = pa.table(
        {"idx": col_ids, "factors": pa.array(list(factors), pa.list_(pa.float64()))}
    )
    return cells.sparkSession.createDataFrame(table)


def _solve_wide(
    cells: DataFrame,
    columns: DataFrame,
    rank: int,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Compute column factors by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).

    Both thin matrices stay distributed; only their small Gram matrices are collected.
    """
    width = rank + SPARE_DIRECTIONS
    random_factors = F.array(
        *(F.xxhash64("idx", F.lit(i)) / 2.0**63 for i in range(width))
    )
    right_basis, _, _ = _orthonormalize(
        columns.withColumn("factors", random_factors), width
    )
    total_energy = cells.agg(F.sum(F.col("value") ** 2)).first()[0]
    prev_energy = -np.inf
    for _ in range(max_iterations):
        left_basis, eigenvalues, eigenvectors = _orthonormalize(
            _multiply_thin(cells, right_basis, width), width
        )
        energy = eigenvalues[:rank].sum()
        if (
            energy - prev_energy
            <= tolerance * (total_energy - energy) + ROUNDING_TOLERANCE * total_energy
        ):
            return _rotate(right_basis, eigenvectors[:, :rank])
        right_basis, _, _ = _orthonormalize(
            _multiply_thin(transpose(cells), left_basis, width), width
        )
        prev_energy = energy
    raise RuntimeError(
        f"the factors have not settled after {max_iterations} iterations"
    )


def _multiply_thin(cells: DataFrame, thin_matrix: DataFrame, width: int) -> DataFrame:
    """Multiply a sparse matrix by a thin (tall-and-skinny) matrix of ``(idx, factors)`` rows."""
    sums = (F.sum(F.col("value") * F.col("factors")[i]) for i in range(width))
    joined = join_inner(cells, thin_matrix.withColumnRenamed("idx", "col_id"), "col_id")
    return joined.groupBy(F.col("row_id").alias("idx")).agg(
        F.array(*sums).alias("factors")
    )


def _orthonormalize(
    thin_matrix: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return an orthonormal basis, zero-padded beyond the rank, and the input's Gram eigenpairs."""
    thin_matrix = checkpoint(thin_matrix)
    eigenvalues, eigenvectors = _decompose_gram_matrix(
        _to_dense_rows(thin_matrix, width), width
    )
    norms = np.sqrt(
        np.where(eigenvalues > eigenvalues[0] * RANK_TOLERANCE, eigenvalues, np.inf)
    )
    return _rotate(thin_matrix, eigenvectors / norms), eigenvalues, eigenvectors


def _rotate(thin_matrix: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Multiply a distributed thin matrix by a small local matrix."""
    dot_products = (
        F.aggregate(
            F.zip_with(
                "factors", F.lit(weights), lambda factor, weight: factor * weight
            ),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for weights in rotation.T
    )
    return thin_matrix.withColumn("factors", F.array(*dot_products))


def _to_dense_rows(thin_matrix: DataFrame, width: int) -> DataFrame:
    return thin_matrix.select(F.lit(np.arange(width)), "factors")


def _decompose_gram_matrix(
    rows: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of the sparse rows' Gram matrix, largest first."""
    kernel = partial(vectors.sum_outer_products, width)
    partials = rows.toDF("places", "values").mapInArrow(kernel, SLOT_SCHEMA)
    eigenvalues, eigenvectors = np.linalg.eigh(sum_partials(partials, (width, width)))
    return eigenvalues[::-1], eigenvectors[:, ::-1]
