"""Exact arithmetic on integer matrices in coordinate (COO) format: ``(row_id, col_id, value)``.

Missing cells are 0 and duplicate cells are summed. Explicit zeros are preserved in results.
Shapes are inferred from the data and are not validated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.kernels.tiles import add_tiles, multiply_tiles
from linemill.operators.aggregates import group_count, group_sums
from linemill.operators.joins import join_per_key, join_inner
from linemill.operators.ordering import require_positive
from linemill.operators.relational import union_all
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import (
    collect_bounded,
    is_estimated_broadcastable,
    estimate_scan_tasks,
    get_shuffle_partitions,
)
from linemill.plans.skew import HotKeys, count_keys, find_hot_keys
from linemill.session import settings

COORDINATES = ["row_id", "col_id"]
CELL = [*COORDINATES, "value"]
CELL_SCHEMA = "row_id bigint, col_id bigint, value bigint"
TILE_SCHEMA = "row_id bigint, col_id bigint, value struct<places: array<int>, values: array<long>>"

TILE_SIDE = 256
# A right operand with up to this many cells, zeros included, fits in 8 MB and is broadcast.
SMALL_GRID_CELLS = 1_000_000
# A dense result is partitioned into bands of about this many columns.
GRID_BAND_WIDTH = 1024
# In-memory size of a Spark row with five numbers: a partial product and its two column norms.
SIMILARITY_TERM_BYTES = 48

# Each multiplication scales the vector by less than 2**160, so five cannot overflow a double.
PRODUCTS_PER_RESCALE = 5


def matrix_add(*matrices: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Sum any number of matrices element-wise, in one pre-aggregated shuffle.

    The ``carried`` columns are passed through and must be equal for cells with equal coordinates.
    """
    keys = [*COORDINATES, *carried]
    return group_sums(
        union_all(*(matrix.select(*keys, "value") for matrix in matrices)), keys
    )


def transpose(matrix: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Transpose the matrix, passing through the ``carried`` columns."""
    return matrix.select("col_id", "row_id", "value", *carried).toDF(*CELL, *carried)


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute the sparse product ``a @ b``, with a cell wherever the inner indices match."""
    return matrix_add(compute_partial_products(a, b))


def multiply_add(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Compute ``a @ b + c``, adding ``c`` in the same shuffle that sums the partial products."""
    return matrix_add(compute_partial_products(a, b), c)


def chain_product(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Compute ``a @ b @ c``, starting with the pair that yields fewer partial products.

    A dense column times a dense row gives a dense intermediate, which the other order may avoid.
    Each operand is read once. The key counts that pick the order are reused to salt the first join.
    """
    a, b, c = (checkpoint(matrix_add(matrix)) for matrix in (a, b, c))
    ab_counts, bc_counts = (
        checkpoint(count_keys(*_prepare_operands(*pair), ["inner"]))
        for pair in ((a, b), (b, c))
    )

    def multiply(
        left: DataFrame, right: DataFrame, counts: DataFrame | None = None
    ) -> DataFrame:
        hot_keys = find_hot_keys(
            *_prepare_operands(left, right), ["inner"], "inner", counts
        )
        return matrix_add(_join_partial_products(left, right, hot_keys))

    if _count_partial_products(ab_counts) <= _count_partial_products(bc_counts):
        return multiply(checkpoint(multiply(a, b, ab_counts)), c)
    return multiply(a, checkpoint(multiply(b, c, bc_counts)))


def compute_partial_products(
    a: DataFrame,
    b: DataFrame,
    hot_keys: HotKeys | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the unsummed terms of ``a @ b``: one per pair of cells with the same inner index.

    If both operands are large, they are checkpointed after summing duplicates, because their keys
    are counted before the join. If ``hot_keys`` is given, the operands are joined as is. Each row
    includes the ``carried`` columns of both cells, suffixed with ``_a`` and ``_b``.
    """
    if hot_keys is None:
        a = matrix_add(a, carried=carried)
        b = matrix_add(b, carried=carried)
        if not (is_estimated_broadcastable(a) or is_estimated_broadcastable(b)):
            a, b = checkpoint(a), checkpoint(b)
        hot_keys = find_hot_keys(*_prepare_operands(a, b), ["inner"], "inner")
    return _join_partial_products(a, b, hot_keys, carried)


def multiply_tiled(a: DataFrame, b: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Compute the same result as ``matrix_multiply`` by block multiplication, for dense operands.

    Spark joins square tiles instead of cells, and tasks multiply and add whole tiles. Only result
    tiles are expanded into cells, so the shuffles carry one row per ``side**3`` partial products.
    """
    return _multiply_tiled(_split_into_tiles(a, side), _split_into_tiles(b, side), side)


def gram_tiled(matrix: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Compute ``matrix.T @ matrix`` as in ``multiply_tiled``, reading and tiling the input once."""

    def transpose_index(flat_index: Column) -> Column:
        return (flat_index % side * side + F.floor(flat_index / side)).cast("int")

    tiles = _split_into_tiles(matrix, side)
    transposed_tile = F.col("value").withField(
        "places", F.transform("value.places", transpose_index)
    )
    return _multiply_tiled(
        transpose(tiles).withColumn("value", transposed_tile), tiles, side
    )


def multiply_dense(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compute ``a @ b`` as a dense matrix, with a cell for every row of ``a`` and column of ``b``.

    If ``b`` is small, its rows are broadcast, so ``a`` needs only one scan and one shuffle.
    """
    dense_b = _densify_if_small(b)
    if dense_b is None:
        return matrix_add(compute_partial_products(a, b), _build_zero_matrix(a, b))
    b_rows, col_ids = dense_b
    row_weights = F.coalesce("weights", F.array_repeat(F.lit(0), len(col_ids)))
    partial_products = (
        a.join(F.broadcast(b_rows), "col_id", "left")
        .select("row_id", "value", F.posexplode(row_weights).alias("place", "weight"))
        .select(
            "row_id", F.lit(col_ids)[F.col("place")], F.col("value") * F.col("weight")
        )
    )
    return matrix_add(partial_products.toDF(*CELL))


def column_similarity(matrix: DataFrame) -> DataFrame:
    """Compute ``dot`` and ``cosine`` for all column pairs ``col_a <= col_b`` that share a row.

    This is the sparse product ``matrix.T @ matrix``, so only cells in the same row are joined, and
    long rows are salted like any hot key. The cosine is null if either column has zero norm.

    Pairs can far outnumber cells, so norms are joined to the cells and pairs are shuffled once.
    """
    cells = checkpoint(matrix_add(matrix)).dropna(subset=COORDINATES)
    col_id, value = F.col("col_id"), F.col("value")
    diagonal = checkpoint(
        matrix_add(cells.select(col_id, col_id, value * value).toDF(*CELL))
    )
    norm = F.sqrt(value)
    cells_with_norms = join_per_key(
        cells, diagonal.select(col_id, norm.alias("length")), "col_id"
    )
    terms = _compute_similarity_terms(
        cells_with_norms, checkpoint(group_count(cells, "row_id"))
    )
    terms = terms.withColumn("scale", F.col("length_a") * F.col("length_b"))
    upper_triangle = matrix_add(
        terms.filter(F.col("row_id") < col_id), carried=["scale"]
    )
    pairs = upper_triangle.unionByName(diagonal.withColumn("scale", norm * norm))
    return pairs.select(*CELL, F.try_divide(value, "scale")).toDF(
        "col_a", "col_b", "dot", "cosine"
    )


def profile_matrices(matrices: DataFrame, by: str) -> DataFrame:
    """Report the shape, density, duplicate cells and explicit zeros of each ``by`` group."""
    cells = matrices.groupBy(by, *COORDINATES).agg(
        F.count("*").alias("n_records"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"),
    )
    stats = cells.groupBy(by).agg(
        (F.max("row_id") + 1).alias("n_rows"),
        (F.max("col_id") + 1).alias("n_cols"),
        F.count("*").alias("n_cells"),
        F.count_if(F.col("n_records") > 1).alias("n_repeated"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
    )
    dense_size = F.col("n_rows").cast("double") * F.col("n_cols")
    density = F.when(F.least("n_rows", "n_cols") > 0, F.col("n_cells") / dense_size)
    return stats.withColumn("density", density)


def power_iteration(matrix: DataFrame, iterations: int) -> DataFrame:
    """Estimate the dominant eigenvector of ``abs(matrix)`` as ``(idx, weight)`` rows.

    A vector of ones is multiplied ``iterations`` times and normalised to a maximum of 1. The matrix
    is salted and partitioned once; each iteration shuffles only the vector and partial sums.
    """
    require_positive(iterations, "iterations")
    cells = checkpoint(
        matrix_add(matrix).withColumn("value", F.abs(F.col("value").cast("double")))
    )
    indices = checkpoint(
        cells.select(F.explode(F.array(COORDINATES)).alias("col_id")).distinct()
    )
    hot_keys = find_hot_keys(cells, indices, ["col_id"])
    join_keys = hot_keys.salted_on
    salted_cells = (
        hot_keys.salt(cells, "left")
        .repartition(*join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )
    vector = indices.withColumn("weight", F.lit(1.0))
    try:
        for iteration in range(1, iterations + 1):
            vector = (
                salted_cells.join(hot_keys.salt(vector, "right"), join_keys)
                .groupBy(F.col("row_id").alias("col_id"))
                .agg(F.sum(F.col("value") * F.col("weight")).alias("weight"))
            )
            if iteration % PRODUCTS_PER_RESCALE == 0 or iteration == iterations:
                vector = checkpoint(vector)
                max_weight = vector.agg(F.max("weight")).first()[0]
                vector = vector.withColumn(
                    "weight", F.col("weight") / (max_weight or 1.0)
                )
    finally:
        salted_cells.unpersist()
    return (
        indices.join(vector, "col_id", "left")
        .fillna(0.0, "weight")
        .toDF("idx", "weight")
    )


def _prepare_operands(
    a: DataFrame, b: DataFrame, carried: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Rename both operands' columns so that their shared index is the join key ``inner``."""
    return (
        a.select(*CELL, *carried).toDF(
            "row_id", "inner", "left", *_add_side_suffixes(carried, "a")
        ),
        b.select(*CELL, *carried).toDF(
            "inner", "col_id", "right", *_add_side_suffixes(carried, "b")
        ),
    )


def _add_side_suffixes(names: Sequence[str], *sides: str) -> list[str]:
    return [f"{name}_{side}" for side in sides for name in names]


def _join_partial_products(
    a: DataFrame, b: DataFrame, hot_keys: HotKeys, carried: Sequence[str] = ()
) -> DataFrame:
    pairs = hot_keys.join(*_prepare_operands(a, b, carried))
    product = F.col("left") * F.col("right")
    return pairs.select(
        *COORDINATES, product.alias("value"), *_add_side_suffixes(carried, "a", "b")
    )


def _compute_similarity_terms(cells: DataFrame, row_sizes: DataFrame) -> DataFrame:
    """Return the partial products of ``cells.T @ cells``, with both columns' norms (``length``).

    Parallelism is based on the join's output size. Spark would base it on the much smaller input.
    """
    spark = cells.sparkSession
    counts = row_sizes.select("row_id", "n", "n").toDF("inner", "n_left", "n_right")
    n_tasks = estimate_scan_tasks(
        spark, int(_count_partial_products(counts)) * SIMILARITY_TERM_BYTES
    )
    hot_keys = find_hot_keys(
        *_prepare_operands(transpose(cells), cells), ["inner"], "inner", counts
    )
    if hot_keys.grids is None:
        # Without salting, both sides of the join reuse the same shuffle.
        cells = cells.repartition(n_tasks, "row_id")
    # A salted join reads its partition count from the session config.
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": max(n_tasks, get_shuffle_partitions(spark))},
    ):
        return compute_partial_products(
            transpose(cells, ["length"]), cells, hot_keys, ["length"]
        )


def _count_partial_products(counts: DataFrame) -> float:
    return (
        counts.agg(F.sum(F.col("n_left").cast("double") * F.col("n_right"))).first()[0]
        or 0.0
    )


def _split_into_tiles(matrix: DataFrame, side: int) -> DataFrame:
    """Group cells into tiles of at most ``side**2`` cells, keyed by their top-left coordinates."""
    row_offset, col_offset = (F.pmod(name, F.lit(side)) for name in COORDINATES)
    cell = F.struct(
        (row_offset * side + col_offset).cast("int").alias("places"),
        F.col("value").alias("values"),
    )
    tiles = matrix_add(matrix).groupBy(
        F.col("row_id") - row_offset, F.col("col_id") - col_offset
    )
    tiles = tiles.agg(F.collect_list(cell)).toDF(*CELL)
    tile_fields = (F.col("value")[name].alias(name) for name in ("places", "values"))
    return checkpoint(tiles.withColumn("value", F.struct(*tile_fields)))


def _multiply_tiled(a: DataFrame, b: DataFrame, side: int) -> DataFrame:
    pairs = join_inner(*_prepare_operands(a, b), "inner")
    products = pairs.mapInArrow(partial(multiply_tiles, side), TILE_SCHEMA)
    products_by_tile = products.repartition(*COORDINATES).sortWithinPartitions(
        COORDINATES
    )
    return products_by_tile.mapInArrow(partial(add_tiles, side), CELL_SCHEMA)


def _densify_if_small(matrix: DataFrame) -> tuple[DataFrame, np.ndarray] | None:
    """Return dense ``(col_id, weights)`` rows and the column ids, or ``None`` if too large.

    The row index is named ``col_id`` to match the left operand's join key.
    """
    cells = collect_bounded(matrix_add(matrix), SMALL_GRID_CELLS)
    if cells is None:
        return None
    (row_ids, row_indices), (col_ids, col_indices) = (
        np.unique_inverse(cells[name]) for name in COORDINATES
    )
    if len(row_ids) * len(col_ids) > SMALL_GRID_CELLS or len(col_ids) > GRID_BAND_WIDTH:
        return None
    dense = np.zeros((len(row_ids), len(col_ids)), np.int64)
    dense[row_indices, col_indices] = cells["value"]
    table = pa.table(
        {"col_id": row_ids, "weights": pa.array(list(dense), pa.list_(pa.int64()))}
    )
    return matrix.sparkSession.createDataFrame(table), col_ids


def _build_zero_matrix(a: DataFrame, b: DataFrame) -> DataFrame:
    """Build a matrix with an explicit zero for every row of ``a`` and column of ``b``."""
    rows = a.select("row_id").distinct()
    columns = checkpoint(b.select("col_id").distinct())
    n_bands = math.ceil(columns.count() / GRID_BAND_WIDTH)
    columns = columns.withColumn("band", F.pmod(F.hash("col_id"), F.lit(n_bands)))
    rows = rows.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
    return join_inner(rows, columns, "band").select(
        *COORDINATES, F.lit(0).alias("value")
    )
