"""Queries over ``matrix_lines`` and ``dense_lines``, where each file name identifies a matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import matrices
from linemill.operators import factorization, matrix, ordering, relational
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import MATRIX
from linemill.sources.records import parse_records
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_RECORDS = sql.valid(sql.MATRIX_LINES)


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "matrix_lines")


def _load_records(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(_load_lines(spark, tables), MATRIX)


def _load_matrices(spark: SparkSession, tables: str, *letters: str) -> list[DataFrame]:
    lines = _load_lines(spark, tables)
    return [
        matrices.read_matrix(spark, lines, f"matrix_{letter}.txt") for letter in letters
    ]


def _matrices_sql(*letters: str) -> str:
    file_names = ", ".join(f"'matrix_{letter}.txt'" for letter in letters)
    return f"SELECT row_id, col_id, value FROM {_RECORDS} WHERE file_name IN ({file_names})"


def _sum_sql(*subqueries: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT row_id, col_id, value FROM ({subquery})" for subquery in subqueries
    )
    return f"SELECT row_id, col_id, sum(value)::BIGINT AS value FROM ({union_sql}) GROUP BY ALL"


def _product_sql(a: str, b: str) -> str:
    return f"""
    SELECT a.row_id, b.col_id, sum(a.value::HUGEINT * b.value)::BIGINT AS value
    FROM ({a}) a JOIN ({b}) b ON a.col_id = b.row_id
    GROUP BY ALL"""


def union_all(spark: SparkSession, tables: str) -> DataFrame:
    """Union the records of matrices A and B, keeping duplicates."""
    return relational.union_all(*_load_matrices(spark, tables, "a", "b"))


UNION_ALL_SQL = _matrices_sql("a", "b")


def secondary_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Group records by matrix and sort each group in row-major order."""
    return ordering.secondary_sort(
        _load_records(spark, tables), ["file_name"], matrix.COORDINATES
    )


SECONDARY_SORT_SQL = f"""
SELECT line_id, file_name, row_id, col_id, value FROM {_RECORDS}
ORDER BY file_name, row_id, col_id"""


def matrix_add(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``A + B + C``."""
    return matrix.matrix_add(*_load_matrices(spark, tables, "a", "b", "c"))


MATRIX_ADD_SQL = _sum_sql(_matrices_sql("a", "b", "c"))


def matrix_add_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Sum all matrices, regardless of file name or shape."""
    return matrices.run_matrix_add_folder(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "sum")
    )


MATRIX_ADD_FOLDER_SQL = _sum_sql(_RECORDS)


def stream_matrix_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming sum over the cells of all matrices and return the stored result."""
    cells = parse_records(replay_table(spark, tables, "matrix_lines"), MATRIX)
    return matrices.keep_sum(cells, new_scratch_path(spark, "sum")).catch_up()


STREAM_MATRIX_SUM_SQL = MATRIX_ADD_FOLDER_SQL


def matrix_add_pair(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``A + B`` using only single-space-delimited lines."""
    a, b = (
        _load_lines(spark, tables).filter(F.col("file_name") == file_name)
        for file_name in (matrices.LEFT_MATRIX_FILE, matrices.RIGHT_MATRIX_FILE)
    )
    return matrices.run_matrix_add_pair(spark, a, b, new_scratch_path(spark, "sum"))


_SINGLE_SPACED_LINES = sql.classify_lines_sql(
    "matrix_lines WHERE file_name IN ('matrix_a.txt', 'matrix_b.txt')",
    sql.fields("line", " "),
    3,
    sql.MATRIX_COLUMNS,
    "row_id, col_id, value",
)
MATRIX_ADD_PAIR_SQL = _sum_sql(sql.valid(_SINGLE_SPACED_LINES))


def matrix_multiply(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the matrix product ``A @ B``."""
    return matrices.run_matrix_multiply(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "product")
    )


MATRIX_MULTIPLY_SQL = _product_sql(_matrices_sql("a"), _matrices_sql("b"))


def matrix_multiply_add(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``A @ B + C``."""
    return matrix.multiply_add(*_load_matrices(spark, tables, "a", "b", "c"))


MATRIX_MULTIPLY_ADD_SQL = _sum_sql(MATRIX_MULTIPLY_SQL, _matrices_sql("c"))


def matrix_chain_product(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``A @ B @ C``."""
    return matrix.chain_product(*_load_matrices(spark, tables, "a", "b", "c"))


MATRIX_CHAIN_PRODUCT_SQL = _product_sql(MATRIX_MULTIPLY_SQL, _matrices_sql("c"))


def matrix_multiply_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Multiply the measurements D by the weights W, returning a dense result that includes zeros."""
    return matrix.multiply_dense(*_load_matrices(spark, tables, "d", "w"))


MATRIX_MULTIPLY_DENSE_SQL = _sum_sql(
    _product_sql(_matrices_sql("d"), _matrices_sql("w")),
    f"""SELECT row_id, unnest((SELECT list(DISTINCT col_id) FROM ({_matrices_sql("w")}))) AS col_id,
               0 AS value
        FROM ({_matrices_sql("d")})""",
)


def matrix_gram_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Gram matrix ``D.T @ D`` of the dense measurements D."""
    return matrix.gram_tiled(*_load_matrices(spark, tables, "d"))


MATRIX_GRAM_DENSE_SQL = _product_sql(
    f"SELECT col_id AS row_id, row_id AS col_id, value FROM ({_matrices_sql('d')})",
    _matrices_sql("d"),
)


def matrix_cross_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ``E.T @ F``, the dot products between the sensor columns of dense E and F."""
    lines = load_table(spark, tables, "dense_lines")
    e, f = (
        matrices.read_matrix(spark, lines, f"matrix_{letter}.txt") for letter in "ef"
    )
    return matrix.multiply_tiled(matrix.transpose(e), f)


_DENSE_RECORDS = sql.valid(sql.DENSE_LINES)
MATRIX_CROSS_DENSE_SQL = _product_sql(
    f"""SELECT col_id AS row_id, row_id AS col_id, value FROM {_DENSE_RECORDS}
        WHERE file_name = 'matrix_e.txt'""",
    f"SELECT * FROM {_DENSE_RECORDS} WHERE file_name = 'matrix_f.txt'",
)


def matrix_product_update(spark: SparkSession, tables: str) -> DataFrame:
    """Store ``A @ B``, then update it incrementally with the changes to A in ``delta_`` files."""
    a, b = _load_matrices(spark, tables, "a", "b")
    product = matrices.IncrementalMatrixProduct(new_scratch_path(spark, "product"), b)
    product.start(a)
    product.correct(
        _load_records(spark, tables).filter(F.col("file_name").startswith("delta_"))
    )
    return product.read()


MATRIX_PRODUCT_UPDATE_SQL = _product_sql(
    _sum_sql(
        _matrices_sql("a"),
        f"SELECT * FROM {_RECORDS} WHERE starts_with(file_name, 'delta_')",
    ),
    _matrices_sql("b"),
)


def matrix_column_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dot product and cosine similarity for column pairs of A that share a row."""
    return matrix.column_similarity(*_load_matrices(spark, tables, "a"))


MATRIX_COLUMN_SIMILARITY_SQL = f"""
WITH cells AS (
    SELECT *, sqrt(sum(value::HUGEINT * value) OVER (PARTITION BY col_id)) AS length
    FROM ({_sum_sql(_matrices_sql("a"))}))
SELECT a.col_id AS col_a, b.col_id AS col_b, sum(a.value::HUGEINT * b.value)::BIGINT AS dot,
       dot / nullif(max(a.length * b.length), 0) AS cosine
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.col_id <= b.col_id
GROUP BY col_a, col_b"""


def matrix_shape_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the shape, density, duplicate cells and explicit zeros of each matrix file."""
    return matrix.profile_matrices(_load_records(spark, tables), by="file_name")


MATRIX_SHAPE_REPORT_SQL = f"""
SELECT file_name, max(row_id) + 1 AS n_rows, max(col_id) + 1 AS n_cols, count(*) AS n_cells,
       count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (total = 0) AS n_zero,
       CASE WHEN n_rows > 0 AND n_cols > 0 THEN n_cells / n_rows / n_cols END AS density
FROM (SELECT file_name, row_id, col_id, count(*) AS n, sum(value) AS total
      FROM {_RECORDS} GROUP BY ALL)
GROUP BY file_name"""


def matrix_power_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the dominant eigenvector of ``abs(A)`` with ten power iterations."""
    return matrix.power_iteration(*_load_matrices(spark, tables, "a"), iterations=10)


_POWER_STEPS = ", ".join(
    f"""v{step} AS MATERIALIZED (
        SELECT idx, coalesce(total / nullif(max(total) OVER (), 0), 0) AS weight
        FROM (SELECT row_id AS idx, sum(abs(value::DOUBLE) * weight) AS total
              FROM cells JOIN v{step - 1} ON col_id = idx GROUP BY row_id))"""
    for step in range(1, 11)
)
MATRIX_POWER_ITERATION_SQL = f"""
WITH cells AS MATERIALIZED ({_sum_sql(_matrices_sql("a"))}),
v0 AS (SELECT DISTINCT unnest([row_id, col_id]) AS idx, 1::DOUBLE AS weight FROM cells),
{_POWER_STEPS}
SELECT idx, coalesce(v10.weight, 0) AS weight FROM v0 LEFT JOIN v10 USING (idx)"""


def matrix_low_rank_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the row and column factors of a rank-4 approximation of D."""
    return factorization.compute_low_rank_factors(
        *_load_matrices(spark, tables, "d"), rank=4
    )
