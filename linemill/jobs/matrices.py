"""Addition and multiplication of matrices stored as ``row column value`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.results import write_new_result, overwrite_result
from linemill.operators.incremental import make_totals_table
from linemill.operators.joins import join_per_key
from linemill.operators.matrix import (
    CELL,
    COORDINATES,
    matrix_add,
    matrix_multiply,
    multiply_tiled,
    compute_partial_products,
)
from linemill.plans.lineage import checkpoint
from linemill.sources.layouts import MATRIX, MATRIX_SINGLE_SPACED
from linemill.sources.records import parse_records, read_records
from linemill.sources.text import Source
from linemill.streaming.inputs import stream_text
from linemill.streaming.outputs import StreamJob, maintain_totals

# Base file names of the two multiplication operands.
LEFT_MATRIX_FILE = "matrix_a.txt"
RIGHT_MATRIX_FILE = "matrix_b.txt"


def run_matrix_add_folder(
    spark: SparkSession, source: Source, output: str, strict: bool = False
) -> DataFrame:
    """Sum all matrices in a directory and write the sorted cells, overwriting the output."""
    total = matrix_add(read_records(spark, source, MATRIX, strict))
    return overwrite_result(
        total, output, [source], "{row_id},{col_id}", "{value}", COORDINATES
    )


def run_matrix_add_pair(
    spark: SparkSession,
    first: Source,
    second: Source,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Add two matrices delimited by single spaces and write the sum to a new output directory."""
    a, b = (
        read_records(spark, source, MATRIX_SINGLE_SPACED, strict)
        for source in (first, second)
    )
    return write_new_result(matrix_add(a, b), output, "({row_id},{col_id},{value})")


def run_matrix_multiply(
    spark: SparkSession,
    source: Source,
    output: str,
    strict: bool = False,
    tiled: bool = False,
) -> DataFrame:
    """Multiply a folder's matrix_a.txt by its matrix_b.txt, replacing the output.

    ``tiled`` gives the same result, and much sooner if both matrices are dense.
    """
    a, b = (
        read_matrix(spark, source, name, strict)
        for name in (LEFT_MATRIX_FILE, RIGHT_MATRIX_FILE)
    )
    product = multiply_tiled(a, b) if tiled else matrix_multiply(a, b)
    return overwrite_result(
        product, output, [source], "{row_id} {col_id}", "{value}", COORDINATES
    )


def run_stream_matrix_sum(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Update the running sum in FOLDER with matrix files added since the last run."""
    return keep_sum(parse_records(stream_text(spark, inbox), MATRIX), folder).catch_up()


def read_matrix(
    spark: SparkSession, source: Source, file_name: str, strict: bool = False
) -> DataFrame:
    """Read the matrix cells from the file whose base name is exactly ``file_name``."""
    return read_records(
        spark, source, MATRIX, strict, F.col("file_name") == file_name
    ).select(CELL)


def keep_sum(cells: DataFrame, folder: str) -> StreamJob:
    """Maintain a running element-wise sum over a stream of matrix cells."""
    return maintain_totals(cells.select(CELL), COORDINATES, folder)


class IncrementalMatrixProduct:
    """Incrementally maintained product of a changing matrix ``a`` and a fixed matrix ``b``.

    Alongside the cells, the table stores one ``applied`` marker row per processed file. Cells and
    markers are therefore committed atomically, and file names are never collected to the driver.
    """

    def __init__(self, path: str, b: DataFrame) -> None:
        self._b = b
        self._table = make_totals_table(
            path, _with_null_applied(b), ["applied", *COORDINATES]
        )

    def read(self) -> DataFrame:
        """Return the product as of the last committed update."""
        return self._table.read().filter(F.isnull("applied")).select(CELL)

    def start(self, a: DataFrame) -> None:
        """Store the initial product of ``a`` and ``b``, unless it has already been stored."""
        self._table.merge(
            _with_null_applied(compute_partial_products(a, self._b)),
            {"first product": 0},
        )

    def correct(self, corrections: DataFrame) -> None:
        """Update the product with additive deltas to ``a``, applying each ``file_name`` only once.

        Since ``(a + d) b = a b + d b``, there is no need to read ``a`` again.
        """
        input_files = corrections.select(
            "file_name", F.col("file_name").alias("applied")
        ).distinct()
        applied_files = self._table.read().select("applied").dropna()
        new_files = checkpoint(input_files.join(applied_files, "applied", "anti"))
        if not new_files.isEmpty():
            cells = join_per_key(corrections, new_files, "file_name").dropna(
                subset="applied"
            )
            terms = compute_partial_products(cells, self._b)
            self._table.merge(
                terms.unionByName(new_files.select("applied"), allowMissingColumns=True)
            )


def _with_null_applied(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL, F.lit(None).cast("string").alias("applied"))
