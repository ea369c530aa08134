"""Shared test helpers."""

from __future__ import annotations

import inspect
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.operators import blocks, factorization, index, matrix, sketches
from linemill.plans import skew
from linemill.queries import all_queries
from linemill.session import settings
from linemill.sources import filesystem, passages, stored
from linemill.streaming import pairs

SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}

QUERIES = all_queries()
SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the statement's result in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(statement)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has the expected rows in any order, within float tolerance."""
    actual = sorted(rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def frame(spark: SparkSession, schema: str, values) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(
    spark: SparkSession, lines, file_name: str = "input.txt"
) -> DataFrame:
    """Create a DataFrame of text lines with ``line_id`` starting at 1."""
    records = [
        (line_id, file_name, line) for line_id, line in enumerate(lines, start=1)
    ]
    return frame(spark, "line_id bigint, file_name string, line string", records)


def write_files(folder: Path, files: Mapping[str, str | list[str]]) -> str:
    """Write each string or list of lines to its named file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        text = (
            content
            if isinstance(content, str)
            else "".join(f"{line}\n" for line in content)
        )
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    text = b"".join(part.read_bytes() for part in sorted(Path(folder).glob("part-*")))
    return text.decode().split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows as they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    tracker = context.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    store = scala_context.statusStore()
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


@contextmanager
def stopping_before_publish() -> Iterator[None]:
    """Inject a failure between writing and publishing data, and assert that the block raises it."""
    with mock.patch.object(filesystem, "publish_text", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-input code paths."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": 8192,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SHARD_ROWS", 4)
        patch.setattr(passages, "PASSAGE_SIZE", 40)
        patch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
        patch.setattr(pairs, "FLOOD_ROWS", 2)
        patch.setattr(matrix, "GRID_BAND_WIDTH", 3)
        patch.setattr(blocks, "MAX_COLLECTED_SLOTS", 0)
        patch.setattr(factorization, "MAX_NARROW_COLUMNS", 2)
        patch.setattr(index, "MAX_PUSHED_WORDS", 2)
        patch.setattr(sketches, "SKETCHES_PER_MERGE", 1)
        yield
