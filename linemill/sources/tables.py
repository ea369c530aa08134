"""Raw text ingested into Parquet, with one table per input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Explicit schemas avoid running a schema inference job for every query.
SCHEMAS = {
    "trip_lines": f"{_LINES_SCHEMA}, received_at timestamp_ntz",
    "movie_lines": _LINES_SCHEMA,
    "video_lines": _LINES_SCHEMA,
    "employee_lines": _LINES_SCHEMA,
    "relation_lines": _LINES_SCHEMA,
    "dictionary_lines": _LINES_SCHEMA,
    "matrix_lines": _LINES_SCHEMA,
    "dense_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "corpus_files": "file_id bigint, file_name string, body string",
    "start_centres": "centre_set string, cluster_id bigint, x double, y double",
    "search_phrases": "search_id bigint, phrase string",
}


def table_path(folder: str, name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``folder``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
