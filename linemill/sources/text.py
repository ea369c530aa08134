"""Read text files as ``(line_id, file_name, line)`` rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A job's input: one or more text file or folder paths, or a DataFrame that already holds the text.
Source = str | Sequence[str] | DataFrame


def get_source_paths(*sources: Source) -> list[str]:
    """Return the file and folder paths in ``sources``, skipping DataFrames."""
    paths: list[str] = []
    for source in sources:
        if not isinstance(source, DataFrame):
            paths += [source] if isinstance(source, str) else source
    return paths


def input_base_name() -> Column:
    """Return the base name of each row's input file, with Spark's URL encoding decoded."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def read_lines(
    spark: SparkSession, source: Source, files: Column | None = None
) -> DataFrame:
    """Read one row per line, with ``line_id`` increasing in input order.

    For text files the id is a struct that sorts by path and then by position in the file; it costs
    nothing when unused. ``files`` is a predicate on ``file_name``: files that do not match are
    never opened.
    """
    if isinstance(source, DataFrame):
        return source if files is None else source.filter(files)
    lines = spark.read.text(get_source_paths(source)).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        input_base_name().alias("file_name"),
        F.col("value").alias("line"),
    )
    if files is not None:
        lines = lines.filter(files)
    line_id = F.struct(
        "file_path", "file_block_start", F.monotonically_increasing_id().alias("no")
    )
    return lines.select(line_id.alias("line_id"), "file_name", "line")


def read_tagged(
    spark: SparkSession,
    source: Source,
    rules: Mapping[str, Column],
    default: str | None = None,
) -> DataFrame:
    """Read lines and tag each with a ``relation`` derived from its file name.

    ``rules`` maps each relation to a predicate on ``file_name``, and the first match wins.
    Unmatched files are tagged ``default``, or skipped if there is no default.
    """
    tags = (F.when(condition, relation) for relation, condition in rules.items())
    relation = F.coalesce(*tags, F.lit(default).cast("string"))
    lines = read_lines(spark, source, files=relation.isNotNull())
    return lines.select(relation.alias("relation"), *lines.columns)
