"""Read unstructured text as passages with columns ``(file_id, file_name, start, text)``.

A passage is a chunk of complete lines, including terminators, starting at byte offset ``start``.
Text operators work on passages rather than files, so a large file can be processed in parallel.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.strings import LINE_END_PATTERN
from linemill.kernels import offsets
from linemill.kernels.ranges import join_lines, read_ranges, without_lz4_frames
from linemill.operators.joins import join_per_key
from linemill.plans.sizing import estimate_scan_tasks, repartition_for_parallelism
from linemill.sources.text import Source, input_base_name, get_source_paths

PASSAGE_SIZE = 128 * 1024

# Using several byte ranges per task reduces skew from hash partitioning.
RANGES_PER_TASK = 16

# Compression codec by file extension.
CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
    "zst": "zstd",
    "zstd": "zstd",
}
# Hadoop (and therefore Spark) writes these in its own block format, which Arrow cannot read.
HADOOP_CODECS = ("lz4", "snappy")


def read_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Read passages of about ``PASSAGE_SIZE`` characters from text files or a table of whole files.

    The table must have the columns ``file_id``, ``file_name`` and ``body``. For text files,
    ``file_id`` is the full path.
    """
    if isinstance(source, DataFrame):
        return cut_passages(source)
    return read_files(list_files(spark, source))


def read_lines_with_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines with their byte offsets as ``(file_id, file_name, line_offset, line)``."""
    return explode_lines_with_offsets(read_passages(spark, source))


def explode_lines_with_offsets(passages: DataFrame) -> DataFrame:
    """Explode passages into one row per line, with its ``line_offset``."""
    return map_passages(
        passages, offsets.locate_lines, "line_offset bigint, line string"
    )


def map_passages(passages: DataFrame, kernel: Callable, added_ddl: str) -> DataFrame:
    """Apply an offsets kernel, replacing ``start`` and ``text`` with the ``added_ddl`` columns."""
    passthrough_ddl = passages.drop("start", "text").schema.toDDL()
    return passages.mapInArrow(
        kernel, f"{passthrough_ddl}, {added_ddl}" if passthrough_ddl else added_ddl
    )


def cut_passages(files: DataFrame) -> DataFrame:
    """Split each ``body`` at the first line terminator after every ``PASSAGE_SIZE`` characters."""
    body = F.col("body")
    pattern = rf"(?s).{{1,{PASSAGE_SIZE}}}+[^\r\n]*+{LINE_END_PATTERN}?"
    chunks = F.when(F.octet_length(body) <= PASSAGE_SIZE, F.array(body)).otherwise(
        F.regexp_extract_all(body, F.lit(pattern), 0)
    )
    chunk_sizes = F.transform("_texts", lambda text: F.octet_length(text))
    passages = F.transform(
        "_texts",
        lambda text, index: F.struct(
            F.aggregate(
                F.slice(chunk_sizes, 1, index),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("start"),
            text.alias("text"),
        ),
    )
    chunked_df = files.filter(body != "").withColumn("_texts", chunks)
    return repartition_for_parallelism(
        chunked_df.select("file_id", "file_name", F.inline(passages)),
        "file_id",
        "start",
    )


def list_files(spark: SparkSession, source: Source) -> DataFrame:
    """List non-empty files as ``(file_id, file_name, uri, length, modified_at)``."""
    return select_file_metadata(
        spark.read.format("binaryFile").load(get_source_paths(source))
    )


def select_file_metadata(binary_files: DataFrame) -> DataFrame:
    """Select the ``list_files`` columns from a batch or stream without reading file contents."""
    return binary_files.select(
        F.col("_metadata.file_path").alias("file_id"),
        input_base_name().alias("file_name"),
        F.col("_metadata.file_path").alias("uri"),
        "length",
        F.col("modificationTime").alias("modified_at"),
    )


def compression_codec() -> Column:
    """Infer the compression codec from the ``file_name`` extension, or null if none matches."""
    extension = F.lower(F.regexp_extract("file_name", r"\.(\w+)\z", 1))
    return F.create_map(*(F.lit(name) for pair in CODECS.items() for name in pair))[
        extension
    ]


def read_files(files: DataFrame) -> DataFrame:
    """Read the files returned by ``list_files`` into passages in a single pass.

    Only byte-range metadata is shuffled, never text. A compressed file is read as a single range,
    and its offsets refer to uncompressed bytes.

    Hadoop-format Snappy and LZ4 files fall back to Spark's text source, which drops a leading byte
    order mark, buffers all text between two line feeds in memory, and may silently stop early on a
    truncated file. Passages from these files always end in a line feed.
    """
    has_hadoop_codec = compression_codec().isin(*HADOOP_CODECS)
    n_bytes, n_hadoop_files = files.agg(
        F.sum("length"), F.count_if(has_hadoop_codec)
    ).first()
    if n_hadoop_files == 0:
        return _read_byte_ranges(files, n_bytes or 1)
    candidates = files.filter(has_hadoop_codec).select(
        "uri", compression_codec().alias("codec")
    )
    # Collects one URI per file; Spark's text source would list them on the driver anyway.
    hadoop_uris = (
        candidates.mapInArrow(without_lz4_frames, candidates.schema)
        .select("uri")
        .distinct()
        .toArrow()
    )
    other_files = files.join(
        files.sparkSession.createDataFrame(hadoop_uris), "uri", "left_anti"
    )
    passages = _read_byte_ranges(other_files, n_bytes)
    return (
        passages.union(_read_compressed_files(files, hadoop_uris["uri"].to_pylist()))
        if hadoop_uris
        else passages
    )


def _read_compressed_files(files: DataFrame, uris: list[str]) -> DataFrame:
    """Read the given compressed files into passages. Each file is read sequentially by one task."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    lines = files.sparkSession.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("line"),
    )
    schema = "file bigint, start bigint, text binary"
    passages = lines.mapInArrow(partial(join_lines, PASSAGE_SIZE), schema)
    file_lookup = files.select(F.xxhash64("uri").alias("file"), "file_id", "file_name")
    joined_df = join_per_key(passages, file_lookup, "file")
    return joined_df.select(
        "file_id", "file_name", "start", F.col("text").cast("string")
    )


def _read_byte_ranges(files: DataFrame, n_bytes: int) -> DataFrame:
    n_tasks = estimate_scan_tasks(files.sparkSession, n_bytes)
    range_bytes = math.ceil(n_bytes / (n_tasks * RANGES_PER_TASK))
    max_start_offset = F.when(F.isnull("codec"), F.col("length") - 1).otherwise(0)
    ranges = (
        files.select(
            "file_id", "file_name", "uri", "length", compression_codec().alias("codec")
        )
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), max_start_offset, F.lit(range_bytes))),
        )
        .withColumn("end", F.col("first") + range_bytes)
        .repartition(n_tasks, "uri", "first")
    )
    schema = f"{files.select('file_id', 'file_name').schema.toDDL()}, start bigint, text binary"
    passages = ranges.mapInArrow(partial(read_ranges, PASSAGE_SIZE), schema)
    return passages.withColumn("text", F.col("text").cast("string"))
