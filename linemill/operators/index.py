"""Build, format and incrementally update a positional inverted index over passages.

The corpus is read once and split into partial posting lists ``(word, file_name, offsets)``, called
``pieces`` in this API. Each covers one word in one passage, so its size is bounded regardless of
file size or word frequency.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.kernels.offsets import list_offsets, locate_words
from linemill.kernels.postings import join_lines
from linemill.operators.aggregates import group_count
from linemill.operators.joins import join_per_key, join_inner, latest_per_key
from linemill.plans.bitmap import split_by_key_bitmap
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import (
    collect_bounded,
    fits_broadcast,
    get_max_partition_bytes,
    estimate_parallelism,
)
from linemill.session import settings
from linemill.sources.passages import cut_passages, list_files, map_passages, read_files
from linemill.sources.stored import StoredTable
from linemill.sources.text import Source

OffsetMode = Literal["nominal", "bytes"]

POSTINGS_PER_LINE = 100_000
# Range partitioning balances row counts, not bytes, so cap postings to keep row sizes similar.
POSTINGS_PER_ROW = 32
# Maximum number of lookup words pushed down as a scan filter; more would hit most pages anyway.
MAX_PUSHED_WORDS = 10_000
# Each task sorts all the postings it writes, and in memory they can exceed ten times their input
# size. These are the approximate per-task limits on new text and on stored index data.
TASK_TEXT_BYTES = 8 * 1024**2
TASK_STORED_BYTES = 16 * 1024**2


def token_offsets(passages: DataFrame) -> DataFrame:
    """Tokenise passages into one row per ``word``, with ``byte_offset`` and ``nominal_offset``.

    ``byte_offset`` is the word's actual position in its file. ``nominal_offset`` is the line's
    start offset plus the UTF-16 length + 1 of each preceding word on the line. The two are equal
    for single-spaced, unindented ASCII.
    """
    added_schema = "byte_offset bigint, word string, nominal_offset bigint"
    return map_passages(passages, locate_words, added_schema)


def validate_offset_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not a valid ``OffsetMode``."""
    if mode not in ("nominal", "bytes"):
        raise ValueError(f"mode must be 'nominal' or 'bytes', not {mode!r}")


def build_partial_postings(
    passages: DataFrame,
    mode: OffsetMode = "nominal",
    by: Sequence[str] = ("file_name", "file_id"),
) -> DataFrame:
    """Build partial posting lists ``(*by, word, offsets)`` for each passage, without a shuffle."""
    validate_offset_mode(mode)
    kernel = partial(
        list_offsets, "nominal_offset" if mode == "nominal" else "byte_offset"
    )
    added_schema = "word string, offsets array<bigint>"
    return map_passages(passages.select(*by, "start", "text"), kernel, added_schema)


def inverted_index(passages: DataFrame, mode: OffsetMode = "nominal") -> DataFrame:
    """Return the occurrence count ``n`` and the ``offsets`` for each word and file name."""
    return merge_partial_postings(
        build_partial_postings(passages, mode, by=["file_name"])
    )


def merge_partial_postings(
    pieces: DataFrame, passage_counts: DataFrame | None = None
) -> DataFrame:
    """Merge partial posting lists into ``inverted_index`` rows.

    List length is bounded by file size, not corpus size. ``passage_counts`` maps each
    ``file_name`` to its passage count ``n``, or null if unknown. Posting lists of single-passage
    files are already complete and skip the shuffle.
    """
    pieces = pieces.select("word", "file_name", "offsets")
    if passage_counts is None:
        merged = _collect_offsets(pieces)
    else:
        # Rows with a null file name must be merged too, so key on the hash, which is never null.
        key = F.xxhash64("file_name").alias("key")
        multi_passage_keys = passage_counts.filter(
            F.isnull("n") | (F.col("n") > 1)
        ).select(key)
        partial_lists, complete_lists = split_by_key_bitmap(
            pieces.select("*", key), multi_passage_keys, "key"
        )
        merged = _collect_offsets(partial_lists).unionByName(complete_lists.drop("key"))
    offsets = F.sort_array("offsets").alias("offsets")
    return merged.select("word", "file_name", _posting_count().alias("n"), offsets)


def format_index_lines(
    pieces: DataFrame, separator: str = ":", per_line: int = POSTINGS_PER_LINE
) -> DataFrame:
    """Format the index as ``(word, n, postings)`` rows, sorted by word, file and offset.

    Each occurrence is written as ``"file:offset "``. A word with up to ``per_line`` occurrences
    has one row. Longer lists are split into rows of at most that size and may span partitions,
    which spreads frequent words across tasks. ``pieces`` is scanned several times, so it should be
    materialised first.
    """
    per_row = min(per_line, POSTINGS_PER_ROW)
    word_counts = pieces.groupBy("word").agg(F.sum(_posting_count()).alias("total"))
    sort_keys = F.col("file_name"), F.col("file_id"), F.col("offsets")[0]
    # A partition boundary may split a long posting list, but never a short one.
    long_list_keys = (F.when(F.isnotnull("total"), key) for key in sort_keys)
    prefix = F.concat("file_name", F.lit(separator))
    offset_strings = F.col("offsets").cast("array<string>")
    joined_offsets = F.call_function(
        "concat_ws", F.concat(F.lit(" "), prefix), offset_strings
    )
    sorted_postings = (
        join_per_key(pieces, word_counts.filter(F.col("total") > per_line), "word")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("offsets"), F.lit(per_row)))
        )
        .withColumn("offsets", F.slice("offsets", F.col("first"), per_row))
        .repartitionByRange("word", *long_list_keys)
        .sortWithinPartitions("word", *sort_keys)
        .select("word", _posting_count(), F.concat(prefix, joined_offsets, F.lit(" ")))
        .toDF("word", "n", "postings")
    )
    return sorted_postings.mapInArrow(
        partial(join_lines, per_line), sorted_postings.schema
    )


class FileVersions:
    """Resolves the latest version of each file in a text directory or a table of whole files.

    In a table, a greater ``file_id`` means a newer version. In a directory, ``file_id`` is the
    file's modification time, and empty files are ignored.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        if isinstance(source, DataFrame):
            self._files, self._read = source, cut_passages
        else:
            listing = list_files(spark, source).withColumn(
                "file_id", F.unix_micros("modified_at")
            )
            listing = listing.withColumn("recency", F.struct("file_id", "uri"))
            self._files = checkpoint(latest_per_key(listing, "file_name", "recency"))
            self._read = read_files

    def latest(self) -> DataFrame:
        """Return the latest ``(file_name, file_id)`` per file, without reading file contents."""
        return self._files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))

    def passages(self, versions: DataFrame) -> DataFrame:
        """Read passages for only the given materialised ``(file_name, file_id)`` rows."""
        versions = versions.select("file_name", "file_id")
        versions = F.broadcast(versions) if fits_broadcast(versions) else versions
        return self._read(self._files.join(versions, versions.columns, "semi"))


class StoredIndex:
    """A persistent, incrementally updated inverted index of the latest version of each file.

    It stores partial posting lists with their lengths, sorted by word within each file. Each
    version also has one header row, whose ``n`` is its passage count. The header prevents an older
    version from being reindexed, even if the latest version contains no words.
    """

    _SCHEMA = (
        "word string, file_name string, file_id bigint, n bigint, offsets array<bigint>, "
        "header boolean"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(
            spark, path, self._SCHEMA, _drop_superseded_versions, ["word"]
        )

    def read(self) -> DataFrame:
        """Return ``(word, file_name, offsets)`` as of the last completed update."""
        rows = self._table.read()
        return merge_partial_postings(
            rows.filter(~F.col("header")), rows.filter("header")
        ).drop("n")

    def look_up(self, words: DataFrame) -> DataFrame:
        """Return partial posting lists ``(word, file_name, n, offsets)`` for each ``word``."""
        words = words.select("word").dropna().distinct()
        postings = self._table.read().drop("file_id", "header")
        collected_words = collect_bounded(words, MAX_PUSHED_WORDS)
        if collected_words is None:
            return join_inner(postings, words, "word")
        return postings.filter(F.col("word").isin(collected_words["word"].to_pylist()))

    def update(self, source: Source) -> None:
        """Index the files in ``source`` that are new or newer than their stored version.

        No other files are opened. Reprocessing the same version is a no-op.
        """
        spark = self._table.spark
        files = FileVersions(spark, source)
        headers = self._table.read().filter("header")
        new_versions = checkpoint(
            files.latest()
            .join(
                headers.select("file_name", F.col("file_id").alias("old")),
                "file_name",
                "left",
            )
            .filter(F.isnull("old") | (F.col("file_id") > F.col("old")))
            .select("file_name", "file_id", F.lit(True).alias("header"))
        )
        if new_versions.isEmpty():
            return
        passages = checkpoint(files.passages(new_versions))
        passage_counts = new_versions.join(
            group_count(passages, "file_name"), "file_name", "left"
        )
        new_headers = checkpoint(passage_counts.fillna(0, "n"))
        postings = build_partial_postings(_repartition_by_text_size(passages))
        postings = postings.withColumns({"n": _posting_count(), "header": F.lit(False)})
        task_bytes = min(get_max_partition_bytes(spark), TASK_STORED_BYTES)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
            self._table.merge(
                new_headers.unionByName(postings, allowMissingColumns=True)
            )


def _repartition_by_text_size(passages: DataFrame) -> DataFrame:
    """Repartition materialised passages if any partition's text exceeds ``TASK_TEXT_BYTES``."""
    sizes = passages.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("text")).alias("n")
    )
    total_bytes, max_bytes = sizes.agg(F.sum("n"), F.max("n")).first()
    if (max_bytes or 0) <= TASK_TEXT_BYTES:
        return passages
    n_tasks = max(
        math.ceil(total_bytes / TASK_TEXT_BYTES),
        estimate_parallelism(passages.sparkSession, total_bytes),
    )
    return passages.repartition(n_tasks, "file_name", "start")


def _drop_superseded_versions(rows: DataFrame) -> DataFrame:
    """Keep each file's latest version, avoiding a shuffle of postings for single-version files."""
    multi_version_files = checkpoint(
        rows.filter("header")
        .groupBy("file_name")
        .agg(F.min("file_id").alias("oldest"), F.max("file_id").alias("latest"))
        .filter(F.col("oldest") < F.col("latest"))
    )

    def filter_latest(candidates: DataFrame) -> DataFrame:
        is_latest = F.col("file_id") == F.coalesce("latest", "file_id")
        return (
            join_per_key(candidates, multi_version_files, "file_name")
            .filter(is_latest)
            .select(rows.columns)
        )

    if fits_broadcast(multi_version_files):
        return filter_latest(rows)
    # A row with a null file_id is never the latest, so drop it even if it would bypass the join.
    candidates, unaffected = split_by_key_bitmap(
        rows.dropna(subset="file_id"), multi_version_files, "file_name"
    )
    return filter_latest(candidates).unionByName(unaffected)


def _collect_offsets(pieces: DataFrame) -> DataFrame:
    offsets = F.flatten(F.collect_list("offsets")).alias("offsets")
    return (
        pieces.repartition("word", "file_name")
        .groupBy("word", "file_name")
        .agg(offsets)
    )


def _posting_count() -> Column:
    return F.size("offsets").cast("bigint")
