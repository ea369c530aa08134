"""Word count and inverted index jobs for a corpus: a text directory or a table of whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.results import write_new_result, validate_output_path
from linemill.operators.aggregates import group_count
from linemill.operators.index import (
    FileVersions,
    StoredIndex,
    format_index_lines,
    build_partial_postings,
    merge_partial_postings,
    validate_offset_mode,
)
from linemill.operators.search import concordance
from linemill.operators.words import explode_lines, tokenize, word_count
from linemill.plans.lineage import checkpoint
from linemill.sources.passages import cut_passages, read_passages
from linemill.sources.sinks import write_key_values, write_table
from linemill.sources.text import Source, read_lines
from linemill.streaming.inputs import stream_text
from linemill.streaming.outputs import StreamJob, maintain_totals


def run_word_count(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Count tokens delimited by single spaces and write the counts to a new output directory."""
    return write_new_result(
        word_count(read_corpus_lines(spark, source), "line"), output, "{word} {n}"
    )


def run_inverted_index(
    spark: SparkSession,
    source: Source,
    output: str,
    separator: str = ":",
    mode: str = "nominal",
) -> DataFrame:
    """Build an inverted index of each word's files and offsets, overwriting the output."""
    validate_output_path(spark, output, source)
    validate_offset_mode(mode)
    passages = checkpoint(read_passages(spark, source))
    passage_counts = checkpoint(group_count(passages, "file_name"))
    partial_postings = checkpoint(build_partial_postings(passages, mode))
    write_key_values(
        format_index_lines(partial_postings, separator), output, "{word}", "{postings}"
    )
    return merge_partial_postings(partial_postings, passage_counts)


def run_inverted_index_update(
    spark: SparkSession, source: Source, index: str
) -> DataFrame:
    """Incrementally update the index stored in INDEX, reading only new and modified files."""
    stored_index = StoredIndex(spark, index)
    stored_index.update(source)
    return stored_index.read()


def run_word_concordance(
    spark: SparkSession, source: Source, index: str, words: str | DataFrame, output: str
) -> DataFrame:
    """Write all lines containing any of WORDS as Parquet, overwriting the output.

    WORDS is a whitespace-separated string or a ``(search_id, phrase)`` table. The index stored in
    INDEX is updated first; that step reads no text if the index is already up to date.
    """
    validate_output_path(spark, output, source, index)
    if isinstance(words, str):
        words = spark.range(1).select(
            F.col("id").alias("search_id"), F.lit(words).alias("phrase")
        )
    stored_index = StoredIndex(spark, index)
    stored_index.update(source)
    return write_table(
        concordance(stored_index, FileVersions(spark, source), words), output
    )


def run_stream_word_count(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Update the word counts in FOLDER with text files added since the last run."""
    return stream_word_counts(stream_text(spark, inbox), folder).catch_up()


def read_corpus_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read all files into a ``line`` column, for jobs that do not need offsets."""
    if isinstance(source, DataFrame):
        return explode_lines(cut_passages(source))
    return read_lines(spark, source)


def stream_word_counts(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain running word counts over a stream of lines, tokenized as in ``run_word_count``."""
    words = tokenize(lines.select("line"), "line", "space")
    return maintain_totals(words.withColumn("n", F.lit(1)), ["word"], folder)
