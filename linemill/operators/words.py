"""Word statistics over lines and over passages ``(file_id, file_name, start, text)``."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.numbers import round_for_ranking
from linemill.functions.strings import (
    is_non_blank,
    split_fields,
    split_lines,
    split_words,
)
from linemill.operators.aggregates import group_count
from linemill.operators.joins import join_per_key
from linemill.operators.ordering import top_k, top_k_per_group
from linemill.plans.lineage import checkpoint

TokenMode = Literal["space", "whitespace"]


def explode_lines(passages: DataFrame) -> DataFrame:
    """Return ``(file_id, file_name, line)`` for every line, including empty lines."""
    line = F.explode(split_lines(F.col("text"))).alias("line")
    return passages.select("file_id", "file_name", line)


def tokenize(df: DataFrame, col: str, mode: TokenMode = "whitespace") -> DataFrame:
    """Replace the text column with one row per ``word``, preserving case and punctuation.

    ``whitespace`` splits on runs of whitespace. ``space`` splits on every single space, so an
    empty line, a leading space and an extra inner space each produce an empty token.
    """
    if mode not in ("space", "whitespace"):
        raise ValueError(f"mode must be 'space' or 'whitespace', not {mode!r}")
    words = (
        split_fields(F.col(col), " ") if mode == "space" else split_words(F.col(col))
    )
    return df.select(
        *(name for name in df.columns if name != col), F.explode(words).alias("word")
    )


def word_count(df: DataFrame, col: str, mode: TokenMode = "space") -> DataFrame:
    """Count the occurrences of each word, returning ``(word, n)``."""
    return group_count(tokenize(df, col, mode), "word")


def count_words_per_file(passages: DataFrame) -> DataFrame:
    """Count the occurrences of each word per file, returning ``(file_id, word, n)``."""
    return group_count(tokenize(passages, "text"), "file_id", "word")


def vocabulary(passages: DataFrame) -> DataFrame:
    """Return each word's total count and document frequency as ``(word, n, n_files)``."""
    term_counts = count_words_per_file(passages)
    return term_counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_files")
    )


def find_most_frequent_words(passages: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words by count. ``coverage`` is their cumulative share of all tokens."""
    counts = word_count(passages, "text", "whitespace")
    cumulative_count = F.sum("n").over(Window.orderBy("place"))
    top_words = top_k(counts, [F.desc("n"), "word"], k)
    return top_words.withColumn(
        "coverage", cumulative_count / counts.agg(F.sum("n")).scalar()
    )


def count_word_transitions(passages: DataFrame) -> DataFrame:
    """Count ``(word, next_word)`` bigrams within lines, with their transition probabilities."""
    lines = explode_lines(passages).select(split_words(F.col("line")).alias("words"))
    bigrams = (
        lines.select("words", F.posexplode_outer("words").alias("position", "word"))
        .select("word", F.get("words", F.col("position") + 1).alias("next_word"))
        .filter(F.col("next_word").isNotNull())
    )
    counts = checkpoint(group_count(bigrams, "word", "next_word"))
    totals = counts.groupBy("word").agg(F.sum("n").alias("n_pairs"))
    share = F.col("n") / F.col("n_pairs")
    return join_per_key(counts, totals, "word").select(
        *counts.columns, share.alias("next_share")
    )


def rarity(passages: DataFrame, n_files: Column) -> Column:
    """Return the inverse document frequency (IDF): ln(non-blank files / ``n_files``)."""
    n_non_blank_files = (
        passages.filter(is_non_blank(F.col("text")))
        .agg(F.count_distinct("file_id"))
        .scalar()
    )
    return F.log(n_non_blank_files / n_files)


def extract_keywords(passages: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF (term count times ``rarity``)."""
    term_counts = checkpoint(count_words_per_file(passages))
    doc_freqs = group_count(term_counts, "word", name="n_files")
    tf_idf = F.col("n") * rarity(passages, F.col("n_files"))
    scored = join_per_key(term_counts, doc_freqs, "word").select(
        *term_counts.columns, tf_idf.alias("score")
    )
    return top_k_per_group(
        scored, ["file_id"], [round_for_ranking("score").desc(), "word"], k
    )
