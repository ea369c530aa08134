"""Batch full-text search over passages, with searches given as ``(search_id, phrase)``.

Matching is exact and on whole words. A null or blank phrase has no matches. As long as the searches
are small enough to broadcast, words that appear in no search are filtered out before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.numbers import round_for_ranking
from linemill.functions.strings import LINE_END_PATTERN, split_words
from linemill.kernels.offsets import quote_lines
from linemill.operators.aggregates import group_count, group_sums
from linemill.operators.index import FileVersions, StoredIndex
from linemill.operators.joins import join_per_key, join_inner
from linemill.operators.ordering import top_k_per_group
from linemill.operators.words import rarity, tokenize
from linemill.plans.lineage import checkpoint

# The range join of offsets to passages uses buckets of 2**17 bytes, about the size of a passage.
OFFSET_BUCKET_BITS = 17


def find_files_with_all_words(passages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return files containing all search terms. ``n_hits`` sums the hits of the distinct terms."""
    terms = _extract_search_terms(searches)
    return _match_all_terms(_count_term_occurrences(passages, terms), terms, "file_id")


def search_index(index: StoredIndex, searches: DataFrame) -> DataFrame:
    """Like ``find_files_with_all_words``, but keyed by file name and using only indexed counts."""
    terms = _extract_search_terms(searches)
    term_counts = group_sums(
        index.look_up(terms).drop("offsets"), ["word", "file_name"]
    )
    return _match_all_terms(term_counts, terms, "file_name")


def concordance(
    index: StoredIndex, files: FileVersions, searches: DataFrame
) -> DataFrame:
    """Return ``(word, file_name, line_no, line, offsets)`` for each line containing a search term.

    The postings come from the index, which must be up to date with ``files``. Only files with
    postings are read. Postings are matched to passages by byte range alone, so the passage text is
    joined once rather than once per posting.
    """
    postings = checkpoint(index.look_up(_extract_search_terms(searches)))
    matched_files = files.latest().join(
        postings.select("file_name").distinct(), "file_name", "semi"
    )
    passages = checkpoint(files.passages(checkpoint(matched_files)).drop("file_id"))
    offset = F.col("offset")
    hits = postings.select("word", "file_name", F.explode("offsets").alias("offset"))
    hits = hits.withColumn("block", _offset_bucket(offset))
    hits_by_passage = (
        join_inner(hits, _bucket_passage_ranges(passages), ["file_name", "block"])
        .filter(offset.between(F.col("start"), F.col("last")))
        .groupBy("file_name", "start", "lines_before")
        .agg(F.sort_array(F.collect_list(F.struct("word", offset))).alias("hits"))
    )
    schema = "word string, file_name string, line_no bigint, line string, offsets array<bigint>"
    return passages.join(hits_by_passage, ["file_name", "start"]).mapInArrow(
        quote_lines, schema
    )


def rank_files(passages: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` files per search by summed TF-IDF (term count times ``rarity``)."""
    terms = _extract_search_terms(searches)
    term_counts = _count_term_occurrences(passages, terms)
    idf_weights = group_count(term_counts, "word", name="n_files").select(
        "word", rarity(passages, F.col("n_files")).alias("weight")
    )
    scores = (
        join_inner(join_per_key(term_counts, idf_weights, "word"), terms, "word")
        .groupBy("search_id", "file_id")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("score"))
    )
    return top_k_per_group(
        scores, ["search_id"], [round_for_ranking("score").desc(), "file_id"], k
    )


def find_phrase_matches(passages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the number of exact phrase matches and the first match position per search and file.

    Matches may overlap and span lines. ``first_word_no`` is a 1-based word position in the file.
    Each occurrence of a phrase term implies a candidate start position, and a position is a match
    if its candidate count equals the number of words in the phrase.
    """
    phrase_terms = _explode_words_with_context(
        searches.select("search_id", F.col("phrase").alias("text"))
    ).toDF("search_id", "length", "step", "word", "wanted_before", "wanted_after")
    passage_words = _explode_words_with_context(
        passages.select("file_id", "start", "text")
    ).drop("n_words")
    # Prune candidates early on a mismatched neighbour. Nulls at phrase or passage boundaries pass.
    neighbour_checks = [
        F.coalesce(F.col(side) == F.col(f"wanted_{side}"), F.lit(True))
        for side in ("before", "after")
    ]
    candidates = join_inner(passage_words, phrase_terms, "word").filter(
        neighbour_checks[0] & neighbour_checks[1]
    )
    start_word_no = (
        F.coalesce("words_before", F.lit(0)) + F.col("position") - F.col("step") + 1
    )
    candidates_with_offsets = join_per_key(
        candidates, _count_preceding_words(passages), ["file_id", "start"]
    )
    return (
        group_count(
            candidates_with_offsets,
            "search_id",
            "file_id",
            "length",
            start_word_no.alias("word_no"),
        )
        .filter(F.col("n") == F.col("length"))
        .groupBy("search_id", "file_id")
        .agg(F.count("*").alias("n_matches"), F.min("word_no").alias("first_word_no"))
    )


def _extract_search_terms(searches: DataFrame) -> DataFrame:
    """Return ``(search_id, n_terms, word)`` for each distinct word of each search."""
    words = F.array_distinct(split_words(F.col("phrase")))
    tokenized = searches.select(
        "search_id", F.size(words).alias("n_terms"), words.alias("words")
    )
    return tokenized.select("search_id", "n_terms", F.explode("words").alias("word"))


def _match_all_terms(
    term_counts: DataFrame, terms: DataFrame, file_col: str
) -> DataFrame:
    return (
        join_inner(term_counts, terms, "word")
        .groupBy("search_id", file_col, "n_terms")
        .agg(F.count("*").alias("n_found"), F.sum("n").alias("n_hits"))
        .filter(F.col("n_found") == F.col("n_terms"))
        .select("search_id", file_col, "n_hits")
    )


def _count_term_occurrences(passages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(word, file_id, n)`` counts for the search terms only."""
    words = tokenize(passages.select("file_id", "text"), "text")
    matched_words = join_inner(words, terms.select("word").distinct(), "word")
    return checkpoint(group_count(matched_words, "word", "file_id"))


def _explode_words_with_context(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word, with its position and the previous and next words."""
    key_cols = [name for name in df.columns if name != "text"]
    tokenized = df.select(*key_cols, split_words(F.col("text")).alias("words"))
    words = tokenized.select("*", F.posexplode_outer("words").alias("position", "word"))
    return words.select(
        *key_cols,
        F.size("words").alias("n_words"),
        "position",
        "word",
        F.get("words", F.col("position") - 1).alias("before"),
        F.get("words", F.col("position") + 1).alias("after"),
    )


def _bucket_passage_ranges(passages: DataFrame) -> DataFrame:
    """Return each passage's ``last`` byte and ``lines_before``, once per ``block`` it overlaps."""
    passage_ranges = passages.select(
        "file_name",
        "start",
        (F.col("start") + F.octet_length("text") - 1).alias("last"),
        F.regexp_count("text", F.lit(LINE_END_PATTERN)).alias("n_lines"),
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    with_line_offsets = passage_ranges.withColumn(
        "lines_before", cumulative_lines - F.col("n_lines")
    )
    buckets = F.sequence(_offset_bucket(F.col("start")), _offset_bucket(F.col("last")))
    return checkpoint(with_line_offsets.withColumn("block", F.explode(buckets)))


def _offset_bucket(offset: Column) -> Column:
    return F.shiftright(offset, OFFSET_BUCKET_BITS)


def _count_preceding_words(passages: DataFrame) -> DataFrame:
    """Count the words before each passage in its file, omitting passages that have none."""
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    word_counts = passages.select(
        "file_id", "start", F.size(split_words(F.col("text"))).alias("n_words")
    )
    word_offsets = word_counts.select(
        "file_id",
        "start",
        F.sum("n_words").over(preceding_window).alias("words_before"),
    )
    return word_offsets.filter(F.col("words_before") > 0)
