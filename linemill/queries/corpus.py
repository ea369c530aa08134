"""Queries over ``corpus_files`` and ``search_phrases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import corpus
from linemill.operators import index, search, sketches, words
from linemill.operators.joins import join_per_key
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources import filesystem, passages
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_WORDS = f"""(
    SELECT file_id, unnest(list) AS word, generate_subscripts(list, 1) AS word_no
    FROM (SELECT file_id, {sql.words("body")} AS list FROM corpus_files))"""
_SCORED_WORDS = f"""(
    SELECT *, n * ln(count(DISTINCT file_id) OVER () / count(*) OVER (PARTITION BY word)) AS score
    FROM (SELECT file_id, word, count(*) AS n FROM {_WORDS} GROUP BY ALL))"""
_TERMS = f"""(
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_terms
    FROM (SELECT DISTINCT search_id, unnest({sql.words("phrase")}) AS word FROM search_phrases))"""
_LATEST_VERSIONS = (
    "(SELECT file_name, max(file_id) AS file_id FROM corpus_files GROUP BY ALL)"
)


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "corpus_files")


def _load_passages(spark: SparkSession, tables: str) -> DataFrame:
    return passages.cut_passages(_files(spark, tables))


def _load_searches(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "search_phrases")


def read_lines_with_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines of each file with their starting byte offsets."""
    return passages.read_lines_with_offsets(spark, _files(spark, tables))


READ_LINES_WITH_OFFSETS_SQL = r"""
SELECT file_id, file_name,
       (sum(strlen(ended)) OVER (PARTITION BY file_id ORDER BY no) - strlen(ended))::BIGINT
       AS line_offset,
       rtrim(ended, chr(13) || chr(10)) AS line
FROM (SELECT file_id, file_name, unnest(list) AS ended, generate_subscripts(list, 1) AS no
      FROM (SELECT *, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS list
            FROM corpus_files))"""


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each file into one row per word occurrence."""
    return words.tokenize(
        _load_passages(spark, tables).select("file_id", "text"), "text"
    )


TOKENIZE_SQL = f"SELECT file_id, word FROM {_WORDS}"


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count tokens delimited by single spaces, including empty tokens."""
    return corpus.run_word_count(
        spark, _files(spark, tables), new_scratch_path(spark, "words")
    )


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(if(line = '', [''], {sql.fields("line", " ")})) AS word
      FROM ({READ_LINES_WITH_OFFSETS_SQL}))
GROUP BY word"""


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming word count over all files and return the stored counts."""
    lines = corpus.read_corpus_lines(spark, replay_table(spark, tables, "corpus_files"))
    return corpus.stream_word_counts(lines, new_scratch_path(spark, "words")).catch_up()


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def word_count_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Return the vocabulary with each word's total count and document frequency."""
    return words.vocabulary(_load_passages(spark, tables))


WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files FROM {_WORDS} GROUP BY word"""


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 1,000 most frequent words with their cumulative corpus coverage."""
    return words.find_most_frequent_words(_load_passages(spark, tables), k=1000)


TOP_WORDS_SQL = f"""
SELECT row_number() OVER ranked::INTEGER AS place, word, n,
       sum(n) OVER ranked / sum(n) OVER () AS coverage
FROM ({WORD_COUNT_WHITESPACE_SQL})
WINDOW ranked AS (ORDER BY n DESC, word)
QUALIFY place <= 1000"""


def word_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute bigram counts and transition probabilities."""
    return words.count_word_transitions(_load_passages(spark, tables))


WORD_PAIR_COUNTS_SQL = f"""
SELECT word, next_word, count(*) AS n, n / sum(count(*)) OVER (PARTITION BY word) AS next_share
FROM (SELECT unnest(list) AS word, unnest(list[2:]) AS next_word
      FROM (SELECT {sql.words("line")} AS list FROM ({READ_LINES_WITH_OFFSETS_SQL})))
WHERE next_word IS NOT NULL
GROUP BY word, next_word"""


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five words in each file by TF-IDF score."""
    return words.extract_keywords(_load_passages(spark, tables), k=5)


FILE_KEYWORDS_SQL = f"""
SELECT file_id, row_number() OVER best::INTEGER AS place, word, n, score
FROM {_SCORED_WORDS}
WINDOW best AS (PARTITION BY file_id ORDER BY round(score, 9) DESC, word)
QUALIFY place <= 5"""


def token_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each token with its actual byte offset and its nominal offset."""
    return index.token_offsets(_load_passages(spark, tables).drop("file_name"))


TOKEN_OFFSETS_SQL = rf"""
WITH spans AS (
    SELECT file_id, line_offset, unnest(list) AS span, generate_subscripts(list, 1) AS no
    FROM (SELECT *, regexp_extract_all(line, '[ \t\f]*[^ \t\f]+') AS list
          FROM ({READ_LINES_WITH_OFFSETS_SQL}))),
sized AS (
    SELECT *, regexp_replace(span, '^[ \t\f]*', '') AS word,
           length(regexp_replace(word, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) + 1 AS width
    FROM spans)
SELECT file_id, (line_offset + sum(strlen(span)) OVER so_far - strlen(word))::BIGINT AS byte_offset,
       word, (line_offset + sum(width) OVER so_far - width)::BIGINT AS nominal_offset
FROM sized
WINDOW so_far AS (PARTITION BY file_id, line_offset ORDER BY no)"""


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build an inverted index of offsets keyed by word and file name."""
    return corpus.run_inverted_index(
        spark, _files(spark, tables), new_scratch_path(spark, "index")
    )


INVERTED_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS n, list_sort(list(nominal_offset)) AS offsets
FROM ({TOKEN_OFFSETS_SQL}) JOIN corpus_files USING (file_id)
GROUP BY word, file_name"""


def inverted_index_update(spark: SparkSession, tables: str) -> DataFrame:
    """Index the first version of each file, upsert later versions and return the stored index."""
    files = _files(spark, tables)
    first_versions = files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    versions = join_per_key(
        files,
        first_versions.select("file_id", F.lit("first").alias("delivery")),
        "file_id",
    )
    staging_path = new_scratch_path(spark, "deliveries")
    versions.fillna("later", "delivery").write.partitionBy("delivery").parquet(
        staging_path
    )
    stored_index = index.StoredIndex(spark, new_scratch_path(spark, "index"))
    for path in (f"{staging_path}/delivery=first", f"{staging_path}/delivery=later"):
        if filesystem.exists(spark, path):
            stored_index.update(spark.read.schema(files.schema).parquet(path))
    return stored_index.read()


INVERTED_INDEX_UPDATE_SQL = f"""
SELECT word, file_name, list_sort(list(nominal_offset)) AS offsets
FROM ({TOKEN_OFFSETS_SQL}) JOIN {_LATEST_VERSIONS} USING (file_id)
GROUP BY word, file_name"""


def search_all_words(spark: SparkSession, tables: str) -> DataFrame:
    """For each search, find the files that contain all of its terms."""
    return search.find_files_with_all_words(
        _load_passages(spark, tables), _load_searches(spark, tables)
    )


SEARCH_ALL_WORDS_SQL = f"""
SELECT search_id, file_id, count(*) AS n_hits
FROM {_WORDS} JOIN {_TERMS} USING (word)
GROUP BY search_id, file_id
HAVING count(DISTINCT word) = max(n_terms)"""


def search_stored_index(spark: SparkSession, tables: str) -> DataFrame:
    """For each search, query the stored index for files whose latest version has all its terms."""
    stored_index = index.StoredIndex(spark, new_scratch_path(spark, "index"))
    stored_index.update(_files(spark, tables))
    return search.search_index(stored_index, _load_searches(spark, tables))


SEARCH_STORED_INDEX_SQL = f"""
SELECT search_id, file_name, n_hits
FROM ({SEARCH_ALL_WORDS_SQL}) JOIN {_LATEST_VERSIONS} USING (file_id)"""


def word_concordance(spark: SparkSession, tables: str) -> DataFrame:
    """Use the stored index to find lines containing a search term in each file's latest version."""
    index_path = new_scratch_path(spark, "index")
    output_path = new_scratch_path(spark, "concordance")
    files = _files(spark, tables)
    searches = _load_searches(spark, tables)
    return corpus.run_word_concordance(spark, files, index_path, searches, output_path)


WORD_CONCORDANCE_SQL = f"""
SELECT word, file_name, line_no, line, list_sort(list(nominal_offset)) AS offsets
FROM (SELECT * FROM ({TOKEN_OFFSETS_SQL}) WHERE word IN (SELECT word FROM {_TERMS})) found
ASOF JOIN (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_offset) AS line_no
           FROM ({READ_LINES_WITH_OFFSETS_SQL})) lines
ON found.file_id = lines.file_id AND byte_offset >= line_offset
WHERE found.file_id IN (SELECT file_id FROM {_LATEST_VERSIONS})
GROUP BY ALL"""


def search_exact_phrase(spark: SparkSession, tables: str) -> DataFrame:
    """For each search, find the files that contain its terms consecutively and in order."""
    return search.find_phrase_matches(
        _load_passages(spark, tables), _load_searches(spark, tables)
    )


SEARCH_EXACT_PHRASE_SQL = f"""
WITH wanted AS (
    SELECT search_id, len(list) AS size, unnest(list) AS word, generate_subscripts(list, 1) AS step
    FROM (SELECT search_id, {sql.words("phrase")} AS list FROM search_phrases))
SELECT search_id, file_id, count(*) AS n_matches, min(first_no) AS first_word_no
FROM (SELECT search_id, file_id, word_no - step + 1 AS first_no
      FROM {_WORDS} JOIN wanted USING (word)
      GROUP BY ALL
      HAVING count(*) = max(size))
GROUP BY search_id, file_id"""


def search_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """For each search, return the top ten files by TF-IDF score."""
    return search.rank_files(
        _load_passages(spark, tables), _load_searches(spark, tables), k=10
    )


SEARCH_RANKED_SQL = f"""
SELECT search_id, row_number() OVER best::INTEGER AS place, file_id, score
FROM (SELECT search_id, file_id, sum(score) AS score
      FROM {_SCORED_WORDS} JOIN {_TERMS} USING (word) GROUP BY ALL)
WINDOW best AS (PARTITION BY search_id ORDER BY round(score, 9) DESC, file_id)
QUALIFY place <= 10"""


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total word count and approximate distinct word count of the corpus."""
    counts = sketches.estimate_distinct_counts(tokenize(spark, tables), "word")
    return counts.toDF("n_words", "distinct_words")


def approx_frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, with approximate counts."""
    return sketches.find_frequent_items(tokenize(spark, tables), "word", share=0.001)
