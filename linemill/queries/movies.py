"""Queries over ``movie_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs import movies
from linemill.operators import relational
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import MOVIES
from linemill.sources.records import parse_records
from linemill.sources.tables import load_table

_MOVIES = sql.valid(sql.MOVIE_LINES)


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "movie_lines")


def _load_movies(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(_load_lines(spark, tables), MOVIES)


def genre_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count genre occurrences in the last field of each movie record."""
    return movies.run_genre_count(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "genres")
    )


GENRE_COUNT_SQL = f"""
SELECT genre, count(*) AS n FROM (SELECT unnest(genres) AS genre FROM {_MOVIES}) GROUP BY genre"""


def genre_count_third_field(spark: SparkSession, tables: str) -> DataFrame:
    """Count genre occurrences in the third field of each movie record."""
    output_path = new_scratch_path(spark, "genres")
    return movies.run_genre_count_third_field(
        spark, _load_lines(spark, tables), output_path
    )


GENRE_COUNT_THIRD_FIELD_SQL = f"""
SELECT genre, count(*) AS n
FROM (SELECT unnest({sql.tokens("p[3]", "|")}) AS genre FROM {_MOVIES})
GROUP BY genre"""


def movie_genre_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each movie into one row per listed genre."""
    genre_rows = movies.explode_genres(_load_movies(spark, tables))
    return genre_rows.select("line_id", "item_no", "movie_id", "title", "genre")


MOVIE_GENRE_ROWS_SQL = f"""
SELECT line_id, generate_subscripts(genres, 1)::INTEGER AS item_no, movie_id, title,
       unnest(genres) AS genre
FROM {_MOVIES}"""


def explode_list(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each title into space-separated tokens, for looking up movies by title word."""
    return relational.explode_list(
        _load_movies(spark, tables).select("line_id", "title"), "title", " "
    )


EXPLODE_LIST_SQL = f"""
SELECT line_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item
FROM (SELECT line_id, {sql.tokens("title", " ")} AS items FROM {_MOVIES})"""


def genre_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return co-occurrence counts for genre pairs, along with each genre's movie count."""
    return movies.count_genre_pairs(_load_movies(spark, tables))


GENRE_PAIR_COUNTS_SQL = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS n
    FROM (SELECT DISTINCT line_id, unnest(genres) AS genre FROM {_MOVIES}))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM listed a JOIN listed b ON a.line_id = b.line_id AND a.genre < b.genre
GROUP BY ALL"""


def top_genres_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most frequent genres for each release year."""
    return movies.top_genres_per_year(_load_movies(spark, tables), k=3)


TOP_GENRES_BY_YEAR_SQL = rf"""
SELECT release_year, row_number() OVER most::INTEGER AS place, genre, count(*) AS n
FROM (SELECT TRY_CAST(regexp_extract({sql.trim_sql("title")}, '\(([0-9]{{4}})\)$', 1) AS INTEGER)
             AS release_year, unnest(genres) AS genre
      FROM {_MOVIES})
GROUP BY release_year, genre
WINDOW most AS (PARTITION BY release_year ORDER BY count(*) DESC, genre)
QUALIFY place <= 3"""
