"""Genre statistics for a movie catalogue stored as ``id::title::genre|genre`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.strings import split_tokens, trim_padding
from linemill.jobs.results import write_new_result, overwrite_result
from linemill.operators.aggregates import group_count, group_sums
from linemill.operators.joins import join_per_key
from linemill.operators.ordering import top_k_per_group
from linemill.operators.relational import explode_list
from linemill.plans.lineage import checkpoint
from linemill.sources.layouts import MOVIES, MOVIES_GENRES_THIRD
from linemill.sources.records import read_records
from linemill.sources.text import Source

GENRE_SEPARATOR = "|"
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def run_genre_count(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Count the genres in the last field and write them sorted, overwriting the output."""
    counts = genre_count(read_records(spark, source, MOVIES))
    return overwrite_result(counts, output, [source], "{genre}", "{n}", order=["genre"])


def run_genre_count_third_field(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Count the genres in the third field and write them to a new output directory."""
    counts = genre_count(read_records(spark, source, MOVIES_GENRES_THIRD))
    return write_new_result(counts, output, "{genre} {n}")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per ``genre``, with its list position in ``item_no``."""
    return explode_list(movies, "genres", GENRE_SEPARATOR, item="genre")


def genre_count(movies: DataFrame) -> DataFrame:
    """Return ``(genre, n)`` counts. A genre listed twice for one movie is counted twice."""
    return group_count(explode_genres(movies), "genre")


def count_genre_pairs(movies: DataFrame) -> DataFrame:
    """For each co-occurring pair ``genre_a < genre_b``, count the movies with both and with each.

    Movies are pre-aggregated by genre set, so pairs are generated once per distinct set and only
    among the few genres in that set.
    """
    genre_set = F.sort_array(
        F.array_distinct(split_tokens(F.col("genres"), GENRE_SEPARATOR))
    )
    set_counts = checkpoint(group_count(movies, genre_set.alias("genres")))
    exploded = set_counts.select(
        "*", F.posexplode("genres").alias("position", "genre_a")
    )
    remaining_genres = F.slice("genres", F.col("position") + 2, F.size("genres"))
    pairs = group_sums(
        exploded.select(
            "genre_a",
            F.explode(remaining_genres).alias("genre_b"),
            F.col("n").alias("n_both"),
        ),
        ["genre_a", "genre_b"],
    )
    genre_counts = group_sums(exploded.select("genre_a", "n"), ["genre_a"])
    for side in "ab":
        pairs = join_per_key(
            pairs, genre_counts.toDF(f"genre_{side}", f"n_{side}"), f"genre_{side}"
        )
    return pairs.select("genre_a", "genre_b", "n_both", "n_a", "n_b")


def top_genres_per_year(movies: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent genres per release year, parsed from the end of the title.

    Titles without a year are grouped under a null ``release_year``.
    """
    year = F.regexp_extract(
        trim_padding(F.col("title")), RELEASE_YEAR_PATTERN, 1
    ).try_cast("int")
    movies_with_year = movies.select(year.alias("release_year"), "genres")
    counts = group_count(explode_genres(movies_with_year), "release_year", "genre")
    return top_k_per_group(counts, ["release_year"], [F.desc("n"), "genre"], k)
