"""Aggregate video ratings from ``|``-delimited lines with any number of fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import round_for_ranking
from linemill.jobs.results import overwrite_result
from linemill.operators.aggregates import group_average, leaderboard, top_k_by_average
from linemill.operators.ordering import top_k, top_k_per_group
from linemill.operators.sketches import estimate_distinct_counts
from linemill.sources.layouts import VIDEOS
from linemill.sources.records import parse_records, read_records
from linemill.sources.text import Source
from linemill.streaming.inputs import stream_text
from linemill.streaming.outputs import StreamJob, maintain_summary


def run_top_categories_by_rating(
    spark: SparkSession, source: Source, output: str, k: int, strict: bool = False
) -> DataFrame:
    """Write the top k categories by mean rating in ascending order, overwriting the output."""
    videos = read_records(spark, source, VIDEOS, strict)
    top_categories = top_k_by_average(videos, "category", "rating", k).drop("n")
    return overwrite_result(
        top_categories, output, [source], "{category}", "{average}", order=["place"]
    )


def run_stream_top_categories(
    spark: SparkSession, inbox: str, folder: str, k: int
) -> DataFrame:
    """Update the leaderboard in FOLDER with files that arrived since the last run."""
    videos = parse_records(stream_text(spark, inbox), VIDEOS)
    return keep_top_categories(videos, k, folder).catch_up()


def best_videos(videos: DataFrame, k: int) -> DataFrame:
    """Return each category's top ``k`` videos by maximum rating, with the category's mean."""
    max_ratings = videos.groupBy("category", "video_id").agg(
        F.max("rating").alias("rating")
    )
    top_videos = top_k_per_group(
        max_ratings, ["category"], [F.desc("rating"), "video_id"], k
    )
    means = videos.groupBy("category").agg(F.avg("rating").alias("category_average"))
    return top_videos.join(means, "category", "left")


def top_uploaders(videos: DataFrame, k: int, min_videos: int) -> DataFrame:
    """Return the top ``k`` uploaders by mean rating.

    Empty uploader names and uploaders with fewer than ``min_videos`` ratings are excluded.
    """
    means = group_average(videos.filter(F.col("uploader") != ""), "uploader", "rating")
    eligible = means.filter(F.col("n") >= min_videos)
    return top_k(eligible, [round_for_ranking("average").desc(), "uploader"], k)


def estimate_distinct_uploaders(videos: DataFrame) -> DataFrame:
    """Return each category's rating count and approximate distinct non-empty ``uploaders``."""
    uploader = F.nullif(F.col("uploader"), F.lit(""))
    return estimate_distinct_counts(videos, uploader, ["category"]).withColumnRenamed(
        "n_distinct", "uploaders"
    )


def keep_top_categories(videos: DataFrame, k: int, folder: str) -> StreamJob:
    """Maintain a streaming leaderboard. Categories outside the top ``k`` are still aggregated."""
    means = group_average(videos, "category", "rating")
    return maintain_summary(
        means, lambda snapshot: leaderboard(snapshot, "category", k), folder
    )
