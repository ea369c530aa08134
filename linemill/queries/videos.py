"""Queries over ``video_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import videos
from linemill.operators import aggregates, relational
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import VIDEOS
from linemill.sources.records import parse_records
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_VIDEOS = sql.valid(sql.VIDEO_LINES)


def load_videos(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Load videos as typed records. With ``strict``, a malformed rating fails the query."""
    return parse_records(load_table(spark, tables, "video_lines"), VIDEOS, strict).drop(
        "file_name"
    )


LOAD_VIDEOS_SQL = f"SELECT line_id, video_id, uploader, category, rating FROM {_VIDEOS}"


def select_project(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ID and rating of videos rated 4.5 or higher."""
    is_highly_rated = F.col("rating") >= 4.5
    return relational.select_project(
        load_videos(spark, tables), is_highly_rated, ["video_id", "rating"]
    )


SELECT_PROJECT_SQL = f"SELECT video_id, rating FROM {_VIDEOS} WHERE rating >= 4.5"


def category_mean_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rating count and mean rating per category."""
    return aggregates.group_average(load_videos(spark, tables), "category", "rating")


CATEGORY_MEAN_RATING_SQL = f"""
SELECT category, count(*) AS n, avg(rating) AS average FROM {_VIDEOS} GROUP BY category"""


def group_average(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rating count and mean rating per uploader."""
    return aggregates.group_average(load_videos(spark, tables), "uploader", "rating")


GROUP_AVERAGE_SQL = f"""
SELECT uploader, count(*) AS n, avg(rating) AS average FROM {_VIDEOS} GROUP BY uploader"""


def stream_top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all video lines as a stream and return the final top ten categories."""
    video_stream = parse_records(replay_table(spark, tables, "video_lines"), VIDEOS)
    return videos.keep_top_categories(
        video_stream, 10, new_scratch_path(spark, "leaderboard")
    ).catch_up()


STREAM_TOP_CATEGORIES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(average, 9), category)::INTEGER AS place, *
FROM ({CATEGORY_MEAN_RATING_SQL} ORDER BY round(average, 9) DESC, category LIMIT 10)"""


def top_categories_by_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten categories by mean rating, in ascending order."""
    lines = load_table(spark, tables, "video_lines")
    return videos.run_top_categories_by_rating(
        spark, lines, new_scratch_path(spark, "leaderboard"), k=10
    )


TOP_CATEGORIES_BY_RATING_SQL = (
    f"SELECT * EXCLUDE (n) FROM ({STREAM_TOP_CATEGORIES_SQL})"
)


def top_videos_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five highest-rated videos per category, with the category's mean rating."""
    return videos.best_videos(load_videos(spark, tables), k=5)


TOP_VIDEOS_PER_CATEGORY_SQL = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY rating DESC, video_id)::INTEGER AS place,
       video_id, rating, average AS category_average
FROM (SELECT category, video_id, max(rating) AS rating FROM {_VIDEOS} GROUP BY ALL)
JOIN ({CATEGORY_MEAN_RATING_SQL}) USING (category)
QUALIFY place <= 5"""


def top_uploaders_by_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 uploaders by mean rating among those with at least five ratings."""
    return videos.top_uploaders(load_videos(spark, tables), k=100, min_videos=5)


TOP_UPLOADERS_BY_RATING_SQL = f"""
SELECT row_number() OVER (ORDER BY round(average, 9) DESC, uploader)::INTEGER AS place, *
FROM ({GROUP_AVERAGE_SQL})
WHERE uploader <> '' AND n >= 5
QUALIFY place <= 100"""


def approx_uploaders_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate distinct count of uploaders per category."""
    return videos.estimate_distinct_uploaders(load_videos(spark, tables))
