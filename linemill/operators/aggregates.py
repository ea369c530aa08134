"""Grouped counts, sums and means. Partial aggregation before the shuffle makes them skew-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import exact_sum, round_for_ranking
from linemill.operators.ordering import require_positive, with_rank


def group_count(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def group_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column by key, keeping the original column names."""
    sums = [
        (exact_sum if dtype == "bigint" else F.sum)(F.col(name)).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def group_average(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``(key, n, average)`` with each group's non-null count and unrounded mean."""
    return df.groupBy(key).agg(F.count(value).alias("n"), F.avg(value).alias("average"))


def top_k_by_average(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Return the ``k`` groups with the highest mean; see ``leaderboard`` for the ranking."""
    return leaderboard(group_average(df, key, value), key, k)


def leaderboard(averages_df: DataFrame, key: str, k: int) -> DataFrame:
    """Select the ``k`` rows with the highest ``average`` and rank them in ascending order.

    Ties go to the smaller key, both when selecting and when ranking.
    """
    require_positive(k)
    average = round_for_ranking("average")
    return with_rank(averages_df.orderBy(average.desc(), key).limit(k), [average, key])
