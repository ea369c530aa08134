"""Sketch-based estimates for sizing a job before running it.

Each task builds fixed-size sketches. They are merged in two stages, so no task receives more than a
few thousand of them, even for a group that appears in every input split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a relative standard error of 0.8%.
DISTINCT_PRECISION = 14
# Retaining this many values keeps the quantile rank error within about 0.1%.
QUANTILE_PRECISION = 4096
SKETCHES_PER_MERGE = 2048

# Keys with at least this share of either join side are counted exactly; there are at most 4,000.
FREQUENT_KEY_SHARE = 0.001
JOIN_SKETCH_WIDTH = 2**16
# The error tolerance of a join size estimate must cover at least this many standard deviations.
ERROR_DEVIATIONS = 10


def estimate_distinct_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact row count ``n`` and approximate distinct count ``n_distinct`` per group.

    Nulls count towards ``n`` only. Without ``by`` there is exactly one row, even for empty input.
    """
    sketches = _build_partial_sketches(
        df, by, F.hll_sketch_agg(value, DISTINCT_PRECISION)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*by).agg(
        _sum_or_zero("n").alias("n"), estimate.alias("n_distinct")
    )


def find_frequent_items(df: DataFrame, col: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of the rows, each with an ``n_estimate``.

    No value below half that share is reported. The frequent-items sketch has a relative error of at
    most 3.5 divided by its number of counters, which keeps the error below a quarter of ``share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], not {share}")
    n_counters = F.lit(round(16 / share))
    max_items = F.lit(round(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col(col), n_counters)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        _build_partial_sketches(df, [], sketch)
        # A global aggregate would emit an uninitialised sketch for an empty partition and fail.
        .groupBy(F.lit("all"))
        .agg(F.sum("n").alias("n"), merged_sketch.alias("sketch"))
        .select("n", F.inline(top_items))
        .filter(F.col("count") >= F.col("n") * (0.75 * share))
        .select(F.col("item").alias(col), F.col("count").alias("n_estimate"))
    )


def estimate_percentiles(
    df: DataFrame, key: str, value: str, pcts: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column as ``(key, pct, n, value)``, with group size ``n``.

    Each estimate is an actual value from the group. A KLL sketch preserves full 64-bit precision,
    whereas ``percentile_approx`` would cast the value to a double.
    """
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_PRECISION)
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in pcts])
    )
    by_pct = F.explode(F.map_from_arrays(F.lit(list(pcts)), quantiles)).alias(
        "pct", value
    )
    return (
        _build_partial_sketches(
            df, [key], F.kll_sketch_agg_bigint(value, QUANTILE_PRECISION)
        )
        .groupBy(key)
        .agg(F.sum("n").alias("n"), merged_sketch.alias("sketch"))
        .select(key, "n", by_pct)
        .select(key, "pct", "n", value)
    )


def estimate_join_size(
    left: DataFrame,
    right: DataFrame,
    on: str,
    error: float = 0.1,
    row_error: float = 0.01,
) -> DataFrame:
    """Return one row with exact ``n_left`` and ``n_right`` and the estimated inner ``join_rows``.

    The target error is the larger of ``error`` times the true size and ``row_error`` times the left
    row count. Frequent keys can dominate the join size, so they are counted exactly. The rest are
    hashed into a signed count sketch, so the shuffle size per task does not depend on key
    cardinality. The sketch also estimates its own variance, and is widened if that is too large.
    """
    key_hash = F.when(F.isnotnull(on), F.xxhash64(on)).alias("key")
    sides = left.select(key_hash), right.select(key_hash)
    frequent_keys = [
        find_frequent_items(side.dropna(), "key", FREQUENT_KEY_SHARE) for side in sides
    ]
    exact_keys = [row.key for row in frequent_keys[0].union(frequent_keys[1]).collect()]
    keys = (
        sides[0]
        .withColumn("is_left", F.lit(True))
        .union(sides[1].select("key", F.lit(False)))
    )
    width = JOIN_SKETCH_WIDTH
    while True:
        n_left, n_right, estimate, variance = _sketch_join_size(
            keys, exact_keys, width
        ).first()
        max_stddev = max(error * estimate, row_error * n_left) / ERROR_DEVIATIONS
        if variance <= max_stddev**2:
            sizes = {
                "n_left": [n_left],
                "n_right": [n_right],
                "join_rows": [max(estimate, 0)],
            }
            return left.sparkSession.createDataFrame(pa.table(sizes))
        width *= 2 * math.ceil(variance / max_stddev**2)


def _sketch_join_size(keys: DataFrame, exact_keys: list[int], width: int) -> DataFrame:
    """Return one row with each side's row count, the join size estimate and its variance."""
    key, is_left = F.col("key"), F.col("is_left")
    is_shared = ~key.isin(exact_keys)
    sign = F.signum(key).cast("bigint")
    bucket = F.when(is_shared, F.pmod(key, F.lit(width))).otherwise(key)
    counters = keys.groupBy(is_shared.alias("is_shared"), bucket).agg(
        F.count_if(is_left).alias("n_left"),
        F.count_if(~is_left).alias("n_right"),
        F.sum(F.when(is_left, sign)).alias("left"),
        F.sum(F.when(~is_left, sign)).alias("right"),
    )
    left, right = F.col("left"), F.col("right")
    second_moments = [
        _sum_or_zero(F.when(F.col("is_shared"), side**2)) for side in (left, right)
    ]
    variance = 2 * second_moments[0] * second_moments[1] / width
    return counters.agg(
        _sum_or_zero("n_left"),
        _sum_or_zero("n_right"),
        _sum_or_zero(left * right),
        variance,
    )


def _build_partial_sketches(
    df: DataFrame, by: Sequence[str], sketch: Column
) -> DataFrame:
    """Pre-aggregate ``n`` and ``sketch`` per group and batch of consecutive partitions."""
    partition_batch = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    return df.groupBy(*by, partition_batch).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )


def _sum_or_zero(col: Column | str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))
