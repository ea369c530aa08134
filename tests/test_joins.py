"""Test that skewed joins and lookups match native Spark joins and keep partitions balanced."""

import random

import pytest
from pyspark.sql import functions as F

from linemill.operators import joins
from linemill.plans import skew
from tests.support import assert_rows, frame, get_physical_plan, rows, settings


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_keyed_df(spark, value_col: str, key_counts: dict):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    rng = random.Random(0)
    return frame(
        spark,
        f"key string, {value_col} int",
        [(key, rng.randint(0, 999)) for key in keys],
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_native_join(spark, as_if_large, how):
    left = make_keyed_df(
        spark, "a", {"both": 20, "left": 150, "right": 1, "alone": 90, None: 40, "x": 1}
    )
    right = make_keyed_df(
        spark, "b", {"both": 20, "left": 2, "right": 150, "lone": 90, None: 9, "y": 1}
    )
    hot_keys = {
        row.key for row in skew.find_hot_keys(left, right, ["key"]).grids.collect()
    }
    assert hot_keys == {"both", "left", "right", "alone", "lone", None}
    assert_rows(
        joins.equi_join(left, right, "key", how), rows(left.join(right, "key", how))
    )


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(3000, 1), (1, 3000), (3000, 0), (100, 100)]
)
def test_hot_key_is_spread_across_partitions(spark, as_if_large, n_left, n_right):
    left = make_keyed_df(spark, "a", {"k": n_left})
    right = make_keyed_df(spark, "b", {"k": n_right, "other": 1})
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        assert largest_partition_fraction(joins.join_full(left, right, "key")) < 0.25


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates = (
        spark.range(6400, numPartitions=64).select(F.lit("k").alias("key")).checkpoint()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        assert (
            largest_partition_fraction(
                joins.join_left(duplicates, make_keyed_df(spark, "b", {"k": 1}), "key")
            )
            < 0.3
        )


def test_uniformly_distributed_keys_are_not_salted(spark, as_if_large):
    df = spark.range(10_000).select((F.col("id") % 500).alias("key"))
    assert skew.find_hot_keys(df, df, ["key"]).grids is None


@pytest.fixture
def facts_and_dim(spark):
    facts = frame(
        spark, "id int, code string", [(1, "K1"), (1, "K1"), (2, "K9"), (3, None)]
    )
    dim_rows = [
        ("K1", "old", 1),
        ("K1", "new", 7),
        ("K3", "unused", 2),
        (None, "void", 3),
    ]
    return facts, frame(spark, "code string, description string, line_id int", dim_rows)


@pytest.mark.parametrize("default", ["", "null", None])
@pytest.mark.parametrize(
    "lookup", [joins.lookup_join_shuffle, joins.lookup_join_broadcast]
)
def test_lookup_joins_each_fact_to_latest_dimension_row(facts_and_dim, lookup, default):
    expected = [
        (1, "K1", "new"),
        (1, "K1", "new"),
        (2, "K9", default),
        (3, None, default),
    ]
    assert_rows(lookup(*facts_and_dim, "code", "line_id", default), expected)


def test_dimension_is_broadcast_only_below_size_threshold(spark, facts_and_dim):
    facts, dim = facts_and_dim
    large_dim = dim.withColumn("description", F.repeat("description", 1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        small_plan = get_physical_plan(
            joins.lookup_join_broadcast(facts, dim, "code", "line_id")
        )
        large_plan = get_physical_plan(
            joins.lookup_join_broadcast(facts, large_dim, "code", "line_id")
        )
    assert "BroadcastHashJoin" in small_plan and "hashpartitioning" not in small_plan
    assert "SortMergeJoin" in large_plan and "Broadcast" not in large_plan
