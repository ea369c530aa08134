"""Test sorting, row numbering and top-k ranking."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from linemill.operators.aggregates import top_k_by_average
from linemill.operators.ordering import (
    secondary_sort,
    sort_by_key,
    top_k,
    with_row_number,
)
from tests.support import frame, rows


def test_numbers_sort_by_value_and_strings_by_code_point(spark):
    numbers_df = frame(spark, "key bigint", [(10,), (2,), (1,)])
    assert rows(sort_by_key(numbers_df, ["key"])) == [(1,), (2,), (10,)]
    texts = ["10", "2", "Z", "a", "\N{FULLWIDTH TILDE}", "𝒶"]
    reversed_df = frame(spark, "key string", [(text,) for text in reversed(texts)])
    assert [row.key for row in sort_by_key(reversed_df, ["key"]).collect()] == texts


def test_secondary_sort_splits_large_group_across_partitions(spark, as_if_large):
    values = [("hot" if i % 10 else f"g{i}", i * 7 % 1000) for i in range(1000)]
    sorted_df = secondary_sort(
        frame(spark, "grp string, no int", values), ["grp"], ["no"]
    )
    result = rows(sorted_df.withColumn("partition", F.spark_partition_id()))
    assert [row[:2] for row in result] == sorted(values)
    assert len({partition for group, _, partition in result if group == "hot"}) == 3


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    values = [(rng.choice([None] * 4 + ["hot"] * 9 + [*"abcz"]), i) for i in range(600)]
    sorted_rows = sorted(values, key=lambda row: (row[0] or "", -row[1]))
    expected = [
        (*row, row_number)
        for _, group in groupby(sorted_rows, key=lambda row: row[0])
        for row_number, row in enumerate(group, start=1)
    ]
    df = frame(spark, "grp string, no int", values)
    assert rows(with_row_number(df, [F.desc("no")], ["grp"])) == expected


def test_top_k_is_sorted_by_rank_and_may_return_fewer_than_k_rows(spark):
    df = frame(spark, "score int", [(1,), (3,), (2,)])
    assert rows(top_k(df, [F.desc("score")], 5)) == [(1, 3), (2, 2), (3, 1)]


def test_averages_differing_only_by_rounding_error_are_tied(spark):
    ratings = [("b", 0.1 + 0.2), ("a", 0.3), ("c", 0.9), ("d", 0.9)]
    top_df = top_k_by_average(
        frame(spark, "key string, value double", ratings), "key", "value", 3
    )
    assert rows(top_df.select("place", "key")) == [(1, "a"), (2, "c"), (3, "d")]
