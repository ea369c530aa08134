"""Test physical plan properties that determine performance on a large cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linemill.plans import bitmap
from linemill.plans.lineage import new_scratch_path, get_checkpoint_dir
from linemill.plans.sizing import collect_bounded
from tests.support import QUERIES, get_physical_plan, settings


@pytest.fixture
def plan_of(spark, awkward_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, awkward_tables))


@pytest.mark.parametrize(
    "name",
    [
        "select_project",
        "load_videos",
        "movie_genre_rows",
        "token_offsets",
        "kmeans_assign",
    ],
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["select_high_salaries", "trip_running_totals", "kmeans_step"]
)
def test_each_line_is_split_once(plan_of, name):
    assert plan_of(name).count("split(") == 1


@pytest.mark.parametrize(
    "name", ["weekday_totals", "dept_salary_summary", "matrix_add"]
)
def test_sums_use_partial_aggregation_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_scans_prune_columns_and_push_down_file_filters(plan_of):
    assert "ReadSchema: struct<line:string>" in plan_of("weekday_totals")
    assert "EqualTo(file_name,matrix_c.txt)" in plan_of("matrix_multiply_add")
    assert "StringContains(file_name,relation_a)" in plan_of(
        "mean_price_by_description"
    )


@pytest.mark.parametrize(
    "name", ["top_k_by_average", "top_uploaders_by_rating", "top_words"]
)
def test_top_k_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_videos_per_category",
        "top_bases_by_vehicle_use",
        "cluster_outliers",
        "search_ranked",
    ],
)
def test_top_k_per_group_applies_limit_before_shuffle(plan_of, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "name",
    [
        "matrix_multiply_dense",
        "matrix_column_similarity",
        "genre_pair_counts",
        "file_keywords",
    ],
)
def test_plans_avoid_cartesian_and_nested_loop_joins(plan_of, as_if_large, name):
    plan = plan_of(name)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_collect_bounded_returns_none_above_row_limit(spark):
    assert collect_bounded(spark.range(3), 3).num_rows == 3
    assert collect_bounded(spark.range(4), 3) is None


def test_scratch_path_is_under_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: "hdfs://shared/own"),
    )
    assert new_scratch_path(fake_spark, "totals").startswith("hdfs://shared/totals-")


def test_cluster_requires_configured_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmap, "WORD_ADDRESS_BITS", 10)
    probe_df = spark.range(40_000).select(F.col("id").cast("int"))
    candidates_df, unmatched_df = bitmap.split_by_key_bitmap(
        probe_df, spark.range(0, 40_000, 10), "id"
    )
    assert candidates_df.filter("id % 10 = 0").count() == 4000
    assert candidates_df.count() == 40_000 - unmatched_df.count() < 4000 + 0.03 * 36_000


def test_bitmap_filters_unmatched_rows_without_shuffling_probe_side(spark, as_if_large):
    probe_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("code"), "id"
    )
    candidates_df, _ = bitmap.split_by_key_bitmap(
        probe_df, probe_df.filter("id % 40 = 0").select("code"), "code"
    )
    assert (
        candidates_df.filter("id % 40 = 0").count() == 5000
        and candidates_df.count() < 5050
    )
    probe_plan = get_physical_plan(candidates_df).split("BroadcastExchange")[0]
    assert "Range" in probe_plan and "Exchange" not in probe_plan
