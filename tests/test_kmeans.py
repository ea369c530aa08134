"""Test k-means with explicit initial centres and resuming from checkpoints."""

import numpy as np
import pytest

from linemill.jobs.points import run_resumable_kmeans, run_kmeans_single_round
from linemill.operators import kmeans
from linemill.operators.blocks import PointBlocks
from linemill.operators.kmeans import Centres
from linemill.operators.seeding import fit_centres
from tests.support import (
    assert_rows,
    frame,
    make_lines_df,
    get_physical_plan,
    rows,
    write_files,
)

POINT_SCHEMA = "x double, y double"
CENTRE_SCHEMA = "cluster_id bigint, x double, y double"


@pytest.fixture
def cloud(spark):
    return frame(
        spark, POINT_SCHEMA, np.random.default_rng(0).uniform(0, 9, (300, 2)).tolist()
    )


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    centre_rows = [(9, 0.0, 0.0), (4, 6.0, 0.0), (7, 0.0, 0.0)]
    centres = Centres.from_frame(frame(spark, CENTRE_SCHEMA, centre_rows))
    points = frame(spark, POINT_SCHEMA, [(3.0, 4.0), (0.0, 1.0)])
    assert rows(kmeans.kmeans_assign(points, centres)) == [
        (3.0, 4.0, 4, 5.0),
        (0.0, 1.0, 7, 1.0),
    ]


def test_empty_centres_produce_no_rows(spark, cloud):
    empty_centres = Centres.from_frame(frame(spark, CENTRE_SCHEMA, []))
    for operator in (kmeans.kmeans_assign, kmeans.kmeans_step, kmeans.kmeans_converge):
        assert operator(cloud, empty_centres).collect() == []
    assert kmeans.kmeans_fit(cloud, init=empty_centres).collect() == []
    assert kmeans.compute_kmeans_costs(cloud, {}, 3).collect() == []


def test_too_many_centres_are_rejected(spark):
    with pytest.raises(ValueError, match="at most 1 centres"):
        Centres.from_frame(
            frame(spark, CENTRE_SCHEMA, [(0, 0.0, 0.0), (1, 1.0, 1.0)]), max_centres=1
        )


def test_only_centres_of_non_empty_clusters_are_rounded_to_float32(spark):
    initial_centres = Centres.numbered([(0.0, 0.0), (99.1, 99.1)])
    result = kmeans.kmeans_converge(
        frame(spark, POINT_SCHEMA, [(0.1, 0.7)]), initial_centres
    )
    x, y = np.float32([0.1, 0.7]).tolist()
    assert rows(result) == [(0, x, y, 1, 2, True), (1, 99.1, 99.1, 0, 2, True)]


def test_converge_stops_at_max_iterations(cloud):
    initial_centres = Centres.numbered([(0.0, 0.0), (0.0, 1.0)])
    result = kmeans.kmeans_converge(
        cloud, initial_centres, tolerance=0.0, max_iterations=2
    )
    assert set(rows(result.select("rounds", "converged"))) == {(2, False)}


def test_fit_is_independent_of_partitioning(cloud):
    assert_rows(
        kmeans.kmeans_fit(cloud.repartition(7), 3, 5),
        rows(kmeans.kmeans_fit(cloud, 3, 5)),
    )


def test_rerun_resumes_from_last_complete_iteration(cloud, tmp_path, monkeypatch):
    initial_centres = Centres.numbered([(0.0, 0.0), (0.0, 1.0), (500.0, 0.0)])
    expected = rows(
        run_resumable_kmeans(cloud, initial_centres, 5, str(tmp_path / "unbroken"))
    )
    run_resumable_kmeans(cloud, initial_centres, 3, str(tmp_path / "stopped"))
    # Simulate the partial output left by a job that is killed mid-write.
    write_files(
        tmp_path / "stopped" / "iteration-000004", {"part-0.parquet": "half written"}
    )
    calls, cluster_sums = [], PointBlocks.cluster_sums

    def cluster_sums_spy(*args):
        calls.append(args)
        return cluster_sums(*args)

    monkeypatch.setattr(PointBlocks, "cluster_sums", cluster_sums_spy)
    assert_rows(
        run_resumable_kmeans(cloud, initial_centres, 5, str(tmp_path / "stopped")),
        expected,
    )
    assert len(calls) == 2


@pytest.mark.parametrize(
    "other", [[(0.0, 0.0), (0.0, 1.0), (5.0, 5.0)], [(0.0, 0.0), (0.0, 2.0)]]
)
def test_resume_rejects_checkpoint_with_different_initial_centres(
    cloud, tmp_path, other
):
    run_resumable_kmeans(
        cloud, Centres.numbered([(0.0, 0.0), (0.0, 1.0)]), 1, str(tmp_path)
    )
    with pytest.raises(ValueError, match="another start"):
        run_resumable_kmeans(cloud, Centres.numbered(other), 2, str(tmp_path))


@pytest.mark.parametrize("scale", [1e200, 1e-200])
def test_assign_handles_squared_distance_overflow_and_underflow(spark, scale):
    centres = Centres.numbered([(0.0, 0.0), (0.9 * scale, 0.0)])
    scaled_row, origin_row = kmeans.kmeans_assign(
        frame(spark, POINT_SCHEMA, [(scale, 0), (0, 0)]), centres
    ).collect()
    assert (scaled_row.cluster_id, scaled_row.distance / scale) == (
        1,
        pytest.approx(0.1),
    )
    assert (origin_row.cluster_id, origin_row.distance) == (0, 0.0)


def test_single_iteration_uses_one_shuffle_without_python_udf_or_cache(
    spark, cloud, tmp_path
):
    plan = get_physical_plan(kmeans.compute_centroid(cloud))
    assert (
        plan.count("Exchange") == 1 and "Arrow" not in plan and "InMemory" not in plan
    )
    lines = make_lines_df(spark, ["1,2", "3,8", "x,y"])
    assert rows(run_kmeans_single_round(spark, lines, str(tmp_path))) == [
        (0, 2.0, 5.0, 2)
    ]


def test_fit_centres_raises_if_not_converged(spark):
    points = frame(
        spark, POINT_SCHEMA, np.random.default_rng(1).normal(size=(5000, 2)).tolist()
    )
    with pytest.raises(RuntimeError, match="not settled after 1 iterations"):
        fit_centres(
            points, kmeans.xy_vector(), 6, {0: 6}, tolerance=1e-12, max_iterations=1
        )
