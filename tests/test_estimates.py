"""Test that approximate queries stay within their error bounds or beat a simple baseline."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.jobs.trip_demand import backtest_demand
from linemill.operators import sketches
from linemill.operators.kmeans import xy_vector
from linemill.operators.seeding import fit_centres
from linemill.queries import record_sql as sql
from tests.support import QUERIES, SQL, connect_duckdb, frame, rows
from tests.test_matrix import assert_near_optimal_factors

DATED_TRIPS_SQL = (
    f"{sql.parse_dates_sql(sql.valid(sql.TRIP_LINES))} WHERE trip_date IS NOT NULL"
)
POINTS_SQL = f"SELECT x, y FROM {sql.valid(sql.POINT_LINES)} ORDER BY line_id"
PERCENTILES = (25, 50, 75, 90, 99)
CUTOFF = date(2024, 10, 1)


@pytest.fixture(
    params=["sample_tables", "awkward_tables", "as_if_large", "empty_tables"]
)
def tables(request) -> str:
    return request.getfixturevalue(request.param) or request.getfixturevalue(
        "awkward_tables"
    )


@pytest.fixture
def query(spark, tables):
    return lambda name: rows(QUERIES[name](spark, tables))


@pytest.fixture
def exact(tables):
    with connect_duckdb(tables) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(0.05 * expected, 2)


def test_vocabulary_size(query, exact):
    counts = [n for _, n, _ in exact(SQL["word_count_whitespace"])]
    [(n_words, distinct_words)] = query("approx_vocabulary_size")
    assert n_words == sum(counts) and is_within_tolerance(distinct_words, len(counts))


def assert_frequent_items(estimates: dict, counts: dict) -> None:
    error_bound = sum(counts.values()) / 2000
    assert {item for item, n in counts.items() if n >= 2 * error_bound} <= set(
        estimates
    )
    for item, estimate in estimates.items():
        assert (
            counts[item] >= error_bound and abs(estimate - counts[item]) <= error_bound
        )


def test_frequent_words(query, exact):
    counts = {word: n for word, n, _ in exact(SQL["word_count_whitespace"])}
    assert_frequent_items(dict(query("approx_frequent_words")), counts)


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    id_col = F.col("id")
    item = (
        F.when(id_col % 1000 < 5, id_col % 1000)
        .when(id_col % 2100 == 7, -1)
        .otherwise(id_col)
    )
    items_df = spark.range(400_000, numPartitions=12).select(
        item.cast("string").alias("item")
    )
    counts = (
        items_df.groupBy("item").count().toPandas().set_index("item")["count"].to_dict()
    )
    assert_frequent_items(
        dict(rows(sketches.find_frequent_items(items_df, "item", 0.001))), counts
    )


def assert_percentiles(estimates: list[tuple], groups: dict) -> None:
    assert {row[:2] for row in estimates} == {
        (key, pct) for key in groups for pct in PERCENTILES
    }
    for key, pct, n, value in estimates:
        ranks = np.flatnonzero(np.sort(groups[key]) == value) + 1
        assert n == len(groups[key])
        assert np.abs(ranks - n * pct / 100).min() <= n / 200 + 1


def test_salary_quantiles(query, exact):
    employees = sql.valid(sql.EMPLOYEE_LINES)
    salaries = exact(f"SELECT dept_id, list(salary) FROM {employees} GROUP BY 1")
    assert_percentiles(query("approx_salary_quantiles"), dict(salaries))


def test_large_group_percentiles_preserve_64_bit_precision(spark, as_if_large):
    values_df = spark.range(
        2**60 + 1, 2**60 + 600_001, 2, numPartitions=9
    ).withColumn("key", F.lit(0))
    estimates = rows(sketches.estimate_percentiles(values_df, "key", "id", PERCENTILES))
    assert_percentiles(estimates, {0: 2**60 + np.arange(1, 600_001, 2)})


def test_uploaders_per_category(query, exact):
    expected = exact(f"""SELECT category, count(*), count(DISTINCT nullif(uploader, ''))
            FROM {sql.valid(sql.VIDEO_LINES)} GROUP BY 1""")
    estimates = query("approx_uploaders_per_category")
    for actual_row, expected_row in zip(
        sorted(estimates), sorted(expected), strict=True
    ):
        assert actual_row[:2] == expected_row[:2] and is_within_tolerance(
            actual_row[2], expected_row[2]
        )


def test_distinct_counts_are_accurate_after_merging_sketches(spark, as_if_large):
    values_df = spark.range(900_000, numPartitions=9).select(
        (F.col("id") % 250_000).alias("value")
    )
    [(n, n_distinct)] = rows(sketches.estimate_distinct_counts(values_df, "value"))
    assert n == 900_000 and is_within_tolerance(n_distinct, 250_000)


def test_join_size(query, exact):
    audit = exact(
        f"SELECT n_products, n_code_lines, join_rows FROM ({SQL['join_key_audit']})"
    )
    n_products, n_code_lines, join_rows = np.reshape(audit, (-1, 3)).sum(axis=0)
    [actual] = query("approx_join_size")
    assert actual[:2] == (n_products, n_code_lines)
    assert abs(actual[2] - join_rows) <= max(0.1 * join_rows, 0.01 * n_products)


@pytest.mark.parametrize("width", [sketches.JOIN_SKETCH_WIDTH, 2])
def test_join_size_with_hot_keys_and_more_keys_than_counters(spark, monkeypatch, width):
    monkeypatch.setattr(sketches, "JOIN_SKETCH_WIDTH", width)
    id_col = F.col("id")
    # Each side has a hot key on a third of its rows: the left one matches two rows, the right none.
    left_df = spark.range(300_000).select(
        F.when(id_col >= 200_000, -1).otherwise(id_col).alias("k")
    )
    right_df = spark.range(150_000, 450_002).select(
        F.when(id_col >= 450_000, -1)
        .when(id_col >= 350_000, -2)
        .otherwise(id_col)
        .alias("k")
    )
    null_keys_df = frame(spark, "k bigint", [(None,)] * 1000)
    [actual] = rows(
        sketches.estimate_join_size(
            left_df.union(null_keys_df), right_df.union(null_keys_df), "k"
        )
    )
    assert actual == (301_000, 301_002, pytest.approx(250_000, rel=0.03))


def assign_clusters(points: np.ndarray, centres) -> tuple[np.ndarray, float]:
    squared_distances = np.square(points[:, None] - np.asarray(centres)).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()


def split_into_quartiles(points: np.ndarray, axis: int) -> list[np.ndarray]:
    return np.array_split(points[np.argsort(points[:, axis], kind="stable")], 4)


def assert_centres_beat_grid(points: np.ndarray, centres, sizes) -> None:
    labels, cost = assign_clusters(points, centres)
    assert (
        np.bincount(labels).tolist() == list(sizes)
        and min(sizes) > 0
        and len(sizes) == 16
    )
    means = [points[labels == label].mean(axis=0) for label in range(16)]
    assert assign_clusters(points, means)[1] >= 0.99 * cost
    grid = [
        cell.mean(axis=0)
        for strip in split_into_quartiles(points, 0)
        for cell in split_into_quartiles(strip, 1)
    ]
    assert cost <= assign_clusters(points, grid)[1]


def test_fitted_centres_beat_grid_baseline(query, exact):
    points = np.array(exact(POINTS_SQL))
    centres = sorted(query("kmeans_auto_start"))
    assert [row[0] for row in centres] == list(range(min(len(points), 16)))
    if centres:
        assert_centres_beat_grid(
            points, [row[1:3] for row in centres], [row[3] for row in centres]
        )


@pytest.mark.parametrize("shape", ["uniform", "outliers", "mostly one point"])
def test_fitted_centres_beat_grid_baseline_on_difficult_distributions(spark, shape):
    points = np.random.default_rng(1).uniform(0, 100, (20_000, 2))
    if shape == "outliers":
        points[:5] *= 1e4
    if shape == "mostly one point":
        points[20:] = 0
    points_df = frame(spark, "x double, y double", points.tolist())
    centres, sizes = fit_centres(points_df, xy_vector(), 16, grid={0: 4, 1: 4})
    assert_centres_beat_grid(points, centres.positions, sizes)


def test_each_distinct_point_becomes_a_centre_when_fewer_than_k(spark):
    points_df = frame(
        spark, "x double, y double", [(0.1, 0.0)] * 500 + [(0.1, -0.0), (7.0, 7.0)]
    )
    centres, sizes = fit_centres(points_df, xy_vector(), 16, grid={0: 4, 1: 4})
    assert centres.positions.tolist() == [
        [0.1, 0.0],
        [7.0, 7.0],
    ] and sizes.tolist() == [501, 1]


def test_streaming_kmeans_improves_on_initial_centres(query, exact):
    points = np.array(exact(POINTS_SQL)).reshape(-1, 2)
    centres = query("stream_kmeans")
    initial_centres = exact("SELECT x, y FROM start_centres WHERE centre_set = 'k16'")
    assert len(centres) == 16 and sum(row[3] for row in centres) == len(points)
    assert (
        assign_clusters(points, [row[1:3] for row in centres])[1]
        <= 0.6 * assign_clusters(points, initial_centres)[1]
    )


def test_base_profile_clusters_beat_saturday_quartile_baseline(query, exact):
    weekday_shares_sql = ", ".join(
        f"sum(if(dayofweek(trip_date) = {day}, trips, 0)) / sum(trips)"
        for day in range(7)
    )
    expected = exact(f"""SELECT base, [{weekday_shares_sql}] FROM {DATED_TRIPS_SQL}
            GROUP BY base HAVING count(*) >= 28 AND sum(trips) > 0 ORDER BY base""")
    actual = sorted(query("base_profile_clusters"))
    assert [row[:2] for row in actual] == expected
    if actual:
        profiles = np.array([row[1] for row in actual])
        labels = np.array([row[2] for row in actual])
        assert set(labels) == {0, 1, 2, 3}
        clusters = [profiles[labels == label] for label in range(4)]
        costs = [
            sum(np.square(group - group.mean(axis=0)).sum() for group in groups)
            for groups in (clusters, split_into_quartiles(profiles, 6))
        ]
        assert costs[0] <= costs[1]


def error_ratio(predictions: list[tuple], reports: list[tuple]) -> float:
    """Return the holdout absolute error relative to a baseline of one trip rate per base."""
    train_totals = defaultdict(lambda: np.zeros(2))
    for _, base, day, vehicles, trips in reports:
        for key in (base, None):
            train_totals[key] += np.array([trips, vehicles]) * (day < CUTOFF)
    holdout = sorted(report for report in reports if report[2] >= CUTOFF)
    assert len(predictions) == len(holdout)
    errors = np.zeros(2)
    for prediction, (line_id, base, day, vehicles, trips) in zip(
        sorted(predictions), holdout
    ):
        assert (
            prediction[:4] == (line_id, base, day, trips)
            and 0 <= prediction[4] < np.inf
        )
        rate = np.divide(*train_totals[base if train_totals[base][1] > 0 else None])
        errors += np.abs(np.array([prediction[4], max(vehicles * rate, 0)]) - trips)
    return errors[0] / errors[1] if holdout else 0.0


def test_demand_model_is_competitive_with_per_base_rate_baseline(query, exact):
    reports = exact(
        f"SELECT line_id, base, trip_date, active_vehicles, trips FROM {DATED_TRIPS_SQL}"
    )
    assert error_ratio(query("trip_demand_model"), reports) <= 1.05


def predict(spark, reports: list[tuple]) -> list[tuple]:
    schema = (
        "line_id bigint, base string, date string, active_vehicles bigint, trips bigint"
    )
    records = [
        (line_id, base, f"{day:%m/%d/%Y}", *counts)
        for line_id, base, day, *counts in reports
    ]
    return rows(backtest_demand(frame(spark, schema, records), CUTOFF))


@pytest.mark.parametrize(("weekend_rate", "bound"), [(8, 1.02), (16, 0.5)])
def test_demand_model_learns_weekday_effects_without_overfitting(
    spark, weekend_rate, bound
):
    rng, reports = np.random.default_rng(2), []
    for base, offset in np.ndindex(30, 42):
        day = CUTOFF + timedelta(days=offset - 21)
        vehicles = int(rng.integers(20, 40))
        trips = int(rng.poisson(vehicles * (weekend_rate if day.weekday() >= 5 else 8)))
        reports.append((len(reports), f"B{base}", day, vehicles, trips))
    reports.append((len(reports), "unseen", CUTOFF, 10, 80))
    predictions = predict(spark, reports)
    assert error_ratio(predictions, reports) <= bound
    masked_reports = [
        (*report[:4], 0 if report[2] >= CUTOFF else report[4]) for report in reports
    ]
    masked_predictions = [row[4] for row in sorted(predict(spark, masked_reports))]
    assert masked_predictions == pytest.approx([row[4] for row in sorted(predictions)])


def test_low_rank_factors(spark, tables, exact):
    cells = sql.valid(sql.MATRIX_LINES)
    records = exact(
        f"SELECT row_id, col_id, value FROM {cells} WHERE file_name = 'matrix_d.txt'"
    )
    assert_near_optimal_factors(
        QUERIES["matrix_low_rank_factors"](spark, tables), records, 4
    )
