"""Queries over ``point_lines``, ``start_centres`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import points, vectors
from linemill.operators import kmeans
from linemill.operators.kmeans import Centres
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.layouts import POINTS
from linemill.sources.records import parse_records
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table
from linemill.streaming.kmeans import fit_streaming_kmeans, track_clusters


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "point_lines")


def _load_points(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(_load_lines(spark, tables), POINTS).drop("file_name")


def _stream_points(spark: SparkSession, tables: str) -> DataFrame:
    return parse_records(replay_table(spark, tables, "point_lines"), POINTS)


def _start(spark: SparkSession, tables: str, name: str) -> Centres:
    centres = load_table(spark, tables, "start_centres")
    return Centres.from_frame(centres.filter(F.col("centre_set") == name))


def _initial_centres_sql(name: str) -> str:
    return f"SELECT * FROM start_centres WHERE centre_set = '{name}'"


def _iterations_sql(start: str, iterations: int) -> str:
    """Build a WITH clause with ``assigned<i>``, ``means<i>`` and ``centres<i>`` per iteration."""
    iteration_ctes = "".join(
        f""",
        assigned{i} AS MATERIALIZED (
            SELECT centre_set, line_id, x, y, unnest(nearest)
            FROM (SELECT centre_set, line_id, p.x, p.y,
                         min({{'squared': (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y),
                               'cluster_id': cluster_id}}) AS nearest
                  FROM points p, centres{i - 1} c GROUP BY ALL)),
        means{i} AS MATERIALIZED (
            SELECT centre_set, cluster_id, avg(x) AS x, avg(y) AS y, count(*) AS n,
                   sum(squared) AS cost
            FROM assigned{i} GROUP BY ALL),
        centres{i} AS MATERIALIZED (
            SELECT {i} AS round_no, centre_set, cluster_id, coalesce(m.x::FLOAT::DOUBLE, c.x) AS x,
                   coalesce(m.y::FLOAT::DOUBLE, c.y) AS y, coalesce(m.n, 0) AS n,
                   c.x AS old_x, c.y AS old_y
            FROM centres{i - 1} c LEFT JOIN means{i} m USING (centre_set, cluster_id))"""
        for i in range(1, iterations + 1)
    )
    return f"""
        WITH points AS MATERIALIZED (SELECT line_id, x, y FROM {sql.valid(sql.POINT_LINES)}),
        centres0 AS ({start}){iteration_ctes}"""


def _history_sql(iterations: int) -> str:
    return " UNION ALL ".join(
        f"SELECT * FROM centres{i}" for i in range(1, iterations + 1)
    )


_DEFAULT_START = """
    SELECT '' AS centre_set, unnest([0, 1]) AS cluster_id, 0.5::DOUBLE AS x, 0.5::DOUBLE AS y"""


def kmeans_assign(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each point to the nearest of 256 predefined centres and include the distance."""
    return kmeans.kmeans_assign(
        _load_points(spark, tables), _start(spark, tables, "k256")
    )


KMEANS_ASSIGN_SQL = f"""{_iterations_sql(_initial_centres_sql("k256"), 1)}
SELECT line_id, x, y, cluster_id, sqrt(squared) AS distance FROM assigned1"""


def kmeans_step(spark: SparkSession, tables: str) -> DataFrame:
    """Return cluster means and sizes after one iteration from 32 predefined centres."""
    return kmeans.kmeans_step(_load_points(spark, tables), _start(spark, tables, "k32"))


KMEANS_STEP_SQL = f"{_iterations_sql(_initial_centres_sql('k32'), 1)} SELECT cluster_id, x, y, n FROM means1"


def kmeans_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit two clusters with three iterations from the default initial centres."""
    return points.run_kmeans_fit(
        spark, _load_lines(spark, tables), new_scratch_path(spark, "centres")
    )


KMEANS_FIT_SQL = (
    f"{_iterations_sql(_DEFAULT_START, 3)} SELECT cluster_id, x, y, n FROM means3"
)


def kmeans_single_round(spark: SparkSession, tables: str) -> DataFrame:
    """Run one iteration from the default initial centres, yielding the centroid of all points."""
    output_path = new_scratch_path(spark, "centres")
    return points.run_kmeans_single_round(
        spark, _load_lines(spark, tables), output_path
    )


KMEANS_SINGLE_ROUND_SQL = f"""{_iterations_sql(_DEFAULT_START, 1)}
SELECT cluster_id, x, y, n FROM means1"""


def kmeans_converge(spark: SparkSession, tables: str) -> DataFrame:
    """Run k-means from 16 predefined centres until convergence, for at most 20 iterations."""
    initial_centres = _start(spark, tables, "k16")
    return kmeans.kmeans_converge(
        _load_points(spark, tables), initial_centres, tolerance=0.05, max_iterations=20
    )


KMEANS_CONVERGE_SQL = f"""{_iterations_sql(_initial_centres_sql("k16"), 20)}
SELECT cluster_id, x, y, n, round_no AS rounds, converged
FROM (SELECT *, max(sqrt((x - old_x) ** 2 + (y - old_y) ** 2)) OVER (PARTITION BY round_no) <= 0.05
                AS converged
      FROM ({_history_sql(20)}))
QUALIFY round_no = min(if(converged, round_no, 20)) OVER ()"""


def kmeans_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Run three iterations, resume for three more and return the saved centres of all six."""
    initial_centres = _start(spark, tables, "k8")
    checkpoint_path = new_scratch_path(spark, "centres")
    points.run_resumable_kmeans(
        _load_points(spark, tables), initial_centres, 3, checkpoint_path
    )
    return points.run_resumable_kmeans(
        _load_points(spark, tables), initial_centres, 6, checkpoint_path
    )


KMEANS_RESUME_SQL = f"""{_iterations_sql(_initial_centres_sql("k8"), 6)}
SELECT round_no, cluster_id, x, y, n FROM ({_history_sql(6)})"""


def kmeans_cost_by_k(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each centre set's sum of squared errors after three iterations, to help choose k."""
    centre_sets = Centres.sets_from_frame(
        load_table(spark, tables, "start_centres"), by="centre_set"
    )
    return kmeans.compute_kmeans_costs(
        _load_points(spark, tables), centre_sets, iterations=3
    )


KMEANS_COST_BY_K_SQL = f"""{_iterations_sql("SELECT * FROM start_centres", 4)}
SELECT centre_set, count(*)::INTEGER AS k, count(n)::INTEGER AS n_used,
       coalesce(sum(cost), 0) AS cost
FROM centres0 LEFT JOIN means4 USING (centre_set, cluster_id)
GROUP BY centre_set"""


def cluster_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 16 clusters and return the ten points in each that are farthest from its centre."""
    points_df = _load_points(spark, tables)
    fitted_centres = kmeans.run_iterations(
        points_df, _start(spark, tables, "k16"), 3
    ).after
    return kmeans.find_farthest_points(
        points_df, fitted_centres, k=10, tie_break="line_id"
    )


CLUSTER_OUTLIERS_SQL = f"""{_iterations_sql(_initial_centres_sql("k16"), 4)}
SELECT cluster_id, row_number() OVER farthest::INTEGER AS place, line_id, x, y,
       sqrt(squared) AS distance
FROM assigned4
WINDOW farthest AS (PARTITION BY cluster_id ORDER BY sqrt(squared) DESC, line_id)
QUALIFY place <= 10"""


def kmeans_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each 64-dimensional embedding to the nearest of ten fitted centres."""
    embeddings = load_table(spark, tables, "embeddings")
    return vectors.cluster_vectors(embeddings, dimensions=64, k=10, iterations=3)


_VECTOR_STEPS = ", ".join(f"""assigned{i} AS MATERIALIZED (
        SELECT vec_id, cluster_id, sqrt(sum((v.value - c.value) ** 2 ORDER BY axis)) AS distance
        FROM elements v JOIN centres{i - 1} c USING (axis)
        GROUP BY vec_id, cluster_id
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster_id) = 1),
    centres{i} AS MATERIALIZED (
        SELECT cluster_id, axis, coalesce(mean, value) AS value
        FROM centres{i - 1}
        LEFT JOIN (SELECT cluster_id, axis, avg(value)::FLOAT::DOUBLE AS mean
                   FROM assigned{i} JOIN elements USING (vec_id) GROUP BY ALL)
        USING (cluster_id, axis))""" for i in range(1, 5))
KMEANS_VECTORS_SQL = f"""
WITH elements AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda e: isfinite(e))) = 64),
centres0 AS (
    SELECT (dense_rank() OVER (ORDER BY vec_id) - 1)::INTEGER AS cluster_id, axis, value
    FROM elements QUALIFY cluster_id < 10),
{_VECTOR_STEPS}
SELECT * FROM assigned4"""


def kmeans_auto_start(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and store 16 centres using automatic initialization."""
    output_path = new_scratch_path(spark, "centres")
    return points.run_kmeans_auto_start(
        spark, _load_lines(spark, tables), output_path, k=16
    )


def stream_cluster_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all points and return the cluster size, mean and drift for 16 fixed centres."""
    centres = _start(spark, tables, "k16")
    output_path = new_scratch_path(spark, "clusters")
    return track_clusters(
        _stream_points(spark, tables), centres, output_path
    ).catch_up()


STREAM_CLUSTER_TOTALS_SQL = f"""{_iterations_sql(_initial_centres_sql("k16"), 1)}
SELECT cluster_id, n, m.x, m.y, sqrt((m.x - c.x) ** 2 + (m.y - c.y) ** 2) AS drift
FROM means1 m JOIN centres0 c USING (cluster_id)"""


def stream_kmeans(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 16 centres with streaming k-means, updating them on each micro-batch."""
    initial_centres = _start(spark, tables, "k16")
    output_path = new_scratch_path(spark, "centres")
    return (
        fit_streaming_kmeans(
            _stream_points(spark, tables), initial_centres, output_path
        )
        .catch_up()
        .drop("weight")
    )
