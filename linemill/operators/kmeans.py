"""k-means clustering from given initial centres.

Each point is assigned to its nearest centre by Euclidean distance, with ties broken by the lowest
``cluster_id``. An iteration updates each centre to the mean of its points, rounded to 32-bit floats
so that summation order does not affect later iterations. Empty clusters keep their centre.
Points are ``(x, y)`` unless a ``vector`` column of equal-length, finite arrays is given.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.kernels import vectors
from linemill.operators.blocks import ClusterSums, PointBlocks, point_blocks
from linemill.operators.ordering import require_positive, top_k_per_group
from linemill.plans.sizing import collect_bounded

# Every task holds all centres in memory, so this limit applies whenever they are read from a table.
MAX_CENTRES = 1_000_000


@dataclass(frozen=True)
class Centres:
    """A k-means model: ascending cluster ``ids`` and one row of ``positions`` per cluster."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray | Sequence[Sequence[float]]) -> Centres:
        """Create centres with sequential ids starting at 0."""
        return cls(
            np.arange(len(positions), dtype=np.int32), np.asarray(positions, np.float64)
        )

    @classmethod
    def from_frame(cls, centres: DataFrame, max_centres: int = MAX_CENTRES) -> Centres:
        """Collect ``(cluster_id, x, y)`` rows; raise if there are more than ``max_centres``."""
        return cls.from_rows(
            _collect_centres(centres.select("cluster_id", "x", "y"), max_centres)
        )

    @classmethod
    def sets_from_frame(
        cls, centres: DataFrame, by: str, max_centres: int = MAX_CENTRES
    ) -> dict[str, Centres]:
        """Like ``from_frame``, but return one set of centres per value of the ``by`` column."""
        table = _collect_centres(
            centres.select(by, "cluster_id", "x", "y"), max_centres
        )
        names = np.array(table[by].to_pylist(), dtype=object)
        return {
            name: cls.from_rows(table.filter(names == name))
            for name in sorted(set(names))
        }

    @classmethod
    def from_rows(cls, table: pa.Table) -> Centres:
        """Create centres from an Arrow table of ``(cluster_id, x, y)`` rows."""
        table = table.sort_by("cluster_id")
        positions = np.column_stack([table["x"].to_numpy(), table["y"].to_numpy()])
        return cls(table["cluster_id"].to_numpy(), positions.astype(np.float64))

    def __len__(self) -> int:
        return len(self.ids)

    def moved(self, sums: ClusterSums) -> Centres:
        """Return the updated centres after one iteration."""
        rounded_means = sums.means(self.positions).astype(np.float32)
        return Centres(
            self.ids, np.where(sums.counts[:, None] > 0, rounded_means, self.positions)
        )

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return ``(cluster_id, x, y, *columns)`` in one partition, to be written as one file."""
        x, y = self.positions.reshape(-1, 2).T
        table = pa.table({"cluster_id": self.ids, "x": x, "y": y, **columns})
        return spark.createDataFrame(table).coalesce(1)


@dataclass(frozen=True)
class Iteration:
    """The centres ``before`` and ``after`` one iteration, and the ``sums`` used to update them."""

    before: Centres
    sums: ClusterSums
    after: Centres

    @property
    def longest_move(self) -> float:
        """The maximum distance any centre moved in this iteration."""
        shifts = np.linalg.norm(self.after.positions - self.before.positions, axis=1)
        return float(shifts.max(initial=0.0))


def xy_vector() -> Column:
    """Combine the ``x`` and ``y`` columns into an array column."""
    return F.array("x", "y")


def iterate_kmeans(blocks: PointBlocks, centres: Centres) -> Iterator[Iteration]:
    """Lazily yield an infinite sequence of k-means iterations."""
    while True:
        [sums] = blocks.cluster_sums([centres.positions])
        iteration = Iteration(centres, sums, centres.moved(sums))
        yield iteration
        centres = iteration.after


def run_iterations(
    points: DataFrame, centres: Centres, iterations: int, vector: Column | None = None
) -> Iteration:
    """Run a fixed number of iterations and return the last one."""
    require_positive(iterations, "iterations")
    with point_blocks(points, xy_vector() if vector is None else vector) as blocks:
        return next(islice(iterate_kmeans(blocks, centres), iterations - 1, None))


def kmeans_assign(
    points: DataFrame, centres: Centres, vector: Column | None = None
) -> DataFrame:
    """Add each point's ``cluster_id`` and ``distance``. Returns no rows if ``centres`` is empty."""
    id_type = "int" if centres.ids.dtype == np.int32 else "bigint"
    find_nearest = F.arrow_udf(
        vectors.make_cluster_assigner(centres.ids, centres.positions),
        f"cluster_id {id_type}, distance double",
    )
    nearest = find_nearest(
        (xy_vector() if vector is None else vector).cast("array<double>")
    )
    points = points.filter(F.lit(len(centres) > 0))
    return points.withColumn("_nearest", nearest).select(*points.columns, "_nearest.*")


def kmeans_step(points: DataFrame, centres: Centres) -> DataFrame:
    """Return ``(cluster_id, x, y, n)``: the unrounded mean and size of each non-empty cluster."""
    return _compute_cluster_means(kmeans_assign(points.select("x", "y"), centres))


def compute_centroid(points: DataFrame) -> DataFrame:
    """Return the mean of all points as cluster 0, like ``kmeans_step`` with identical centres."""
    return _compute_cluster_means(points.withColumn("cluster_id", F.lit(0)))


def kmeans_fit(
    points: DataFrame, k: int = 2, iterations: int = 3, init: Centres | None = None
) -> DataFrame:
    """Run a fixed number of iterations and return the ``kmeans_step`` result of the last one.

    Without ``init``, all ``k`` centres start at ``(1/k, 1/k)``. The first iteration then assigns
    every point to cluster 0, and each later one populates at most one more cluster.
    """
    require_positive(k)
    initial_centres = (
        Centres.numbered(np.full((k, 2), 1 / k, np.float32)) if init is None else init
    )
    last_iteration = run_iterations(points, initial_centres, iterations)
    means = Centres(
        initial_centres.ids, last_iteration.sums.means(last_iteration.before.positions)
    )
    return means.to_frame(points.sparkSession, n=last_iteration.sums.counts).filter(
        F.col("n") > 0
    )


def kmeans_converge(
    points: DataFrame,
    centres: Centres,
    tolerance: float = 0.05,
    max_iterations: int = 20,
) -> DataFrame:
    """Iterate until no centre moves more than ``tolerance`` or ``max_iterations`` is reached.

    Returns every centre with its final cluster size ``n``, the iteration count ``rounds``, and a
    ``converged`` flag.
    """
    require_positive(max_iterations, "max_iterations")
    with point_blocks(points, xy_vector()) as blocks:
        for n_iterations, iteration in enumerate(
            iterate_kmeans(blocks, centres), start=1
        ):
            converged = iteration.longest_move <= tolerance
            if converged or n_iterations == max_iterations:
                break
    result = iteration.after.to_frame(points.sparkSession, n=iteration.sums.counts)
    return result.withColumns(
        {"rounds": F.lit(n_iterations), "converged": F.lit(converged)}
    )


def compute_kmeans_costs(
    points: DataFrame, initial_centres: Mapping[str, Centres], iterations: int
) -> DataFrame:
    """Return ``k``, the non-empty cluster count and the final squared error per initialisation.

    All models are trained together, so the points are scanned ``iterations + 1`` times in total.
    """
    models = list(initial_centres.values())
    model_sums: list[ClusterSums] = []
    if models:
        with point_blocks(points, xy_vector()) as blocks:
            for _ in range(iterations + 1):
                model_sums = blocks.cluster_sums([model.positions for model in models])
                models = [model.moved(sums) for model, sums in zip(models, model_sums)]
    report = {
        "centre_set": pa.array(list(initial_centres), pa.string()),
        "k": pa.array([len(model) for model in models], pa.int32()),
        "n_used": pa.array(
            [np.count_nonzero(sums.counts) for sums in model_sums], pa.int32()
        ),
        "cost": pa.array([sums.cost for sums in model_sums], pa.float64()),
    }
    return points.sparkSession.createDataFrame(pa.table(report))


def find_farthest_points(
    points: DataFrame, centres: Centres, k: int, tie_break: str
) -> DataFrame:
    """Return the ``k`` points in each cluster that are farthest from its centre."""
    assignments = kmeans_assign(points, centres)
    return top_k_per_group(
        assignments, ["cluster_id"], [F.desc("distance"), tie_break], k
    )


def _compute_cluster_means(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy("cluster_id")
    return clusters.agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")
    )


def _collect_centres(centres: DataFrame, max_centres: int) -> pa.Table:
    table = collect_bounded(centres, max_centres)
    if table is None:
        raise ValueError(
            f"k-means takes at most {max_centres} centres; raise max_centres for more"
        )
    return table
