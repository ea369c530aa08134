"""Points packed into numeric blocks for iterative, multi-pass algorithms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.kernels import vectors
from linemill.operators.aggregates import group_sums
from linemill.operators.ordering import top_k
from linemill.plans.sizing import get_num_partitions

SLOT_SCHEMA = "slot bigint, total double"
MAX_COLLECTED_SLOTS = 1_000_000


@dataclass(frozen=True)
class ClusterSums:
    """Per-cluster point count, sum of squared distances to the centroid, and sum of points."""

    counts: np.ndarray
    costs: np.ndarray
    totals: np.ndarray

    @classmethod
    def from_rows(cls, sums: np.ndarray) -> ClusterSums:
        """Build an instance from the output of the ``cluster_sums`` kernel."""
        return cls(sums[:, 0].astype(np.int64), sums[:, 1], sums[:, 2:])

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.costs.sum())

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, using the matching ``fallback`` row for empty clusters."""
        counts = self.counts[:, None]
        return np.where(counts > 0, self.totals / np.maximum(counts, 1), fallback)


class PointBlocks:
    """Cached blocks of points. Each pass returns a fixed-size result without shuffling points."""

    def __init__(self, blocks_df: DataFrame) -> None:
        self._blocks = blocks_df
        self._n_partitions = get_num_partitions(blocks_df)

    def cluster_sums(self, centroid_sets: Sequence[np.ndarray]) -> list[ClusterSums]:
        """Compute cluster sums independently for each set of centroids, in a single pass."""
        shape = (sum(map(len, centroid_sets)), centroid_sets[0].shape[1] + 2)
        partials_df = self._blocks.mapInArrow(
            partial(vectors.sum_clusters, centroid_sets), SLOT_SCHEMA
        )
        sums = sum_partials(partials_df, shape, self._n_partitions)
        end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
        return [
            ClusterSums.from_rows(rows) for rows in np.split(sums, end_offsets[:-1])
        ]

    def draw(
        self, size: int, seed: int, away_from: np.ndarray | None = None
    ) -> np.ndarray:
        """Sample up to ``size`` points, uniformly or weighted by distance.

        With ``away_from``, each point is weighted by its squared distance from those centroids.
        """
        sample_partition = partial(vectors.draw_points, away_from, size, seed)
        candidates_df = self._blocks.mapInArrow(
            sample_partition, "ticket double, point array<double>"
        )
        sampled_rows = top_k(candidates_df, [F.desc("ticket")], size).collect()
        return np.array([row.point for row in sampled_rows])


@contextmanager
def point_blocks(points: DataFrame, vector: Column) -> Iterator[PointBlocks]:
    """Parse, pack and cache the points once. Lineage is kept, so lost blocks are recomputed."""
    vectors_df = points.select(vector.cast("array<double>"))
    blocks_df = vectors_df.mapInArrow(
        vectors.pack_blocks, "dimensions bigint, block binary"
    ).persist()
    try:
        yield PointBlocks(blocks_df)
    finally:
        blocks_df.unpersist()


def sum_partials(
    partials_df: DataFrame, shape: tuple[int, int], n_partitions: int | None = None
) -> np.ndarray:
    """Sum the ``(slot, total)`` rows from all tasks into an array of the given shape.

    Rows are aggregated in Spark first, unless there are few enough to collect to the driver.
    """
    n_slots = shape[0] * shape[1]
    if n_partitions is None or n_partitions * n_slots > MAX_COLLECTED_SLOTS:
        partials_df = group_sums(partials_df, ["slot"])
    table = partials_df.toArrow()
    return np.bincount(
        table["slot"].to_numpy(), table["total"].to_numpy(), n_slots
    ).reshape(shape)
