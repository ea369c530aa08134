"""k-means with automatic centre initialisation.

Initialisation follows "Scalable K-Means++" (Bahmani et al., 2012): a few passes sample candidates,
favouring distant points, and one more weights each candidate by its cluster size. Several sets of
initial centres are seeded from this coreset, whose size depends only on ``k``. A quantile grid
provides one more set, as it is hard to beat on uniformly distributed data. All sets are refined
together on the full dataset, and the result with the lowest cost is returned.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.kernels import vectors
from linemill.operators.blocks import ClusterSums, PointBlocks, point_blocks
from linemill.operators.kmeans import Centres
from linemill.operators.ordering import require_positive
from linemill.plans.lineage import checkpoint

CANDIDATES_PER_CENTRE = 4
WEIGHTED_SAMPLING_ROUNDS = 2
CORESET_RESTARTS = 12
CORESET_ITERATIONS = 12
REFINED_STARTS = 2


def fit_centres(
    points: DataFrame,
    vector: Column,
    k: int,
    grid: Mapping[int, int],
    tolerance: float = 0.002,
    seed: int = 0,
    max_iterations: int = 100,
) -> tuple[Centres, np.ndarray]:
    """Return ``k`` centres and their cluster sizes, or one per distinct point if there are fewer.

    The fit has converged when no cluster is empty and another iteration would reduce the cost by at
    most the fraction ``tolerance``. Raises ``RuntimeError`` if it does not converge within
    ``max_iterations``. ``grid`` maps vector axes to their number of quantile bins for the grid
    initialisation; the axes are split in the order given.
    """
    require_positive(k)
    points = checkpoint(points.select(vector.alias("vector")))
    with point_blocks(points, F.col("vector")) as blocks:
        candidates = _sample_candidates(blocks, k, seed)
        if not len(candidates):
            return Centres.numbered([]), np.zeros(0, np.int64)
        [candidate_sums] = blocks.cluster_sums([candidates])
        non_empty = candidate_sums.counts > 0
        if np.count_nonzero(non_empty) <= k:
            return (
                Centres.numbered(candidates[non_empty]),
                candidate_sums.counts[non_empty],
            )
        coreset = candidate_sums.means(candidates)[non_empty]
        initial_centres = _seed_from_coreset(
            coreset, candidate_sums.counts[non_empty], k, np.random.default_rng(seed)
        )
        initial_centres.append(
            _compute_cell_means(
                _assign_grid_cells(points, grid), shape=initial_centres[0].shape
            )
        )
        centres, sums = _refine_centres(
            blocks, initial_centres, candidates, tolerance, max_iterations
        )
    return Centres.numbered(centres), sums.counts


def _sample_candidates(blocks: PointBlocks, k: int, seed: int) -> np.ndarray:
    """Sample more than ``k`` distinct points covering the data, or all if there are too few."""
    sample_size = CANDIDATES_PER_CENTRE * k
    candidates = np.unique(blocks.draw(sample_size, seed), axis=0)
    for round_no in count(1):
        sample = blocks.draw(sample_size, seed + round_no, away_from=candidates)
        if not len(sample):
            break
        candidates = np.unique(np.vstack([candidates, sample]), axis=0)
        if round_no >= WEIGHTED_SAMPLING_ROUNDS and len(candidates) > k:
            break
    return candidates


def _seed_from_coreset(
    coreset: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run k-means++ several times on the weighted coreset and return the lowest-cost results."""
    runs = []
    for _ in range(CORESET_RESTARTS):
        seed_indices = []
        min_sq_distances = np.ones(len(coreset))
        while len(seed_indices) < k:
            index = np.argmax(
                weights * min_sq_distances / rng.exponential(size=len(coreset))
            )
            sq_distances = vectors.squared_distances(coreset.T, coreset[index])
            min_sq_distances = (
                np.minimum(min_sq_distances, sq_distances)
                if seed_indices
                else sq_distances
            )
            seed_indices.append(index)
        centres = coreset[seed_indices]
        for _ in range(CORESET_ITERATIONS):
            sums = ClusterSums.from_rows(
                vectors.cluster_sums(coreset.T, centres, weights)
            )
            centres = sums.means(centres)
        runs.append((sums.cost, centres))
    return [
        centres for _, centres in sorted(runs, key=lambda run: run[0])[:REFINED_STARTS]
    ]


def _assign_grid_cells(points: DataFrame, grid: Mapping[int, int]) -> DataFrame:
    """Assign each point a grid ``cell`` using approximate quantiles, collected once per cell."""
    vector, cell = F.col("vector"), F.col("cell")
    cells = points.withColumn("cell", F.lit(0))
    for axis, n_bins in grid.items():
        if n_bins > 1:
            quantiles = F.percentile_approx(
                vector[axis], [i / n_bins for i in range(1, n_bins)]
            )
            cell_quantiles = cells.groupBy("cell").agg(quantiles).collect()
            bin_edges = F.create_map(
                *(F.lit(entry) for row in cell_quantiles for entry in row)
            )[cell]
            bin_index = sum(
                (vector[axis] > bin_edges[i]).cast("int") for i in range(n_bins - 1)
            )
            cells = cells.withColumn("cell", cell * n_bins + bin_index)
    return cells


def _compute_cell_means(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the cell means as centres, repeating them if ties leave too few non-empty cells."""
    means = cells.groupBy("cell").agg(
        *(F.avg(F.col("vector")[axis]) for axis in range(shape[1]))
    )
    return np.resize(sorted(means.drop("cell").collect()), shape)


def _refine_centres(
    blocks: PointBlocks,
    initial_centres: list[np.ndarray],
    candidates: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, ClusterSums]:
    """Iterate on all initialisations until the lowest-cost run converges with no empty cluster."""

    def run_iteration(
        runs: list[tuple[np.ndarray, ClusterSums]],
    ) -> list[tuple[np.ndarray, ClusterSums]]:
        new_centres = [
            _update_centres(centres, sums, candidates) for centres, sums in runs
        ]
        return list(zip(new_centres, blocks.cluster_sums(new_centres)))

    runs = run_iteration(
        list(zip(initial_centres, blocks.cluster_sums(initial_centres)))
    )
    for _ in range(max_iterations):
        best_index = np.argmin([sums.cost for _, sums in runs])
        centres, sums = runs[best_index]
        runs = run_iteration(runs)
        if (
            sums.counts.all()
            and runs[best_index][1].cost >= (1 - tolerance) * sums.cost
        ):
            return centres, sums
    raise RuntimeError(
        f"the centres have not settled after {max_iterations} iterations"
    )


def _update_centres(
    centres: np.ndarray, sums: ClusterSums, candidates: np.ndarray
) -> np.ndarray:
    """Move centres to their cluster means and reseed empty clusters at the farthest candidate."""
    new_centres = sums.means(centres)
    for empty_index in np.flatnonzero(sums.counts == 0):
        new_centres[empty_index] = candidates[
            vectors.find_nearest_centroids(candidates.T, new_centres)[1].argmax()
        ]
    return new_centres
