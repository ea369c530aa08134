"""Vectorised distance computations on blocks of points.

A block is a ``dimensions x points`` array. Centres are passed as data, so an iteration triggers no
code generation and hundreds of centres add only arithmetic cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# Squared distances below this have lost precision to underflow. The rescale factor brings
# underflowed and overflowed values back into range.
MIN_SQUARED_DISTANCE = np.finfo(np.float64).tiny
RESCALE_FACTOR = 2.0**600


def to_block(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a block."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def squared_distances(
    block: np.ndarray, centre: np.ndarray, scale: float = 1.0
) -> np.ndarray:
    """Return the squared Euclidean distance from each point to ``centre``.

    Uses differences rather than dot products, whose rounding error would affect ties and near ties.
    """
    with np.errstate(over="ignore"):
        diffs = block - centre[:, None]
        if scale != 1:
            diffs *= scale
        return np.square(diffs, out=diffs).sum(axis=0)


def find_nearest_centroids(
    block: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Ties go to the first centre. Points whose squared distance overflows or underflows a double are
    assigned using rescaled differences.
    """
    labels, sq_dists = _find_nearest_scaled(block, centres, 1.0)
    for out_of_range, scale in (
        (np.isinf(sq_dists), 1 / RESCALE_FACTOR),
        (sq_dists < MIN_SQUARED_DISTANCE, RESCALE_FACTOR),
    ):
        if out_of_range.any():
            labels[out_of_range] = _find_nearest_scaled(
                block[:, out_of_range], centres, scale
            )[0]
    return labels, sq_dists


def make_cluster_assigner(
    ids: np.ndarray, centres: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    """Build a function mapping vectors to their nearest centre's ``cluster_id`` and ``distance``."""

    def nearest_centre(vectors: pa.Array) -> pa.Array:
        block = to_block(vectors)
        labels, sq_dists = find_nearest_centroids(block, centres)
        distances = np.sqrt(sq_dists)
        out_of_range = np.isinf(sq_dists) | (sq_dists < MIN_SQUARED_DISTANCE)
        distances[out_of_range] = np.hypot.reduce(
            block[:, out_of_range] - centres[labels[out_of_range]].T, initial=0.0
        )
        return pa.StructArray.from_arrays(
            [ids[labels], distances], ["cluster_id", "distance"]
        )

    return nearest_centre


def cluster_sums(
    block: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each cluster's weighted point count, sum of squared distances and coordinate sums."""
    labels, sq_dists = find_nearest_centroids(block, centres)
    terms = (np.ones(len(labels)), sq_dists, *block)
    sums = [np.bincount(labels, term * weights, len(centres)) for term in terms]
    return np.column_stack(sums)[: len(centres)]


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of vectors into a single row ``(dimensions, block)``."""
    for batch in batches:
        if batch.num_rows:
            block = to_block(batch[0])
            yield pa.record_batch(
                {"dimensions": [len(block)], "block": [block.tobytes()]}
            )


def sum_clusters(
    centre_sets: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``cluster_sums`` for every set of centres, as ``(slot, total)`` rows."""
    totals = None
    for block in _unpack_blocks(batches):
        sums = np.vstack([cluster_sums(block, centres) for centres in centre_sets])
        totals = sums if totals is None else totals + sums
    if totals is not None:
        yield _slots(totals)


def sum_outer_products(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of a partition's sparse ``(places, values)`` as ``(slot, total)`` rows."""
    gram = np.zeros((width, width))
    for batch in batches:
        indices, values = batch["places"], batch["values"]
        rows = np.repeat(np.arange(batch.num_rows), indices.value_lengths().to_numpy())
        dense = np.zeros((batch.num_rows, width))
        dense[rows, indices.flatten().to_numpy()] = values.flatten().to_numpy()
        gram += dense.T @ dense
    yield _slots(gram)


def draw_points(
    centres: np.ndarray | None, size: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Draw up to ``size`` ``(ticket, point)`` rows from a partition by weighted reservoir sampling.

    A point's weight is its squared distance to the nearest centre, or 1 if ``centres`` is None.
    ``ticket`` is its random priority: the highest priorities across all partitions form a weighted
    sample without replacement.
    """
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    reservoir = None
    for block in _unpack_blocks(batches):
        weights = 1.0 if centres is None else find_nearest_centroids(block, centres)[1]
        priorities = weights / rng.exponential(size=block.shape[1])
        candidates = np.vstack([priorities, block])[:, priorities > 0]
        reservoir = (
            candidates if reservoir is None else np.hstack([reservoir, candidates])
        )
        reservoir = reservoir[:, np.argsort(-reservoir[0])[:size]]
    if reservoir is not None and reservoir.size:
        yield pa.record_batch({"ticket": reservoir[0], "point": list(reservoir[1:].T)})


def _find_nearest_scaled(
    block: np.ndarray, centres: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(block.shape[1], np.int64)
    min_sq_dists = np.full(block.shape[1], np.inf)
    for label, centre in enumerate(centres):
        sq_dists = squared_distances(block, centre, scale)
        np.putmask(labels, sq_dists < min_sq_dists, label)
        np.fmin(min_sq_dists, sq_dists, out=min_sq_dists)
    return labels, min_sq_dists


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for dimensions, block in zip(batch["dimensions"].to_pylist(), batch["block"]):
            yield np.frombuffer(block.as_buffer()).reshape(dimensions, -1)


def _slots(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})
