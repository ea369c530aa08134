"""K-means clustering over a stream of ``(x, y)`` points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.blocks import PointBlocks, point_blocks
from linemill.operators.kmeans import Centres, kmeans_step, xy_vector
from linemill.sources.stored import StoredTable
from linemill.streaming.outputs import StreamJob, batch_commit_marker, maintain_summary


def track_clusters(points: DataFrame, centres: Centres, folder: str) -> StreamJob:
    """Maintain each cluster's size and mean, and the mean's ``drift`` from its fixed centre."""
    centres_df = centres.to_frame(points.sparkSession).toDF(
        "cluster_id", "centre_x", "centre_y"
    )
    drift = F.hypot(F.col("x") - F.col("centre_x"), F.col("y") - F.col("centre_y"))

    def with_drift(clusters: DataFrame) -> DataFrame:
        joined = clusters.join(centres_df, "cluster_id")
        return joined.select("cluster_id", "n", "x", "y", drift.alias("drift"))

    return maintain_summary(kmeans_step(points, centres), with_drift, folder)


def fit_streaming_kmeans(
    points: DataFrame, initial_centres: Centres, folder: str, decay: float = 1.0
) -> StreamJob:
    """Update the centres with every batch, as in mini-batch k-means (Sculley, 2010).

    A centre is the weighted mean of the ``n`` points assigned to it. Each batch multiplies the
    ``weight`` of earlier batches by ``decay``, so a value below 1 tracks drifting clusters.
    """
    if not 0 < decay <= 1:
        raise ValueError(f"decay must lie in (0, 1], not {decay}")
    spark = points.sparkSession
    initial_df = initial_centres.to_frame(
        spark,
        n=np.zeros(len(initial_centres), np.int64),
        weight=np.zeros(len(initial_centres)),
    )
    table = StoredTable(spark, f"{folder}/result", initial_df.schema)

    def fit_batch(batch: DataFrame, batch_id: int) -> None:
        model_df = table.read() if table.version().number else initial_df
        model = model_df.toArrow().sort_by("cluster_id")
        weights = model["weight"].to_numpy() * decay
        with point_blocks(batch, xy_vector()) as blocks:
            centres, counts = _update_centres(
                blocks, Centres.from_rows(model), weights, seed=batch_id
            )
        updated_df = centres.to_frame(
            spark, n=model["n"].to_numpy() + counts, weight=weights + counts
        )
        table.replace(updated_df, batch_commit_marker(batch_id))

    return StreamJob(points.writeStream.foreachBatch(fit_batch), folder, table.read)


def _update_centres(
    blocks: PointBlocks, centres: Centres, weights: np.ndarray, seed: int
) -> tuple[Centres, np.ndarray]:
    """Return the centres after one batch and the number of its points assigned to each."""
    positions = centres.positions.copy()
    [sums] = blocks.cluster_sums([positions])
    # Reseed centres that have never been assigned a point, using points far from the other centres.
    empty_indices = np.flatnonzero(weights + sums.counts == 0)
    if len(empty_indices) and len(
        samples := blocks.draw(len(empty_indices), seed, away_from=positions)
    ):
        positions[empty_indices[: len(samples)]] = samples
        [sums] = blocks.cluster_sums([positions])
    learning_rate = sums.counts / np.maximum(weights + sums.counts, 1)
    new_positions = positions + learning_rate[:, None] * (
        sums.means(positions) - positions
    )
    return Centres(centres.ids, new_positions), sums.counts
