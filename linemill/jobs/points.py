"""K-means clustering of points stored as ``x,y`` lines."""

from __future__ import annotations

import math
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs.results import validate_output_path, overwrite_result
from linemill.operators.blocks import point_blocks
from linemill.operators.kmeans import (
    Centres,
    compute_centroid,
    iterate_kmeans,
    kmeans_fit,
    xy_vector,
)
from linemill.operators.ordering import require_positive
from linemill.operators.seeding import fit_centres
from linemill.sources import filesystem
from linemill.sources.layouts import POINTS
from linemill.sources.records import read_records
from linemill.sources.sinks import write_key_values, write_table
from linemill.sources.text import Source


def run_kmeans_fit(
    spark: SparkSession,
    source: Source,
    output: str,
    k: int = 2,
    iterations: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Run k-means with default initialization and overwrite the output with the final centroids."""
    validate_output_path(spark, output, source)
    centroids = kmeans_fit(read_records(spark, source, POINTS, strict), k, iterations)
    write_key_values(centroids, output, "{cluster_id}", "{x},{y}")
    return centroids


def run_kmeans_single_round(
    spark: SparkSession, source: Source, output: str, strict: bool = False
) -> DataFrame:
    """Write the centroid of all points (the result of one iteration), overwriting the output."""
    centroid = compute_centroid(read_records(spark, source, POINTS, strict))
    return overwrite_result(
        centroid, output, [source], "{cluster_id}", "{x},{y}", ["cluster_id"]
    )


def run_kmeans_auto_start(
    spark: SparkSession, source: Source, output: str, k: int
) -> DataFrame:
    """Fit k centroids with automatic seeding and write them as Parquet, overwriting the output.

    Load the saved table with ``Centres.from_frame`` to assign points to clusters in a later run.
    """
    validate_output_path(spark, output, source)
    require_positive(k)
    points = read_records(spark, source, POINTS, strict=False)
    n_x_bins = math.isqrt(k)
    centroids, cluster_sizes = fit_centres(
        points, xy_vector(), k, grid={0: n_x_bins, 1: k // n_x_bins}
    )
    return write_table(centroids.to_frame(spark, n=cluster_sizes), output)


def run_resumable_kmeans(
    points: DataFrame, initial_centroids: Centres, iterations: int, folder: str
) -> DataFrame:
    """Run k-means, saving the centroids after each iteration and resuming from those in ``folder``.

    Returns the centroids and cluster sizes for every ``round_no`` up to ``iterations``. A saved
    iteration is reused only if it has a ``_SUCCESS`` marker. Raises ``ValueError`` if ``folder``
    contains a run with different ``initial_centroids``.
    """
    require_positive(iterations, "iterations")
    spark = points.sparkSession
    _validate_initial_centroids(spark, initial_centroids, folder)
    paths = [
        f"{folder}/iteration-{iteration:06d}" for iteration in range(1, iterations + 1)
    ]
    n_completed = 0
    while n_completed < iterations and filesystem.exists(
        spark, f"{paths[n_completed]}/_SUCCESS"
    ):
        n_completed += 1
    centroids = (
        Centres.from_frame(spark.read.parquet(paths[n_completed - 1]))
        if n_completed
        else initial_centroids
    )
    with point_blocks(points, xy_vector()) as blocks:
        for iteration, step in zip(
            range(n_completed + 1, iterations + 1), iterate_kmeans(blocks, centroids)
        ):
            updated_centroids = step.after.to_frame(spark, n=step.sums.counts)
            write_table(
                updated_centroids.select(F.lit(iteration).alias("round_no"), "*"),
                paths[iteration - 1],
            )
    return spark.read.parquet(*paths)


def _validate_initial_centroids(
    spark: SparkSession, centroids: Centres, folder: str
) -> None:
    digest = sha256(
        centroids.ids.astype("<i8").tobytes()
        + centroids.positions.astype("<f8").tobytes()
    )
    if not filesystem.exists(spark, f"{folder}/start"):
        filesystem.publish_text(spark, f"{folder}/start", digest.hexdigest())
    elif filesystem.read_text(spark, f"{folder}/start") != digest.hexdigest():
        raise ValueError(f"{folder} holds a run from another start")
