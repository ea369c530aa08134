"""Cluster a table of high-dimensional vectors ``(vec_id, embedding)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import is_finite
from linemill.operators.kmeans import Centres, kmeans_assign, run_iterations
from linemill.operators.ordering import require_positive


def filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose embedding has exactly ``dimensions`` elements, all non-null and finite."""
    is_valid = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda element: is_finite(element)
    )
    return embeddings.select("vec_id", "embedding").filter(is_valid)


def cluster_vectors(
    embeddings: DataFrame, dimensions: int, k: int, iterations: int
) -> DataFrame:
    """Cluster the valid vectors with k-means, initialised from the ``k`` with the smallest ids."""
    require_positive(k)
    vectors = filter_valid_vectors(embeddings, dimensions)
    embedding = F.col("embedding")
    seed_vectors = [row.embedding for row in vectors.orderBy("vec_id").take(k)]
    initial_centres = Centres.numbered(np.reshape(seed_vectors, (-1, dimensions)))
    fitted_centres = run_iterations(
        vectors, initial_centres, iterations, embedding
    ).after
    return kmeans_assign(vectors, fitted_centres, embedding).drop("embedding")
