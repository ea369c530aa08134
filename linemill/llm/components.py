"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.scratch import ScratchStorage
from linemill.operators.joins import join_left

# Number of edges a task buffers before contracting them.
MAX_LOCAL_EDGES = 2_000_000


def connected_components(input_edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest id.

    ``input_edges`` has two id columns. Each iteration replaces every edge's smaller endpoint with
    that endpoint's smallest neighbour, then each task contracts its local edges into stars. Path
    lengths halve on every iteration. Edges are grouped only by their larger endpoint, which has few
    of them, so the hub of a huge component never causes a skewed group. Where the hub is a join
    key, it is salted.
    """
    endpoints = [F.col(name).cast("bigint") for name in input_edges.columns]
    edges = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = scratch.save(
            by_node.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        edges = join_left(edges, scratch.save(parents), "root")
        edges = edges.select("node", F.coalesce("parent", "root").alias("root"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``: the root of the row's ``node``, or the node's own id if it has none."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars that link each non-root node to its component's smallest id."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        node, root = to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
        return pa.record_batch({"node": node, "root": root})

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_LOCAL_EDGES:
            # The last node's edges may continue in the next batch, so keep its new edge buffered.
            contracted = contract(buffer)
            yield contracted[:-1]
            buffer = [contracted[-1:]]
    if buffer:
        yield contract(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).count() == 0
