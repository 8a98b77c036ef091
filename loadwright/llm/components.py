"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps (Kiveris et al., 2014) reduce any graph to one star per component in a logarithmic
number of iterations. Each step is a per-node minimum and a join, so even a node with a third of all edges never has
its neighbours collected in one task. Between iterations, each task merges bounded batches of edges locally, which
eliminates most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from loadwright.workspace import checkpoint

EDGE_BATCH_SIZE = 2**20


def connected_components(
    input_edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node ID it is connected to.

    The smallest node of each component is omitted from the result.
    """
    endpoints = [col(name).cast("bigint") for name in input_edges.columns]
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).where("node != parent")
    while True:
        observation = Observation()
        edges = checkpoint(edges.observe(observation, count("*").alias("edges")))
        num_partitions = max(1, math.ceil(observation.get["edges"] / edges_at_once))
        edges = checkpoint(
            _merge_within_partitions(edges.coalesce(num_partitions), edges_at_once)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(checkpoint(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest neighbour of its parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    # Checkpoint because Spark splits a skewed join key only if neither side comes directly from an aggregation.
    return checkpoint(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    degrees = roles.groupBy("node").agg(
        count("*").alias("edges"), F.sum("is_child").alias("parents")
    )
    return degrees.where("parents > 0 AND edges > 1").isEmpty()


def _merge_within_partitions(edges: DataFrame, edges_at_once: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield _build_star_forest(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_forest(pa.Table.from_batches(buffer))

    return edges.mapInArrow(merge_partition, "node bigint, parent bigint")


def _build_star_forest(edges: pa.Table) -> pa.RecordBatch:
    """Reduce each component to a star by linking roots to smaller roots and compressing paths by pointer jumping."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})
