"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.sources.workspace import Scratch

_EDGE_SCHEMA = "node bigint, root bigint"

# Number of Arrow batches to contract at once: one million edges at Spark's default batch size.
_BATCHES = 100


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, _BATCHES)):
        endpoints = np.stack(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(*node_indices.reshape(2, -1), len(nodes))]
        is_child = roots != nodes
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[is_child], "root": roots[is_child]}
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their smallest parent."""
    parent_edges = edges.select(
        F.col("node").alias("root"), F.col("root").alias("lower")
    )
    endpoints = parent_edges.unionByName(edges.select("root"), allowMissingColumns=True)
    degrees = endpoints.groupBy("root").agg(
        F.min("lower").alias("lower"), F.count("*").alias("edges")
    )
    return degrees.filter(F.col("lower").isNotNull() & (F.col("edges") > 1)).drop(
        "edges"
    )


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. Roots have no output row of their own. Each
    iteration redirects every edge to its root's root (pointer jumping), then repartitions by node
    and contracts the edges within each partition, so a path of n nodes takes about log n
    iterations. Edges are never collected by root, so component size is not limited. The result is
    stored in ``scratch``.
    """
    edges = scratch.hold(input_edges.mapInArrow(_contract_edges, _EDGE_SCHEMA))
    while not (unconverged := scratch.hold(_find_unconverged_nodes(edges))).isEmpty():
        updated = edges.join(unconverged, "root", "left").select(
            "node", F.coalesce("lower", "root")
        )
        edges = scratch.hold(
            updated.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace the node id in the ``root`` column with the root of that node's component."""
    root_lookup = components.select(
        F.col("node").alias("root"), F.col("root").alias("lower")
    )
    joined = df.join(root_lookup, "root", "left")
    return joined.withColumn("root", F.coalesce("lower", "root")).drop("lower")
