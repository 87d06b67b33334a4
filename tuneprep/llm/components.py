"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, least, posexplode

from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which shortens long chains geometrically.
    Both steps need only each node's minimum neighbour, so no task collects all neighbours of a high-degree node.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).where("node != root")
    while True:
        edges = materialize(_large_star(materialize(_small_star(edges))))
        if _is_star_forest(edges):
            return edges


def local_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each row's component, computed in memory within one task.

    ``left`` and ``right`` hold the edge endpoints as row indices into ``nodes``.
    """
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(unique_nodes))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        needs_merge = parent[left] != parent[right]
        left = parent[left[needs_merge]]
        right = parent[right[needs_merge]]
    return unique_nodes[parent[node_indices]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed_aggregate(edges, _min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour."""
    joined = join_skewed_aggregate(
        edges, _min_neighbours(edges).toDF("root", "least"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
