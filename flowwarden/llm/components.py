"""Local and distributed connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.joins import salted_lookup
from flowwarden.sources.workspace import stage


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges ``(left[i], right[i])``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return salted_lookup(edges, min_parents, [join_key], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.max("is_child").alias("is_child"), F.count("*").alias("edges"))
        .filter("is_child = 1 AND edges > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest id. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never add edges and converge in O(log^2 n) iterations. Each step is materialized in the
    shared directory.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    edges = stage(oriented_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        large_star_edges = _with_min_parent(edges, "parent").selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        small_star_edges = _with_min_parent(
            stage(large_star_edges.distinct()), "node"
        ).selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        edges = stage(small_star_edges.distinct())
    return edges.withColumnRenamed("parent", "root")
