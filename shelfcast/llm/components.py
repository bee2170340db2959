"""Connected components: a distributed algorithm for graphs of any size, and a union-find for use within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (``node``, ``other``) to ``root``, the smallest node in its component.

    Each node's parent is its smallest neighbour. An iteration replaces the larger endpoint of every non-parent edge,
    and the smaller endpoint of every edge, with its parent. This preserves components and shortens paths until only
    stars remain (compare the star operations of Kiveris et al., 2014). No task collects a node's neighbours: the
    minimum is aggregated map-side, and both joins read materialized tables, so AQE can split skewed high-degree nodes.
    """
    oriented_edges = _orient_edges(edges, "node", "other")
    while True:
        parents = settle(
            oriented_edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        root_parents = parents.selectExpr("node AS root", "smallest AS beyond")
        joined = settle(
            oriented_edges.join(parents, "node").join(root_parents, "root", "left")
        )
        if joined.filter("root != smallest OR beyond IS NOT NULL").isEmpty():
            return oriented_edges
        rewired = joined.selectExpr(
            "if(root = smallest, node, smallest) AS one",
            "coalesce(beyond, root) AS other",
        )
        oriented_edges = _orient_edges(rewired, "one", "other")


def unite(roots: np.ndarray, ones: np.ndarray, others: np.ndarray) -> None:
    """Union sets in place along the given edges. On entry and exit, ``roots`` maps each node to its set's minimum."""
    while (unmerged := roots[ones] != roots[others]).any():
        ones = roots[ones[unmerged]]
        others = roots[others[unmerged]]
        np.minimum.at(roots, np.maximum(ones, others), np.minimum(ones, others))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _orient_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")
    )
    return settle(oriented_edges.filter("node != root").distinct())
