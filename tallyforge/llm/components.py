"""Connected components of a duplicate graph, computed within each task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_columns
from tallyforge.operators.joins import join_summary
from tallyforge.plans.workspace import materialize


class UnionFind:
    """Disjoint-set structure over the rows of a single task.

    Lets a task emit one edge per row, pointing to the row's root, instead of every matching pair.
    """

    def __init__(self, ids: np.ndarray):
        self._ids, self._node_of = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Union pairs of rows, given by their indices in ``ids``."""
        left = self._node_of[left_indices]
        right = self._node_of[right_indices]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed := self._roots[self._roots], self._roots
            ):
                self._roots = compressed

    def roots(self) -> np.ndarray:
        """Return the smallest ID in each row's component."""
        return self._ids[self._roots[self._node_of]]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable ID.

    The smallest node of each component is omitted. Duplicate edges, self-loops and edges with a
    null endpoint are ignored.

    Each iteration applies one step of pointer jumping. A node then keeps the edge to its smallest
    neighbour and reattaches its other edges to that neighbour. The edge count never grows, chains
    shrink geometrically, and the loop ends when the graph is a star forest. Each iteration is
    materialized. Pointer jumping uses a broadcast join for small edge counts, and otherwise a join
    that salts the centres of large stars.
    """
    edges = _materialize_edges(edge_list, *as_columns(edge_list.columns))
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined_df = join_summary(edges, grandparents, ["parent"], edges.count())
        target = F.coalesce("grandparent", "parent")
        min_target = F.col("lowest")
        min_target_df = joined_df.withColumn(
            "lowest", F.min(target).over(Window.partitionBy("node"))
        )
        edges = _materialize_edges(
            min_target_df,
            F.when(target == min_target, F.col("node")).otherwise(target),
            min_target,
        )
    return edges.toDF("node", "component")


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize the distinct edges, each directed from its larger ID to its smaller ID."""
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return materialize(edges.distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg(((F.max("is_child") == 1) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
