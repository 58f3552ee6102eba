"""Group linked items into connected components without materializing every edge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.components import find_connected_components
from lodgehouse.operators.joins import lookup


class UnionFind:
    """Vectorised union-find over the nodes ``0 .. size - 1``.

    A task adds all the edges that it finds, then emits at most one edge per linked node.
    """

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = (
                np.minimum(left, right)[is_disjoint],
                np.maximum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parent, right, left)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's component, applying path compression."""
        parents = self._parent[nodes]
        while not np.array_equal(grandparents := self._parent[parents], parents):
            self._parent[nodes] = parents = self._parent[grandparents]
        return parents

    def edges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each of the node ``ids`` to its component's minimum, without self-loops."""
        min_ids = self.smallest(ids)
        return ids[ids != min_ids], min_ids[ids != min_ids]

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of the node ``ids`` in each node's component."""
        roots = self.roots(np.arange(len(ids)))
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return min_ids[roots]


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest node in the connected component of each row's ``node``.

    ``edges`` has the columns ``node`` and ``other``.
    """
    joined = lookup(df, find_connected_components(edges, "node", "other"), ["node"])
    return joined.withColumn("component_id", F.coalesce("root", "node")).drop("root")
