"""BK-trees over 64-bit fingerprints, with vectorised construction and search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lodgehouse.llm.arrays import RankBitmap, concat_ranges

# Hamming distances range from 0 to 64.
_FAN_OUT = 65

# Maximum number of (query, node) pairs processed per search step.
_VISITS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per key. A node's children are keyed by their Hamming distance to it.

    Nodes are numbered in level order, so the roots come first, in the order of the sorted ``keys``.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: RankBitmap

    @classmethod
    def build(
        cls, keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[BKForest, np.ndarray]:
        """Build one tree per key, and return the forest and the input index of each node."""
        tree_keys, roots, parents = np.unique(
            keys, return_index=True, return_inverse=True
        )
        levels = [roots]
        edges = [np.zeros(0, np.int64)]
        num_nodes = len(roots)
        pending = np.delete(np.arange(len(keys)), roots)
        parents = np.delete(parents, roots)
        while len(pending):
            parent_level = levels[-1]
            distances = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parent_level[parents]]
            )
            edge_ids = (num_nodes - len(parent_level) + parents) * _FAN_OUT + distances
            # The first fingerprint on each edge becomes the child; the rest go into its subtree.
            new_edges, first_idx, parents = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            levels.append(pending[first_idx])
            edges.append(new_edges)
            num_nodes += len(new_edges)
            pending = np.delete(pending, first_idx)
            parents = np.delete(parents, first_idx)
        order = np.concatenate(levels)
        edge_bitmap = RankBitmap.of(np.concatenate(edges), num_nodes * _FAN_OUT)
        return cls(tree_keys, fingerprints[order], edge_bitmap), order

    def search(
        self, keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query, node) index pairs within Hamming distance ``radius``.

        Each query searches the tree for its key. By the triangle inequality, a query at distance
        ``d`` from a node can only match in the subtrees at edges ``d - radius`` to ``d + radius``.
        """
        active_queries = np.flatnonzero(np.isin(keys, self.keys))
        stack = [(active_queries, np.searchsorted(self.keys, keys[active_queries]))]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _VISITS_AT_ONCE:
                stack.append((query_idx[_VISITS_AT_ONCE:], node_idx[_VISITS_AT_ONCE:]))
                query_idx = query_idx[:_VISITS_AT_ONCE]
                node_idx = node_idx[:_VISITS_AT_ONCE]
            diff_bits = queries.take(query_idx) ^ self.fingerprints.take(node_idx)
            distance = np.bitwise_count(diff_bits).astype(np.int64)
            is_match = distance <= radius
            yield query_idx[is_match], node_idx[is_match]
            start = self.edges.rank(
                node_idx * _FAN_OUT + np.maximum(distance - radius, 0)
            )
            stop = self.edges.rank(
                node_idx * _FAN_OUT + np.minimum(distance + radius + 1, _FAN_OUT)
            )
            if (counts := stop - start).any():
                stack.append(
                    (
                        np.repeat(query_idx, counts),
                        concat_ranges(start + len(self.keys), counts),
                    )
                )
