"""An array-backed Burkhard-Keller tree for Hamming distance search over 64-bit values."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dimhist.llm.arrays import counts_to_offsets, concat_ranges

# Hamming distances between 64-bit values range from 0 to 64.
_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BkTree:
    """A BK-tree: all values in a child's subtree are the same distance from its parent.

    Attributes:
        values: Node values in breadth-first order, starting with the root.
        edges: For each non-root node, ``parent_index * 65 + distance_to_parent``.
            Sorted ascending, so the children within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BkTree:
        """Build a tree level by level from one or more distinct unsigned values."""
        node_values = values[:1]
        edges = np.zeros(0, np.int32)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int32)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ node_values[parents]
            )
            new_edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(node_values) + inverse, first_idx).astype(np.int32)
            node_values = np.append(node_values, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(node_values, edges)

    def search(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, value) pairs within Hamming distance ``radius``, as a 2 x N array.

        For a query at distance ``d`` from a node, the triangle inequality limits the search to
        edges from ``d - radius`` to ``d + radius``.
        """
        edge_counts = np.bincount(
            self.edges, minlength=len(self.values) * _NUM_DISTANCES
        )
        child_offsets = counts_to_offsets(edge_counts) + 1
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.zeros((2, 0), np.uint64)]
        while len(nodes):
            values = self.values[nodes]
            distances = np.bitwise_count(queries ^ values).astype(np.int64)
            is_match = distances <= radius
            matches.append(np.array([queries[is_match], values[is_match]]))
            start = child_offsets[
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            ]
            stop = child_offsets[
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            ]
            queries = np.repeat(queries, stop - start)
            nodes = concat_ranges(start, stop - start)
        return np.hstack(matches)
