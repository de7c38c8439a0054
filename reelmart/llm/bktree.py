"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), with vectorized breadth-first build and search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmart.llm.ragged import expand_ranges

_NUM_DISTANCES = 65
_ROOT = -1


class Forest(NamedTuple):
    """One BK-tree per key. Each child of a node is at a distinct Hamming distance from that node.

    Nodes are sorted by key, and each key's first node is its root. Edges are encoded as ``parent * 65 + distance``.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        order = np.lexsort((fingerprints, keys))
        keys = keys[order]
        fingerprints = fingerprints[order]
        edges = np.full(len(keys), _ROOT)
        parent = np.searchsorted(keys, keys)
        pending = np.flatnonzero(parent != np.arange(len(keys)))
        while len(pending):
            candidate_edges = parent[pending] * _NUM_DISTANCES + _distance(
                fingerprints[pending], fingerprints[parent[pending]]
            )
            unique_edges, first_idx, edge_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_edges
            parent[pending] = pending[first_idx][edge_idx]
            pending = np.delete(pending, first_idx)
        return cls(keys, fingerprints, edges)

    def search(
        self, keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the (probe index, node index) pairs with equal keys within Hamming distance ``radius``.

        By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge distance
        is between d - radius and d + radius. All other subtrees are pruned.
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        probe_idx = np.flatnonzero(np.isin(keys, self.keys))
        node_idx = np.searchsorted(self.keys, keys[probe_idx])
        while len(probe_idx):
            distance = _distance(probes[probe_idx], self.fingerprints[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            start = np.searchsorted(
                edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            pair_idx, edge_idx = expand_ranges(start, end - start)
            probe_idx = probe_idx[pair_idx]
            node_idx = children[edge_idx]


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
