"""A BK-tree over 64-bit fingerprints, stored in two arrays (Burkhard and Keller, 1973)."""

from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree in which each node's descendants are grouped into one subtree per Hamming distance from it.

    ``nodes`` holds the fingerprints, root first. ``edges[i]`` is ``parent * 65 + distance`` for node ``i + 1``.
    Nodes are indexed in edge order, so the children within a range of distances are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build the tree level by level from a non-empty array of fingerprints."""
        nodes = np.unique(fingerprints)
        edges = np.empty(len(nodes) - 1, np.int64)
        pending = nodes[1:].copy()
        parents = np.zeros(len(edges), np.int64)
        num_inserted = 1
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            level_edges, first_indices, child_offsets = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            nodes[num_inserted : num_inserted + len(level_edges)] = pending[
                first_indices
            ]
            edges[num_inserted - 1 : num_inserted - 1 + len(level_edges)] = level_edges
            pending = np.delete(pending, first_indices)
            parents = np.delete(num_inserted + child_offsets, first_indices)
            num_inserted += len(level_edges)
        return cls(nodes, edges)

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, node) pairs within Hamming distance ``radius``, as two aligned fingerprint arrays.

        For a node at distance d, the triangle inequality prunes all edges outside [d - radius, d + radius].
        """
        first_child = 1 + np.cumsum(
            np.bincount(self.edges + 1, minlength=len(self.nodes) * _NUM_DISTANCES + 1)
        )
        matched_probes = [probes[:0]]
        matched_nodes = [probes[:0]]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            active_probes = probes[start : start + _PROBE_BATCH_SIZE]
            node_indices = np.zeros(len(active_probes), np.int64)
            while len(active_probes):
                distances = hamming_distance(active_probes, self.nodes[node_indices])
                is_match = distances <= radius
                matched_probes.append(active_probes[is_match])
                matched_nodes.append(self.nodes[node_indices[is_match]])
                low = first_child[
                    node_indices * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                ]
                high = first_child[
                    node_indices * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                ]
                child_counts = high - low
                active_probes = np.repeat(active_probes, child_counts)
                node_indices = np.repeat(
                    high - np.cumsum(child_counts), child_counts
                ) + np.arange(len(active_probes))
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)
