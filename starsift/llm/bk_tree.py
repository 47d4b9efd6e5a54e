"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored as two arrays.

``nodes`` holds the fingerprints in level order, root first. A node has at most one child at each
Hamming distance, and ``edges[i]`` is ``parent * FAN_OUT + distance`` for node ``i + 1``. The edges
are sorted, so a node's children within a distance range are contiguous.
"""

import numpy as np

FAN_OUT = 65


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree level by level from distinct fingerprints and return its nodes and edges."""
    nodes = fingerprints[:1]
    edges = np.empty(0, np.int64)
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, np.int64)
    while len(pending):
        candidate_edges = parents * FAN_OUT + hamming(pending, nodes[parents])
        new_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse_idx, first_idx)
        nodes = np.append(nodes, pending[first_idx])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_idx)
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all probe-node pairs within Hamming distance ``radius``, as two fingerprint arrays.

    From a node at distance d, only edges from d - radius to d + radius are traversed. The rest are
    pruned by the triangle inequality.
    """
    matched_probes = [probes[:0]]
    matched_nodes = [nodes[:0]]
    node_idx = np.zeros(len(probes), np.int64)
    while len(node_idx):
        distance = hamming(probes, nodes[node_idx])
        matched_probes.append(probes[distance <= radius])
        matched_nodes.append(nodes[node_idx[distance <= radius]])
        start = np.searchsorted(
            edges, node_idx * FAN_OUT + np.maximum(distance - radius, 0)
        )
        end = np.searchsorted(
            edges, node_idx * FAN_OUT + np.minimum(distance + radius + 1, FAN_OUT)
        )
        n_children = end - start
        probes = np.repeat(probes, n_children)
        node_idx = (
            np.repeat(end - np.cumsum(n_children), n_children)
            + np.arange(len(probes))
            + 1
        )
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)
