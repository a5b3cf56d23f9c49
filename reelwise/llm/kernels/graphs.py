"""Union-find over the edges local to one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.hashing import mix64


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the given edges and map each node to the smallest node in its connected component."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def first_connected(seed: int, links: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Map each `node` to the connected `candidate` with the lowest random priority (`turn`)."""
    endpoints = np.concatenate((links["node"], links["neighbour"]))
    priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    priorities, first_idx, inverse = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    root = union_components(np.arange(len(priorities)), *np.split(inverse, 2))
    yield pa.record_batch(
        {"node": nodes, "candidate": nodes[root], "turn": priorities[root]}
    )
