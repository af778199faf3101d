"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from svframes.workspace import pickle_module_by_value

pickle_module_by_value(__name__)


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows; null elements become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(matrix.shape[0] + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the matrix columns that differ from the previous column; the first is always true."""
    return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node id in their connected component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
