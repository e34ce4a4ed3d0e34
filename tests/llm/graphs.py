"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(adjacency: np.ndarray, ids: list) -> list:
    """Return the smallest non-null ID reachable from each node of a symmetric adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = expanded
    return [
        min(
            (ids[node] for node in np.flatnonzero(row) if ids[node] is not None),
            default=None,
        )
        for row in reachable
    ]
