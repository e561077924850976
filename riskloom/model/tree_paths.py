"""Vectorized decision tree traversal in NumPy. This module is pickled by value and runs on Spark executors."""

from collections.abc import Mapping

import numpy as np


def path_contributions(
    nodes: Mapping[str, np.ndarray], users: np.ndarray
) -> np.ndarray:
    """Compute per-user feature contributions by summing node value changes along each decision path, by split feature.

    ``nodes`` holds the ``feature`` (negative for leaves), ``threshold``, ``left``, ``right`` and ``value`` arrays for
    all trees, plus the root indices in ``roots``. ``users`` is a feature matrix with one row per user.
    """
    contribs = np.zeros(users.shape)
    for root_idx in nodes["roots"]:
        row_idx = np.arange(len(users))
        node_idx = np.full(len(users), root_idx)
        while (is_internal := nodes["feature"][node_idx] >= 0).any():
            row_idx = row_idx[is_internal]
            node_idx = node_idx[is_internal]
            feature_idx = nodes["feature"][node_idx]
            goes_left = users[row_idx, feature_idx] <= nodes["threshold"][node_idx]
            child_idx = np.where(
                goes_left, nodes["left"][node_idx], nodes["right"][node_idx]
            )
            contribs[row_idx, feature_idx] += (
                nodes["value"][child_idx] - nodes["value"][node_idx]
            )
            node_idx = child_idx
    return contribs
