"""Connected links inside one task."""

from __future__ import annotations

import numpy as np


def spread_smallest(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inside one task: the smallest number that links between rows ``x`` and ``y`` lead to."""
    while True:
        before = root.copy()
        least = np.minimum(root[x], root[y])
        for ends in (root[x], root[y], x, y):
            np.minimum.at(root, ends, least)
        root = root[root]
        if np.array_equal(root, before):
            return root
