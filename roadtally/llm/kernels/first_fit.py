"""First-fit decreasing bin packing in O(n log n), with a tournament tree of free space (Johnson, 1974)."""

from __future__ import annotations

import numpy as np


class TournamentTree:
    """A binary tree whose leaves are bins and whose nodes store the maximum free space in their subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough free space and return the bin index."""
        free, node = self._free, 1
        if free[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < size)
        bin_index = node - self._leaves
        free[node] -= size
        while node > 1:
            node //= 2
            max_free = max(free[2 * node], free[2 * node + 1])
            if max_free == free[node]:
                break
            free[node] = max_free
        return bin_index


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, numbered consecutively from 0. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    bins = np.empty(len(sizes), np.int64)
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins
