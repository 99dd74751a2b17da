"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each gets a pointer to its bucket. A bucket with a common
prefix of ``d`` bytes is sorted by the pointers of the suffixes at offset ``d``, and its sub-buckets are refined
recursively. Pointers are updated immediately, so later buckets are sorted on finer keys: a bucket that points into a
fully sorted bucket is itself sorted in a single step. Adjacent buckets are refined together in one vectorized batch.
"""

from __future__ import annotations

import numpy as np

from roadtally.llm.support import arrays

_Q = 5
_SUFFIX_BATCH_SIZE = 1 << 13


def sort_suffixes(
    data: np.ndarray, depth: int, batch_size: int = _SUFFIX_BATCH_SIZE
) -> np.ndarray:
    """Return the suffix array of ``data``. Suffixes that share their first ``depth`` bytes may be in any order."""
    grams, suffixes = arrays.sort_with_order(
        arrays.eight_byte_grams(data).byteswap() >> (64 - 8 * _Q)
    )
    bucket_starts, sizes = arrays.find_runs(grams)
    buckets = _SuffixBuckets(suffixes, np.repeat(bucket_starts, sizes), depth)
    bucket_starts = bucket_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    for batch in arrays.slice_by_size(sizes, batch_size):
        buckets.refine(arrays.concat_ranges(bucket_starts[batch], sizes[batch]))
    return buckets.suffix_array


def is_run_start(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the suffixes that differ from their predecessor in the first ``length`` bytes.

    Every suffix must be at least ``length`` bytes long.
    """
    grams = arrays.eight_byte_grams(data)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, length, 8):
        difference = (
            grams[suffixes[matching] + offset] ^ grams[suffixes[matching - 1] + offset]
        )
        matching = matching[difference << 8 * max(offset + 8 - length, 0) == 0]
    is_start = np.ones(len(suffixes), bool)
    is_start[matching] = False
    return is_start


class _SuffixBuckets:
    """A partially sorted suffix array. A bucket's ID is its first slot, and -1 marks positions past the end."""

    def __init__(
        self, suffix_array: np.ndarray, bucket_starts: np.ndarray, depth: int
    ) -> None:
        self.suffix_array = suffix_array
        self._depth = depth
        self._pointers = np.full(len(suffix_array) + depth + _Q, -1)
        self._pointers[suffix_array] = bucket_starts
        # For each position, the known common prefix length of the suffixes in its bucket.
        self._agreed = np.where(self._pointers < 0, depth, _Q)

    def refine(self, slots: np.ndarray) -> None:
        """Sort and split the buckets in ``slots`` until each is a singleton or reaches the depth limit."""
        while len(slots):
            suffixes = self.suffix_array[slots]
            shifted = suffixes + self._agreed[suffixes]
            keys = (
                (self._pointers[suffixes] - slots[0]) * len(self._pointers)
                + self._pointers[shifted]
                + 1
            )
            keys, order = arrays.sort_with_order(keys)
            suffixes = suffixes[order]
            shifted = shifted[order]
            is_start = arrays.run_start_mask(keys)
            prefix_lengths = shifted - suffixes + self._agreed[shifted]
            self.suffix_array[slots], self._agreed[suffixes] = suffixes, prefix_lengths
            self._pointers[suffixes] = np.maximum.accumulate(slots * is_start)
            is_singleton = is_start & np.append(is_start[1:], True)
            slots = slots[~is_singleton & (prefix_lengths < self._depth)]
