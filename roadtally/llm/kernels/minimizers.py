"""Split texts into fragments so that identical windows, at any position, fall in fragments with the same key.

A window's minimizer is the minimum hash of its n-grams (Roberts et al., 2004). It depends only on the window's bytes,
and adjacent windows usually share it. A fragment is a run of consecutive windows with the same minimizer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadtally.llm.support import arrays

_STRIDE = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, byte offset in the concatenated texts, window count and key."""

    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Fragments:
        """Select fragments by mask, index array or slice."""
        return Fragments(*(column[selection] for column in self))


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Return the fragments of all texts, in order. Each ``window``-byte window of a text is in exactly one fragment."""
    length = max((window - 1) // 2, 1)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    forced_breaks = np.zeros(len(data) + 1, bool)
    forced_breaks[offsets] = forced_breaks[start_limits] = True
    total_windows = max(len(data) - window + 1, 0)
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for start in range(0, total_windows, _STRIDE):
        minima = _sliding_minimum(
            _hash_ngrams(data[start : start + _STRIDE + window - 1], length),
            window - length + 1,
        )
        breaks = np.flatnonzero(
            arrays.run_start_mask(minima) | forced_breaks[start : start + len(minima)]
        )
        starts.append(start + breaks)
        keys.append(arrays.mix64(minima[breaks]))
    starts = np.concatenate(starts)
    text_ids = arrays.segment_ids(np.diff(np.searchsorted(starts, offsets)))
    fragments = Fragments(
        text_ids, starts, np.diff(starts, append=total_windows), np.concatenate(keys)
    )
    return fragments.take(starts < start_limits[text_ids])


def explode_windows(fragments: Fragments, data: np.ndarray, window: int) -> Fragments:
    """Return one fragment per window, keyed by a hash of the whole window."""
    lengths = fragments.n_windows + window - 1
    hashes = _hash_ngrams(data[arrays.concat_ranges(fragments.starts, lengths)], window)
    keys = arrays.mix64(
        hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[:-1], fragments.n_windows
            )
        ]
    )
    starts = arrays.concat_ranges(fragments.starts, fragments.n_windows)
    return Fragments(
        np.repeat(fragments.texts, fragments.n_windows),
        starts,
        np.ones_like(starts),
        keys,
    )


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes."""
    grams = (arrays.eight_byte_grams(data) << 8 * max(8 - length, 0)) * _MULTIPLIER
    grams ^= grams >> 32
    count = len(data) - length + 1
    hashes = grams[:count].copy()
    for offset in range(8, length, 8):
        hashes *= _MULTIPLIER
        hashes += grams[min(offset, length - 8) :][:count]
    return hashes


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
