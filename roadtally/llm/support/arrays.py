"""Helpers for ragged arrays, stored as flat values plus offsets, and their conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_GATHER_BATCH_SIZE = 1 << 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges of ``values``. Indices are materialized in batches to limit memory use."""
    chunks = (
        values[concat_ranges(starts[batch], lengths[batch])]
        for batch in slice_by_size(lengths, _GATHER_BATCH_SIZE)
    )
    return np.concatenate([values[:0], *chunks])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_ends[gaps], max_ends[-1:]]
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer keys, and return them with the stable permutation that sorts them.

    When a key and its index fit in one 64-bit word, sorting the packed words is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return (packed >> index_bits).astype(keys.dtype, copy=False), packed & (
        (1 << index_bits) - 1
    )


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    keys, order = sort_with_order(keys)
    for start, length in zip(*find_runs(keys)):
        yield int(keys[start]), order[start : start + length]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def eight_byte_grams(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow column with the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a binary or string column as flat ``dtype`` values and offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow column with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column. Null lists are treated as empty."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
