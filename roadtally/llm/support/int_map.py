"""An integer hash table with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np

MISSING = -1

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_KEY = 2


class IntMap:
    """Maps 64-bit keys to non-negative 64-bit values, using open addressing with linear probing."""

    def __init__(self) -> None:
        self._allocate(bits=10)

    def __len__(self) -> int:
        return self._size

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        # Store each key next to its value, so that a probe touches one cache line.
        self._slots = np.full((1 << bits, 2), MISSING, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _GOLDEN_RATIO) >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        keys = keys.view(np.int64)
        slot_indices = self._home(keys)
        entries = self._slots.take(slot_indices, axis=0)
        values = entries[:, 1].copy()
        pending = np.flatnonzero((entries[:, 0] != keys) & (values != MISSING))
        probe_offset = 0
        while len(pending):
            probe_offset += 1
            entries = self._slots.take(
                slot_indices[pending] + probe_offset, axis=0, mode="wrap"
            )
            values[pending] = entries[:, 1]
            pending = pending[
                (entries[:, 0] != keys[pending]) & (entries[:, 1] != MISSING)
            ]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        entries = np.column_stack([keys.view(np.int64), values])
        required_slots = (self._size + len(entries)) * _SLOTS_PER_KEY
        if required_slots > len(self._slots):
            entries = np.concatenate(
                [self._slots[self._slots[:, 1] != MISSING], entries]
            )
            self._allocate(required_slots.bit_length())
        self._size += len(entries)
        slot_indices = self._home(entries[:, 0])
        while len(entries):
            is_free = self._slots[slot_indices, 1] == MISSING
            self._slots[slot_indices[is_free]] = entries[is_free]
            collided = ~is_free | (self._slots[slot_indices, 0] != entries[:, 0])
            entries = entries[collided]
            slot_indices = (slot_indices[collided] + 1) % len(self._slots)
