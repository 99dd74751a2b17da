"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved coders (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. Every lane has a 64-bit state, and all lanes share one stream of
32-bit words, so one vectorized operation advances them all. The little-endian frame layout is:

    magic, number of symbols (u64), lanes (u32), steps between checkpoints (u32)
    per checkpoint: the states of all lanes (u64)
    per checkpoint: its position in the word stream (u32)
    per checkpoint: the CRC-32 of the symbols, as u32, up to the next checkpoint (u32)
    the word stream (u32)
    the CRC-32 of all preceding bytes (u32)

Decoding can start at any checkpoint, so the segments between checkpoints can be decoded in parallel or selectively.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from roadtally.llm.support import arrays

PRECISION = 22

_HEADER = struct.Struct("<8sQII")
_MAGIC = b"RTRANS01"
_LOWEST_STATE = 1 << 31
_MAX_LANES = 2048
_CHECKPOINT_STEPS = 512


class CorruptBlockError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Symbol frequencies quantized to a total of ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = arrays.lengths_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts to the slot total, allocating at least one slot to every symbol that occurs."""
        is_present = counts > 0
        free_slots = (1 << PRECISION) - int(is_present.sum())
        if free_slots < 0:
            raise ValueError(
                f"at most {1 << PRECISION} different symbols can be encoded"
            )
        frequencies = is_present + np.floor(
            counts / max(int(counts.sum()), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_symbols(self) -> np.ndarray:
        """The slot-to-symbol lookup table."""
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ``symbols`` as one independently decodable frame."""
    lanes = min(max(-(-len(symbols) // (2 * _CHECKPOINT_STEPS)), 1), _MAX_LANES)
    segment_size = lanes * _CHECKPOINT_STEPS
    states = np.full(lanes, _LOWEST_STATE, np.uint64)
    words, saved_states, word_counts, n_words = [], [], [], 0
    # rANS is last-in, first-out, so symbols are encoded in reverse order.
    for start in reversed(range(0, len(symbols), lanes)):
        row = symbols[start : start + lanes].astype(np.intp)
        active_states = states[: len(row)]
        frequencies = table.frequencies[row]
        if not frequencies.all():
            raise ValueError("a symbol has no slot in the frequency table")
        renorm_lanes = np.flatnonzero(active_states >> (63 - PRECISION) >= frequencies)
        words.append(active_states[renorm_lanes].astype("<u4"))
        n_words += len(renorm_lanes)
        active_states[renorm_lanes] >>= 32
        active_states += (active_states // frequencies) * (
            (1 << PRECISION) - frequencies
        ) + table.first_slots[row]
        if start % segment_size == 0:
            saved_states.append(states.astype("<u8"))
            word_counts.append(n_words)
    checksums = [
        _checksum(symbols[start : start + segment_size])
        for start in range(0, len(symbols), segment_size)
    ]
    positions = [n_words - count for count in reversed(word_counts)]
    header = _HEADER.pack(_MAGIC, len(symbols), lanes, _CHECKPOINT_STEPS)
    body = b"".join(
        [
            header,
            *reversed(saved_states),
            np.array(positions + checksums, "<u4"),
            *reversed(words),
        ]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode(
    frame: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the symbols in ``[start, stop)`` as u32. Only segments overlapping that range are decoded and verified."""
    if not frame.startswith(_MAGIC) or frame[-4:] != struct.pack(
        "<I", zlib.crc32(memoryview(frame)[:-4])
    ):
        raise CorruptBlockError("the frame fails its checksum")
    _, n_symbols, lanes, steps = _HEADER.unpack_from(frame)
    stop = n_symbols if stop is None else min(stop, n_symbols)
    if start >= stop:
        return np.empty(0, "<u4")
    segment_size = lanes * steps
    n_checkpoints = -(-n_symbols // segment_size)
    saved_states = np.frombuffer(
        frame, "<u8", n_checkpoints * lanes, _HEADER.size
    ).reshape(-1, lanes)
    rest = np.frombuffer(frame, "<u4", offset=_HEADER.size + saved_states.nbytes)
    positions, checksums, words = np.split(rest, [n_checkpoints, 2 * n_checkpoints])
    segments = slice(start // segment_size, -(-stop // segment_size))
    offset = segments.start * segment_size
    n_steps = min(steps, -(-(n_symbols - offset) // lanes))
    symbols = _decode_segments(
        saved_states[segments], positions[segments], words, n_steps, table
    )[: n_symbols - offset]
    for index, checksum in enumerate(checksums[segments]):
        if (
            _checksum(symbols[index * segment_size : (index + 1) * segment_size])
            != checksum
        ):
            raise CorruptBlockError("the decoded ids fail their checksum")
    return symbols[start - offset : stop - offset]


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(symbols.astype("<u4", copy=False))


def _decode_segments(
    saved_states: np.ndarray,
    positions: np.ndarray,
    words: np.ndarray,
    steps: int,
    table: FrequencyTable,
) -> np.ndarray:
    """Decode all lanes of all segments in lockstep. Output past the block's last symbol is undefined."""
    n_segments, lanes = saved_states.shape
    states = saved_states.flatten()
    positions = positions.astype(np.int64)
    lane_offsets = np.arange(n_segments + 1) * lanes
    decoded = np.empty((n_segments, steps, lanes), "<u4")
    for step in range(steps):
        slots = states & ((1 << PRECISION) - 1)
        symbols = table.slot_symbols[slots.view(np.int64)].astype(np.intp)
        decoded[:, step] = symbols.reshape(n_segments, lanes)
        states = (
            table.frequencies[symbols] * (states >> PRECISION)
            + slots
            - table.first_slots[symbols]
        )
        renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
        n_words = np.diff(np.searchsorted(renorm_lanes, lane_offsets))
        states[renorm_lanes] = (states[renorm_lanes] << 32) | words.take(
            arrays.concat_ranges(positions, n_words), mode="clip"
        )
        positions += n_words
    return decoded.ravel()
