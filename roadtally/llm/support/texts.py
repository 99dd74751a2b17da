"""Split text columns into words using flat byte arrays, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadtally.llm.support import arrays

SPACE = ord(" ")

_ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    upper = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


# Byte translation tables that map word separators to spaces. Lowercasing only applies to A-Z.
WHITESPACE_TABLE = _make_translation_table(_ASCII_WHITE_SPACE, lower_case=False)
LOWER_WHITESPACE_TABLE = _make_translation_table(_ASCII_WHITE_SPACE, lower_case=True)
LOWER_ALPHANUMERIC_TABLE = _make_translation_table(
    _ASCII_NON_ALPHANUMERIC, lower_case=True
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split a text column into words. A null text has no words."""
        delimited = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()), b" ", null_handling="replace"
        )
        raw, text_offsets = arrays.from_binary(delimited, np.uint8)
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" ", np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as an Arrow string array."""
        if indices is None:
            lengths = self.lengths
            word_bytes = self.data[self.data != SPACE]
        else:
            lengths = self.lengths[indices]
            word_bytes = arrays.gather(self.data, self.starts[indices], lengths)
        return arrays.to_binary(
            word_bytes, arrays.lengths_to_offsets(lengths), pa.string()
        )

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        grams = arrays.eight_byte_grams(self.data)
        prefixes = grams[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        hashes = arrays.mix64(prefixes) + self.lengths.view(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            gram = grams[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = arrays.mix64(arrays.mix64(hashes[pending]) ^ gram)
            pending = pending[remaining_bytes > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``size`` bytes (max 8) and hashes of their first ``size`` bytes."""
        indices = np.flatnonzero(self.lengths >= size)
        return indices, arrays.mix64(
            arrays.eight_byte_grams(self.data)[self.starts[indices]]
            & _LOW_BYTE_MASKS[size]
        )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in each text and their offsets, given the word hashes.

    A text with fewer than ``size`` words has one shingle, and a text without words has none.
    """
    counts = np.diff(offsets)
    n_shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    padded_offsets = arrays.lengths_to_offsets(counts + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], counts)] = arrays.mix64(
        word_hashes
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(size):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += padded[position : position + len(window_hashes)]
    return arrays.mix64(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], n_shingles)]
    ), arrays.lengths_to_offsets(n_shingles)


def sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = arrays.run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], arrays.lengths_to_offsets(
        arrays.segment_sums(is_first, offsets, np.int64)
    )
