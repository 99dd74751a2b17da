"""Two separate feature views of a document for co-training. Each feature is a value in [0, 1] quantized to a byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.support import arrays, texts

# One bucket per ASCII character, plus one shared by all other bytes.
_CHARACTER_BUCKETS = 129
_WORD_BUCKETS = 64
_FIELD_BUCKETS = 64

# Thresholds for binarizing the page layout metrics.
_SIZE_THRESHOLDS = 2.0 ** np.arange(3, 19)
_LINE_COUNT_THRESHOLDS = 2.0 ** np.arange(0, 10)
_LINE_LENGTH_THRESHOLDS = 2.0 ** np.arange(4, 12, 0.5)
_SPACING_THRESHOLDS = np.arange(3, 14, 0.5)
_COMPRESSION_THRESHOLDS = np.arange(0.05, 1.2, 0.05)
_LAYOUT_THRESHOLDS = (
    _SIZE_THRESHOLDS,
    _LINE_COUNT_THRESHOLDS,
    _LINE_LENGTH_THRESHOLDS,
    _SPACING_THRESHOLDS,
    _COMPRESSION_THRESHOLDS,
)

CONTENT_DIM = _CHARACTER_BUCKETS + _WORD_BUCKETS + 3
METADATA_DIM = _FIELD_BUCKETS + sum(map(len, _LAYOUT_THRESHOLDS))


def content(column: pa.Array) -> np.ndarray:
    """Extract content features: relative frequencies of characters and hashed words, and repetition ratios."""
    data, offsets = arrays.from_binary(column, np.uint8)
    words = texts.Words.of(column, texts.LOWER_WHITESPACE_TABLE)
    hashes = words.hashes()
    repeats_previous = ~arrays.run_start_mask(hashes, arrays.segment_ids(words.counts))
    features = [
        np.sqrt(
            _relative_frequencies(
                np.minimum(data, _CHARACTER_BUCKETS - 1), offsets, _CHARACTER_BUCKETS
            )
        ),
        np.sqrt(
            _relative_frequencies(
                hashes.astype(np.uint8) % _WORD_BUCKETS, words.offsets, _WORD_BUCKETS
            )
        ),
        arrays.segment_sums(repeats_previous, words.offsets)
        / np.maximum(words.counts - 1, 1),
        _duplicate_fraction(hashes, words.offsets),
        _duplicate_fraction(*texts.hash_shingles(hashes, words.offsets, 3)),
    ]
    return np.rint(255 * np.column_stack(features)).astype(np.uint8)


def extract_metadata_features(column: pa.Array, fields: pa.Array) -> np.ndarray:
    """Extract crawl metadata features: the hashed ``fields`` of each page, and its size and layout."""
    sizes = pc.binary_length(column).to_numpy() + 1
    lines, spaces = (
        pc.count_substring(column, separator).to_numpy() + 1 for separator in "\n "
    )
    codec = pa.Codec("zstd")
    compressed_sizes = np.array(
        [codec.compress(text.as_buffer()).size for text in column]
    )
    layout_metrics = (
        sizes,
        lines,
        sizes / lines,
        sizes / (spaces + lines - 1),
        compressed_sizes / sizes,
    )
    hashes, offsets = arrays.from_lists(fields)
    field_features = np.zeros((len(column), _FIELD_BUCKETS), bool)
    field_features[arrays.segment_ids(np.diff(offsets)), hashes % _FIELD_BUCKETS] = True
    layout_features = [
        metric[:, None] > thresholds
        for metric, thresholds in zip(layout_metrics, _LAYOUT_THRESHOLDS)
    ]
    return np.hstack([field_features, *layout_features]) * np.uint8(255)


def _relative_frequencies(
    values: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    bounds = offsets.tolist()
    counts = [
        np.bincount(values[start:stop], minlength=n_buckets)
        for start, stop in zip(bounds, bounds[1:])
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(texts.sorted_sets(hashes, offsets)[1])) / np.maximum(
        counts, 1
    )
