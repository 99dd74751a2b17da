"""Context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash is computed over a seven-byte window. A piece ends wherever the hash is a multiple of the block size,
and each piece adds one character to a signature. An edit therefore changes only the characters of the affected pieces.
The fingerprint format is ``block size:signature:signature at twice that size``.

Signatures are never truncated. Instead, piece lengths are kept between a quarter of and four times the block size, so
repetitive text, which triggers either constantly or never, is covered as evenly as any other text.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash

from roadtally.llm.support import arrays

_WINDOW = 7
_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_STRIDE = 1 << 16


def compute_fingerprints(
    data: np.ndarray, offsets: np.ndarray, pieces: int
) -> list[str]:
    """Fingerprint each text, using the smallest power-of-two block size expected to give at most ``pieces`` pieces."""
    lengths = np.diff(offsets)
    block_sizes = 1 << np.frexp(np.maximum(-(-lengths // pieces), 1) - 1)[1].astype(
        np.int64
    )
    ends, text_ids, hashes = _find_trigger_points(data, offsets, block_sizes)
    is_coarse = hashes % (2 * block_sizes[text_ids]) == 0
    fine_signatures = _build_signatures(data, offsets, block_sizes, ends, text_ids)
    coarse_signatures = _build_signatures(
        data, offsets, 2 * block_sizes, ends[is_coarse], text_ids[is_coarse]
    )
    return [
        ":".join(map(str, parts))
        for parts in zip(block_sizes.tolist(), fine_signatures, coarse_signatures)
    ]


def _find_trigger_points(
    data: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the end, text index and hash of each in-text window whose hash is a multiple of the text's block size."""
    grams = arrays.eight_byte_grams(data)
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.int64)]
    for start in range(0, len(data), _STRIDE):
        rolling_hashes = (
            arrays.mix64(grams[start : start + _STRIDE] << (64 - 8 * _WINDOW)) >> 1
        ).view(np.int64)
        masks = np.repeat(
            block_sizes - 1,
            np.diff(np.clip(offsets, start, start + len(rolling_hashes))),
        )
        triggers = np.flatnonzero(rolling_hashes & masks == 0)
        starts.append(start + triggers)
        hashes.append(rolling_hashes[triggers])
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + _WINDOW < offsets[text_ids + 1]
    return starts[in_bounds] + _WINDOW, text_ids[in_bounds], hashes[in_bounds]


def _build_signatures(
    data: np.ndarray,
    offsets: np.ndarray,
    block_sizes: np.ndarray,
    ends: np.ndarray,
    text_ids: np.ndarray,
) -> list[str]:
    """Build each text's signature, with one character per piece.

    Triggers too close to the previous trigger are ignored, and oversized pieces are split at fixed intervals.
    """
    gaps = np.minimum(np.diff(ends, prepend=0), ends - offsets[text_ids])
    cuts = arrays.distinct(
        np.concatenate([offsets, ends[4 * gaps >= block_sizes[text_ids]]])
    )
    max_lengths = 4 * block_sizes[np.searchsorted(offsets, cuts[:-1], "right") - 1]
    n_pieces = -(-np.diff(cuts) // max_lengths)
    starts = np.repeat(cuts[:-1], n_pieces) + arrays.concat_ranges(
        0, n_pieces
    ) * np.repeat(max_lengths, n_pieces)
    raw = data.tobytes()
    bounds = [*starts.tolist(), len(data)]
    digests = [
        xxhash.xxh32_intdigest(raw[start:stop])
        for start, stop in zip(bounds, bounds[1:])
    ]
    characters = (
        _ALPHABET[np.array(digests, np.int64) % len(_ALPHABET)].tobytes().decode()
    )
    piece_offsets = np.searchsorted(starts, offsets).tolist()
    return [
        characters[start:stop] for start, stop in zip(piece_offsets, piece_offsets[1:])
    ]


def likeness(left: str, right: str) -> float:
    """Return the best normalized edit similarity over the fingerprints' shared block sizes, or 0 if there are none."""
    left_signatures = _parse_fingerprint(left)
    right_signatures = _parse_fingerprint(right)
    pairs = (
        (left_signatures[size], right_signatures[size])
        for size in left_signatures.keys() & right_signatures.keys()
    )
    return max(
        (1 - edit_distance(a, b) / max(len(a), len(b), 1) for a, b in pairs),
        default=0.0,
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    size, fine, coarse = fingerprint.split(":")
    return {int(size): fine, 2 * int(size): coarse}


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in right:
        matches = char_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
