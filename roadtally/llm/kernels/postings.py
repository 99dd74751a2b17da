"""Positional postings for one index segment, with phrase and proximity search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadtally.llm.support import arrays

NO_TERM = -1

_POSITION_MASK = (1 << 32) - 1
_CANDIDATE_BATCH_SIZE = 1 << 20


def build_postings(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert a term sequence into per-term posting counts and delta-encoded positions."""
    _, positions = arrays.sort_with_order(terms)
    # Negative gaps at term boundaries wrap around in uint32, and the cumulative sum wraps back when decoding.
    return np.bincount(terms).astype(np.uint32), np.diff(positions, prepend=0).astype(
        np.uint32
    )


class Postings:
    """The ascending positions of each term, in a segment whose documents start at ``doc_offsets``."""

    def __init__(
        self, counts: np.ndarray, gaps: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        self._counts = counts.astype(np.int64)
        self._doc_offsets = doc_offsets
        self._starts = arrays.lengths_to_offsets(self._counts)
        # One sorted array of (term, position) lets a single binary search probe any list. It ends with a sentinel.
        entries = (arrays.segment_ids(self._counts) << 32) | np.cumsum(
            gaps, dtype=np.uint32
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def _next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        return self._entries[
            np.searchsorted(self._entries, (terms << 32) | positions)
        ] - (terms << 32)

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches in bounded batches of (phrase index, document index, start, end) arrays.

        ``phrases`` has one row of terms per phrase, padded with ``NO_TERM``. A match has the terms in order within one
        document, with at most ``slop`` intervening words in total. Only the shortest match per start is returned.
        """
        frequencies = np.where(
            phrases == NO_TERM, _POSITION_MASK, self._counts[phrases]
        )
        rarest_first = np.argsort(frequencies, axis=1, kind="stable")
        for batch in arrays.slice_by_size(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, starts = self._intersect(
                phrases[batch], rarest_first[batch], slop
            )
            phrase_ids, starts, ends = self._follow(
                phrases[batch], phrase_ids, starts, slop
            )
            docs = np.searchsorted(self._doc_offsets, starts, "right") - 1
            in_doc = ends <= self._doc_offsets[docs + 1]
            doc_starts = self._doc_offsets[docs[in_doc]]
            yield batch.start + phrase_ids[in_doc], docs[in_doc], starts[
                in_doc
            ] - doc_starts, ends[in_doc] - doc_starts

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting posting lists, each shifted back by its term's offset in the phrase."""
        rarest = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        phrase_ids = arrays.segment_ids(self._counts[rarest])
        positions = (
            self._entries[
                arrays.concat_ranges(self._starts[rarest], self._counts[rarest])
            ]
            & _POSITION_MASK
        )
        starts = (positions - rarest_first[phrase_ids, 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = arrays.distinct(
            ((phrase_ids[:, None] << 32) | starts)[starts >= 0]
        )
        phrase_ids = candidates >> 32
        starts = candidates & _POSITION_MASK
        for offsets in rarest_first.T[1:]:
            terms = phrases[phrase_ids, offsets[phrase_ids]]
            expected = starts + offsets[phrase_ids]
            is_match = (terms == NO_TERM) | (
                self._next_position(np.maximum(terms, 0), expected) <= expected + slop
            )
            phrase_ids = phrase_ids[is_match]
            starts = starts[is_match]
        return phrase_ids, starts

    def _follow(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Keep the candidates whose terms occur in order within ``slop``, and compute their end positions."""
        if not slop:
            return (
                phrase_ids,
                starts,
                starts + np.sum(phrases != NO_TERM, axis=1)[phrase_ids],
            )
        ends = starts
        for offset, column in enumerate(phrases.T):
            terms = column[phrase_ids]
            ends = np.where(
                terms == NO_TERM,
                ends - 1,
                self._next_position(np.maximum(terms, 0), ends),
            )
            within_slop = ends <= starts + (offset + slop if offset else 0)
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop] + 1
        return phrase_ids, starts, ends
