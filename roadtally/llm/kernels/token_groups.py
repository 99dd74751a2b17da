"""Groups of similar sets and their token unions, which form the columns of a token-group matrix (Li et al., 2021)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadtally.llm.support import arrays, packets

_COLUMN_BATCH_SIZE = 1024


class SimilarPairs(NamedTuple):
    """Pairs of member indices from two groups, with the intersection size of each pair."""

    ours: np.ndarray
    theirs: np.ndarray
    overlaps: np.ndarray


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens that a set of each size must share to reach the Jaccard threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets, dictionary-encoded against their ``union``.

    Member ``i`` is identified by row ``i`` of ``nodes``, and its tokens are the next ``counts[i]`` entries of
    ``columns``. Tokens that occur in no other set may be omitted from a member, but still count towards ``sizes``.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    columns: np.ndarray
    union: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
    ) -> TokenGroup:
        """Build a group from its members' tokens, ordering the union by first occurrence."""
        encoded = pa.array(tokens).dictionary_encode()
        entries = np.sort(
            (arrays.segment_ids(counts) << 32) | encoded.indices.to_numpy()
        )
        return cls(
            nodes,
            sizes,
            counts,
            entries.astype(np.int32),
            encoded.dictionary.to_numpy(),
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> TokenGroup:
        """Deserialize a group written by :meth:`to_bytes`."""
        nodes, sizes, counts, deltas, union = (
            column.values.to_numpy() for column in packets.decode(payload).columns
        )
        return cls(
            nodes.reshape(len(sizes), -1),
            sizes,
            counts,
            np.cumsum(deltas, dtype=np.int32),
            union,
        )

    def to_bytes(self) -> bytes:
        """Serialize the group. Similar members have runs of consecutive columns, which compress well as deltas."""
        deltas = np.diff(self.columns, prepend=np.int32(0))
        parts = {
            "nodes": self.nodes,
            "sizes": self.sizes,
            "counts": self.counts,
            "steps": deltas,
            "union": self.union,
        }
        list_columns = {
            name: arrays.to_lists(part.ravel(), np.array([0, part.size]))
            for name, part in parts.items()
        }
        return packets.encode(pa.record_batch(list_columns))

    def largest_partner(self, threshold: Fraction) -> int:
        """Return the maximum size of a set that could match a member, assuming it has all the member's stored tokens."""
        num = threshold.numerator
        denom = threshold.denominator
        return int(np.max(self.counts * (num + denom) // num - self.sizes))

    def subgroup(self, mask: np.ndarray) -> TokenGroup:
        """Return a group of the members selected by ``mask``, with the union recomputed."""
        tokens = self.union[self.columns[np.repeat(mask, self.counts)]]
        return TokenGroup.of(
            self.nodes[mask], self.sizes[mask], self.counts[mask], tokens
        )

    def probes(
        self, tokens: np.ndarray, n_groups: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the matrix rows to probe, given the ``tokens`` shared with other groups and their group counts.

        This is prefix filtering: with tokens sorted by ascending frequency, two matching sets share a token before
        either exceeds its allowed mismatches. A member with enough tokens unique to this group needs no probes.
        """
        rarest_first = tokens[np.lexsort((tokens, n_groups))]
        ranks = _places(self.union, rarest_first)[self.columns]
        entries = np.sort(((arrays.segment_ids(self.counts) << 32) | ranks)[ranks >= 0])
        shared_counts = np.bincount(entries >> 32, minlength=len(self.sizes))
        prefix_lengths = np.maximum(
            shared_counts - min_overlap(self.sizes, threshold) + 1, 0
        )
        prefix_entries = entries[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(shared_counts)[:-1], prefix_lengths
            )
        ]
        return rarest_first[arrays.distinct(prefix_entries & 0xFFFFFFFF)]

    def links(self, other: TokenGroup, threshold: Fraction) -> SimilarPairs:
        """Return all pairs of members, one from each group, whose Jaccard similarity is at least ``threshold``.

        A member's overlap with the other group's union is an upper bound on its overlap with any set in that group.
        Exact overlaps are computed only for members whose bound is high enough.
        """
        union_indices = _places(other.union, self.union)
        is_shared = np.zeros(len(self.union), bool)
        is_shared[union_indices[union_indices >= 0]] = True
        token_ids = np.append(np.where(is_shared, np.cumsum(is_shared) - 1, -1), -1)
        left, left_entries = self._qualifying(token_ids[:-1], threshold)
        right, right_entries = other._qualifying(token_ids[union_indices], threshold)
        overlaps = _count_overlaps(
            left_entries, right_entries, (len(left), len(right)), int(is_shared.sum())
        )
        num = threshold.numerator
        denom = threshold.denominator
        is_match = (
            overlaps * np.int64(num + denom) - num * other.sizes[right]
            >= num * self.sizes[left, None]
        )
        right_matches = np.broadcast_to(right, is_match.shape)[is_match]
        return SimilarPairs(
            np.repeat(left, is_match.sum(axis=1)), right_matches, overlaps[is_match]
        )

    def _qualifying(
        self, token_ids: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members with enough shared tokens, and their sorted (token ID, candidate index) entries."""
        tokens = token_ids[self.columns]
        members = arrays.segment_ids(self.counts)
        upper_bounds = np.bincount(members[tokens >= 0], minlength=len(self.sizes))
        is_candidate = upper_bounds >= min_overlap(self.sizes, threshold)
        mask = (tokens >= 0) & is_candidate[members]
        entries = (tokens[mask] << 32) | (np.cumsum(is_candidate) - 1)[members[mask]]
        return np.flatnonzero(is_candidate).astype(np.int32), np.sort(entries)


def _places(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in the unsorted, distinct ``keys``, or -1 if it is absent."""
    order = np.argsort(keys)
    return np.append(order, -1)[arrays.lookup_sorted(keys[order], values)]


def _count_overlaps(
    left: np.ndarray, right: np.ndarray, shape: tuple[int, int], n_tokens: int
) -> np.ndarray:
    """Multiply two incidence matrices one band of tokens at a time, using only the members present in each band."""
    overlaps = np.zeros(shape, np.int32)
    for start in range(0, n_tokens if overlaps.size else 0, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, n_tokens - start)
        (rows, lhs), (columns, rhs) = (
            _build_band_matrix(entries, start, width) for entries in (left, right)
        )
        overlaps[np.ix_(rows, columns)] += (lhs @ rhs.T).astype(np.int32)
    return overlaps


def _build_band_matrix(
    entries: np.ndarray, start: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    entries = entries[
        slice(*np.searchsorted(entries, [start << 32, (start + width) << 32]))
    ]
    members = entries & 0xFFFFFFFF
    is_present = np.bincount(members) > 0
    matrix = np.zeros((is_present.sum(), width), np.float32)
    matrix[(np.cumsum(is_present) - 1)[members], (entries >> 32) - start] = 1
    return np.flatnonzero(is_present), matrix


def connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex ID in its connected component."""
    roots = np.arange(n_vertices, dtype=np.int32)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(roots != (compressed := roots[roots])):
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
