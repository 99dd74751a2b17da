"""Exact nearest-neighbour search by dot product using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are split into blocks. Each term stores its maximum weight per block, which gives an upper bound on the
block's scores. A query scans blocks in descending bound order and stops at the first that can't improve its top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roadtally.llm.support import arrays

NO_MATCH = -1

_MAX_CELLS = 1 << 21


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors with positive weights in CSR format. Vector ``i`` spans entries ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray | slice) -> SparseVectors:
        """Return the vectors selected by ``rows``."""
        lengths = np.diff(self.offsets)[rows]
        entry_idx = arrays.concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseVectors(
            self.terms[entry_idx],
            self.weights[entry_idx],
            arrays.lengths_to_offsets(lengths),
        )


class BlockMaxIndex:
    """Inverted index that stores each term's postings with their start offset and maximum weight per block."""

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 64
    ) -> None:
        self._block_size = block_size
        self._n_blocks = max(-(-len(vectors) // block_size), 1)
        blocks, positions = np.divmod(
            arrays.segment_ids(np.diff(vectors.offsets)), block_size
        )
        cells, order = arrays.sort_with_order(
            vectors.terms.astype(np.int64) * self._n_blocks + blocks
        )
        self._places = positions[order].astype(np.int32)
        self._weights = vectors.weights[order]
        self._starts = arrays.lengths_to_offsets(
            np.bincount(cells, minlength=n_terms * self._n_blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), cells, self._weights)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of each query's top ``k`` vectors, by descending score and then ascending ID.

        Vectors that share no terms with the query are excluded. Short results are padded with ``NO_MATCH`` and score 0.
        """
        ids = np.full((len(queries), k), NO_MATCH)
        scores = np.zeros((len(queries), k))
        cell_counts = (np.diff(queries.offsets) + 1) * max(
            self._n_blocks, self._block_size
        )
        for rows in arrays.slice_by_size(cell_counts, _MAX_CELLS):
            self._search(queries.take(rows), ids[rows], scores[rows])
        return ids, scores

    def _search(
        self, queries: SparseVectors, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        bounds = self._bounds(queries)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            blocks = next_blocks[active]
            bound = bounds[active, blocks]
            kth_score = scores[active, -1]
            can_win_tie = (bound == kth_score) & (
                blocks * self._block_size < ids[active, -1]
            )
            active = active[(bound > kth_score) | can_win_tie]
            if not len(active):
                return
            blocks = next_blocks[active]
            block_scores = self._score_blocks(queries.take(active), blocks)
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            rows = active[can_improve]
            new_ids = blocks[can_improve, None] * self._block_size + np.arange(
                self._block_size
            )
            all_ids = np.hstack([ids[rows], new_ids])
            all_scores = np.hstack([scores[rows], block_scores[can_improve]])
            top_k = np.lexsort((all_ids, -all_scores))[:, : ids.shape[1]]
            ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
            scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute per-block upper bounds, summed in the same order as scores so rounding can't violate a bound."""
        cells = arrays.segment_ids(np.diff(queries.offsets))[
            :, None
        ] * self._n_blocks + np.arange(self._n_blocks)
        products = self._maxima[queries.terms] * queries.weights[:, None]
        return np.bincount(
            cells.ravel(), products.ravel(), len(queries) * self._n_blocks
        ).reshape(-1, self._n_blocks)

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Score each query against all vectors in its assigned block."""
        rows = arrays.segment_ids(np.diff(queries.offsets))
        cells = queries.terms.astype(np.int64) * self._n_blocks + blocks[rows]
        lengths = self._starts[cells + 1] - self._starts[cells]
        posting_idx = arrays.concat_ranges(self._starts[cells], lengths)
        score_idx = (
            np.repeat(rows, lengths) * self._block_size + self._places[posting_idx]
        )
        products = self._weights[posting_idx] * np.repeat(queries.weights, lengths)
        return np.bincount(
            score_idx, products, len(queries) * self._block_size
        ).reshape(-1, self._block_size)
