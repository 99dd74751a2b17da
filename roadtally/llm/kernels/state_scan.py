"""Run a transducer over all chunks of many texts at once, and compose the chunks' state maps with a prefix scan.

A chunk's state map gives the exit state and emitted token count for each entry state (Ladner and Fischer, 1980;
Mytkowicz et al., 2014). Only the entries that may be needed are computed: first for a speculated entry state, then for
every other possible exit state of the previous chunk.
"""

from __future__ import annotations

import numpy as np

from roadtally.llm.kernels.transducer import END_SYMBOL, START_STATE, CountingTransducer
from roadtally.llm.support import arrays
from roadtally.llm.support.int_map import MISSING, IntMap

# Number of preceding symbols that are run to speculate a chunk's entry state.
_LOOK_BACK = 16
# With at most this many chunks left to run, it is worth memoizing the results of identical chunks.
_SMALL_CHUNK_COUNT = 64


def count_emitted_tokens(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    lengths: np.ndarray,
    chunk_length: int = 256,
) -> np.ndarray:
    """Count the tokens that the transducer emits for each text. ``symbols`` holds their concatenated code points."""
    n_chunks = lengths // chunk_length + 1
    chunk_offsets = arrays.lengths_to_offsets(n_chunks)
    chunks = np.full((chunk_offsets[-1], chunk_length), END_SYMBOL, np.int32)
    flat = chunks.reshape(-1)
    starts = arrays.lengths_to_offsets(lengths).tolist()
    for target, start, stop in zip(
        (chunk_offsets * chunk_length).tolist(), starts, starts[1:]
    ):
        flat[target : target + stop - start] = symbols[start:stop]
    is_last = np.zeros(len(chunks), bool)
    is_last[chunk_offsets[1:] - 1] = True
    return _compose_state_maps(*_build_state_maps(transducer, chunks, is_last))[
        chunk_offsets[:-1]
    ]


def _run_chunks(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for column in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, column)
        counts += emitted
    return states, counts


def _run_chunks_memoized(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Memoize :func:`_run_chunks` for long runs of one character, where a state propagates one chunk at a time."""
    keys = list(zip(states.tolist(), map(bytes, chunks)))
    if misses := [index for index, key in enumerate(keys) if key not in cache]:
        cache.update(
            zip(
                (keys[i] for i in misses),
                zip(*_run_chunks(transducer, states[misses], chunks[misses])),
            )
        )
    exit_states, counts = np.array([cache[key] for key in keys]).T
    return exit_states, counts


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, is_last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and successor pair ID (or ``MISSING``) of each evaluated (chunk, entry state) pair.

    Pair ``i`` is chunk ``i`` with its speculated entry state, which is exact for the first chunk of a text.
    """
    speculated = np.full(len(chunks), START_STATE, np.int64)
    non_last = np.flatnonzero(~is_last)
    speculated[non_last + 1] = _run_chunks(
        transducer, speculated[non_last], chunks[non_last, -_LOOK_BACK:]
    )[0]
    pairs = (np.arange(len(chunks)) << 32) | speculated
    pair_ids = IntMap()
    cache = {}
    counts = []
    successors = []
    while len(pairs):
        pair_ids.add(pairs, len(pair_ids) + np.arange(len(pairs)))
        chunk_ids = pairs >> 32
        entry_states = pairs & 0xFFFFFFFF
        if len(pairs) <= _SMALL_CHUNK_COUNT:
            exit_states, emitted = _run_chunks_memoized(
                transducer, entry_states, chunks[chunk_ids], cache
            )
        else:
            exit_states, emitted = _run_chunks(
                transducer, entry_states, chunks[chunk_ids]
            )
        next_pairs = np.where(
            is_last[chunk_ids], MISSING, ((chunk_ids + 1) << 32) | exit_states
        )
        counts.append(emitted)
        successors.append(next_pairs)
        next_pairs = next_pairs[next_pairs != MISSING]
        pairs = arrays.distinct(next_pairs[pair_ids.get(next_pairs) == MISSING])
    return np.concatenate(counts), pair_ids.get(np.concatenate(successors))


def _compose_state_maps(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Compose the state maps by pointer jumping, summing the token counts from each pair to the end of its text."""
    while len(pending := np.flatnonzero(successors != MISSING)):
        next_ids = successors[pending]
        counts[pending] += counts[next_ids]
        successors[pending] = successors[next_ids]
    return counts
