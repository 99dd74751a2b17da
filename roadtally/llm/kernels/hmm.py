"""Hidden Markov models with the scaled forward-backward algorithm of Rabiner (1989), vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``initial[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        totals = np.zeros(len(order))
        for _, _, scales in self._forward(symbols, offsets, order):
            totals[: len(scales)] += np.log(scales)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Baum-Welch expected counts (E-step), with one column per state.

        The first row holds the initial-state counts. It is followed by one row of transition counts per source state,
        then one row of emission counts per symbol.
        """
        n_symbols, n_states = self.emissions.shape
        steps = list(
            self._forward(
                symbols, offsets, np.argsort(-np.diff(offsets), kind="stable")
            )
        )
        counts = np.zeros((1 + n_states + n_symbols, n_states))
        if not steps:
            return counts
        occupancy = np.empty((n_states, len(symbols)), self.emissions.dtype)
        cursor = len(symbols)
        weighted_backward = np.empty((0, n_states), self.emissions.dtype)
        for observations, forward, scales in reversed(steps):
            backward = np.ones_like(forward)
            np.matmul(
                weighted_backward,
                self.transitions.T,
                out=backward[: len(weighted_backward)],
            )
            counts[1 : 1 + n_states] += (
                forward[: len(weighted_backward)].T @ weighted_backward
            )
            cursor -= len(observations)
            occupancy[:, cursor : cursor + len(observations)] = (forward * backward).T
            weighted_backward = self.emissions.take(observations, axis=0)
            weighted_backward *= backward
            weighted_backward *= (1 / scales)[:, None]
        counts[0] = occupancy[:, : len(weighted_backward)].sum(axis=1)
        counts[1 : 1 + n_states] *= self.transitions
        all_observations = np.concatenate(
            [observations for observations, _, _ in steps]
        ).astype(np.intp)
        for state in range(n_states):
            counts[1 + n_states :, state] = np.bincount(
                all_observations, occupancy[state], n_symbols
            )
        return counts

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observations, forward probabilities and scaling factors of the sequences active at each position.

        ``order`` must list the sequences by descending length.
        """
        starts, lengths = offsets[order], np.diff(offsets)
        predicted = np.tile(self.initial, (len(starts), 1))
        ones = np.ones_like(self.initial)
        for position, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            observations = symbols[starts[:n_active] + position]
            forward = self.emissions.take(observations, axis=0)
            forward *= predicted[:n_active]
            scales = forward @ ones
            forward *= (1 / scales)[:, None]
            yield observations, forward, scales
            predicted = forward @ self.transitions

    def in_single_precision(self) -> HiddenMarkovModel:
        """Return a float32 copy for a faster E-step. Scaling protects it from underflow."""
        params = (self.initial, self.transitions, self.emissions)
        return HiddenMarkovModel(*(param.astype(np.float32) for param in params))


def initialize_model(
    symbol_weights: np.ndarray, n_states: int, seed: int
) -> HiddenMarkovModel:
    """Create a model with randomly perturbed emissions and high self-transition probabilities.

    With this initialization, the states learn languages and topics within a few iterations.
    """
    emissions = symbol_weights[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(symbol_weights), n_states)
    )
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def reestimate(
    counts: np.ndarray, symbol_weights: np.ndarray, smoothing: float
) -> HiddenMarkovModel:
    """Re-estimate the model from the summed :meth:`HiddenMarkovModel.expected_counts` (M-step).

    Each symbol's weight is split across states in proportion to its counts, after adding ``smoothing`` pseudocounts
    distributed by overall state occupancy. This avoids zero probabilities for symbols never observed in a state.
    """
    n_states = counts.shape[1]
    initial = counts[0] + 1
    transitions = counts[1 : 1 + n_states] + 1 / n_states
    emitted = counts[1 + n_states :]
    occupancy = emitted.sum(axis=0) + 1
    smoothed_counts = emitted + smoothing * occupancy / occupancy.sum()
    emissions = (
        symbol_weights[:, None]
        * smoothed_counts
        / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return HiddenMarkovModel(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )
