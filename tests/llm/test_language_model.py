"""Tests that the HMM recursions match path enumeration and the model beats a unigram baseline on held-out text."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from roadtally.llm import language_model
from roadtally.llm.kernels import hmm
from roadtally.llm.support import arrays
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora

SEQUENCES = [[2], [0, 1, 3, 3, 2], [], [1, 0, 0], [3, 2, 1]]


@pytest.fixture
def model() -> hmm.HiddenMarkovModel:
    rng = np.random.default_rng(0)
    return hmm.HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def test_likelihoods_and_expected_counts_match_path_enumeration(model):
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        params, total_prob, weighted_counts = (
            np.vstack([model.initial, model.transitions, model.emissions]),
            0,
            np.zeros_like(counts),
        )
        for path in itertools.product(range(3), repeat=len(sequence)):
            indices = [
                *zip([0, *(1 + state for state in path)], path),
                *zip((4 + symbol for symbol in sequence), path),
            ]
            path_prob = math.prod(params[index] for index in indices)
            total_prob += path_prob
            for index in indices:
                weighted_counts[index] += path_prob
        log_likelihoods.append(math.log(total_prob))
        counts += weighted_counts / total_prob
    symbols = np.array(sum(SEQUENCES, []))
    offsets = arrays.lengths_to_offsets(list(map(len, SEQUENCES)))
    np.testing.assert_allclose(model.log_likelihoods(symbols, offsets), log_likelihoods)
    np.testing.assert_allclose(model.expected_counts(symbols, offsets), counts)


def test_em_iterations_do_not_decrease_likelihood(model):
    symbols = np.repeat(np.random.default_rng(1).integers(4, size=300), 3)
    offsets = np.arange(0, 901, 90)
    history = []
    for _ in range(6):
        history.append(model.log_likelihoods(symbols, offsets).sum())
        model = hmm.reestimate(
            model.expected_counts(symbols, offsets),
            np.bincount(symbols),
            smoothing=0.01,
        )
    assert history == sorted(history)


def test_baseline_is_exact_and_scores_are_independent_of_broadcast_size(
    spark, docs, rows
):
    train_df = corpora.make_documents_df(spark, rows[::2])
    small_lexicon_scores, full_lexicon_scores = (
        language_model.score(
            docs,
            language_model.train(train_df, passes=1, max_symbols=10, max_lexicon=size),
        ).collect()
        for size in (50, 100_000)
    )
    assert_same_rows(
        [row[:4] for row in small_lexicon_scores],
        brute_force.add_one_scores(rows[::2], rows),
    )
    assert_same_rows(small_lexicon_scores, full_lexicon_scores)
    assert all(-math.inf < row.score < 0 for row in small_lexicon_scores)


def test_model_trained_on_empty_corpus_returns_finite_score(spark):
    model = language_model.train(corpora.make_documents_df(spark, []), passes=1)
    scored_df = language_model.score(
        corpora.make_documents_df(spark, [(1, "a b")]), model
    )
    ((_, n_tokens, n_known, base_score, score),) = scored_df.collect()
    assert (n_tokens, n_known, base_score) == (3, 0, 0) and -math.inf < score < 0


def test_model_learns_languages_and_prefers_monolingual_to_mixed_text(spark):
    rng = random.Random(0)

    def make_text(languages: str) -> str:
        return " ".join(
            f"{rng.choice(languages)}{rng.randrange(50)}" for _ in range(100)
        )

    model = language_model.train(
        corpora.make_documents_df(
            spark, [(n, make_text("abc"[n % 3])) for n in range(300)]
        )
    )
    held_out_df = corpora.make_documents_df(
        spark, [(1, make_text("b")), (2, make_text("abc"))]
    )
    monolingual, mixed = sorted(language_model.score(held_out_df, model).collect())
    assert monolingual.score > monolingual.base_score + 80 * math.log10(3)
    assert monolingual.score < 100 * math.log10(1 / 50)
    assert mixed.score < mixed.base_score
