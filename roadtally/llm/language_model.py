"""Train a hidden Markov language model on a whole corpus with Baum-Welch, and score texts by their likelihood.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Tokens are identified by a
64-bit hash. The states emit *symbols*: each frequent word has a dedicated symbol, and any other word maps to its suffix
bucket, within which it has an add-one smoothed probability. Each bucket also reserves probability for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from roadtally.llm.kernels import hmm
from roadtally.llm.support import arrays, tasks, texts
from roadtally.llm.support.int_map import MISSING, IntMap

_SUFFIX_BUCKETS = 1024
_END_TOKEN = 0
_MIN_SYMBOL_COUNT = 5
_SMOOTHING = 1.0

_COUNTING_BATCH_BYTES = 8 << 20
_TRAINING_BATCH_TOKENS = 1 << 18
_SCORING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent words, sorted by descending count. The first ``n_own`` have dedicated symbols."""

    words: np.ndarray
    counts: np.ndarray
    n_own: int
    symbol_weights: np.ndarray

    @cached_property
    def _places(self) -> IntMap:
        word_to_index = IntMap()
        word_to_index.add(self.words, np.arange(len(self.words)))
        return word_to_index

    def look_up(
        self, words: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (``MISSING`` if absent) and its symbol."""
        indices = self._places.get(words)
        has_own_symbol = (indices != MISSING) & (indices < self.n_own)
        return indices, np.where(
            has_own_symbol, _SUFFIX_BUCKETS + indices, suffixes
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The full vocabulary, ``word_counts``, stays a DataFrame because it grows with the corpus."""

    states: hmm.HiddenMarkovModel
    lexicon: Broadcast
    word_counts: DataFrame
    n_tokens: int
    n_words: int


def train(
    docs: DataFrame,
    n_states: int = 16,
    passes: int = 5,
    max_symbols: int = 1 << 15,
    max_lexicon: int = 1 << 19,
    stretch: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``docs``, then run ``passes`` Baum-Welch iterations, summing counts across partitions.

    Up to ``max_symbols`` words get a dedicated symbol, and the counts of up to ``max_lexicon`` words are broadcast. For
    training, texts are split into chunks of ``stretch`` tokens, so memory use doesn't depend on text length. Duplicate
    rows count once per occurrence, and a null or empty text yields only the end token. Empty input produces a model
    with an empty vocabulary.
    """
    if _SUFFIX_BUCKETS + max_symbols > 1 << 16:
        raise ValueError(f"max_symbols can be at most {(1 << 16) - _SUFFIX_BUCKETS}")
    docs = docs.select("text")
    sc = docs.sparkSession.sparkContext
    partial_counts = tasks.map_texts(
        docs, _count_words, "word long, ending int, count long", _COUNTING_BATCH_BYTES
    )
    word_counts = tasks.store(
        partial_counts.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct word counts.
    count_histogram = sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    lexicon = _build_lexicon(word_counts, count_histogram, max_symbols, max_lexicon)
    lexicon_bc = sc.broadcast(lexicon)

    def encode_symbols(batch: pa.RecordBatch) -> tasks.Columns:
        words, suffixes, offsets = _tokenize(batch["text"])
        return {
            "symbols": arrays.to_binary(
                lexicon_bc.value.look_up(words, suffixes)[1], offsets
            )
        }

    sequences = tasks.store(tasks.map_texts(docs, encode_symbols, "symbols binary"))
    model = hmm.initialize_model(lexicon.symbol_weights, n_states, seed)
    size = (1 + n_states + len(lexicon.symbol_weights)) * n_states
    for _ in range(passes):
        hmm_bc = sc.broadcast(model.in_single_precision())
        counts = tasks.sum_arrays(
            sequences,
            partial(_compute_expected_counts, hmm_bc, stretch, size),
            size,
            np.float32,
        )
        hmm_bc.destroy()
        model = hmm.reestimate(
            counts.reshape(-1, n_states), lexicon.symbol_weights, _SMOOTHING
        )
    n_tokens = sum(count * n for count, n in count_histogram)
    n_words = sum(n for _, n in count_histogram)
    return LanguageModel(model, lexicon_bc, word_counts, n_tokens, n_words)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the exact log10 probability of each row's full text as ``score``.

    The result also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under an add-one smoothed unigram model. Duplicate rows and null ids are preserved.
    """
    hmm_bc = docs.sparkSession.sparkContext.broadcast(model.states)
    lexicon_bc = model.lexicon

    def score_batch(batch: pa.RecordBatch) -> tasks.Columns:
        lexicon = lexicon_bc.value
        words, suffixes, offsets = _tokenize(batch["text"])
        indices, symbols = lexicon.look_up(words, suffixes)
        is_rare = indices == MISSING
        symbol_score = hmm_bc.value.log_likelihoods(symbols, offsets) / math.log(10)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "unweighted": symbol_score
            - arrays.segment_sums(np.log10(lexicon.symbol_weights)[symbols], offsets),
            "weight": arrays.segment_sums(
                np.log10(np.append(lexicon.counts, 0) + 1)[indices], offsets
            ),
            "rare": arrays.to_lists(
                words[is_rare],
                arrays.lengths_to_offsets(
                    arrays.segment_sums(is_rare, offsets, np.int64)
                ),
            ),
        }

    # Both scores include each token's weight, log10(count + 1). Words outside the lexicon get theirs from a join.
    schema = (
        "doc_id long, n_tokens long, unweighted double, weight double, rare array<long>"
    )
    scored = tasks.map_texts(
        tasks.select_texts(docs), score_batch, schema, _SCORING_BATCH_BYTES
    )
    scored = tasks.store(scored.withColumn("row", monotonically_increasing_id()))
    rare_weights = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.word_counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_weight"),
        )
    )
    weight = col("weight") + zeroifnull("rare_weight")
    return scored.join(rare_weights, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - F.size("rare") + zeroifnull("rare_known")).alias("n_known"),
        (
            weight - col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)
        ).alias("base_score"),
        (weight + col("unweighted")).alias("score"),
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix buckets (hashes of each token's last two bytes) and per-text offsets."""
    words = texts.Words.of(column, texts.LOWER_WHITESPACE_TABLE)
    ends = words.starts + words.lengths
    suffixes = 1 + (
        words.data[ends - 2].astype(np.uint16) * 37 + words.data[ends - 1]
    ) % (_SUFFIX_BUCKETS - 1)
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
    return (
        hashes,
        np.insert(suffixes, words.offsets[1:], 0),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_words(batch: pa.RecordBatch) -> tasks.Columns:
    words, suffixes, _ = _tokenize(batch["text"])
    encoded = pa.array(words).dictionary_encode()
    indices = encoded.indices.to_numpy()
    word_suffixes = np.empty(len(encoded.dictionary), np.int32)
    word_suffixes[indices] = suffixes
    return {
        "word": encoded.dictionary,
        "ending": word_suffixes,
        "count": np.bincount(indices),
    }


def _build_lexicon(
    word_counts: DataFrame, count_histogram: list, max_symbols: int, max_lexicon: int
) -> _Lexicon:
    """Build the lexicon. ``count_histogram`` holds (count, number of words) pairs, sorted by descending count."""
    cutoff_index = np.searchsorted(
        np.cumsum([n_words for _, n_words in count_histogram]), max_lexicon, "right"
    )
    cutoff_count = (
        count_histogram[cutoff_index][0] if cutoff_index < len(count_histogram) else 0
    )
    frequent = word_counts.filter(col("count") > cutoff_count).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words, suffixes, counts = (
        frequent[name].to_numpy() for name in ("word", "ending", "count")
    )
    n_word_symbols = min(max_symbols, int(np.sum(counts >= _MIN_SYMBOL_COUNT)))
    suffix_weights = 1.0 - np.bincount(
        suffixes[:n_word_symbols], counts[:n_word_symbols] + 1, _SUFFIX_BUCKETS
    )
    for suffix, weight in (
        word_counts.groupBy("ending").agg(F.sum(col("count") + 1)).collect()
    ):
        suffix_weights[suffix] += weight
    return _Lexicon(
        words,
        counts,
        n_word_symbols,
        np.concatenate([suffix_weights, counts[:n_word_symbols] + 1]),
    )


def _compute_expected_counts(
    model: Broadcast, stretch: int, size: int, batches: tasks.Batches
) -> np.ndarray:
    counts = np.zeros(size)
    for symbols, offsets in _iter_sequence_batches(batches, stretch):
        counts += model.value.expected_counts(symbols, offsets).ravel()
    return counts


def _iter_sequence_batches(
    batches: tasks.Batches, stretch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's symbols in bounded batches, with the offsets of chunks of up to ``stretch`` tokens."""
    for batch in batches:
        symbols, offsets = arrays.from_binary(batch["symbols"], np.uint16)
        n_chunks = -(-np.diff(offsets) // stretch)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], n_chunks)
            + arrays.concat_ranges(0, n_chunks) * stretch,
            len(symbols),
        )
        for batch_slice in arrays.slice_by_size(
            np.diff(chunk_offsets), _TRAINING_BATCH_TOKENS
        ):
            bounds = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
            yield symbols[bounds[0] : bounds[-1]], bounds - bounds[0]
