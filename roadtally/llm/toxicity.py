"""Score toxicity by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, but its topic would dominate a similarity over all words. The vectors therefore
use only terms associated with toxic examples, as in Yang and Pedersen (1997), plus one out-of-vocabulary term.

A term is a word or a stem, so variants of an insult can share their few examples. Harmless words may have the same
prefix, so a stem only counts if it occurs at least twice in a text, and only for words that aren't terms themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from roadtally.llm.kernels import logistic
from roadtally.llm.kernels.block_max import NO_MATCH, BlockMaxIndex, SparseVectors
from roadtally.llm.support import arrays, tasks, texts
from roadtally.llm.support.int_map import MISSING, IntMap
from roadtally.llm.support.labels import sample_labels

_SCORE_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id long, label int, similarity double>>"
_EXAMPLE_SCHEMA = (
    "family long, label int, words array<long>, stems array<long>, mentions array<byte>"
)

# Keep a word if its G-test gives p < 0.0001 and it is at least _MIN_LIFT times as frequent in toxic examples.
_WORD_SIGNIFICANCE_THRESHOLD = 15.14
_MIN_LIFT = 8

# Each occurrence of a stem counts, up to a cap per example. Occurrences are bursty, so stems need a higher threshold.
_STEM_BYTES = 6
_MAX_STEM_OCCURRENCES = 4
_STEM_SIGNIFICANCE_THRESHOLD = 24


@dataclass(frozen=True)
class _ToxicityModel:
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    calibration: np.ndarray


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> DataFrame:
    """Return ``doc_id``, a calibrated ``score`` from 0 to 1, and the nearest examples as ``evidence``, for every row.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Up to ``max_examples`` labelled documents are indexed on up
    to ``max_terms`` terms, which bounds the size of the broadcast index. Document frequencies cover all rows. Votes are
    weighted by squared cosine similarity, and scores are calibrated on the examples' leave-one-out votes.

    A score depends only on the text, so duplicate rows and null ids are preserved. A text without words has no
    neighbours and scores 0. Null and conflicting labels are ignored. Without toxic examples, all scores are below 0.5.
    """
    docs = tasks.select_texts(docs)
    sample_df = sample_labels(docs, labels, max_examples)
    vocabulary = _select_discriminative_terms(docs.join(sample_df, "doc_id"), max_terms)
    term_counts_df = tasks.store(_count_terms(docs, vocabulary))
    model = _fit_model(term_counts_df, sample_df, len(vocabulary) + 1, neighbours)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.map_partitions(
        term_counts_df,
        lambda batches: (
            _score_batch(batch, broadcast_model.value, neighbours) for batch in batches
        ),
        _SCORE_SCHEMA,
    )


def _select_discriminative_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of the words and stems most significantly overrepresented in toxic examples."""

    def extract_features(batch: pa.RecordBatch) -> tasks.Columns:
        words = texts.Words.of(batch["text"], texts.LOWER_ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        terms, offsets = texts.sorted_sets(hashes, words.offsets)
        word_indices, stems = words.stems(_STEM_BYTES)
        stems = pa.array(stems.view(np.int64)).dictionary_encode()
        stem_ids, counts, stem_offsets = _aggregate_term_counts(
            arrays.segment_ids(words.counts)[word_indices],
            stems.indices.to_numpy(),
            len(batch),
        )
        trigrams, trigram_offsets = texts.sorted_sets(
            *texts.hash_shingles(hashes, words.offsets, 3)
        )
        min_hashes = np.where(
            words.counts > 0,
            np.append(trigrams.view(np.int64), 0)[trigram_offsets[:-1]],
            0,
        )
        return {
            "family": min_hashes,
            "label": batch["label"],
            "words": arrays.to_lists(terms.view(np.int64), offsets),
            "stems": arrays.to_lists(stems.dictionary.take(stem_ids), stem_offsets),
            "mentions": arrays.to_lists(
                np.minimum(counts, _MAX_STEM_OCCURRENCES), stem_offsets
            ),
        }

    # Deduplicate by trigram MinHash. Counting near-duplicates separately would make all their words look toxic.
    representative = F.min(struct("words", "stems", "mentions")).alias("terms")
    features_df = tasks.map_texts(examples_df, extract_features, _EXAMPLE_SCHEMA)
    deduplicated_df = tasks.store(
        features_df.groupBy("family", "label")
        .agg(representative)
        .select("label", "terms.*")
    )
    label_counts = dict(deduplicated_df.groupBy("label").count().collect())
    words_df = deduplicated_df.select("label", explode("words"), lit(1))
    stems_df = deduplicated_df.select("label", inline(arrays_zip("stems", "mentions")))
    top_terms_df = (
        _find_significant_terms(words_df, label_counts, 1, _WORD_SIGNIFICANCE_THRESHOLD)
        .union(
            _find_significant_terms(
                stems_df,
                label_counts,
                _MAX_STEM_OCCURRENCES,
                _STEM_SIGNIFICANCE_THRESHOLD,
            )
        )
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)


def _find_significant_terms(
    df: DataFrame, label_counts: dict[int, int], max_occurrences: int, threshold: float
) -> DataFrame:
    """Return each ``term`` whose G statistic (``evidence``) meets ``threshold``, given (label, term, count) rows."""
    total_toxic, total_clean = (
        max_occurrences * label_counts.get(label, 0) for label in (1, 0)
    )
    label, mentions, toxic, clean = map(col, ("label", "mentions", "toxic", "clean"))
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(lit(total_toxic), lit(total_clean))
    )
    in_multiple_examples = toxic > max_occurrences
    return (
        df.toDF("label", "term", "mentions")
        .groupBy("term")
        .agg(
            F.sum(mentions * label).alias("toxic"),
            F.sum(mentions * (1 - label)).alias("clean"),
        )
        .filter(
            in_multiple_examples
            & (toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
            & (g_statistic >= threshold)
        )
        .select("term", g_statistic.alias("evidence"))
    )


def _log_likelihood(first: Column, second: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    first, second, total = (
        count * log(greatest(count, lit(1)))
        for count in (first, second, first + second)
    )
    return first + second - total


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each row's sorted ``terms`` and their ``counts``. Out-of-vocabulary words get id ``len(vocabulary)``."""
    term_ids = IntMap()
    term_ids.add(vocabulary, np.arange(len(vocabulary)))

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        words = texts.Words.of(batch["text"], texts.LOWER_ALPHANUMERIC_TABLE)
        row_indices = arrays.segment_ids(words.counts)
        terms = term_ids.get(words.hashes())
        word_indices, stems = words.stems(_STEM_BYTES)
        stems = np.where(terms[word_indices] == MISSING, term_ids.get(stems), MISSING)
        word_indices = word_indices[stems != MISSING]
        stems = stems[stems != MISSING]
        _, inverse, stem_counts = np.unique(
            (row_indices[word_indices] << 32) | stems,
            return_inverse=True,
            return_counts=True,
        )
        terms[word_indices] = np.where(stem_counts[inverse] > 1, stems, MISSING)
        terms[terms == MISSING] = len(vocabulary)
        terms, counts, offsets = _aggregate_term_counts(row_indices, terms, len(batch))
        return {
            "doc_id": batch["doc_id"],
            "terms": arrays.to_lists(terms, offsets),
            "counts": arrays.to_lists(counts, offsets),
        }

    return tasks.map_texts(
        docs, count_batch, "doc_id long, terms array<int>, counts array<int>"
    )


def _aggregate_term_counts(
    row_indices: np.ndarray, terms: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate (row index, term id) occurrences into each row's sorted term ids, their counts and their offsets."""
    row_term_pairs, counts = np.unique((row_indices << 32) | terms, return_counts=True)
    return (
        row_term_pairs.astype(np.int32),
        counts,
        np.searchsorted(row_term_pairs, np.arange(n_rows + 1) << 32),
    )


def _build_tfidf_vectors(
    terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> SparseVectors:
    terms, offsets = arrays.from_lists(terms)
    weights = (1 + np.log(arrays.from_lists(counts)[0])) * idf[terms]
    norms = np.sqrt(arrays.segment_sums(weights**2, offsets))
    return SparseVectors(terms, weights / np.repeat(norms, np.diff(offsets)), offsets)


def _fit_model(
    term_counts_df: DataFrame, sample_df: DataFrame, n_terms: int, neighbours: int
) -> _ToxicityModel:
    doc_frequencies = np.zeros(n_terms)
    for term, frequency in (
        term_counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = frequency
    idf = 1 + np.log((1 + term_counts_df.count()) / (1 + doc_frequencies))
    # Sorting by terms puts similar examples in the same block, which keeps the block-max bounds tight.
    examples = (
        term_counts_df.join(sample_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(struct("terms", "counts")).alias("vector"))
        .orderBy("vector", "doc_id")
        .select("doc_id", "label", "vector.*")
        .toArrow()
    )
    vectors = _build_tfidf_vectors(
        examples["terms"].combine_chunks(), examples["counts"].combine_chunks(), idf
    )
    index = BlockMaxIndex(vectors, n_terms)
    labels = examples["label"].to_numpy()
    neighbour_indices, similarities = index.nearest(vectors, neighbours + 1)
    is_excluded = neighbour_indices == np.arange(len(vectors))[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    votes = _weighted_votes(
        neighbour_indices, np.where(is_excluded, 0, similarities), labels
    )
    has_words = np.diff(vectors.offsets) > 0
    calibration = logistic.calibrate(votes[has_words], labels[has_words])
    return _ToxicityModel(
        idf, index, examples["doc_id"].to_numpy(), labels, calibration
    )


def _weighted_votes(
    neighbour_indices: np.ndarray, similarities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's total vote weight from clean neighbours and from toxic neighbours, as two columns."""
    is_toxic = np.append(labels, 0)[neighbour_indices]
    weights = similarities**2
    return np.column_stack(
        [np.sum(weights * (1 - is_toxic), axis=1), np.sum(weights * is_toxic, axis=1)]
    )


def _score_batch(
    batch: pa.RecordBatch, model: _ToxicityModel, neighbours: int
) -> tasks.Columns:
    neighbour_indices, similarities = model.index.nearest(
        _build_tfidf_vectors(batch["terms"], batch["counts"], model.idf), neighbours
    )
    scores = logistic.sigmoid(
        logistic.compute_margins(
            _weighted_votes(neighbour_indices, similarities, model.labels),
            model.calibration,
        )
    )
    is_match = neighbour_indices != NO_MATCH
    evidence = pa.StructArray.from_arrays(
        [
            model.doc_ids[neighbour_indices[is_match]],
            model.labels[neighbour_indices[is_match]],
            similarities[is_match],
        ],
        ["doc_id", "label", "similarity"],
    )
    return {
        "doc_id": batch["doc_id"],
        "score": np.where(is_match.any(axis=1), scores, 0.0),
        "evidence": arrays.to_lists(
            evidence, arrays.lengths_to_offsets(is_match.sum(axis=1))
        ),
    }
