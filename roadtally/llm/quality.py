"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses a document's content and another only its metadata. In each round, every unlabelled
document that one model predicts with high confidence becomes a pseudo-labelled example for the other. Those examples
stay on the executors, which return the gradient and Hessian of their loss. The final score is a weighted combination
of the two calibrated models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, xxhash64

from roadtally.llm.kernels import logistic, views
from roadtally.llm.support import arrays, tasks
from roadtally.llm.support.labels import sample_labels

_VIEW_DIMS = (views.CONTENT_DIM, views.METADATA_DIM)
_RIDGE_PENALTIES = (0.003, 1.0)
# Length of each view's per-partition statistics vector: pseudo-label count, gradient and Hessian.
_PSEUDO_LABEL_STATS_SIZES = [1 + (dim + 1) * (dim + 2) for dim in _VIEW_DIMS]
_N_FOLDS = 4


@dataclass(frozen=True)
class ViewModel:
    """The classifier for one view, and the number of pseudo-labels used in its last fit."""

    weights: np.ndarray
    calibration: np.ndarray
    pseudo_labels: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each document is high quality."""
        return logistic.compute_margins(
            logistic.compute_margins(features, self.weights)[:, None], self.calibration
        )


@dataclass(frozen=True)
class QualityModel:
    """The content and metadata classifiers, their ensemble weights, and the metadata columns they use."""

    views: tuple[ViewModel, ...]
    combination: np.ndarray
    fields: tuple[str, ...]


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    fields: Sequence[str] = ("lang", "source"),
    exchanges: int = 3,
    confidence: float = 0.95,
    pseudo_weight: float = 0.5,
    max_labelled: int = 8_000,
) -> QualityModel:
    """Co-train both views on up to ``max_labelled`` labelled documents, treating all other rows as unlabelled.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 means high quality. ``fields`` names the metadata
    columns, in which null is treated as a regular value. A view's prediction becomes a pseudo-label if its probability
    is at least ``confidence``, unless the other view predicts the opposite class at that threshold. The total weight
    of the pseudo-labels is capped at ``pseudo_weight`` times that of the true labels.

    Null and conflicting labels are ignored, and labelled rows are deduplicated by id. With no labels every document
    scores 0.5, and with labels of a single class every document is assigned that class.
    """
    sampled_labels = sample_labels(docs, labels, max_labelled)

    def featurize(batch: pa.RecordBatch) -> tasks.Columns:
        features = _extract_features(batch)
        encoded = arrays.to_binary(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )
        return {"doc_id": batch["doc_id"], "features": encoded}

    inputs = docs.select(col("doc_id").cast("long"), *_input_columns(fields))
    featurized = tasks.store(
        tasks.map_texts(inputs, featurize, "doc_id long, features binary")
    )
    examples = (
        featurized.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
    examples = examples.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    true_labels = examples["label"].to_numpy()
    features = _decode_views(examples["features"].combine_chunks())
    unlabelled = featurized.join(sampled_labels, "doc_id", "anti").select("features")

    def fit_views(
        view_stats: Sequence[np.ndarray], centres: Sequence[np.ndarray]
    ) -> tuple[tuple, tuple]:
        fits = map(
            partial(_fit_view, true_labels, pseudo_weight),
            features,
            _RIDGE_PENALTIES,
            view_stats,
            centres,
        )
        return tuple(zip(*fits))

    models, oof_log_odds = fit_views(
        list(map(np.zeros, _PSEUDO_LABEL_STATS_SIZES)),
        [np.zeros(dim + 1) for dim in _VIEW_DIMS],
    )
    min_log_odds = np.log(confidence / (1 - confidence))
    for _ in range(exchanges):
        stats = tasks.sum_arrays(
            unlabelled,
            partial(_compute_pseudo_label_stats, models, min_log_odds),
            sum(_PSEUDO_LABEL_STATS_SIZES),
        )
        models, oof_log_odds = fit_views(
            np.split(stats, _PSEUDO_LABEL_STATS_SIZES[:1]),
            [model.weights for model in models],
        )
    return QualityModel(
        models,
        logistic.calibrate(
            np.column_stack(oof_log_odds), true_labels, keep_boundary=True
        ),
        tuple(fields),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "quality"
) -> DataFrame:
    """Add or replace ``column`` with the probability that each row is high quality. Requires no shuffle."""
    return docs.withColumn(column, _predict_quality(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose probability of being high quality is at least ``threshold``, with all their columns."""
    return docs.filter(_predict_quality(docs, model) >= threshold)


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    tasks.distribute_package(docs.sparkSession)

    @arrow_udf("double")
    def quality_udf(text: pa.Array, fields: pa.Array) -> pa.Array:
        probabilities = [np.empty(0)]
        rows = pa.record_batch({"text": text, "fields": fields})
        for batch in tasks.rebatch(iter([rows]), "text", tasks.BATCH_BYTES):
            log_odds = np.column_stack(
                list(
                    map(
                        ViewModel.log_odds,
                        model.views,
                        _split_views(_extract_features(batch)),
                    )
                )
            )
            probabilities.append(
                logistic.sigmoid(logistic.compute_margins(log_odds, model.combination))
            )
        return pa.array(np.concatenate(probabilities))

    return quality_udf(*_input_columns(model.fields))


def _input_columns(fields: Sequence[str]) -> tuple[Column, Column]:
    hashes = array(*(xxhash64(lit(name), name) for name in fields)).cast("array<long>")
    return coalesce("text", lit("")).alias("text"), hashes.alias("fields")


def _extract_features(batch: pa.RecordBatch) -> np.ndarray:
    return np.hstack(
        [
            views.content(batch["text"]),
            views.extract_metadata_features(batch["text"], batch["fields"]),
        ]
    )


def _split_views(features: np.ndarray) -> list[np.ndarray]:
    return [view / 255 for view in np.hsplit(features, _VIEW_DIMS[:1])]


def _decode_views(column: pa.Array) -> list[np.ndarray]:
    return _split_views(
        arrays.from_binary(column, np.uint8)[0].reshape(-1, sum(_VIEW_DIMS))
    )


def _compute_pseudo_label_stats(
    models: Sequence[ViewModel], sure: float, batches: tasks.Batches
) -> np.ndarray:
    """Compute each view's pseudo-label count, gradient and Hessian for one partition.

    Pseudo-labels come from the other view, and ``sure`` is the confidence threshold in log-odds.
    """
    view_stats = list(map(np.zeros, _PSEUDO_LABEL_STATS_SIZES))
    for batch in batches:
        features = _decode_views(batch["features"])
        log_odds = list(map(ViewModel.log_odds, models, features))
        for stats, model, view, own_log_odds, other_log_odds in zip(
            view_stats, models, features, log_odds, reversed(log_odds)
        ):
            accepted = (np.abs(other_log_odds) >= sure) & (
                own_log_odds * np.sign(other_log_odds) > -sure
            )
            loss = logistic.approximate_loss(
                view[accepted], other_log_odds[accepted] > 0, model.weights
            )
            stats += np.concatenate(
                [[accepted.sum()], loss.gradient, loss.hessian.ravel()]
            )
    return np.concatenate(view_stats)


def _fit_view(
    truth: np.ndarray,
    pseudo_weight: float,
    features: np.ndarray,
    ridge: float,
    lesson: np.ndarray,
    centre: np.ndarray,
) -> tuple[ViewModel, np.ndarray]:
    """Fit one view and calibrate it on out-of-fold (OOF) margins. Return the model and each example's OOF log-odds.

    ``lesson`` holds the pseudo-label count, then the gradient and Hessian evaluated at the weights ``centre``.
    """
    (count,), gradient, hessian = np.split(lesson, [1, 1 + len(centre)])
    scale = min(1.0, pseudo_weight * len(truth) / max(count, 1))
    pseudo_loss = logistic.QuadraticApproximation(
        centre, scale * gradient, scale * hessian.reshape(len(centre), -1)
    )
    oof_margins = np.zeros((len(truth), 1))
    for fold in range(_N_FOLDS):
        held_out = np.arange(len(truth)) % _N_FOLDS == fold
        weights = logistic.fit(
            features[~held_out], truth[~held_out], ridge, pseudo_loss
        )
        oof_margins[held_out, 0] = logistic.compute_margins(features[held_out], weights)
    # Calibrating on the true labels alone would undo the decision boundary shift learned from the pseudo-labels.
    calibration = logistic.calibrate(oof_margins, truth, keep_boundary=True)
    model = ViewModel(
        logistic.fit(features, truth, ridge, pseudo_loss), calibration, int(count)
    )
    return model, logistic.compute_margins(oof_margins, calibration)
