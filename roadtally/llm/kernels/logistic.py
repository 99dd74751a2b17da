"""Ridge logistic regression using Newton's method, and score calibration using Platt scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-5
_WEAK_RIDGE = 1e-3
_STRONG_RIDGE = 1e9


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds of each row. The last weight is the intercept."""
    return np.einsum("ij,j->i", features, weights[:-1]) + weights[-1]


@dataclass(frozen=True)
class QuadraticApproximation:
    """The gradient and Hessian at the weights ``centre``, used to approximate the loss on non-local rows."""

    centre: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def approximate_loss(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> QuadraticApproximation:
    """Compute the gradient and Hessian of the summed log loss. Both are additive across batches of rows."""
    probabilities = sigmoid(compute_margins(features, weights))
    design = np.column_stack([features, np.ones(len(features))])
    scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
    return QuadraticApproximation(
        weights, (probabilities - targets) @ design, scaled.T @ scaled
    )


def fit(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    remote_loss: QuadraticApproximation | None = None,
    intercept_ridge: float = _WEAK_RIDGE,
) -> np.ndarray:
    """Return the weights that minimize the sum of the local log loss, the ridge penalty and ``remote_loss``."""
    size = features.shape[1] + 1
    remote_loss = remote_loss or QuadraticApproximation(
        np.zeros(size), np.zeros(size), np.zeros((size, size))
    )
    penalty = np.append(np.full(size - 1, ridge), intercept_ridge)

    def compute_loss(weights: np.ndarray) -> float:
        margins = compute_margins(features, weights)
        delta = weights - remote_loss.centre
        local_loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty @ weights**2 / 2
        )
        return local_loss + delta @ (
            remote_loss.gradient + remote_loss.hessian @ delta / 2
        )

    weights = remote_loss.centre
    for _ in range(_MAX_STEPS):
        local_approx = approximate_loss(features, targets, weights)
        remote_gradient = remote_loss.gradient + remote_loss.hessian @ (
            weights - remote_loss.centre
        )
        gradient = local_approx.gradient + penalty * weights + remote_gradient
        step = np.linalg.solve(
            local_approx.hessian + np.diag(penalty) + remote_loss.hessian, gradient
        )
        current_loss = compute_loss(weights)
        while (
            gradient @ step > _TOLERANCE and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if gradient @ step <= _TOLERANCE:
            break
    return weights


def calibrate(
    scores: np.ndarray, labels: np.ndarray, keep_boundary: bool = False
) -> np.ndarray:
    """Fit weights that map columns of held-out scores to probabilities.

    As in Platt (1999), the labels are smoothed with a pseudocount to avoid overconfidence on small samples. With
    ``keep_boundary`` the scores are only scaled, so a score of 0 still maps to a probability of 0.5.
    """
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return fit(
        scores,
        targets,
        _WEAK_RIDGE,
        intercept_ridge=_STRONG_RIDGE if keep_boundary else _WEAK_RIDGE,
    )
