"""Logistic regression on a small dense matrix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_losses(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - targets * logits


def fit_ridge(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularised weights with Newton's method, using targets in [0, 1] and ``counts`` as sample weights.

    The penalty shrinks the weights towards ``prior``, so they default to it where the data is uninformative.
    """

    def compute_loss(weights: np.ndarray) -> float:
        return counts @ log_losses(features @ weights, targets) + penalty / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior.astype(np.float64)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_l1_path(
    features: np.ndarray,
    targets: np.ndarray,
    penalties: Iterable[float],
    steps: int = 150,
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield (weights, intercept) for each of the decreasing L1 penalties, using accelerated proximal gradient descent.

    Features that correlate with the targets only by chance get zero weight, so their noise cannot
    accumulate over a long text. Each fit is warm-started from the previous one.
    """
    means = features.mean(axis=0)
    targets = targets.astype(features.dtype)
    centred = np.column_stack(
        [features - means, np.ones(len(features), features.dtype)]
    )
    step_size = 4 / float(np.linalg.eigvalsh(centred.T @ centred)[-1])
    weights = np.zeros(centred.shape[1], features.dtype)
    for penalty in penalties:
        soft_threshold = np.append(np.full(len(means), step_size * penalty), 0).astype(
            features.dtype
        )
        lookahead = weights
        for step in range(steps):
            updated = lookahead - step_size * (
                (sigmoid(centred @ lookahead) - targets) @ centred
            )
            previous = weights
            weights = np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0)
            lookahead = weights + step / (step + 3) * (weights - previous)
        yield weights[:-1].astype(np.float64), float(weights[-1] - weights[:-1] @ means)
