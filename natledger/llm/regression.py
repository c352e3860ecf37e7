"""Softmax regression on a sample that fits in memory."""

from __future__ import annotations

import numpy as np

NUM_ITERATIONS = 120


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_softmax(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit one coefficient column per class, with a ``ridge`` penalty towards ``prior``.

    Minimises the weighted mean log loss. Böhning's bound on the Hessian gives a fixed
    preconditioner, so there is no learning rate to tune.
    """
    if not len(features):
        return prior
    norm_weights = (weights / weights.sum()).astype(features.dtype)[:, None]
    one_hot = np.eye(prior.shape[1], dtype=features.dtype)[labels]
    preconditioner = np.linalg.inv(
        features.T @ (norm_weights * features) / 2 + ridge * np.eye(len(prior))
    )
    coef = lookahead = prior
    for step in range(NUM_ITERATIONS):
        errors = softmax(features @ lookahead.astype(features.dtype)) - one_hot
        next_coef = lookahead - preconditioner @ (
            features.T @ (norm_weights * errors) + ridge * (lookahead - prior)
        )
        coef, lookahead = next_coef, next_coef + step / (step + 3) * (next_coef - coef)
    return coef
