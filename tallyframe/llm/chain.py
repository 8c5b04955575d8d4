"""A classifier chain of logistic regressions, each using earlier probabilities as features.

A model is overconfident on its own training rows, so later models would give its predictions
too much weight. To avoid this leakage, they are trained on out-of-fold probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

_L2_PENALTY = 0.01
_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 25


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.n_columns
        )

    def with_column(self, values: np.ndarray) -> SparseFeatures:
        return SparseFeatures(
            np.append(self.rows, np.arange(self.n_rows)),
            np.append(self.columns, np.full(self.n_rows, self.n_columns)),
            np.append(self.values, values),
            self.n_rows,
            self.n_columns + 1,
        )


def fit_chain(
    features: SparseFeatures, targets: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one weight vector per column of ``targets``, whose labels are 0, 1, or NaN if missing.

    Each vector covers the features, an intercept, and the probabilities of the earlier targets.
    """
    features = features.with_column(np.ones(features.n_rows))
    chain = []
    for target in targets.T:
        chain.append(_fit_classifier(features, target))
        if len(chain) < targets.shape[1]:
            features = features.with_column(
                predict_out_of_fold(features, target, folds)
            )
    return chain


def predict_chain(
    features: SparseFeatures, chain: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each model's predicted probabilities, in chain order."""
    features = features.with_column(np.ones(features.n_rows))
    probabilities = []
    for weights in chain:
        probabilities.append(_logistic(features.times(weights)))
        features = features.with_column(probabilities[-1])
    return probabilities


def predict_out_of_fold(
    features: SparseFeatures, target: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained without the labels of its fold."""
    probabilities = np.zeros(features.n_rows)
    for fold in np.unique(folds):
        is_held_out = folds == fold
        weights = _fit_classifier(features, np.where(is_held_out, np.nan, target))
        probabilities[is_held_out] = _logistic(features.times(weights))[is_held_out]
    return probabilities


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _fit_classifier(features: SparseFeatures, target: np.ndarray) -> np.ndarray:
    """Fit a single classifier on the labelled rows.

    Training adds one feature: the sum of all features, each weighted by how strongly its presence
    is associated with a positive label. This lets rare features share signal with common ones.
    """
    is_labelled = ~np.isnan(target)
    target = np.nan_to_num(target)
    presence = replace(features, values=np.ones(len(features.values)))
    counts = presence.transposed_times(is_labelled)
    positive_counts = presence.transposed_times(target)
    base_rate = target.sum() / max(is_labelled.sum(), 1)
    association = np.square(
        np.maximum(positive_counts - base_rate * counts, 0) / (counts + 1)
    )
    weights = _fit_logistic_regression(
        features.with_column(features.times(association)), target, is_labelled
    )
    return weights[:-1] + weights[-1] * association


def _fit_logistic_regression(
    features: SparseFeatures, target: np.ndarray, is_labelled: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with the damped Newton method."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        log_losses = np.logaddexp(0, logits) - target * logits
        return (
            log_losses[is_labelled].sum() + _L2_PENALTY / 2 * np.square(weights).sum()
        )

    weights = np.zeros(features.n_columns)
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features.times(weights))
        gradient = (
            features.transposed_times(is_labelled * (probabilities - target))
            + _L2_PENALTY * weights
        )
        if np.abs(gradient).max() < _L2_PENALTY:
            break
        variance = is_labelled * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed_times(variance * features.times(v))
            + _L2_PENALTY * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    hessian_matvec: Callable[[np.ndarray], np.ndarray], gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``hessian_matvec(step) = gradient`` by the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (gradient @ gradient):
            break
        hessian_product = hessian_matvec(direction)
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
