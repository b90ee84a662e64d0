"""Soft-label logistic regression on a few dense features and a hashed bag of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from probeloom.llm.toxicity.label_model import sigmoid

# L2 penalty on the summed log loss. The intercept is regularised towards a 12% toxic base rate.
_PENALTY = 0.3
_PRIOR_INTERCEPT = -2.0

# Convergence threshold on the loss reduction predicted for a Newton step.
_TOLERANCE = 1e-4


class Features:
    """Design matrix with one row per text: intercept, dense features and unit-norm bag of words."""

    def __init__(self, dense: np.ndarray, words: pa.ListArray, n_words: int):
        self.dense = np.column_stack([np.ones(len(dense)), dense])
        self.words = words.flatten().to_numpy().astype(np.int64)
        self.counts = words.value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(dense)), self.counts)
        self.scales = 1 / np.sqrt(np.maximum(self.counts, 1))
        self.n_dense = self.dense.shape[1]
        self.n_words = n_words

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.rows, weights[self.n_dense :][self.words], len(self.dense)
        )
        return (self.dense * weights[: self.n_dense]).sum(axis=1) + sums * self.scales

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        word_values = np.repeat(values * self.scales, self.counts)
        return np.append(
            values @ self.dense, np.bincount(self.words, word_values, self.n_words)
        )


@dataclass(frozen=True)
class LinearClassifier:
    weights: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        return sigmoid(_PRIOR_INTERCEPT + features.times(self.weights))


def fit_classifier(features: Features, targets: np.ndarray) -> LinearClassifier:
    """Fit the classifier using Newton-CG with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = _PRIOR_INTERCEPT + features.times(weights)
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.n_dense + features.n_words)
    while True:
        predicted = LinearClassifier(weights).probabilities(features)
        gradient = features.transposed_times(predicted - targets) + _PENALTY * weights
        step = _newton_step(features, predicted * (1 - predicted), gradient)
        if gradient @ step <= _TOLERANCE:
            return LinearClassifier(weights.astype(np.float32))
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _newton_step(
    features: Features, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve `Hessian @ step = gradient` by conjugate gradients, to a relative tolerance of 0.1.

    The preconditioner uses the exact dense block of the Hessian.
    """
    n = features.n_dense
    dense_hessian = (features.dense.T * curvature) @ features.dense + _PENALTY * np.eye(
        n
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.linalg.solve(dense_hessian, vector[:n]), vector[n:] / _PENALTY
        )

    step, residual = np.zeros_like(gradient), gradient
    direction = precondition(residual)
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > initial_sq_norm / 100:
        hess_prod = (
            features.transposed_times(curvature * features.times(direction))
            + _PENALTY * direction
        )
        alpha = sq_norm / (direction @ hess_prod)
        step = step + alpha * direction
        residual = residual - alpha * hess_prod
        preconditioned = precondition(residual)
        sq_norm, prev_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step
