"""Cumulative-link (proportional odds) ordinal regression on sparse features.

All grades share one weight vector: ``P(grade >= k) = sigmoid(x . weights - thresholds[k - 1])``, with increasing
thresholds (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from dataclasses import dataclass

import numpy as np

_MIN_EPOCHS = 12
_MIN_STEPS = 1200
_STEP_SIZE = 2.0
_THRESHOLD_STEP_SIZE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``. This is always 1 for the lowest grade."""
    return sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds. Grades are zero-based."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    bound_grads = np.bincount(grades, prob_below + gap_term, len(bounds))
    bound_grads -= np.bincount(grades + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, bound_grads[1:-1]


def fit_ordinal(
    batches: list[tuple[SparseRows, np.ndarray]], n_features: int, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds on (features, grades) mini-batches. Every grade from 0 to the maximum must occur.

    The L1 penalty selects a few informative words from a large vocabulary. The loss is minimised by AdaGrad dual
    averaging (Duchi et al., "Adaptive Subgradient Methods", 2011), which updates only each batch's active columns.
    """
    counts = np.bincount(np.concatenate([grades for _, grades in batches]))
    cumulative_counts = np.cumsum(counts)[:-1]
    thresholds = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
    weights, grad_sums = np.zeros((2, n_features))
    sq_grad_sums = np.full(n_features, 1e-2)
    threshold_sq_grad_sums = np.ones(len(thresholds))
    active_columns = [
        np.unique(matrix.columns, return_inverse=True) for matrix, _ in batches
    ]

    def compute_weights(columns: np.ndarray | slice, epochs: float) -> np.ndarray:
        soft_thresholded = np.maximum(np.abs(grad_sums[columns]) - l1 * epochs, 0)
        return (
            -np.sign(grad_sums[columns])
            * _STEP_SIZE
            * soft_thresholded
            / np.sqrt(sq_grad_sums[columns])
        )

    n_epochs = max(_MIN_EPOCHS, -(-_MIN_STEPS // len(batches)))
    for step in range(n_epochs * len(batches)):
        (matrix, grades), (columns, inverse) = (
            batches[step % len(batches)],
            active_columns[step % len(batches)],
        )
        weights[columns] = compute_weights(columns, step / len(batches))
        score_grads, threshold_grads = gradients(
            matrix.times(weights), grades, thresholds
        )
        weight_grads = np.bincount(inverse, score_grads[matrix.rows] * matrix.values)
        grad_sums[columns] += weight_grads
        sq_grad_sums[columns] += weight_grads**2
        threshold_sq_grad_sums += threshold_grads**2
        thresholds = _enforce_increasing(
            thresholds
            - _THRESHOLD_STEP_SIZE * threshold_grads / np.sqrt(threshold_sq_grad_sums)
        )
    return compute_weights(slice(None), n_epochs), thresholds


def _enforce_increasing(thresholds: np.ndarray) -> np.ndarray:
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - gaps) + gaps
