"""Logistic regression on sparse features, for models fitted on a bounded dataset and applied on executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> SparseMatrix:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = np.unique(
            rows.astype(np.int64) * shape[1] + columns, return_counts=True
        )
        return cls(
            *np.divmod(flat_indices, max(shape[1], 1)), counts.astype(float), shape
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], self.shape[0])
            for column in dense.T
        ]
        # Keep the result column-major, which makes summing across a few columns much faster.
        return np.array(sums).T

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_values(self, values: np.ndarray) -> SparseMatrix:
        nonzero = values != 0
        return SparseMatrix(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return this matrix with the columns of ``dense`` appended."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


@dataclass(frozen=True)
class LogisticModel:
    """A multinomial logistic regression model with one weight column and one bias per class."""

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, features: SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.bias

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return np.exp(log_softmax(self.scores(features)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    bias_penalty: float = 0.02,
) -> LogisticModel:
    """Fit a multinomial logistic regression with L2 penalties on the weights and biases.

    ``targets[row, class]`` is the number of times that row was observed with that class. Counts may be fractional,
    and all-zero rows don't contribute to the loss.
    """
    targets = np.asfortranarray(targets)
    features_t = features.transposed()
    sample_weights = targets.sum(axis=1, keepdims=True)
    penalties = np.repeat(
        [penalty, bias_penalty],
        [features.shape[1] * targets.shape[1], targets.shape[1]],
    )

    def loss_and_grad(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = flat_params.reshape(-1, targets.shape[1])
        log_probs = log_softmax(
            LogisticModel(coefficients[:-1], coefficients[-1]).scores(features)
        )
        residuals = np.exp(log_probs) * sample_weights - targets
        grad = np.vstack([features_t @ residuals, residuals.sum(axis=0)]).ravel()
        return (
            _dot(penalties * flat_params, flat_params) / 2
            - (targets * log_probs).sum(),
            penalties * flat_params + grad,
        )

    best_params = _minimise(loss_and_grad, np.zeros(len(penalties)))
    coefficients = best_params.reshape(-1, targets.shape[1])
    return LogisticModel(coefficients[:-1], coefficients[-1])


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product, avoiding the thread pool overhead of ``@`` on short vectors."""
    return float((a * b).sum())


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    loss, grad = loss_and_grad(params)
    for _ in range(max_iter):
        direction = _descent_direction(grad, history)
        step_size = 1.0
        while (trial := loss_and_grad(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * _dot(grad, direction):
            step_size /= 2
        params = params + step_size * direction
        if loss - trial[0] <= 1e-5 * loss:
            break
        history.append((step_size * direction, trial[1] - grad))
        loss, grad = trial
    return params


def _descent_direction(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and gradient differences (two-loop recursion)."""
    if not history:
        return -grad / max(1.0, _dot(grad, grad) ** 0.5)
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (_dot(step, grad_diff) / _dot(grad_diff, grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
        )
    return direction
