"""Logistic regression on a small sparse matrix, fitted with Newton's method."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

L2_PENALTY = 0.2

# The intercept and dense features use large scales so that they are barely regularised.
_INTERCEPT_SCALE, _DENSE_SCALE = 3.0, 2.0
_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 50
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Matrix":
        return Matrix(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, scales: np.ndarray) -> "Matrix":
        """Return the matrix with each column multiplied by its scale."""
        nonzero = (scales != 0)[self.columns]
        columns = self.columns[nonzero].astype(np.intp)
        values = self.values[nonzero] * scales[columns]
        return Matrix(self.rows[nonzero], columns, values, self.shape)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over sparse features and a few optional dense features."""

    weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        labels: np.ndarray,
        scales: np.ndarray,
        dense: Sequence[np.ndarray] = (),
        penalty: float = L2_PENALTY,
        copies: np.ndarray | int = 1,
    ) -> "LogisticModel":
        """Minimise log loss plus the L2 term `penalty / 2 * sum((weight / scale) ** 2)`.

        Labels are probabilities and `copies` gives the sample weights. Rows with a NaN label are
        ignored. With no training rows, the model always predicts 0.5.
        """
        sparse = matrix.scaled(scales)
        n_sparse = matrix.shape[1]
        dense_scales = np.array([_INTERCEPT_SCALE, *[_DENSE_SCALE] * len(dense)])
        dense_matrix = np.column_stack([np.ones(len(labels)), *dense]) * dense_scales
        sample_weights = copies * ~np.isnan(labels)
        targets = np.nan_to_num(labels)

        def forward(weights: np.ndarray) -> np.ndarray:
            return sparse @ weights[:n_sparse] + dense_matrix @ weights[n_sparse:]

        def backward(errors: np.ndarray) -> np.ndarray:
            return np.concatenate([sparse.transposed() @ errors, errors @ dense_matrix])

        def loss(weights: np.ndarray) -> float:
            logits = forward(weights)
            log_loss = np.logaddexp(0, logits) - targets * logits
            return (sample_weights * log_loss).sum() + penalty / 2 * weights @ weights

        def newton_step(weights: np.ndarray) -> np.ndarray:
            probs = sigmoid(forward(weights))
            curvature = sample_weights * probs * (1 - probs)
            gradient = backward(sample_weights * (probs - targets)) + penalty * weights
            return _solve_conjugate_gradient(
                lambda v: backward(curvature * forward(v)) + penalty * v, -gradient
            )

        weights = np.zeros(n_sparse + len(dense_scales))
        for _ in range(_NEWTON_STEPS):
            prev_loss = loss(weights)
            step = newton_step(weights)
            while (new_loss := loss(weights + step)) > prev_loss:
                step /= 2
            weights += step
            if prev_loss - new_loss <= _TOLERANCE * prev_loss:
                break
        intercept, *dense_weights = weights[n_sparse:] * dense_scales
        return cls(weights[:n_sparse] * scales, np.array(dense_weights), intercept)

    def probabilities(
        self, matrix: Matrix, dense: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        dense_logits = sum(
            w * column for w, column in zip(self.dense_weights, dense, strict=True)
        )
        return sigmoid(matrix @ self.weights + dense_logits + self.intercept)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_STEPS):
        if (squared_norm := residual @ residual) <= 0.01 * rhs @ rhs:
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
