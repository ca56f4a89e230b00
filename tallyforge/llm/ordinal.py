"""Cumulative-link ordinal regression (McCullagh 1980), fitted on a bounded sparse sample.

All grades share one weight vector and differ only by ordered thresholds:
``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the dot product of weights and features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 2000

_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A CSR-like sparse matrix in which row ``i`` holds the next ``sizes[i]`` entries of ``columns`` and ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return self.row_sums(weights[self.columns] * self.values)

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row, given one value per stored matrix entry."""
        sums = np.zeros(len(self.sizes), entries.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            entries, (np.cumsum(self.sizes) - self.sizes)[is_nonempty]
        )
        return sums


def fit_cumulative_link(
    features: SparseRows,
    n_features: int,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood with L2 penalty ``penalty / 2 * ||weights||^2``.

    One all-zero example is added per grade to keep the thresholds finite and distinct even if a grade
    is missing from the sample. Thresholds are parameterised as the first threshold and the log of each gap.
    """
    features = features._replace(
        sizes=np.append(features.sizes, np.zeros(n_grades, np.int64))
    )
    grades = np.append(grades, np.arange(n_grades))

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[:n_features], np.append(
            parameters[n_features], np.exp(parameters[n_features + 1 :])
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(parameters)
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.times(weights)
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        # Split sigmoid(upper) - sigmoid(lower) into three factors whose logs are numerically stable.
        log_cdf = -np.logaddexp(0, -upper)
        log_survival = -np.logaddexp(0, lower)
        gap_factor = -np.expm1(lower - upper)
        grad_upper = np.exp(log_cdf) - 1 / gap_factor
        grad_lower = 1 / gap_factor - np.exp(log_survival)

        grad_entries = np.repeat(-(grad_upper + grad_lower), features.sizes)
        grad_entries *= features.values
        grad_weights = (
            np.bincount(features.columns, grad_entries, n_features) + penalty * weights
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, gaps[1:])
        loss = (
            penalty / 2 * (weights @ weights)
            - (log_cdf + log_survival + np.log(gap_factor)).sum()
        )
        return loss, np.append(grad_weights, grad_gaps)

    weights, gaps = unpack(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_grades - 1))
    )
    return weights, np.cumsum(gaps)


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss converges."""
    loss, gradient = loss_and_gradient(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -(gradient @ step) <= _TOLERANCE * loss:
                return parameters
            new_loss, new_gradient = loss_and_gradient(parameters + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
    raise RuntimeError(
        f"the ordinal fit did not settle in {MAX_ITERATIONS} iterations; raise the penalty"
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
