"""Linear classifiers trained on size-limited samples collected to the driver."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 4096
_MAX_ITERATIONS = 30

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge, 2.0 * (hinge > 0)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights.astype(features.dtype) + self.bias


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss_fn: Loss,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit an L2-regularised linear classifier using Newton's method.

    Minimises the weighted sum of losses plus `l2_penalty` / 2 times the squared norm of the weights.
    """
    signs = np.where(labels, 1.0, -1.0)
    penalties = np.append(np.full(features.shape[1], l2_penalty), l2_penalty / 100)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return signs * LinearModel(params[:-1], params[-1])(features)

    def compute_objective(params: np.ndarray) -> float:
        return (
            np.sum(sample_weights * loss_fn(compute_margins(params))[0])
            + penalties @ params**2 / 2
        )

    params = np.zeros(len(penalties))
    for _ in range(_MAX_ITERATIONS):
        _, first_derivs, second_derivs = (
            sample_weights * term for term in loss_fn(compute_margins(params))
        )
        gradient = penalties * params
        hessian = np.diag(penalties)
        active_idx = np.flatnonzero(first_derivs)
        for batch_idx in np.split(
            active_idx, range(_ROWS_PER_BATCH, len(active_idx), _ROWS_PER_BATCH)
        ):
            batch = np.column_stack((features[batch_idx], np.ones(len(batch_idx))))
            gradient += (first_derivs * signs)[batch_idx] @ batch
            batch *= np.sqrt(second_derivs[batch_idx, None])
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        current_objective = compute_objective(params)
        if gradient @ step <= 1e-4 * current_objective:
            break
        while compute_objective(params - step) > current_objective:
            step /= 2
        params -= step
    return LinearModel(params[:-1], params[-1])
