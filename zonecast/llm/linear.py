"""Newton's method for fitting small linear models on bounded samples or aggregated counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 50
_MAX_HALVINGS = 30
_TOLERANCE = 1e-7

# Maps model outputs to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append a column of ones for the intercept term."""
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def _minimize(
    loss: Loss,
    features: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray,
) -> np.ndarray:
    def objective(coef: np.ndarray) -> float:
        return weights @ loss(features @ coef)[0] + l2_penalty / 2 * np.sum(
            (coef - prior) ** 2
        )

    coef, cost = prior, objective(prior)
    for _ in range(_MAX_STEPS):
        _, slope, curvature = loss(features @ coef)
        has_curvature = curvature > 0
        scaled = features[has_curvature]
        scaled *= np.sqrt(weights * curvature)[has_curvature, None]
        gradient = (weights * slope) @ features + l2_penalty * (coef - prior)
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(coef)), gradient
        )
        candidates = (coef - step / 2**halvings for halvings in range(_MAX_HALVINGS))
        coef = next(
            (candidate for candidate in candidates if objective(candidate) < cost), coef
        )
        cost, prev_cost = objective(coef), cost
        if prev_cost - cost <= _TOLERANCE * prev_cost:
            break
    return coef


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on targets in [0, 1], with L2 regularization towards the ``prior`` coefficients.

    Returns ``prior`` if there are no rows.
    """

    def cross_entropy(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(logits)
        return (
            np.logaddexp(0, logits) - targets * logits,
            probs - targets,
            probs * (1 - probs),
        )

    return _minimize(cross_entropy, features, weights, l2_penalty, prior)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, solved in the primal. Labels must be -1 or 1."""

    def squared_hinge(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - labels * outputs, 0)
        return slack**2, -2 * labels * slack, 2.0 * (slack > 0)

    return _minimize(
        squared_hinge, features, weights, l2_penalty, np.zeros(features.shape[1])
    )
