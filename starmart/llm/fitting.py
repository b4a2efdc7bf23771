"""Utilities for fitting small linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` must return its value and gradient."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=6)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if value - new_value <= 1e-7 * abs(value) or param_delta @ grad_delta <= 0:
            break
        history.append((param_delta, grad_delta))
        params = params + param_delta
        value = new_value
        gradient = new_gradient
    return params


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
):
    """Fit a logistic regression regularized towards ``prior`` (default 0) and return its weights, intercept last."""
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = linear_scores(features, weights)
        deviation = weights - prior
        errors = sigmoid(logits) - labels
        loss = (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + l2_penalty / 2 * (deviation @ deviation)
        )
        return (
            loss,
            np.append(errors.astype(features.dtype) @ features, errors.sum())
            + l2_penalty * deviation,
        )

    return minimize(objective, prior)


def linear_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the log odds of each row using weights from ``fit_logistic``."""
    return (features @ weights[:-1].astype(features.dtype)).astype(float) + weights[-1]


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    scaled, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append((param_delta @ scaled) / (param_delta @ grad_delta))
        scaled -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    scaled *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        scaled += (
            alphas.pop() - (grad_delta @ scaled) / (param_delta @ grad_delta)
        ) * param_delta
    return scaled
