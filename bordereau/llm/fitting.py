"""Numerical utilities shared by the small models trained on bounded inputs."""

from collections.abc import Callable, Sequence

import numpy as np

Weights = Sequence[np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize_adam(
    grad_fn: Callable[..., Weights], init_weights: Weights, steps: int, rate: float
) -> Weights:
    """Minimize a loss with Adam, decaying the learning rate linearly to zero.

    ``grad_fn`` takes the weight arrays as positional arguments and returns a gradient for each.
    """
    weights = [param.copy() for param in init_weights]
    first_moments = [np.zeros_like(param) for param in init_weights]
    second_moments = [np.zeros_like(param) for param in init_weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grad_fn(*weights), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
