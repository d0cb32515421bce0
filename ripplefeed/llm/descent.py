"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

MOMENTUM = 0.9
SCALE_MOMENTUM = 0.99


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float
) -> np.ndarray:
    """Fit `size` zero-initialized weights with Adam, decaying the learning rate linearly from `rate` to zero."""
    weights, first_moment, second_moment = np.zeros((3, size))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MOMENTUM) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - SCALE_MOMENTUM**step)) + 1e-8
        weights -= (
            rate
            * (1 - (step - 1) / steps)
            * first_moment
            / (1 - MOMENTUM**step)
            / scale
        )
    return weights
