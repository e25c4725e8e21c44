"""Adam optimiser (Kingma and Ba, 2015) for the small models in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize(
    initial_weights: Weights,
    grad_fn: Callable[[Weights, int], Weights],
    steps: int,
    rate: float,
) -> Weights:
    """Return the weights after `steps` updates with linear learning rate decay. Calls `grad_fn(weights, step)`."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    first_moment = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    second_moment = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    for step in range(steps):
        step_size = (
            rate
            * (1 - step / steps)
            * (1 - 0.999 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for name, grad in grad_fn(weights, step).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad * grad - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
