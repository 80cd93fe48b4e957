"""Adam optimizer (Kingma and Ba) for small models trained on sampled data."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._decay = beta1
        self._memory = beta2
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update. Each parameter changes by at most roughly `learning_rate`."""
        self._steps += 1
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, first_moment, second_moment in state:
            first_moment += (1 - self._decay) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - self._memory**self._steps)) + 1e-8
            )
            parameter -= (
                learning_rate
                * first_moment
                / (1 - self._decay**self._steps)
                / denominator
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
