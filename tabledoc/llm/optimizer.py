"""Gradient descent for small models trained with NumPy."""

from collections.abc import Mapping

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameters in place.

    The learning rate decays linearly to zero over the second half of training.
    """

    def __init__(
        self, parameters: Mapping[str, np.ndarray], rate: float, steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * min(1, 2 * (1 - self.taken / self.steps))
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.taken)
            v_hat = self.squares[name] / (1 - 0.99**self.taken)
            self.parameters[name][...] -= (
                learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
            )
