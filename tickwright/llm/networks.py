"""Shared utilities for the small NumPy neural networks."""

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of a batch's mean cross-entropy loss with respect to its logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient / len(labels)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


class Adam:
    """In-place Adam optimiser with decoupled weight decay.

    The learning rate decays linearly to zero over `steps`.
    """

    def __init__(
        self, parameters: list[np.ndarray], rate: float, steps: int, decay: float = 0.0
    ):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        bias_correction = (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= lr * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._decay * param
            )
