"""Optimisers and activation functions for training small models in NumPy."""

import numpy as np


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self._weights = weights
        self._momentum = beta1
        self._smoothing = beta2
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        self._mean += (1 - self._momentum) * (gradient - self._mean)
        self._square += (1 - self._smoothing) * (gradient * gradient - self._square)
        bias_correction = (1 - self._smoothing**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        self._weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
