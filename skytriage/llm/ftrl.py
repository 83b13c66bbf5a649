"""Follow-the-regularised-leader training of sparse logistic models."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Multinomial logistic regression, learned one sparse example at a time.

    ``l1`` keeps the weights of uninformative features at exactly zero, ``l2`` bounds the
    others (elastic net).  With one column the model is binary.
    """

    def __init__(self, features: int, columns: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 1.0,
                 l2: float = 1.0):
        self.z = np.zeros((features, columns), np.float64)
        self.n = np.zeros((features, columns), np.float64)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / step

    def used(self) -> np.ndarray:
        """Features that have a weight other than zero."""
        return np.flatnonzero((np.abs(self.z) > self.l1).any(1))

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Adds one gradient for the features ``at`` (no feature twice), whose weights were ``weights``."""
        n = self.n[at]
        more = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = more
