"""Logistic regression by FTRL-proximal (McMahan et al., "Ad click prediction", 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """An online learner for sparse examples.

    The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)). A weight is
    exactly zero until the magnitude of its linear accumulator (z in the paper) exceeds `l1`.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 5

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, dimensions: int
    ) -> np.ndarray:
        """Train and return the weights, reshuffling the examples deterministically each epoch."""
        z = np.zeros(dimensions)
        gradient_norms = np.zeros(dimensions)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                self._step(z, gradient_norms, examples[i], labels[i])
        return self._weights(z, gradient_norms)

    def _step(
        self, z: np.ndarray, gradient_norms: np.ndarray, example: Example, label: int
    ) -> None:
        indices, values = example
        active_z = z[indices]
        norms = gradient_norms[indices]
        weights = self._weights(active_z, norms)
        gradients = ((1 + math.tanh(weights @ values / 2)) / 2 - label) * values
        updated_norms = np.sqrt(norms * norms + gradients * gradients)
        z[indices] = (
            active_z + gradients - (updated_norms - norms) / self.alpha * weights
        )
        gradient_norms[indices] = updated_norms

    def _weights(self, z: np.ndarray, gradient_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + gradient_norms) / self.alpha + self.l2)
