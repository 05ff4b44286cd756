"""Logistic regression trained with FTRL-Proximal (Follow The Regularized Leader) and per-coordinate learning rates.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a per-coordinate learning rate of `alpha / (beta + norm of past gradients)`.

    A weight is exactly zero while its accumulated gradient stays within the L1 penalty. The penalty grows by `l1`
    each epoch, so repeated passes over the same examples do not activate additional features.
    """

    alpha: float
    l1: float
    beta: float = 1.0
    l2: float = 0.01
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
        num_features: int,
        offset: float = 0.0,
    ) -> np.ndarray:
        """Fit `num_features` weights to (unique indices, values, label) examples, adding `offset` to every margin."""
        grad_sums = np.zeros(num_features)
        grad_norms = np.zeros(num_features)
        for epoch in range(1, self.epochs + 1):
            for indices, values, label in examples:
                prev_sums = grad_sums[indices]
                prev_norms = grad_norms[indices]
                weights = self._leader(prev_sums, prev_norms, epoch)
                gradient = (sigmoid(weights @ values + offset) - label) * values
                new_norms = np.sqrt(prev_norms * prev_norms + gradient * gradient)
                grad_sums[indices] = (
                    prev_sums
                    + gradient
                    - (new_norms - prev_norms) / self.alpha * weights
                )
                grad_norms[indices] = new_norms
        return self._leader(grad_sums, grad_norms, self.epochs)

    def _leader(
        self, grad_sums: np.ndarray, grad_norms: np.ndarray, epoch: int
    ) -> np.ndarray:
        """Compute the closed-form weights that minimize the cumulative regularized loss."""
        penalty = self.l1 * epoch
        thresholded = grad_sums - np.minimum(np.maximum(grad_sums, -penalty), penalty)
        return -thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
