"""A two-layer binary classifier, trained on a bounded sample and calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001
TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer and a single logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, seed: int = 0
    ) -> MLPClassifier:
        """Minimise the cross-entropy loss with Adam. If the training set is empty, every logit is 0."""
        rng = np.random.default_rng(seed)
        input_dim = features.shape[1]
        weights = [
            rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_UNITS)),
            *np.zeros((2, HIDDEN_UNITS)),
            np.zeros(1),
        ]
        if not len(targets):
            return cls(np.zeros(input_dim), np.ones(input_dim), *weights)
        model = cls(
            features.mean(axis=0, dtype=float),
            features.std(axis=0, dtype=float) + 1e-3,
            *weights,
        )
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch_idx = rng.integers(len(targets), size=BATCH_SIZE)
            gradients = model._gradients(features[batch_idx], targets[batch_idx])
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                gradient = gradient + WEIGHT_DECAY * weight
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= (
                    LEARNING_RATE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )
        return model

    def calibrated(self, features: np.ndarray, targets: np.ndarray) -> MLPClassifier:
        """Return the model with the temperature that minimises the loss on held-out data (Guo et al., 2017).

        Targets are Laplace-smoothed to avoid overconfidence when the sample is classified perfectly.
        """
        if not len(targets):
            return self
        logits = self.logits(features)
        smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
        losses = [
            np.mean(np.logaddexp(0, logits / temp) - smoothed * logits / temp)
            for temp in TEMPERATURES
        ]
        return replace(self, temperature=float(TEMPERATURES[np.argmin(losses)]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        return self._layers(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row of features."""
        return _sigmoid(self.logits(features) / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, features: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._layers(features)
        grad_logits = (_sigmoid(logits) - targets) / len(targets)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
