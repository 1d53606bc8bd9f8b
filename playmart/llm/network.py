"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a network with the temperature that minimises log loss on held-out data.

        Laplace smoothing is applied to the labels to avoid overconfidence on small, separable
        samples. The temperature is unchanged unless both classes are present.
        """
        n_positive = np.sum(labels == 1)
        n_negative = np.sum(labels == 0)
        if not (n_positive and n_negative):
            return self
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        scaled_logits = self.logits(features) / _TEMPERATURES[:, None]
        losses = np.mean(
            np.logaddexp(0, scaled_logits) - targets * scaled_logits, axis=1
        )
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 48, steps: int = 4_000
) -> Network:
    """Train a network by minimising log loss with Adam. With no rows, it always predicts 0.5."""
    rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
    params = [
        rng.normal(0, np.sqrt(1 / n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not n_rows:
        return Network(np.zeros(n_features), np.ones(n_features), *params)
    centre = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(n_rows, size=_BATCH_ROWS)
        gradients = _compute_gradients(
            params, (features[batch] - centre) / scale, labels[batch]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(centre, scale, *params)


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    logit_grads = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + _WEIGHT_DECAY * hidden_weights,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads + _WEIGHT_DECAY * output_weights,
        logit_grads.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
