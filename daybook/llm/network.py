"""A two-layer neural network for binary classification, calibrated by temperature scaling.

See Guo et al., "On calibration of modern neural networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

from daybook.llm.fitting import minimise_with_adam, sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 256
WEIGHT_DECAY = 0.01

# Every Nth row is held out from training to fit the temperature.
CALIBRATION_EVERY = 5

# Standardised inputs are clipped to this magnitude so that one outlier cannot dominate a score.
INPUT_LIMIT = 6


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Train and calibrate deterministically. With no rows, the network always predicts 0.5."""
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        initial_layers = [
            rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(()),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), initial_layers)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, initial_layers)
        holdout = np.arange(1, len(labels) + 1) % CALIBRATION_EVERY == 0
        train_inputs = network._standardised(inputs[~holdout])
        train_labels = labels[~holdout]

        def compute_batch_gradients(*layers: np.ndarray) -> list[np.ndarray]:
            batch = rng.integers(len(train_labels), size=BATCH_SIZE)
            return _compute_gradients(train_inputs[batch], train_labels[batch], *layers)

        network = replace(
            network,
            layers=minimise_with_adam(
                compute_batch_gradients, initial_layers, TRAINING_STEPS, rate=0.01
            ),
        )
        return (
            network._calibrated(inputs[holdout], labels[holdout])
            if holdout.any()
            else network
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._logits(inputs) / self.temperature)

    def _standardised(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.scale, -INPUT_LIMIT, INPUT_LIMIT)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(self._standardised(inputs) @ w1 + b1, 0) @ w2 + b2

    def _calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy with the temperature that minimises log loss.

        Label smoothing keeps the temperature from collapsing to 0.
        """
        smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
        temperatures = np.geomspace(0.1, 10, 201)
        logits = self._logits(inputs) / temperatures[:, None]
        losses = (np.logaddexp(0, logits) - smoothed_labels * logits).sum(axis=1)
        return replace(self, temperature=float(temperatures[losses.argmin()]))


def _compute_gradients(inputs, labels, w1, b1, w2, b2) -> list[np.ndarray]:
    hidden = np.maximum(inputs @ w1 + b1, 0)
    grad_logits = (sigmoid(hidden @ w2 + b2) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + WEIGHT_DECAY * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + WEIGHT_DECAY * w2,
        grad_logits.sum(),
    ]
