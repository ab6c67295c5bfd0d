"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500

_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Decay rates for Adam's first and second moment estimates (beta1, beta2).
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.999
_TEMPERATURES = np.geomspace(0.25, 16, 121)
# Inputs are clipped to this many standard deviations, so a single outlier cannot dominate the prediction.
_INPUT_CLIP_LIMIT = 6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Return the temperature that maximizes held-out likelihood (Guo et al., 2017), or 1 if the input is empty.

    Uses Platt's label smoothing, so a small, perfectly classified sample does not make the model overconfident.
    """
    if not len(logits):
        return 1.0
    weights = np.ones(len(logits)) if weights is None else weights
    n_positive = weights @ labels
    n_negative = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    losses = [
        weights @ (np.logaddexp(0, logits / value) - targets * logits / value)
        for value in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized inputs, a tanh hidden layer and a logit output. ``layers`` holds weights and biases."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MLPClassifier:
        """Train with Adam on a stratified 80% split and calibrate on the held-out 20%.

        If either class is missing, training is skipped and the model always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        hidden_weights = rng.normal(
            scale=0.3 / np.sqrt(n_features), size=(n_features, HIDDEN_UNITS)
        )
        layers = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.array([prior_logit]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), layers)

        val_idx = np.concatenate(
            [np.flatnonzero(labels == label)[4::5] for label in (0, 1)]
        )
        train_idx = np.setdiff1d(np.arange(len(labels)), val_idx)
        network = cls(
            inputs[train_idx].mean(axis=0), inputs[train_idx].std(axis=0) + 1e-6, layers
        )
        moments = [np.zeros((2, *param.shape)) for param in layers]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.choice(train_idx, min(_BATCH_ROWS, len(train_idx)))
            lr = (
                _LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * np.sqrt(1 - _SECOND_DECAY**step)
                / (1 - _FIRST_DECAY**step)
            )
            for param, (moment1, moment2), grad in zip(
                layers, moments, network._slopes(inputs[batch], labels[batch])
            ):
                moment1 += (1 - _FIRST_DECAY) * (grad - moment1)
                moment2 += (1 - _SECOND_DECAY) * (grad**2 - moment2)
                param -= lr * moment1 / (np.sqrt(moment2) + 1e-8)
        return replace(
            network,
            temperature=fit_temperature(
                network._forward(inputs[val_idx])[2], labels[val_idx]
            ),
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(inputs)[2] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        standardized = np.clip(
            (inputs - self.center) / self.scale, -_INPUT_CLIP_LIMIT, _INPUT_CLIP_LIMIT
        )
        hidden = np.tanh(standardized @ hidden_weights + hidden_bias)
        return standardized, hidden, hidden @ output_weights + output_bias

    def _slopes(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the L2-regularized cross-entropy loss for each array in ``layers``."""
        hidden_weights, _, output_weights, _ = self.layers
        standardized, hidden, logits = self._forward(inputs)
        output_errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(output_errors, output_weights) * (1 - hidden**2)
        return [
            standardized.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
            output_errors.sum(keepdims=True),
        ]
