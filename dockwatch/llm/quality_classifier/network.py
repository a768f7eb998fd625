"""A neural network with one hidden layer, calibrated by temperature scaling (Guo et al. 2017)."""

from __future__ import annotations

import numpy as np

from dockwatch.llm.numerics import minimize_adam, sigmoid

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.01
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 8, 151)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss. Return 1 if there are no examples."""
    if not len(labels):
        return 1.0
    scaled = logits[:, None] / _TEMPERATURES
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - labels[:, None] * scaled).sum(axis=0).argmin()
        ]
    )


class Network:
    """A binary classifier trained on labels in [0, 1], with a fifth of the examples held out for calibration.

    With no training examples, it always predicts 0.5.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        self._centre, self._scale = (
            (features.mean(axis=0), features.std(axis=0) + 1e-4)
            if len(labels)
            else (0, 1)
        )
        self._hidden = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        self._hidden_bias = np.zeros(_HIDDEN_UNITS)
        self._output = np.zeros(_HIDDEN_UNITS)
        self._output_bias = np.zeros(1)
        calibration_mask = (
            rng.permutation(len(labels)) % _CALIBRATION_STRIDE
            == _CALIBRATION_STRIDE - 1
        )
        train_indices = np.flatnonzero(~calibration_mask)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = train_indices[
                rng.integers(len(train_indices), size=_BATCH_SIZE)
            ]
            inputs, activations, logits = self._forward(features[batch_indices])
            errors = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
            hidden_errors = np.outer(errors, self._output) * (activations > 0)
            hidden_grad = inputs.T @ hidden_errors + _WEIGHT_DECAY * self._hidden
            output_grad = errors @ activations + _WEIGHT_DECAY * self._output
            return [
                hidden_grad,
                hidden_errors.sum(axis=0),
                output_grad,
                errors.sum(keepdims=True),
            ]

        if len(train_indices):
            minimize_adam(
                [self._hidden, self._hidden_bias, self._output, self._output_bias],
                compute_gradients,
                _TRAINING_STEPS,
                _LEARNING_RATE,
            )
        self.temperature = fit_temperature(
            self._forward(features[calibration_mask])[2], labels[calibration_mask]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self._forward(features)[2] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Soft-clip outliers: a text of one repeated word is dozens of standard deviations out and would dominate.
        inputs = (
            np.tanh((features - self._centre) / (3 * self._scale), dtype=np.float64) * 3
        )
        activations = np.maximum(inputs @ self._hidden + self._hidden_bias, 0)
        return inputs, activations, activations @ self._output + self._output_bias
