"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

Context embeddings are combined linearly into a predicted vector. A symbol's logit is the sum of
its log prior, a bias, and the dot product of the prediction with its output embedding (Mnih and
Teh, "A fast and simple algorithm for training neural probabilistic language models", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.1
NOISE_SAMPLES = 16
# Examples in a group share noise samples, so they can be scored with one matrix multiplication.
GROUP_EXAMPLES = 64
BATCH_EXAMPLES = 32 * GROUP_EXAMPLES
# Sized so that a batch's logits fit in the CPU cache.
SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model parameters. The last column of ``outputs`` is the bias."""

    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray
    prior: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, prior: np.ndarray, context: int, width: int
    ) -> LogBilinear:
        """Initialize a model that predicts ``prior`` for every context."""
        inputs = (
            np.random.default_rng(0)
            .normal(0, 0.05, (n_inputs, width))
            .astype(np.float32)
        )
        mixing = np.tile(np.eye(width, dtype=np.float32), (context, 1))
        return cls(inputs, mixing, np.zeros((len(prior), width + 1), np.float32), prior)

    def weights(self) -> np.ndarray:
        """Return all trainable parameters as a flat vector."""
        return np.concatenate([self.inputs, self.mixing, self.outputs], axis=None)

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of ``weights``."""
        params = (self.inputs, self.mixing, self.outputs)
        parts = np.split(
            weights.astype(np.float32), np.cumsum([param.size for param in params])
        )
        return LogBilinear(
            *(part.reshape(param.shape) for part, param in zip(parts, params)),
            self.prior,
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalized over all output symbols."""
        outputs = self.outputs.copy()
        outputs[:, -1] += np.log(self.prior)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            logits = outputs @ self.predict(contexts[batch])[1].T
            logits -= logits.max(axis=0)
            target_logits = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a trailing 1 for the bias."""
        context_embeddings = self.inputs.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predictions = np.ones((len(contexts), self.outputs.shape[1]), np.float32)
        predictions[:, :-1] = context_embeddings @ self.mixing
        return context_embeddings, predictions


class NoiseContrastiveTrainer:
    """Trains a copy of a model with AdaGrad to distinguish targets from samples of its prior."""

    def __init__(self, start: LogBilinear, seed: int) -> None:
        self.model = model = start.with_weights(start.weights())
        self.n_examples = 0
        self._random = np.random.default_rng(seed)
        self._tables = (model.inputs, model.mixing, model.outputs)
        self._squares = [np.ones_like(param) for param in self._tables]

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch in random order, padding the last group with repeated examples."""
        self.n_examples += len(targets)
        n_groups = math.ceil(len(targets) / GROUP_EXAMPLES)
        order = np.resize(
            self._random.permutation(len(targets)), n_groups * GROUP_EXAMPLES
        )
        prior = self.model.prior
        for start in range(0, len(order), BATCH_EXAMPLES):
            batch = order[start : start + BATCH_EXAMPLES]
            noise_shape = (len(batch) // GROUP_EXAMPLES, NOISE_SAMPLES)
            noise = self._random.choice(len(prior), noise_shape, p=prior)
            gradients = self.gradients(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            for param, squared_grad_sum, gradient in zip(
                self._tables, self._squares, gradients
            ):
                squared_grad_sum += gradient * gradient
                param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradient of the NCE log likelihood for each parameter matrix."""
        model = self.model
        context_embeddings, predictions = model.predict(contexts)
        grouped_predictions = predictions.reshape(len(noise), -1, predictions.shape[1])
        target_embeddings = model.outputs.take(targets, axis=0)
        noise_embeddings = model.outputs.take(noise, axis=0)
        log_noise_count = np.float32(math.log(noise.shape[1]))
        target_grad = _sigmoid(
            log_noise_count - np.einsum("ij,ij->i", predictions, target_embeddings)
        )[:, None]
        noise_grad = -_sigmoid(
            grouped_predictions @ noise_embeddings.transpose(0, 2, 1) - log_noise_count
        )
        prediction_grad = (
            target_grad * target_embeddings
            + (noise_grad @ noise_embeddings).reshape(target_embeddings.shape)
        )[:, :-1]
        output_grad = _scatter_add(model.outputs, targets, target_grad * predictions)
        output_grad += _scatter_add(
            model.outputs, noise, noise_grad.transpose(0, 2, 1) @ grouped_predictions
        )
        input_grad = _scatter_add(
            model.inputs, contexts, prediction_grad @ model.mixing.T
        )
        return input_grad, context_embeddings.T @ prediction_grad, output_grad


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Sum ``vectors`` by row index into a new array with the same shape as ``matrix``."""
    flat_indices = row_indices.reshape(-1, 1) * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    totals = np.bincount(flat_indices.ravel(), vectors.ravel(), matrix.size)
    return totals.astype(np.float32).reshape(matrix.shape)
