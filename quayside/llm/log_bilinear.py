"""A log-bilinear model (Mnih and Hinton, 2007) trained with noise-contrastive estimation (NCE).

Context embeddings are mapped linearly to a predicted vector. Its dot product with a target's
embedding scores how much more likely that target is than its base rate. An untrained model
therefore predicts the base rates, which also serve as the noise distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GROUP_SIZE = 16
N_NOISE_SAMPLES = 16
DAMPING = 64
MAX_STEP, MAX_WEIGHT = 0.2, 4.0
SCORING_BATCH_SIZE = 512
MAX_EXPONENT = 80


@dataclass(frozen=True)
class LogBilinear:
    """Model whose `weights` stack the context vectors, target vectors and per-position matrices."""

    weights: np.ndarray
    base_rates: np.ndarray
    n_positions: int

    @classmethod
    def untrained(
        cls, n_contexts: int, base_rates: np.ndarray, n_positions: int, dim: int
    ):
        target_vectors = np.random.default_rng(0).normal(0, 0.5, (len(base_rates), dim))
        target_vectors[:, -1] = 0
        matrices = [np.eye(dim) * min(1, 2 / 2**n) for n in range(n_positions)]
        weights = np.concatenate(
            [np.zeros((n_contexts, dim)), target_vectors, *matrices]
        )
        return cls(
            weights.astype(np.float32), base_rates / base_rates.sum(), n_positions
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalised over all possible targets."""
        # Compute scores in base 2, since exp2 is the cheapest exponential.
        vectors = np.ascontiguousarray(self._parts()[1].T) / math.log(2)
        rates = self.base_rates.astype(np.float32)
        log2_probs = np.log2(self.base_rates[targets])
        max_norm = np.linalg.norm(vectors, axis=0).max()
        for start in range(0, len(targets), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            predicted = self._predict(contexts[batch])[1]
            scores = predicted @ vectors
            if max_norm * np.vecdot(predicted, predicted).max() ** 0.5 > MAX_EXPONENT:
                scores -= scores.max(axis=1, keepdims=True)
            log2_probs[batch] += scores[np.arange(len(scores)), targets[batch]]
            log2_probs[batch] -= np.log2(np.exp2(scores, out=scores) @ rates)
        return log2_probs * math.log(2)

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one NCE step, contrasting each target with N_NOISE_SAMPLES base-rate samples.

        The number of targets must be a multiple of GROUP_SIZE; each group shares its noise samples.
        """
        context_vectors, target_vectors, matrices = self._parts()
        n_targets = len(targets)
        dim = self.weights.shape[1]
        noise = rng.choice(
            len(self.base_rates),
            (n_targets // GROUP_SIZE, N_NOISE_SAMPLES),
            p=self.base_rates,
        )
        inputs, predicted = self._predict(contexts)
        grouped = predicted.reshape(-1, GROUP_SIZE, dim)
        pos_vectors = target_vectors.take(targets, axis=0)
        neg_vectors = target_vectors.take(noise, axis=0)

        pos_error = (
            1
            - _data_probability(np.einsum("nw,nw->n", predicted, pos_vectors))[:, None]
        )
        neg_error = _data_probability(grouped @ neg_vectors.mT)
        predicted_grad = pos_error * pos_vectors - (neg_error @ neg_vectors).reshape(
            -1, dim
        )
        predicted_grad[:, -1] = 0
        target_grads = [
            pos_error * predicted,
            -(neg_error.mT @ grouped).reshape(-1, dim),
        ]
        grad_sums = _sums(
            np.append(targets, noise), np.concatenate(target_grads), len(target_vectors)
        )
        counts = np.maximum(
            np.bincount(targets, minlength=len(grad_sums)), n_targets * self.base_rates
        )
        target_vectors[:] = _apply_clipped_update(
            target_vectors, learning_rate * grad_sums / (counts[:, None] + DAMPING)
        )

        counts = np.bincount(contexts.ravel(), minlength=len(context_vectors))
        active_ids = np.flatnonzero(counts)
        row_indices = (np.cumsum(counts > 0) - 1)[contexts.ravel()]
        grad_sums = _sums(
            row_indices, (predicted_grad @ matrices.T).reshape(-1, dim), len(active_ids)
        )
        step = learning_rate * grad_sums / (counts[active_ids, None] + DAMPING)
        context_vectors[active_ids] = _apply_clipped_update(
            context_vectors[active_ids], step
        )
        matrices[:] = _apply_clipped_update(
            matrices, learning_rate / (4 * n_targets) * (inputs.T @ predicted_grad)
        )

    def _parts(self) -> list[np.ndarray]:
        n_matrix_rows = self.n_positions * self.weights.shape[1]
        return np.split(
            self.weights, [-n_matrix_rows - len(self.base_rates), -n_matrix_rows]
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context vectors and the prediction, with its bias term last."""
        vectors, _, matrices = self._parts()
        inputs = vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ matrices
        predicted[:, -1] = 1
        return inputs, predicted


def _data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each scored target came from the data rather than the noise."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - float(np.log(N_NOISE_SAMPLES))))


def _apply_clipped_update(weights: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Add `step` with clipping, so a long text of one repeated word cannot destabilise training."""
    return np.clip(
        weights + np.clip(step, -MAX_STEP, MAX_STEP), -MAX_WEIGHT, MAX_WEIGHT
    )


def _sums(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add `values` by row index, using a complex view to sum two columns at a time."""
    pairs = values.view(np.complex64)
    sums = np.zeros((pairs.shape[1], n_rows), np.complex64)
    for total, column in zip(sums, pairs.T):
        np.add.at(total, row_indices, column)
    return np.ascontiguousarray(sums.T).view(np.float32)
