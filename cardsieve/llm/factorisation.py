"""A second-order factorisation machine over sparse rows (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardsieve.llm.words import counts_to_offsets, concat_ranges, find_run_starts


@dataclass(frozen=True)
class SparseRows:
    """Non-empty rows in CSR format. Row `i` spans `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        counts = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.bounds[:-1])


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for Adagrad on log loss: `steps` batches of `batch_rows` rows, with L2 `decay` on active features."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 48
    learning_rate: float = 0.1
    decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with one row of `parameters` per feature: its linear weight, then its latent factors.

    The interaction weight of two features is the dot product of their factors. A feature present
    in every row acts as the bias term.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, width: int, config: TrainingConfig
    ) -> FactorisationMachine:
        """Fit a model with `width` features. With no training rows, it always predicts a probability of 0.5."""
        rng = np.random.default_rng(config.seed)
        model = cls(np.zeros((width, 1 + config.rank), np.float32))
        seen_features = np.flatnonzero(np.bincount(rows.features, minlength=width))
        model.parameters[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), config.rank)
        )
        squared_grad_sums = np.full_like(model.parameters, 1e-3)
        queue = np.empty(0, np.int64)
        for _ in range(config.steps if len(rows) else 0):
            if not len(queue):
                queue = rng.permutation(len(rows))
            batch = queue[: config.batch_rows]
            queue = queue[config.batch_rows :]
            feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += config.decay * model.parameters[feature_ids]
            squared_grad_sums[feature_ids] += gradient**2
            model.parameters[feature_ids] -= (
                config.learning_rate
                * gradient
                / np.sqrt(squared_grad_sums[feature_ids])
            )
        return model

    def chances(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the gradient of the mean log loss with respect to their parameters."""
        probabilities, terms, sums = self._forward(rows)
        counts = np.diff(rows.bounds)
        gradients = np.repeat(sums, counts, axis=0) - terms
        gradients[:, 0] = 1
        errors = ((probabilities - labels) / len(rows)).astype(gradients.dtype)
        gradients *= (np.repeat(errors, counts) * rows.values)[:, None]
        sort_order = np.argsort(rows.features, kind="stable")
        starts = find_run_starts(rows.features[sort_order])
        return rows.features[sort_order[starts]], np.add.reduceat(
            gradients.take(sort_order, axis=0), starts
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.parameters.take(rows.features, axis=0)
        terms *= rows.values[:, None]
        sums = rows.sums(terms)
        sum_of_squares = rows.sums(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]))
        logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - sum_of_squares) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums
