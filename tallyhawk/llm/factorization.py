"""A factorization machine (Rendle, 2010) over binary term features, with single-shard training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from tallyhawk.llm.words import offsets

_LEARNING_RATE = 0.1
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """Sparse examples: example ``i`` has the next ``sizes[i]`` entries of ``terms``, each a model row index."""

    terms: np.ndarray
    sizes: np.ndarray

    def thinned(self, keep_mask: np.ndarray) -> Examples:
        return Examples(
            self.terms[keep_mask], np.diff(offsets(keep_mask)[offsets(self.sizes)])
        )

    def totals(self, term_values: np.ndarray) -> np.ndarray:
        """Sum the rows of ``term_values`` over each example's terms."""
        sums = np.zeros((len(self.sizes), term_values.shape[1]))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            term_values.take(self.terms, axis=0), offsets(self.sizes)[:-1][non_empty]
        )
        return sums

    def spread(self, example_values: np.ndarray, n_terms: int) -> np.ndarray:
        """Sum the rows of ``example_values`` over the examples that contain each term."""
        columns = (
            np.bincount(self.terms, np.repeat(column, self.sizes), n_terms)
            for column in example_values.T
        )
        return np.column_stack(list(columns))


# A mini-batch of examples and their labels.
Batch = tuple[Examples, np.ndarray]


@dataclass(frozen=True)
class Regularization:
    """L1 and L2 penalties added to the summed log loss to suppress uninformative terms and interactions.

    ``dropout`` is the fraction of terms dropped at each step, which prevents co-adaptation between
    terms that usually occur together.
    """

    weight_l1: float = 0.1
    weight_l2: float = 0.01
    factor_l2: float = 5.0
    dropout: float = 0.3


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier whose log odds sum the bias, the term weights and the pairwise dot products of term factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, n_terms: int, n_factors: int, log_odds: float
    ) -> FactorizationMachine:
        factors = np.random.default_rng(0).normal(scale=0.01, size=(n_terms, n_factors))
        return cls(np.array([log_odds]), np.zeros(n_terms), factors)

    def as_vector(self) -> np.ndarray:
        return np.concatenate([self.bias, self.weights, self.factors.ravel()])

    def with_vector(self, vector: np.ndarray) -> FactorizationMachine:
        bias, weights, factors = np.split(vector, [1, 1 + len(self.weights)])
        return FactorizationMachine(bias, weights, factors.reshape(self.factors.shape))

    def probabilities(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0]

    def gradient(self, examples: Examples, labels: np.ndarray) -> FactorizationMachine:
        """Return the gradient of the summed log loss."""
        probabilities, factor_sums = self._forward(examples)
        errors = (probabilities - labels)[:, None]
        term_sums = examples.spread(
            np.hstack([errors, errors * factor_sums]), len(self.weights)
        )
        factor_grad = term_sums[:, 1:] - term_sums[:, :1] * self.factors
        return FactorizationMachine(errors.sum(axis=0), term_sums[:, 0], factor_grad)

    def trained(
        self, batches: Sequence[Batch], n_steps: int, regularization: Regularization
    ) -> FactorizationMachine:
        """Return a model trained with Adam, cycling through the batches with L1 soft thresholding after each step.

        Parameters are averaged over the second half of the steps to reduce mini-batch and dropout noise.
        """
        batch_fraction = 1 / len(batches)
        params = self.as_vector()
        model = self.with_vector(params)
        first_moment, second_moment, avg_params = np.zeros((3, len(params)))
        rng = np.random.default_rng(0)
        for step, (examples, labels) in zip(range(1, n_steps + 1), cycle(batches)):
            grad = model.gradient(
                examples.thinned(
                    rng.random(len(examples.terms)) >= regularization.dropout
                ),
                labels,
            )
            grad.weights[:] += batch_fraction * regularization.weight_l2 * model.weights
            grad.factors[:] += batch_fraction * regularization.factor_l2 * model.factors
            first_moment += (1 - _MOMENTUM) * (grad.as_vector() - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (
                grad.as_vector() ** 2 - second_moment
            )
            step_sizes = _LEARNING_RATE / (
                np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-3
            )
            params -= step_sizes * first_moment / (1 - _MOMENTUM**step)
            shrinkage = (
                batch_fraction
                * regularization.weight_l1
                * self.with_vector(step_sizes).weights
            )
            model.weights[:] -= np.clip(model.weights, -shrinkage, shrinkage)
            avg_params += (params - avg_params) / max(1, step - n_steps // 2)
        return self.with_vector(avg_params)

    def _forward(self, examples: Examples) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and factor sums, computing pairwise interactions as ``(|sum(v)|^2 - sum(|v|^2)) / 2``."""
        adjusted_weights = self.weights - np.square(self.factors).sum(axis=1) / 2
        sums = examples.totals(np.column_stack([adjusted_weights, self.factors]))
        log_odds = self.bias + sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2
        return (1 + np.tanh(log_odds / 2)) / 2, sums[:, 1:]
