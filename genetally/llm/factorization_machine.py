"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from genetally.llm import ragged

_INITIAL_FACTOR_SCALE = 0.02
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99
# Adam's epsilon. A large value keeps rare features from updating as fast as frequent ones.
_GRADIENT_FLOOR = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors in CSR layout. Feature indices are unique within a row."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ragged.concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            ragged.lengths_to_bounds(lengths),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log odds as `sum(w_i x_i) + sum(<v_i, v_j> x_i x_j for i < j)`.

    Column `i` of `parameters` holds the weight `w_i` followed by the latent factors `v_i`. A constant feature serves
    as the intercept.
    """

    parameters: np.ndarray

    @classmethod
    def initial(cls, n_features: int, rank: int, seed: int) -> "FactorizationMachine":
        parameters = np.random.default_rng(seed).normal(
            0, _INITIAL_FACTOR_SCALE, (1 + rank, n_features)
        )
        parameters[0] = 0
        return cls(parameters.astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and per-factor sums. A factor's pairwise term is (squared sum - sum of squares) / 2."""
        weights, *factors = self.parameters
        log_odds = ragged.segment_sum(weights[rows.features] * rows.values, rows.bounds)
        factor_sums = []
        for factor in factors:
            factor_sums.append(
                ragged.segment_sum(factor[rows.features] * rows.values, rows.bounds)
            )
            log_odds += factor_sums[-1] ** 2 / 2
        squared_norms = np.square(self.parameters[1:]).sum(axis=0)
        log_odds -= (
            ragged.segment_sum(
                squared_norms[rows.features] * rows.values**2, rows.bounds
            )
            / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        probabilities, factor_sums = self._forward(rows)
        row_indices = ragged.segment_ids(rows.bounds)
        n_features = self.parameters.shape[1]
        linear_grads = ((probabilities - labels) / len(labels))[
            row_indices
        ] * rows.values
        cross_terms = (
            factor_sum[row_indices] - factor[rows.features] * rows.values
            for factor, factor_sum in zip(self.parameters[1:], factor_sums)
        )
        return np.array(
            [
                np.bincount(rows.features, linear_grads * scale, n_features)
                for scale in (1, *cross_terms)
            ],
            np.float32,
        )

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        batches: np.ndarray,
        learning_rate: float,
        l2_penalty: float,
    ) -> "FactorizationMachine":
        """Return a copy of the model after one L2-regularized Adam step per mini-batch of row indices in `batches`."""
        model = FactorizationMachine(self.parameters.copy())
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        for step, batch in enumerate(batches, 1):
            gradient = (
                model.gradient(rows.take(batch), labels[batch])
                + l2_penalty * model.parameters
            )
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARES_MOMENTUM) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARES_MOMENTUM**step)) + _GRADIENT_FLOOR
            )
            model.parameters[...] -= (
                learning_rate / (1 - _MOMENTUM**step) * first_moment / denominator
            )
        return model
