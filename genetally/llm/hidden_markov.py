"""A hidden Markov model over integer symbols, using the scaled forward-backward algorithm (Rabiner, 1989).

Sequences are batched in descending order of length, so each time step is a single matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Holds `start[i]`, `transitions[i, j]` and `emissions[i, symbol]` as probabilities or expected counts."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_weights: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with high self-transition probabilities and emissions randomly perturbed from `symbol_weights`."""
        noise = np.random.default_rng(seed).lognormal(
            size=(n_states, len(symbol_weights))
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalize(symbol_weights * noise),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_priors: np.ndarray, state_prior: float
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step on the summed output of `expected_counts`.

        Each symbol's pseudocount is distributed across states in proportion to their occupancy.
        """
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        occupancy = _normalize(emissions.sum(axis=1) + state_prior)
        smoothed = (
            start[:, 0] + state_prior,
            transitions + state_prior,
            emissions + np.outer(occupancy, symbol_priors),
        )
        return cls(*map(_normalize, smoothed))

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, computed from the scale factors."""
        order = np.argsort(-np.diff(bounds))
        log_likelihoods = np.zeros(len(bounds) - 1)
        for _, _, _, scale in self._forward(symbols, bounds, order):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step and return each state's expected start, transition and emission counts."""
        steps = list(self._forward(symbols, bounds, np.argsort(-np.diff(bounds))))
        transition_sums = np.zeros_like(self.transitions)
        next_weighted_beta = np.empty((len(self.start), 0))
        for _, emission_probs, alpha, scale in reversed(steps):
            n_continuing = next_weighted_beta.shape[1]
            transition_sums += alpha[:, :n_continuing] @ next_weighted_beta.T
            beta = self.transitions @ next_weighted_beta
            alpha[:, :n_continuing] *= beta
            emission_probs[:, :n_continuing] *= beta
            emission_probs /= scale
            next_weighted_beta = emission_probs
        observations = np.concatenate([step[0] for step in steps])
        emission_counts = [
            np.bincount(
                observations,
                np.concatenate([step[2][state] for step in steps]),
                self.emissions.shape[1],
            )
            for state in range(len(self.start))
        ]
        return np.column_stack(
            [
                steps[0][2].sum(axis=1),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, bounds: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active sequences' symbols, emission and forward probabilities, and scale factors at each step."""
        starts = bounds[:-1][order]
        lengths = np.diff(bounds)[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = self.start[:, None]
        transposed_transitions = self.transitions.T.copy()
        for position, n_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:n_active] + position].astype(np.intp)
            emission_probs = self.emissions.take(observations, axis=1)
            alpha = predicted[:, :n_active] * emission_probs
            scale = np.add.reduce(alpha)
            alpha /= scale
            predicted = transposed_transitions @ alpha
            yield observations, emission_probs, alpha, scale


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
