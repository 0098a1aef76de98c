"""Forward-backward algorithm for a hidden Markov model, vectorised over many symbol sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Long-lived states pool evidence from many words, which lets them specialise within a few
# iterations, so new models start with a high self-transition probability.
_INITIAL_SELF_TRANSITION_PROB = 0.99


class ExpectedCounts(NamedTuple):
    """Expected counts of initial states, state transitions and (symbol, state) emissions."""

    starts: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


class HiddenMarkov(NamedTuple):
    """An HMM with probabilities ``start[state]``, ``move[state, next]``, ``emit[symbol, state]``.

    Sequences are passed concatenated in ``symbols``, with ``offsets`` marking their boundaries.
    """

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(
        cls, symbol_weights: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkov":
        """Initialise a model whose emissions are random perturbations of ``symbol_weights``."""
        rng = np.random.default_rng(seed)
        ones = np.ones(num_states)
        transition_probs = _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states) + (
            1 - _INITIAL_SELF_TRANSITION_PROB
        ) * rng.dirichlet(ones, num_states)
        emission_weights = symbol_weights[:, None] * rng.dirichlet(
            ones, len(symbol_weights)
        )
        return cls(
            ones / num_states, transition_probs, _normalise(emission_weights, axis=0)
        )

    @classmethod
    def estimated(
        cls, counts: ExpectedCounts, symbol_weights: np.ndarray
    ) -> "HiddenMarkov":
        """Estimate a model from expected counts, smoothed so that no sequence has zero probability.

        Each symbol's weight is split among the states in proportion to its counts, after adding one
        pseudocount distributed according to overall state usage.
        """
        state_prior = _normalise(counts.emissions.sum(axis=0) + 1)
        emission_weights = symbol_weights[:, None] * _normalise(
            counts.emissions + state_prior
        )
        start_probs = _normalise(counts.starts + state_prior)
        transition_probs = _normalise(counts.moves + state_prior)
        return cls(start_probs, transition_probs, _normalise(emission_weights, axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        totals = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, offsets, order):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> ExpectedCounts:
        """Run the Baum-Welch E-step. At least one sequence must be non-empty."""
        steps = list(
            self._forward(
                symbols, offsets, np.argsort(-np.diff(offsets), kind="stable")
            )
        )
        transition_sums = np.zeros(self.move.shape)
        posteriors = np.empty((len(self.start), len(symbols)), self.emit.dtype)
        next_weighted_beta = self.emit[:0]
        end = len(symbols)
        for observations, alpha, scale in reversed(steps):
            beta = np.ones_like(alpha)
            np.matmul(
                next_weighted_beta, self.move.T, out=beta[: len(next_weighted_beta)]
            )
            transition_sums += alpha[: len(next_weighted_beta)].T @ next_weighted_beta
            posteriors[:, end - len(observations) : end] = (alpha * beta).T
            next_weighted_beta = (
                self.emit.take(observations, axis=0) * beta / scale[:, None]
            )
            end = end - len(observations)
        observations = np.concatenate([step[0] for step in steps]).astype(np.intp)
        emission_counts = np.column_stack(
            [np.bincount(observations, row, len(self.emit)) for row in posteriors]
        )
        start_counts = posteriors[:, : len(steps[0][0])].sum(axis=1, dtype=float)
        return ExpectedCounts(
            start_counts, transition_sums * self.move, emission_counts
        )

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbols, state distributions and scales of the active sequences at each step.

        Each scale is the probability of a symbol given all preceding symbols. Normalising by it
        prevents underflow.
        """
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        predicted = np.broadcast_to(self.start, (len(starts), len(self.start)))
        ones = np.ones_like(self.start)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            observations = symbols[starts[:num_active] + step]
            alpha = predicted[:num_active] * self.emit.take(observations, axis=0)
            scale = alpha @ ones
            alpha /= scale[:, None]
            yield observations, alpha, scale
            predicted = alpha @ self.move


def _normalise(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
