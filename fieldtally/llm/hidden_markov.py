"""Scaled forward-backward algorithm for a hidden Markov model (HMM), vectorized over a chunk of sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). A model is packed into one matrix with a column
per state: one row of initial probabilities, one transition row per source state, and one emission row per
symbol. Expected counts use the same layout.
"""

from itertools import pairwise

import numpy as np

from fieldtally.llm.chunks import lengths_to_offsets, segment_sums

# Initial self-transition probability. Sticky states learn languages and topics quickly.
_SELF_TRANSITION_PROB = 0.95

# Weight of the corpus-wide symbol frequencies when smoothing each state's emissions.
_BACKGROUND_WEIGHT = 0.02


def unpack_model(model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial distribution, transition matrix (row to column) and emission matrix (symbol by state)."""
    n_states = model.shape[1]
    return model[0], model[1 : 1 + n_states], model[1 + n_states :]


def init_model(frequencies: np.ndarray, n_states: int, seed: int) -> np.ndarray:
    """Initialize a model whose emissions are the symbol ``frequencies``, randomly perturbed for each state."""
    emissions = frequencies[:, None] * np.random.default_rng(seed).exponential(
        size=(len(frequencies), n_states)
    )
    transitions = (
        _SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _SELF_TRANSITION_PROB) / n_states
    )
    return np.vstack(
        [
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        ]
    )


def reestimate(counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Re-estimate the model from expected counts (M-step), smoothing so that no sequence has zero probability."""
    initial, transitions, emissions = unpack_model(counts)
    initial = initial + 1
    transitions = transitions + 1
    emissions = emissions + np.outer(
        frequencies, _BACKGROUND_WEIGHT * emissions.sum(axis=0) + 1
    )
    return np.vstack(
        [
            initial / initial.sum(),
            transitions / transitions.sum(axis=1)[:, None],
            emissions / emissions.sum(axis=0),
        ]
    )


class Trellis:
    """Forward pass over the sequences in ``symbols``, delimited by ``offsets``. Sequences must be non-empty.

    Rows are ordered by time step, then by descending sequence length. The sequences active at each step
    therefore form a contiguous slice and can be advanced with a single matrix product.
    """

    def __init__(
        self, model: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        initial, self._transitions, self._emissions = unpack_model(model)
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self._rows = step_offsets[
            np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
        ] + np.repeat(ranks, lengths)
        self._offsets = offsets
        self._times = step_offsets.tolist()
        self._symbols = np.empty(len(symbols), np.intp)
        self._symbols[self._rows] = symbols

        self._states = self._emissions.take(self._symbols, axis=0)
        self._scales = np.empty(len(symbols))
        predicted = np.tile(initial, (len(lengths), 1))
        ones = np.ones_like(self._transitions)
        for start, end in pairwise(self._times):
            alpha = self._states[start:end]
            alpha *= predicted[: end - start]
            totals = alpha.dot(ones)
            alpha /= totals
            self._scales[start:end] = totals[:, 0]
            predicted = alpha.dot(self._transitions)

    def log10_likelihoods(self) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        return segment_sums(np.log10(self._scales)[self._rows], self._offsets)

    def expected_counts(self) -> np.ndarray:
        """Run the backward pass and return expected counts. Call only once: it overwrites alpha with posteriors."""
        evidence = self._emissions.take(self._symbols, axis=0)
        evidence /= self._scales[:, None]
        pair_sums = np.zeros_like(self._transitions)
        transitions_t = self._transitions.T.copy()
        next_evidence = evidence[:0]
        for end, start in pairwise(reversed(self._times)):
            active = slice(start, start + len(next_evidence))
            alpha = self._states[active]
            active_evidence = evidence[active]
            beta = next_evidence.dot(transitions_t)
            pair_sums += alpha.T.dot(next_evidence)
            alpha *= beta
            active_evidence *= beta
            next_evidence = evidence[start:end]
        emission_counts = [
            np.bincount(self._symbols, posteriors, len(self._emissions))
            for posteriors in self._states.T
        ]
        return np.vstack(
            [
                self._states[: self._times[1]].sum(axis=0),
                pair_sums * self._transitions,
                np.transpose(emission_counts),
            ]
        )
