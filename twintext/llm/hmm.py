"""A hidden Markov model trained with Baum-Welch on a DataFrame of symbol sequences.

See Rabiner, "A tutorial on hidden Markov models" (1989). Each task processes sequences in
vectorized batches, and Spark sums the expected counts. Sequences are binary columns of ``SYMBOL``.

Very long sequences would vectorize poorly, so they are split into segments. Transfer matrices
propagate forward and backward probabilities across segment boundaries, keeping all results exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twintext.llm.words import buffers, iter_chunks, lengths_to_offsets, concat_ranges
from twintext.operators.shards import sum_over_batches

SYMBOL = np.dtype("<u2")
_MAX_CELLS_PER_BATCH = 4_000_000
_INITIAL_SELF_TRANSITION_PROB = 0.9
_SEGMENT_SYMBOLS = 2048


@dataclass(frozen=True)
class _PackedSegments:
    """A batch of segments, sorted by descending length and packed in time-major order.

    ``steps`` holds the time step offsets, and ``lanes`` holds each symbol's index into ``members``.
    """

    members: np.ndarray
    symbols: np.ndarray
    lanes: np.ndarray
    steps: list[int]


class _Segments:
    """Sequence segments, with sequence indices (``owners``) and continuation flags (``follows``)."""

    def __init__(self, sequences: pa.Array):
        data, offsets = buffers(sequences)
        self._symbols = data.view(SYMBOL)
        offsets = offsets // SYMBOL.itemsize
        counts = -(-np.diff(offsets) // _SEGMENT_SYMBOLS)
        segment_numbers = concat_ranges(np.zeros_like(counts), counts)
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.follows = segment_numbers > 0
        self._starts = offsets[self.owners] + segment_numbers * _SEGMENT_SYMBOLS
        self.lengths = np.minimum(
            offsets[self.owners + 1] - self._starts, _SEGMENT_SYMBOLS
        )

    def groups(
        self, n_states: int, mask: np.ndarray | None = None
    ) -> Iterator[_PackedSegments]:
        """Yield size-limited batches of similar-length segments, optionally filtered by ``mask``."""
        order = np.argsort(-self.lengths, kind="stable")
        order = order if mask is None else order[mask[order]]
        for chunk in iter_chunks(self.lengths[order], _MAX_CELLS_PER_BATCH // n_states):
            segment_ids = order[chunk]
            batch_sizes = (
                len(segment_ids)
                - np.cumsum(np.bincount(self.lengths[segment_ids]))[:-1]
            )
            batch_indices = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            positions = self._starts[segment_ids][batch_indices] + np.repeat(
                np.arange(len(batch_sizes)), batch_sizes
            )
            symbols = self._symbols[positions].astype(np.intp)
            yield _PackedSegments(
                segment_ids,
                symbols,
                batch_indices,
                lengths_to_offsets(batch_sizes).tolist(),
            )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial state, transition and emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(cls, frequencies: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize with sticky transitions and emissions of ``frequencies`` perturbed per state."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(n_states, len(frequencies))
        )
        self_transition_prob = _INITIAL_SELF_TRANSITION_PROB
        transitions = (
            self_transition_prob * np.eye(n_states)
            + (1 - self_transition_prob) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalize_counts(frequencies * noise),
        )

    def reestimated(self, sequences: DataFrame, prior: np.ndarray) -> Self:
        """Return the model after one Baum-Welch iteration over the materialized ``symbols`` column.

        ``prior`` holds a positive pseudo-count for each symbol, split evenly across the states.
        """
        n_states, n_symbols = self.emissions.shape
        counts = sum_over_batches(
            sequences.select("symbols"),
            lambda batch: self.expected_counts(batch["symbols"]),
            (n_states, 1 + n_states + n_symbols),
        )
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states], axis=1
        )
        smoothed = (
            initial_counts[:, 0] + 1 / n_states,
            transition_counts + 1 / n_states,
            emission_counts + prior / n_states,
        )
        return type(self)(*map(_normalize_counts, smoothed))

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        segments = _Segments(sequences)
        totals = np.zeros(len(sequences))
        start_probs, _, _ = self._borders(segments)
        for group in segments.groups(len(self.initial)):
            _, scales = self._forward(
                group, self.emissions.take(group.symbols, axis=1), start_probs
            )
            segment_log_likelihoods = np.bincount(group.lanes, np.log10(scales))
            np.add.at(totals, segments.owners[group.members], segment_log_likelihoods)
        return totals

    def expected_counts(self, sequences: pa.Array) -> np.ndarray:
        """Return the expected initial, transition and emission counts, with one row per state."""
        segments = _Segments(sequences)
        start_probs, end_betas, transition_weights = self._borders(segments)
        initial_counts, emission_counts = np.zeros_like(self.initial), np.zeros_like(
            self.emissions
        )
        for group in segments.groups(len(self.initial)):
            likelihoods = self.emissions.take(group.symbols, axis=1)
            segment_ids = group.members
            state_probs, scales = self._forward(group, likelihoods, start_probs)
            likelihoods /= scales
            # Backward pass: multiply both arrays in place by the scaled backward variables.
            last_indices = np.take(
                group.steps, segments.lengths[segment_ids] - 1
            ) + np.arange(len(segment_ids))
            beta = end_betas[segment_ids].T / np.vecdot(
                state_probs[:, last_indices].T, end_betas[segment_ids]
            )
            state_probs[:, last_indices] *= beta
            likelihoods[:, last_indices] *= beta
            steps = zip(group.steps, group.steps[1:], group.steps[2:], strict=False)
            for start, next_start, next_end in reversed(list(steps)):
                active = slice(start, start + next_end - next_start)
                next_likelihoods = likelihoods[:, next_start:next_end]
                transition_weights += state_probs[:, active] @ next_likelihoods.T
                beta = self.transitions @ next_likelihoods
                state_probs[:, active] *= beta
                likelihoods[:, active] *= beta
            initial_counts += (
                state_probs[:, : len(segment_ids)] @ ~segments.follows[segment_ids]
            )
            emission_counts += [
                np.bincount(group.symbols, row, emission_counts.shape[1])
                for row in state_probs
            ]
        return np.column_stack(
            [initial_counts, transition_weights * self.transitions, emission_counts]
        )

    def _borders(
        self, segments: _Segments
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start distribution given earlier symbols and its final backward
        variables, plus the expected cross-segment transition counts divided by their probabilities.
        """
        n_states = len(self.initial)
        continuation_ids = np.flatnonzero(segments.follows).tolist()
        transfers = {}
        for group in segments.groups(
            n_states, segments.follows | np.roll(segments.follows, -1)
        ):
            transfers.update(
                zip(group.members.tolist(), self._transfers(group), strict=True)
            )
        start_probs = np.tile(self.initial, (len(segments.owners), 1))
        end_betas = np.ones_like(start_probs)
        transition_weights = np.zeros_like(self.transitions)
        for i in continuation_ids:
            start_probs[i] = (
                _normalize_counts(start_probs[i - 1] @ transfers[i - 1])
                @ self.transitions
            )
        for i in reversed(continuation_ids):
            alpha = start_probs[i - 1] @ transfers[i - 1]
            suffix_likelihoods = _normalize_counts(transfers[i] @ end_betas[i])
            end_betas[i - 1] = self.transitions @ suffix_likelihoods
            transition_weights += np.outer(alpha, suffix_likelihoods) / (
                alpha @ end_betas[i - 1]
            )
        return start_probs, end_betas, transition_weights

    def _transfers(self, group: _PackedSegments) -> np.ndarray:
        """Return each segment's transfer matrix: likelihood by first and last state, up to scale."""
        likelihoods = self.emissions.take(group.symbols, axis=1)
        n_states = len(self.initial)
        products = np.empty((n_states, n_states, len(group.members)))
        transitions_t = self.transitions.T.copy()
        predicted = np.eye(n_states)[:, :, None]
        for start, end in pairwise(group.steps):
            joint = predicted[:, :, : end - start] * likelihoods[:, None, start:end]
            joint /= np.add.reduce(joint, axis=(0, 1))
            products[:, :, : end - start] = joint
            predicted = (transitions_t @ joint.reshape(n_states, -1)).reshape(
                joint.shape
            )
        return products.T

    def _forward(
        self, group: _PackedSegments, likelihoods: np.ndarray, start_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass; return P(state | symbols so far) and P(symbol | earlier symbols)."""
        state_probs = np.empty_like(likelihoods)
        scales = np.empty(likelihoods.shape[1])
        transitions_t = self.transitions.T.copy()
        predicted = start_probs[group.members].T.copy()
        for start, end in pairwise(group.steps):
            joint = predicted[:, : end - start] * likelihoods[:, start:end]
            joint /= np.add.reduce(joint, axis=0, out=scales[start:end])
            state_probs[:, start:end] = joint
            predicted = transitions_t @ joint
        return state_probs, scales


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
