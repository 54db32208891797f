"""A generalized suffix automaton that accepts every substring of a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

ROOT = 0
# Sentinel symbol that appears in no sequence, so no match can span it.
UNKNOWN = -1
_WALKER_SPACING = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton with at most two states and three transitions per input symbol.

    A state represents substrings with the same end positions. ``lengths`` holds the length of each
    state's longest substring, and ``links`` its suffix link. ``edges`` holds (state, symbol, next
    state) transitions. ``prefix_states`` holds the state after each symbol of each sequence.
    """

    lengths: np.ndarray
    links: np.ndarray
    edges: np.ndarray
    prefix_states: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> Self:
        """Build the automaton from sequences of non-negative symbols in linear time."""
        lengths, links, transitions = [0], [-1], [{}]

        def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
            lengths.append(length)
            links.append(link)
            transitions.append(outgoing)
            return len(lengths) - 1

        def get_or_clone_successor(state: int, symbol: int) -> int:
            """Return the successor whose longest string is one symbol longer, cloning if needed."""
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                lengths[state] + 1, links[target], dict(transitions[target])
            )
            links[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = links[state]
            return clone

        def extend(state: int, symbol: int) -> int:
            if symbol in transitions[state]:
                return get_or_clone_successor(state, symbol)
            new_state = add_state(lengths[state] + 1, ROOT, {})
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = new_state
                state = links[state]
            if state >= 0:
                links[new_state] = get_or_clone_successor(state, symbol)
            return new_state

        prefix_states = []
        for sequence in sequences:
            last_state = ROOT
            for symbol in sequence:
                last_state = extend(last_state, symbol)
                prefix_states.append(last_state)
        edge_rows = (
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        )
        edges = np.fromiter(edge_rows, (np.int32, 3))
        return cls(np.int32(lengths), np.int32(links), edges, np.int32(prefix_states))

    def longest_matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position.

        The scan is vectorized over evenly spaced cursors. Each starts at the root and continues
        into the next segment while it finds longer matches, so the result equals a sequential scan.
        """
        stream = np.append(symbols, UNKNOWN)
        states, lengths = np.zeros((2, len(stream)), np.int32)
        lengths[:-1] = -1
        positions = np.arange(0, len(symbols), _WALKER_SPACING)
        state, length = np.zeros((2, len(positions)), np.int32)
        while len(positions):
            state, length = self._advance(state, length, stream[positions])
            is_longer = length > lengths[positions]
            positions = positions[is_longer]
            state = state[is_longer]
            length = length[is_longer]
            states[positions], lengths[positions] = state, length
            positions += 1
        return states[:-1], lengths[:-1]

    def _advance(
        self, state: np.ndarray, length: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per cursor, following suffix links until the match can be extended."""
        next_state, next_length = np.zeros((2, len(state)), np.int32)
        active_cursors = np.flatnonzero(symbol != UNKNOWN)
        state = state[active_cursors]
        length = length[active_cursors]
        while len(active_cursors):
            edge_indices = self._edge_numbers.get_indexer(
                _edge_key(state, symbol[active_cursors])
            )
            has_edge = edge_indices >= 0
            next_state[active_cursors[has_edge]] = self.edges[edge_indices[has_edge], 2]
            next_length[active_cursors[has_edge]] = length[has_edge] + 1
            should_retry = ~has_edge & (state != ROOT)
            active_cursors = active_cursors[should_retry]
            state = self.links[state[should_retry]]
            length = self.lengths[state]
        return next_state, next_length

    @cached_property
    def _edge_numbers(self) -> pd.Index:
        return pd.Index(_edge_key(self.edges[:, 0], self.edges[:, 1]))


def _edge_key(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (states.astype(np.int64) << 32) | symbols
