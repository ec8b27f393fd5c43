"""Deterministic weighted finite-state transducers, with composition and compilation to a transition table.

An arc consumes one symbol and emits any number of weighted symbols. Weights multiply along a cascade. A transducer
that delays a symbol emits ``EPSILON`` instead, whose weight applies to the next symbol emitted.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

EPSILON = ""
WeightedOutputs = tuple[tuple[str, float], ...]
# Maps a state id and an input symbol to (next state id, outputs). The start state has id 0.
ArcTable = list[dict[str, tuple[int, WeightedOutputs]]]


class Transducer(NamedTuple):
    """A ``start`` state and a transition function, ``arc``, that maps (state, symbol) to (next state, outputs)."""

    start: Hashable
    arc: Callable[[Hashable, str], tuple[Hashable, WeightedOutputs]]

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that feeds this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: str) -> tuple[tuple, WeightedOutputs]:
            (first_state, first_outputs), second_state, outputs = (
                self.arc(states[0], symbol),
                states[1],
                [],
            )
            for intermediate_symbol, weight in first_outputs:
                second_state, second_outputs = other.arc(
                    second_state, intermediate_symbol
                )
                outputs += [
                    (output, weight * factor) for output, factor in second_outputs
                ]
            return (first_state, second_state), tuple(outputs)

        return Transducer((self.start, other.start), composed_arc)

    def table(self, alphabet: Iterable[str]) -> ArcTable:
        """Build the transition table for all reachable states, so that each input symbol takes one lookup."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append({})
            for symbol in alphabet:
                next_state, outputs = self.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                table[-1][symbol] = state_ids[next_state], outputs
        return table


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers from left to right, so that each consumes the output of the previous one."""
    return reduce(Transducer.then, transducers)


def write(symbol: str, weight: float = 1.0) -> WeightedOutputs:
    """Return the outputs of an arc that emits a single symbol."""
    return ((symbol, weight),)
