"""Deterministic weighted finite-state transducers, and their composition."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol. Both weights multiply under composition."""

    state: Hashable
    output: Hashable
    gain: float = 1.0  # multiplier for the current token
    boost: float = 1.0  # multiplier for the enclosing clause


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps (state, symbol) to a single arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output."""

        def transition(states: tuple, symbol: Hashable) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            weights = first.gain * second.gain, first.boost * second.boost
            return Arc((first.state, second.state), second.output, *weights)

        return Transducer((self.start, other.start), transition)

    def table(self, symbols: Iterable[Hashable]) -> list[list[Arc]]:
        """Build the transition table, indexed by reachable state and symbol; 0 is the start."""
        symbols, states, state_ids = list(symbols), [self.start], {self.start: 0}
        rows = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in symbols]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            rows.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
        return rows
