"""A generalised suffix automaton for matching substrings of multiple texts."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online from integer sequences, following Blumer et al. (1985).

    State 0 is the initial state. Each state represents substrings with the same end positions: the
    longest has ``lengths[state]`` symbols, and the rest are its suffixes that are longer than
    ``lengths[links[state]]``. ``moves`` holds the transitions and ``links`` the suffix links.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def windows(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``width`` symbols in an accepted sequence."""
        state = 0
        for count, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if count >= width:
                yield state

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol`` of length ``lengths[state] + 1``; clone if needed."""
        successor = self.moves[state][symbol]
        if self.lengths[successor] == self.lengths[state] + 1:
            return successor
        clone = self._add(
            dict(self.moves[successor]), self.links[successor], self.lengths[state] + 1
        )
        self.links[successor] = clone
        while state >= 0 and self.moves[state].get(symbol) == successor:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone
