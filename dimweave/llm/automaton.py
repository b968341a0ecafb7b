"""Generalized suffix automaton that matches any substring of a set of sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over multiple sequences.

    Each state represents the substrings that share the same end positions. Its suffix link points
    to the state of their longest suffix outside that group.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        self._whole: dict[int, list[int]] = {}
        self._endings: dict[int, list[tuple[int, int]]] = {}
        for sequence_index, sequence in enumerate(sequences):
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)
            # A full sequence is its state's longest substring, so later cloning never moves it.
            self._whole.setdefault(state, []).append(sequence_index)

    def matching_statistics(
        self, symbols: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring match ending at each symbol."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(symbol, _ROOT)
            length = length + 1 if state else 0
            yield state, length

    def endings(self, state: int) -> list[tuple[int, int]]:
        """Return ``(length, sequence_index)`` for each full sequence that may end in ``state``.

        Candidates are ordered longest first. A candidate matches if it is no longer than the
        substring match that reached the state.
        """
        candidates = self._endings.get(state)
        if candidates is None:
            candidates = self._endings[state] = [
                (self._longest[suffix_state], sequence_index)
                for suffix_state in self._suffixes(state)
                for sequence_index in self._whole.get(suffix_state, ())
            ]
        return candidates

    def shortened(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` symbols of a match of at least that length."""
        while self._longest[self._links[state]] >= length:
            state = self._links[state]
        return state

    def _suffixes(self, state: int) -> Iterator[int]:
        while state >= _ROOT:
            yield state
            state = self._links[state]

    def _extend(self, last_state: int, symbol: Hashable) -> int:
        if symbol in self._moves[last_state]:
            return self._solid_target(last_state, symbol)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        for state in self._suffixes(last_state):
            if symbol in self._moves[state]:
                self._links[new_state] = self._solid_target(state, symbol)
                break
            self._moves[state][symbol] = new_state
        return new_state

    def _solid_target(self, source: int, symbol: Hashable) -> int:
        """Return the transition target for ``symbol``, cloning it if it holds longer substrings."""
        target = self._moves[source][symbol]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        for state in self._suffixes(source):
            if self._moves[state].get(symbol) != target:
                break
            self._moves[state][symbol] = clone
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
