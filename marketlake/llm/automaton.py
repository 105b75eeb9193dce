"""Generalised suffix automaton: every substring of a set of sequences, in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """States are numbered from 0, the empty match. `next` holds the
    transitions, `link` the state of the longest shorter suffix and `length`
    the longest substring of each state."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]] = ()):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for s in sequences:
            self.add(s)

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, at: int, symbol: Hashable) -> int:
        """The state for `at` followed by `symbol`, of exactly one symbol more than `at`."""
        old = self.next[at][symbol]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while at >= 0 and self.next[at].get(symbol) == old:
            self.next[at][symbol] = new
            at = self.link[at]
        return new

    def add(self, sequence: Sequence[Hashable]) -> list[int]:
        """Insert a sequence; gives the state after each of its symbols."""
        last, states = 0, []
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
            else:
                new, at = self._state(self.length[last] + 1, 0, {}), last
                while at >= 0 and symbol not in self.next[at]:
                    self.next[at][symbol] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, symbol)
                last = new
            states.append(last)
        return states

    def states_of(self, sequence: Sequence[Hashable]) -> list[int]:
        """The states that a contained sequence passes."""
        at, states = 0, []
        for symbol in sequence:
            at = self.next[at][symbol]
            states.append(at)
        return states
