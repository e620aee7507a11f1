"""Suffix automata over sequences of hashable tokens, such as words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

NONE, UNKNOWN = -1, -2  # numbers of no token and of a token in no sequence


class SuffixAutomaton:
    """Generalised suffix automaton: recognises every run of tokens of its sequences.

    State 0 is the empty run. ``length[s]`` is the longest run of state s and
    ``link[s]`` the state of its longest suffix that occurs elsewhere too.
    Most states have one next token, so that is kept in two lists, and only
    further ones in dictionaries.
    """

    def __init__(self) -> None:
        self.number: dict = {}  # of each token
        self.length, self.link = [0], [-1]
        self.token, self.target = [NONE], [0]  # a next token's number and state
        self.others: dict[int, dict[int, int]] = {}  # the same for a state's further next tokens

    def _new(self, length: int) -> int:
        self.length.append(length)
        self.link.append(0)
        self.token.append(NONE)
        self.target.append(0)
        return len(self.length) - 1

    def _next(self, state: int, token: int) -> int | None:
        if self.token[state] == token:
            return self.target[state]
        others = self.others.get(state)
        return others.get(token) if others else None

    def _lead(self, state: int, token: int, target: int) -> None:
        if self.token[state] in (token, NONE):
            self.token[state], self.target[state] = token, target
        else:
            self.others.setdefault(state, {})[token] = target

    def _split(self, parent: int, token: int, child: int) -> int:
        """A state for the runs of ``child`` that are no longer than those of ``parent`` + ``token``."""
        own = self._new(self.length[parent] + 1)
        self.link[own], self.token[own], self.target[own] = self.link[child], self.token[child], self.target[child]
        if child in self.others:
            self.others[own] = dict(self.others[child])
        self.link[child] = own
        while parent >= 0 and self._next(parent, token) == child:
            self._lead(parent, token, own)
            parent = self.link[parent]
        return own

    def add(self, tokens: Iterable) -> None:
        """Add a sequence."""
        number, length, link = self.number, self.length, self.link
        first, target, others = self.token, self.target, self.others
        last = 0
        for word in tokens:
            token = number.setdefault(word, len(number))
            state, parent, known = None, last, None
            while parent >= 0:
                if first[parent] == token:
                    known = target[parent]
                elif first[parent] == NONE:
                    known = None
                else:
                    known = others[parent].get(token) if parent in others else None
                if known is not None:
                    break
                if state is None:
                    state = self._new(length[last] + 1)
                if first[parent] == NONE:
                    first[parent], target[parent] = token, state
                else:
                    others.setdefault(parent, {})[token] = state
                parent = link[parent]
            if known is not None and length[known] != length[parent] + 1:
                known = self._split(parent, token, known)
            if state is None:
                last = known
            else:
                link[state] = known or 0
                last = state

    def matches(self, tokens: Sequence, limit: int | None = None) -> Iterator[tuple[int, int]]:
        """Matching statistics: for each position, the state and length of the longest run ending there.

        With a ``limit``, the state and length of its last ``limit`` tokens
        where it is longer. The time grows with the number of tokens alone,
        however long the runs are.
        """
        link, length, first, target, others = self.link, self.length, self.token, self.target, self.others
        limit = limit or len(tokens)
        state = size = 0
        for word in tokens:
            token = self.number.get(word, UNKNOWN)
            while True:
                if first[state] == token:
                    after = target[state]
                else:
                    after = others[state].get(token) if state in others else None
                if after is not None or not state:
                    break
                state = link[state]
                size = length[state]
            if after is not None:
                state = after
                size = min(size + 1, limit)
                while length[link[state]] >= size:
                    state = link[state]
            yield state, size
