"""Generalised suffix automaton over multiple token sequences (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Automaton that accepts exactly the substrings of the given token sequences.

    Each state represents substrings with the same set of end positions. ``length`` is the length
    of its longest substring, and ``link`` is its suffix link: the state of the longest suffix that
    also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link: list[int | None] = [None]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def walk(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state, match_length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                match_length = self.length[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                match_length = match_length + 1
            yield state, match_length

    def windows(self, sequence: Iterable[int], width: int) -> Iterator[int]:
        """Yield the state of each window of ``width`` tokens in an already indexed sequence."""
        state = ROOT
        for n_tokens, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if n_tokens >= width:
                yield state

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add({}, ROOT, self.length[state] + 1)
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.length) - 1
