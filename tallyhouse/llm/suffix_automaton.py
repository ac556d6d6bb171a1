"""Find the keys ending at each position of a text, using a suffix automaton built from all keys.

The automaton accepts every substring of a key (Blumer et al., "Complete Inverted Files for
Efficient Text Retrieval and Analysis", 1987). A state represents the substrings with the same end
positions, and its suffix link points to the state of their next shorter suffix. Every key is the
longest string of its state, so all keys ending at a given position lie on one suffix-link chain.
"""

from __future__ import annotations

from collections.abc import Mapping

NO_KEY = -1

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton over non-empty keys, each with a unique non-negative id.

    ``shorter[key_id]`` is the id of the longest key that is a proper suffix of that key, or
    ``NO_KEY`` if there is none.
    """

    def __init__(self, key_ids: Mapping[str, int]) -> None:
        builder = _AutomatonBuilder()
        key_id_by_state = {builder.add(key): key_id for key, key_id in key_ids.items()}
        self._links = builder.links
        self._lengths = builder.lengths
        self.shorter = [NO_KEY] * (max(key_ids.values(), default=NO_KEY) + 1)
        self._longest_key = [NO_KEY] * len(self._links)
        # One transition table per symbol uses far less memory than one per state.
        self._moves: dict[str, dict[int, int]] = {}
        for state in sorted(range(len(self._links)), key=self._lengths.__getitem__):
            suffix_key_id = self._longest_key[self._links[state]]
            self._longest_key[state] = key_id_by_state.get(state, suffix_key_id)
            if state in key_id_by_state:
                self.shorter[key_id_by_state[state]] = suffix_key_id
            for symbol, target in builder.moves[state].items():
                self._moves.setdefault(symbol, {})[state] = target

    def longest_keys(self, text: str) -> list[int]:
        """Return the id of the longest key ending at each character of ``text``, or ``NO_KEY``."""
        links = self._links
        lengths = self._lengths
        longest_key = self._longest_key
        key_ids, state, match_length = [], _ROOT, 0
        for transitions in map(self._moves.get, text):
            if transitions is None:
                state, match_length = _ROOT, 0
            else:
                while state not in transitions:
                    state = links[state]
                    match_length = lengths[state]
                state = transitions[state]
                match_length += 1
            key_ids.append(
                longest_key[state if match_length == lengths[state] else links[state]]
            )
        return key_ids


class _AutomatonBuilder:
    """Incremental builder tracking each state's transitions, suffix link and max string length."""

    def __init__(self) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.links = [_ROOT]
        self.lengths = [0]

    def add(self, key: str) -> int:
        """Insert the substrings of ``key`` and return the state whose longest string is ``key``."""
        state = _ROOT
        for symbol in key:
            step = self._isolate if symbol in self.moves[state] else self._extend
            state = step(state, symbol)
        return state

    def _extend(self, state: int, symbol: str) -> int:
        """Point missing ``symbol`` transitions on the suffix chain of ``state`` at a new state."""
        new_state = self._new({}, _ROOT, self.lengths[state] + 1)
        while symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if self.moves[state][symbol] != new_state:
            self.links[new_state] = self._isolate(state, symbol)
        return new_state

    def _isolate(self, state: int, symbol: str) -> int:
        """Return a transition's target state, cloning it if it also represents longer strings."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self.links[target] = self._new(
            dict(self.moves[target]), self.links[target], length
        )
        while self.moves[state][symbol] == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new(self, transitions: dict[str, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
