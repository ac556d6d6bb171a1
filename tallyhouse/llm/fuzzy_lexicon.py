"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are combined over a trie: each state maps trie nodes to the
minimum edit distance needed to reach them. States and transitions are built lazily and cached, so
later words cost one dictionary lookup per character.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

# A term ending in this wildcard is a stem and matches any suffix.
STEM_MARKER = "*"
# Minimum term lengths for matching at edit distances 1 and 2.
ONE_EDIT_MIN_LENGTH = 5
TWO_EDIT_MIN_LENGTH = 9
MAX_EDITS = 2
MAX_STATES = 50_000


class Match(NamedTuple):
    """A matched term's weight and its Levenshtein distance from the input word."""

    weight: float
    edits: int


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.budget = 0
        self.term_budget = -1
        self.term_weight = 0.0
        self.stem_weight = 0.0


class _State:
    """An automaton state: the active trie nodes and the best match if the input ends here."""

    def __init__(self, edits: dict[_TrieNode, int], stem_weight: float) -> None:
        self.edits = edits
        self.stem_weight = stem_weight
        self.following: dict[str, _State] = {}
        matches = [
            Match(node.term_weight, n)
            for node, n in edits.items()
            if n <= node.term_budget
        ]
        if stem_weight:
            matches.append(Match(stem_weight, 0))
        self.match = max(
            matches, key=lambda match: (-match.edits, match.weight), default=None
        )


def get_max_edit_distance(term: str) -> int:
    """Return the maximum edit distance at which a word still matches ``term``."""
    return (len(term) >= ONE_EDIT_MIN_LENGTH) + (len(term) >= TWO_EDIT_MIN_LENGTH)


class FuzzyLexicon:
    """A lexicon of weighted terms and stems. Stems and a term's first letter must match exactly."""

    def __init__(self, weights: Mapping[str, float]) -> None:
        self._root = _TrieNode()
        for term, weight in weights.items():
            max_edits = 0 if term.endswith(STEM_MARKER) else get_max_edit_distance(term)
            node = self._root
            for char in term.removesuffix(STEM_MARKER):
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edits)
            if term.endswith(STEM_MARKER):
                node.stem_weight = weight
            else:
                node.term_weight, node.term_budget = weight, max_edits
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest match within its term's edit limit, breaking ties by highest weight."""
        return self._read(word).match

    def may_begin(self, prefix: str) -> bool:
        """Return whether any word starting with ``prefix`` could match."""
        state = self._read(prefix)
        return bool(state.edits or state.match)

    def _read(self, word: str) -> _State:
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if not state.edits:
                break
        return state

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = _State({self._root: 0}, 0.0)

    def _step(self, state: _State, char: str) -> _State:
        next_edits: dict[_TrieNode, int] = {}

        def visit(node: _TrieNode, edits: int) -> None:
            if edits <= node.budget and edits < next_edits.get(node, MAX_EDITS + 1):
                next_edits[node] = edits
                for skipped_child in node.children.values():
                    visit(skipped_child, edits + 1)

        for node, edits in state.edits.items():
            visit(node, edits + 1)
            for expected, child in node.children.items():
                if expected == char:
                    visit(child, edits)
                elif node is not self._root:
                    visit(child, edits + 1)
        stem_weights = [
            node.stem_weight for node, edits in next_edits.items() if not edits
        ]
        stem_weight = max([state.stem_weight, *stem_weights])
        key = (frozenset(next_edits.items()), stem_weight)
        if key not in self._states:
            self._states[key] = _State(next_edits, stem_weight)
        state.following[char] = self._states[key]
        return self._states[key]
