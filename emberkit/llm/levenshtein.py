"""Vectorized fuzzy matching of words against a lexicon, for use inside tasks.

The Levenshtein automata of all terms are run together over the lexicon's trie (Schulz and Mihov,
2002). A state maps each reachable trie node to the edit distance between the input read so far and
that node's prefix. States are built lazily and cached in a transition table, so each character
costs one array lookup, and most words reach the dead state after three or four characters.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberkit.llm.words import join_as_bytes

_DEAD, _START, _UNKNOWN = 0, 1, -1


class LexiconAutomaton:
    """Matches words to the nearest of ``terms``, each with its own maximum edit distance."""

    def __init__(self, terms: Mapping[str, int]):
        self.terms = list(terms)
        # Symbol 0 represents any character that appears in no term.
        symbols = {char: 1 + i for i, char in enumerate(sorted(set("".join(terms))))}
        self._symbol_of = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
        self._symbol_of[[ord(char) for char in symbols]] = list(symbols.values())

        self._children: list[dict[int, int]] = [{}]
        self._allowed = [max(terms.values(), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, (term, max_edits) in enumerate(terms.items()):
            self._ends[self._insert([symbols[char] for char in term], max_edits)] = (
                term_id,
                max_edits,
            )

        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._matches: list[tuple[int, int]] = []
        self._table = np.full((64, len(symbols) + 1), _UNKNOWN, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _insert(self, symbols: list[int], max_edits: int) -> int:
        node = 0
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowed.append(0)
            self._allowed[node] = max(self._allowed[node], max_edits)
        return node

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state id for the epsilon closure (skipped term characters) of ``(node, edits)`` pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowed[node] + 1):
                min_edits[node] = edits
                frontier.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            )
            self._matches.append(min(matches, default=(0, -1)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            frontier = []
            for node, edits in self._states[state]:
                children = self._children[node].items()
                frontier.append((node, edits + 1))
                frontier.extend(
                    (child, edits + (expected != symbol))
                    for expected, child in children
                )
            next_state = self._state(frontier)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (first on ties, -1 if none) and edit distance."""
        code_points = np.frombuffer(
            join_as_bytes(words).decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        starts = np.cumsum(lengths) - lengths
        states = np.full(len(words), _START, np.int32)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            symbols = self._symbol_of.take(
                code_points[starts[active] + position], mode="clip"
            )
            states[active] = self._step(states[active], symbols)
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        edits, term_ids = np.array(self._matches)[states].T
        return term_ids, edits
