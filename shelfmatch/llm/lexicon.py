"""Fuzzy matching of lexicon terms in text.

The Levenshtein automata of all terms are intersected with the lexicon's trie (Schulz and Mihov
2002): a state is the set of reachable trie nodes, each with its minimum edit distance. The product
automaton is determinised lazily, so matching a word takes one table lookup per character
regardless of lexicon size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfmatch.llm import batches

_HIT_FIELDS = "term:string,edits:int,weight:double,start:int,end:int,word:string,before:string,after:string"

_DEAD, _INITIAL = 0, 1
_UNKNOWN = -1

# The transition table is cleared and rebuilt lazily once it exceeds this many cells.
_MAX_CELLS = 4 << 20


class Term(NamedTuple):
    """A lowercase term with its maximum edit distance and weights for exact and fuzzy matches."""

    term: str
    weight: float
    max_edits: int = 0
    misspelled_weight: float = 0.0


def find_terms(
    text: Column, lexicon: Iterable[Term], context_chars: int = 60
) -> Column:
    """Find every word in a non-null text that matches a term within that term's ``max_edits``.

    A word is a lowercased run of letters and digits. Each hit contains the nearest ``term`` (ties
    broken alphabetically), ``edits``, ``weight``, the ``start`` and ``end`` offsets in code
    points, and the lowercased ``word`` with its lowercased ``before`` and ``after`` context.
    """
    lexicon = list(lexicon)
    max_edits = {entry.term: entry.max_edits for entry in lexicon}
    weights = {entry.term: (entry.weight, entry.misspelled_weight) for entry in lexicon}

    def make_kernel():
        automaton = LexiconAutomaton(max_edits)
        split_words = WordSplitter()

        def find_hits(texts: pa.Array) -> pa.Array:
            joined, code_points, offsets, starts, ends = split_words(texts)
            hit_indices, terms, edits = automaton.read(code_points, starts, ends)
            starts = starts[hit_indices]
            ends = ends[hit_indices]
            hit_offsets = np.searchsorted(starts, offsets)
            text_indices = batches.offsets_to_segment_ids(hit_offsets)
            text_starts = offsets[text_indices]
            text_ends = offsets[text_indices + 1]
            hits = batches.struct_array(
                term=pa.array(terms, pa.string()),
                edits=pa.array(edits, pa.int32()),
                weight=pa.array(
                    [weights[t][n > 0] for t, n in zip(terms, edits)], pa.float64()
                ),
                start=(starts - text_starts).astype(np.int32),
                end=(ends - text_starts).astype(np.int32),
                word=_substrings(joined, starts, ends),
                before=_substrings(
                    joined, np.maximum(starts - context_chars, text_starts), starts
                ),
                after=_substrings(
                    joined, ends, np.minimum(ends + context_chars, text_ends)
                ),
            )
            return batches.list_array(hit_offsets, hits)

        return find_hits

    return batches.make_text_udf(make_kernel, f"array<struct<{_HIT_FIELDS}>>")(text)


def distinct_words(text: Column) -> Column:
    """Return the distinct words of a non-null text, tokenized as in ``find_terms``."""

    def make_kernel():
        split_words = WordSplitter()

        def extract_words(texts: pa.Array) -> pa.Array:
            joined, _, offsets, starts, ends = split_words(texts)
            encoded = _substrings(joined, starts, ends).dictionary_encode()
            text_indices = batches.offsets_to_segment_ids(
                np.searchsorted(starts, offsets)
            )
            pairs = np.sort(text_indices << 32 | encoded.indices.to_numpy())
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            word_offsets = np.searchsorted(pairs >> 32, np.arange(len(offsets)))
            return batches.list_array(
                word_offsets, encoded.dictionary.take(pairs & 0xFFFFFFFF)
            )

        return extract_words

    return batches.make_text_udf(make_kernel, "array<string>")(text)


def _substrings(text: str, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.string()
    )


class WordSplitter:
    """Lowercases texts and splits them into alphanumeric words."""

    def __init__(self):
        self._in_word = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def __call__(self, texts: pa.Array):
        """Return the concatenated text, its code points, text offsets, word starts and word ends."""
        texts = pc.utf8_lower(texts)
        joined = batches.flatten_bytes(texts)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = batches.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        return (
            joined,
            code_points,
            offsets,
            *batches.find_runs(self._in_word[code_points], offsets),
        )


class LexiconAutomaton:
    """A lazily built DFA that accepts words matching any term within that term's ``max_edits``."""

    def __init__(self, max_edits: Mapping[str, int]):
        self._max_edits = max_edits
        alphabet = sorted(set(map(ord, "".join(max_edits))))
        # Symbol 0 represents all characters that do not appear in any term.
        self._symbols = len(alphabet) + 1
        self._symbol_of = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbol_of[alphabet] = np.arange(1, self._symbols)

        # A node's edit budget is the largest max_edits of any term in its subtree.
        self._children = [{}]
        self._budget = [0]
        self._term_at = {}
        for term, edits in max_edits.items():
            node = 0
            for symbol in self._symbol_of[list(map(ord, term))].tolist():
                self._budget[node] = max(self._budget[node], edits)
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
            self._budget[node] = max(self._budget[node], edits)
            self._term_at[node] = term
        self._forget()

    def read(self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Match all words as a batch; return the matches' indices, terms and edit distances."""
        if self._table.size > _MAX_CELLS:
            self._forget()
        states = np.full(len(starts), _INITIAL)
        active, positions = np.arange(len(starts)), starts
        while len(active):
            cells = (
                states[active] * self._symbols + self._symbol_of[code_points[positions]]
            )
            for cell in np.unique(cells[self._table[cells] == _UNKNOWN]).tolist():
                target = self._follow(*divmod(cell, self._symbols))
                self._table[cell] = target
            states[active] = next_states = self._table[cells]
            is_active = (next_states != _DEAD) & (positions + 1 < ends[active])
            active = active[is_active]
            positions = positions[is_active] + 1
        hit_indices = np.flatnonzero(
            np.isin(states, np.fromiter(self._accepted, int), kind="table")
        )
        nearest = [self._accepted[state] for state in states[hit_indices].tolist()]
        return (
            hit_indices,
            [term for _, term in nearest],
            [edits for edits, _ in nearest],
        )

    def _forget(self) -> None:
        self._states, self._numbers, self._accepted = [], {}, {}
        self._table = np.full(self._symbols, _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _follow(self, state: int, symbol: int) -> int:
        """Return the next state, consuming ``symbol`` as a match, insertion or substitution."""
        reachable = []
        for node, edits in self._states[state]:
            children = self._children[node]
            if edits < self._budget[node]:
                reachable += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
            if symbol in children:
                reachable.append((children[symbol], edits))
        return self._state_of(reachable)

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for these nodes and all nodes reachable by deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            if matches := [
                (n, term) for n, term in candidates if n <= self._max_edits[term]
            ]:
                self._accepted[state_id] = min(matches)
            if len(self._states) * self._symbols > self._table.size:
                self._table = np.append(
                    self._table, np.full_like(self._table, _UNKNOWN)
                )
        return state_id
