"""Compile licence templates in SPDX markup into word-level automata.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text, and may be nested.
``<<var;name="holder">>`` matches up to 16 arbitrary words, or one to four with ``words="1,4"``.
``<<var;match="license|licence">>`` matches one of the listed words. All other words are mandatory. Case,
punctuation and whitespace are ignored.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowwarden.llm.words import HashSequences, hash_words

REPLACEABLE_WORDS = (0, 16)

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_WORD_CHOICE = re.compile(r"[^\W_]+(?:\|[^\W_]+)*")


class Edge(NamedTuple):
    """A forward transition that consumes one of ``words`` or, if there are none, ``skips`` arbitrary words."""

    target: int
    words: tuple[int, ...] = ()
    skips: range = range(1)


def _word_hashes(text: str) -> list[int]:
    return hash_words(pa.array([text])).hashes.tolist()


def _parse_replaceable_edge(target: int, markup: str) -> Edge:
    attributes = dict(_ATTRIBUTE.findall(markup))
    if _WORD_CHOICE.fullmatch(attributes.get("match", "")):
        return Edge(target, tuple(_word_hashes(attributes["match"])))
    min_words, max_words = (
        map(int, attributes["words"].split(","))
        if "words" in attributes
        else REPLACEABLE_WORDS
    )
    return Edge(target, skips=range(min_words, max_words + 1))


class Automaton:
    """An acyclic NFA. ``edges[state]`` holds the outgoing transitions, and ``len(edges)`` is the accepting state."""

    def __init__(self, template: str):
        self.edges: list[list[Edge]] = []
        optional_starts = []
        for i, token in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                self.edges += [
                    [Edge(len(self.edges) + step, (word,))]
                    for step, word in enumerate(_word_hashes(token), 1)
                ]
            elif token.startswith("var"):
                self.edges.append([_parse_replaceable_edge(len(self.edges) + 1, token)])
            elif token.startswith("beginOptional"):
                optional_starts.append(len(self.edges))
            elif token != "endOptional" or not optional_starts:
                raise ValueError(f"unexpected <<{token}>> in the template {template!r}")
            elif (start := optional_starts.pop()) < len(self.edges):
                self.edges[start].append(Edge(len(self.edges)))
        if optional_starts:
            raise ValueError(
                f"an optional region is not closed in the template {template!r}"
            )
        self.first_edges = self._first_edges(0, template)

    def _first_edges(self, state: int, template: str) -> list[Edge]:
        if state == len(self.edges) or any(
            edge.skips != range(1) for edge in self.edges[state]
        ):
            raise ValueError(
                f"every reading of a template must start with a known word, unlike {template!r}"
            )
        return [
            first_edge
            for edge in self.edges[state]
            for first_edge in (
                [edge] if edge.words else self._first_edges(edge.target, template)
            )
        ]

    def _runs(self, hashes: np.ndarray) -> np.ndarray:
        """Return a (start, end) column per accepted run. Each state is visited once, with all its runs in one batch."""
        pending = defaultdict(list)
        for edge in self.first_edges:
            starts = np.concatenate(
                [np.flatnonzero(hashes == word) for word in edge.words]
            )
            pending[edge.target].append(np.stack([starts, starts + 1]))
        while pending:
            state = min(pending)
            incoming = pending.pop(state)
            runs = (
                np.unique(np.concatenate(incoming, axis=1), axis=1)
                if len(incoming) > 1
                else incoming[0]
            )
            if state == len(self.edges):
                return runs
            for edge in self.edges[state] if runs.size else []:
                if edge.words:
                    is_match = hashes.take(runs[1], mode="clip")[:, None] == np.array(
                        edge.words, np.uint64
                    )
                    pending[edge.target].append(
                        runs[:, is_match.any(axis=1)] + [[0], [1]]
                    )
                else:
                    pending[edge.target] += [
                        runs + [[0], [n_skipped]] for n_skipped in edge.skips
                    ]
        return np.zeros((2, 0), np.int64)

    def places(self, words: HashSequences) -> list[tuple[int, int, int]]:
        """Return (text index, word offset, word count) for each match that is not contained in a longer one."""
        starts, ends = self._runs(words.hashes)
        text_idx = words.owner_at(starts)
        matches = []
        max_end = 0
        for i in np.lexsort((-ends, starts)):
            if max_end < ends[i] <= words.bounds[text_idx[i] + 1]:
                max_end = ends[i]
                matches.append(
                    (
                        int(text_idx[i]),
                        int(starts[i] - words.bounds[text_idx[i]]),
                        int(ends[i] - starts[i]),
                    )
                )
        return matches
