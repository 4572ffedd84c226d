"""Text templates with optional groups and wildcards, compiled into word-level finite automata (NFAs).

In a template, ``[words]`` is optional, ``(these|those)`` matches either alternative, and ``<name:5>`` matches any one
to five words. Groups can be nested. All other words are required. Matching ignores case and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranktide.llm.words import SPLIT_ON_PUNCTUATION_LOWER, Words

_MARKUP = re.compile(r"([\[\]()|]|<[^<>]*>)")
_CLOSING = {"[": "]", "(": ")"}

# Reserved symbols for epsilon transitions, wildcard transitions and out-of-vocabulary words.
_NOTHING, _ANY_WORD, _OTHER_WORD = -1, -2, -3


class Matches(NamedTuple):
    """Parallel arrays of matches: ``template`` matches text ``row`` from word ``start`` to the furthest ``end``."""

    template: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Automata:
    """One acyclic NFA per template. States are numbered in topological order, and the last is the accepting state."""

    def __init__(self, templates: Sequence[str]):
        self._symbols: dict[bytes, int] = {}
        self._automata = [self._compile(template) for template in templates]

    def _compile(self, template: str) -> list[list[tuple[int, int]]]:
        """Compile a template into an adjacency list of ``(symbol, target_state)`` edges for each state."""
        edges: list[list[tuple[int, int]]] = [[]]

        def add_state(sources: Sequence[int], symbol: int) -> int:
            for source in sources:
                edges[source].append((symbol, len(edges)))
            edges.append([])
            return len(edges) - 1

        state, group_stack = 0, []
        for part in _MARKUP.split(template):
            if part in _CLOSING:
                group_stack.append(
                    (_CLOSING[part], state, [state] if part == "[" else [])
                )
            elif part == "|" and group_stack:
                group_stack[-1][2].append(state)
                state = group_stack[-1][1]
            elif group_stack and part == group_stack[-1][0]:
                state = add_state([*group_stack.pop()[2], state], _NOTHING)
            elif wildcard := re.fullmatch(r"<\w+:([1-9]\d*)>", part):
                exit_states = [
                    state := add_state([state], _ANY_WORD)
                    for _ in range(int(wildcard[1]))
                ]
                state = add_state(exit_states, _NOTHING)
            elif _MARKUP.fullmatch(part):
                raise ValueError(f"unexpected {part} in template: {template}")
            else:
                for word in filter(
                    None,
                    part.encode().translate(SPLIT_ON_PUNCTUATION_LOWER).split(b" "),
                ):
                    state = add_state(
                        [state], self._symbols.setdefault(word, len(self._symbols))
                    )
        if group_stack:
            raise ValueError(f"missing {group_stack[-1][0]} in template: {template}")
        return edges

    def search(self, words: Words) -> Matches:
        """Find the longest match of each template at every word position."""
        vocabulary = pa.array([word + b" " for word in self._symbols], pa.binary())
        symbols = (
            pc.index_in(words.as_arrow(), vocabulary).fill_null(_OTHER_WORD).to_numpy()
        )
        matches = [_run_automaton(edges, words, symbols) for edges in self._automata]
        starts, ends = np.concatenate([np.zeros((2, 0), np.int64), *matches], axis=1)
        rows = words.rows[starts]
        template_ids = np.repeat(
            np.arange(len(matches)), [runs.shape[1] for runs in matches]
        )
        return Matches(
            template_ids, rows, starts - words.bounds[rows], ends - words.bounds[rows]
        )


def _run_automaton(
    edges: list[list[tuple[int, int]]], words: Words, symbols: np.ndarray
) -> np.ndarray:
    """Simulate the NFA from all start positions at once. Each run is a column of (start index, next word index)."""
    first_symbols = [symbol for symbol, _ in edges[0]]
    can_start = (
        np.isin(symbols, first_symbols, kind="sort")
        if min(first_symbols, default=0) >= 0
        else np.ones(len(symbols), bool)
    )
    runs_by_state = defaultdict(list, {0: [np.tile(np.flatnonzero(can_start), (2, 1))]})
    for state, out_edges in enumerate(edges[:-1]):
        if state not in runs_by_state:
            continue
        runs = _merge_runs(runs_by_state.pop(state))
        active = runs[:, runs[1] < words.bounds[words.rows[runs[0]] + 1]]
        for symbol, target in out_edges:
            if symbol == _NOTHING:
                next_runs = runs
            else:
                next_runs = (
                    active
                    if symbol == _ANY_WORD
                    else active[:, symbols[active[1]] == symbol]
                ).copy()
                next_runs[1] += 1
            if next_runs.size:
                runs_by_state[target].append(next_runs)
    if not runs_by_state:
        return np.zeros((2, 0), np.int64)
    runs = _merge_runs(runs_by_state[len(edges) - 1])
    is_longest = np.diff(runs[0], append=-1) != 0
    return runs[:, is_longest & (runs[1] > runs[0])]


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    return (
        runs[0] if len(runs) == 1 else np.unique(np.concatenate(runs, axis=1), axis=1)
    )
