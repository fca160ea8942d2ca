"""Find passages that repeat themselves over and over, and cut them to one repetition.

A run is a stretch of consecutive words with a smallest period, which no neighbouring word
extends. For finding them, words are appended one by one to a text whose suffix automaton
is known. In the automaton's tree of suffix links, the path from the root to the state of
the text so far holds all its endings, and each state has the place where its words
occurred last. Appending a word recolours that path. Before, it falls into segments with
one last place each; link-cut trees keep every segment as one splay tree, so all
recolouring together takes O(n log n) steps. If the longest ending of a segment reaches
back to its last place, the two form a square, and the square grows into a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 6
REPEATS = 4
"""Runs have at least so many words, and at least so many repetitions."""


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each start of the text."""
    follows: list[dict[int, int]] = [{}]
    link, length, states = [-1], [0], []
    last = 0
    for word in words:
        state = len(length)
        follows.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in follows[at]:
            follows[at][word] = state
            at = link[at]
        if at >= 0:
            known = follows[at][word]
            if length[known] == length[at] + 1:
                link[state] = known
            else:
                part = len(length)
                follows.append(follows[known].copy())
                length.append(length[at] + 1)
                link.append(link[known])
                while at >= 0 and follows[at].get(word) == known:
                    follows[at][word] = part
                    at = link[at]
                link[known] = link[state] = part
        states.append(state)
        last = state
    return link, length, states


class LastPlaces:
    """The tree of suffix links, cut into paths whose states have one last place each.

    Each path is a splay tree ordered by depth; the parent of its root is the state that
    the path hangs from. ``place`` is right for roots only.
    """

    def __init__(self, link: list[int]):
        self.parent = list(link)
        self.upper, self.lower = [-1] * len(link), [-1] * len(link)
        self.place = [-1] * len(link)

    def _splay(self, node: int) -> None:
        """Make ``node`` the root of its path's tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            above = parent[node]
            if above < 0 or (upper[above] != node and lower[above] != node):
                return
            top = parent[above]
            if top >= 0 and (upper[top] == above or lower[top] == above):
                self._rotate(above if (upper[top] == above) == (upper[above] == node) else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        above = parent[node]
        top = parent[above]
        if top >= 0 and upper[top] == above:
            upper[top] = node
        elif top >= 0 and lower[top] == above:
            lower[top] = node
        else:
            self.place[node] = self.place[above]
        if upper[above] == node:
            moved = upper[above] = lower[node]
            lower[node] = above
        else:
            moved = lower[above] = upper[node]
            upper[node] = above
        if moved >= 0:
            parent[moved] = above
        parent[above], parent[node] = node, top

    def recolour(self, state: int, place: int) -> list[tuple[int, int]]:
        """Give the path from ``state`` to the root a new last place.

        Returns (deepest state, last place) of each segment before.
        """
        segments, below, node = [], -1, state
        while node >= 0:
            self._splay(node)
            old = self.place[node]
            if old >= 0:
                segments.append((node, old))
            deeper = self.lower[node]
            if deeper >= 0:
                self.place[deeper] = old  # cut off; it keeps its place
            self.lower[node] = below
            below, node = node, self.parent[node]
        self._splay(state)
        self.place[state] = place
        return segments


def runs_in(words: list[int], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``."""
    link, length, states = suffix_automaton(words)
    places = LastPlaces(link)
    known_until: dict[int, int] = {}
    found = []
    for end, state in enumerate(states):
        for deepest, place in places.recolour(state, end):
            period = end - place
            if length[deepest] < period or known_until.get(period, -1) >= end:
                continue
            first, last = end - 2 * period + 1, end
            while first > 0 and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            known_until[period] = last
            if last - first + 1 >= max(shortest, repeats * period):
                found.append((first, last - first + 1, period))
    return found


def repeated_stretches(words: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """The stretches that a run can lie in, as (start, end).

    In a run, any few consecutive words recur one period earlier or later within the run.
    With few enough words that holds for all of its places, whatever the period. So words
    that are nowhere repeated with their neighbours part the text.
    """
    size = max(1, min(max(shortest, repeats * period) - 2 * period + 1 for period in range(1, shortest + 1)))
    if len(words) < max(shortest, size):
        return []
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[k:len(keys) + k].astype(np.uint64) + np.uint64(1)
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    recurs = np.zeros(len(keys) + 2, np.int8)
    recurs[order[1:][equal] + 1] = 1
    recurs[order[:-1][equal] + 1] = 1
    edges = np.flatnonzero(np.diff(recurs))
    starts, ends = edges[::2], edges[1::2] + size - 1
    enough = ends - starts >= shortest
    return list(zip(starts[enough].tolist(), ends[enough].tolist(), strict=True))


def find_runs(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text's words, by start, then period."""
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    runs = []
    for start, end in repeated_stretches(coded, shortest, repeats):
        runs += [(start + first, length, period)
                 for first, length, period in runs_in(coded[start:end].tolist(), shortest, repeats)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only those of its first period."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist())


def periodic_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """Runs of a text column and the text without their repetitions.

    A struct: ``runs``, array of (start, length, period) in words, by start, then period;
    ``collapsed``, the remaining words joined by single spaces. Words are separated by ASCII
    white space and compared as they are. Null and empty texts have no runs and collapse to
    an empty text; equal texts give equal results.
    """
    def run(column: pa.Array) -> pa.Array:
        ends, found, collapsed = [0], [], []
        for value in column:
            words = (value.as_py() or "").encode("utf-8").split()
            runs = find_runs(words, shortest, repeats)
            found += runs
            ends.append(len(found))
            collapsed.append(collapse(words, runs).decode("utf-8"))
        numbers = np.array(found, np.int64).reshape(-1, 3)
        entries = pa.StructArray.from_arrays([pa.array(numbers[:, k]) for k in range(3)], names=["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
                                           pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    kind = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    return F.arrow_udf(run, kind).asNondeterministic()(text)
