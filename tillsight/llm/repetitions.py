"""Periodic runs in texts: stretches in which the same few words come again and again.

The words of a text are appended one by one to a string whose suffixes are the paths of a suffix automaton's link tree.
Each node remembers where its strings ended last. Appending a word gives the whole path of the new state a new last
end, and a link-cut tree keeps the nodes of one last end together, so this ``access`` meets one piece of the path per
former end. A piece that ended q words ago and holds the suffix of length q shows that these q words stand twice in a
row. Such squares with one q at consecutive words make up a run.

In ordinary text almost no word can lie in a long run, since it was not used shortly before. Vectorised tests of these
distances leave only the stretches that may hold runs, and each of them gets an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import text_arrays

Run = tuple[int, int, int]


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states (state 0 is a null link, 1 the root), and each prefix's state."""
    links, longest, steps, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for at, word in enumerate(words, 1):
        state, new = last, len(links)
        links.append(1)
        longest.append(at)
        steps.append({})
        while state and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state:
            after = steps[state][word]
            if longest[after] > longest[state] + 1:
                copy = len(links)
                links.append(links[after])
                longest.append(longest[state] + 1)
                steps.append(steps[after].copy())
                while state and steps[state].get(word) == after:
                    steps[state][word] = copy
                    state = links[state]
                links[after] = after = copy
            links[new] = after
        prefixes.append(new)
        last = new
    return links, longest, prefixes


class LastEnds:
    """A link-cut tree over suffix links; every preferred path holds the nodes whose strings ended last at one place.

    A path is a splay tree ordered by depth, and its root keeps the path's last end (-1: none yet).
    """

    def __init__(self, links: list[int]):
        n = len(links)
        self.above = links[:]  # parent in the splay tree, or for its root the node that the path hangs on
        self.upper, self.lower = [0] * n, [0] * n  # children with the nodes nearer to and farther from the root
        self.end = [-1] * n

    def _lift(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        above, upper, lower, end = self.above, self.upper, self.lower, self.end
        y = above[x]
        while y and (upper[y] == x or lower[y] == x):
            z = above[y]
            if not z or (upper[z] != y and lower[z] != y):
                turns = (x,)
            else:
                turns = (y, x) if (upper[z] == y) == (upper[y] == x) else (x, x)
            for node in turns:
                parent = above[node]
                top = above[parent]
                if upper[parent] == node:
                    moved = upper[parent] = lower[node]
                    lower[node] = parent
                else:
                    moved = lower[parent] = upper[node]
                    upper[node] = parent
                if moved:
                    above[moved] = parent
                above[parent], above[node], end[node] = node, top, end[parent]
                if upper[top] == parent:
                    upper[top] = node
                elif lower[top] == parent:
                    lower[top] = node
            y = above[x]

    def access(self, node: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all strings on the path to ``node`` end at ``end``; yields each piece's former end and its lowest node."""
        below, x = 0, node
        while x:
            self._lift(x)
            yield self.end[x], x
            cut = self.lower[x]
            if cut:
                self.end[cut] = self.end[x]
            self.lower[x] = below
            below, x = x, self.above[x]
        self._lift(node)
        self.end[node] = end


def find_runs(words: list, least_length: int = 6, least_exponent: int = 4) -> list[Run]:
    """All runs (start, length, period) of a list of words, by start, then period.

    A run is a longest possible stretch with smallest period q and at least ``max(least_length, least_exponent * q)``
    words; ``least_exponent`` is 2 or more.
    """
    links, longest, prefixes = suffix_automaton(words)
    tree = LastEnds(links)
    open_squares: dict[int, list[int]] = {}  # period -> first and last word at which its squares end
    found = []

    def close(period: int) -> None:
        first, last = open_squares[period]
        length = last - first + 2 * period
        if length >= max(least_length, least_exponent * period):
            found.append((first - 2 * period + 1, length, period))

    def note(period: int, at: int) -> None:
        """A square of this period ends at a word: it continues the last ones, or starts anew."""
        squares = open_squares.setdefault(period, [at, at - 1])
        if squares[1] != at - 1:
            close(period)
            squares[0] = at
        squares[1] = at

    for at, state in enumerate(prefixes):
        period = most = 0
        for end, node in tree.access(state, at):
            # The piece below holds suffixes longer than this one's; the one of length ``period`` must be among them.
            if longest[node] < period <= most:
                note(period, at)
            period, most = (at - end if end >= 0 else 0), longest[node]
        if 0 < period <= most:
            note(period, at)
    for period in open_squares:
        close(period)
    return sorted(found, key=lambda run: (run[0], run[2]))


def possible_stretches(words: np.ndarray, ranges: np.ndarray, least_length: int, least_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each stretch that may hold runs; all runs of all texts lie within them.

    ``words`` are the hashes of all texts' words, ``ranges`` the texts' bounds in them. Every word of a run but the
    first q was used at most q words before, and there are at least ``(least_exponent - 1) * q`` of those. So a
    stretch is cut at each word that was not used lately enough for the stretch's length, until nothing changes.
    """
    owners = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    keys = text_arrays.mix(words + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    back = np.full(len(words), len(words) + 1, dtype=np.int64)
    same = keys[order[1:]] == keys[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    times = least_exponent - 1
    least = min(max(least_length - q, times * q) for q in range(1, least_length + 1))
    places = np.flatnonzero(back <= len(words))
    while True:
        starts = np.flatnonzero(np.append(True, (np.diff(places) > 1) | (np.diff(owners[places]) > 0))) if len(places) else places
        lengths = np.diff(np.append(starts, len(places)))
        room = np.repeat(lengths, lengths)
        keep = (room >= least) & (times * back[places] <= room)
        if keep.all():
            first, last = places[starts], places[starts] + lengths - 1
            return np.maximum(first - lengths // times, ranges[owners[first]]) if len(first) else first, last
        places = places[keep]


def text_runs(data: np.ndarray, bounds: np.ndarray, least_length: int, least_exponent: int) -> Iterator[tuple[list[bytes], list[Run]]]:
    """For each text its words and its runs."""
    hashes, ranges = text_arrays.word_hashes(data, bounds)
    firsts, lasts = possible_stretches(hashes, ranges, least_length, least_exponent)
    owned = np.searchsorted(lasts, ranges)
    for k in range(len(bounds) - 1):
        words = data[bounds[k] : bounds[k + 1]].tobytes().split()
        runs = set()
        for at in range(owned[k], owned[k + 1]):
            first, last = int(firsts[at] - ranges[k]), int(lasts[at] - ranges[k])
            for start, length, period in find_runs(words[first : last + 1], least_length, least_exponent):
                # One that begins before this stretch is the end of an earlier stretch's run.
                if start or not first or words[first - 1] != words[first - 1 + period]:
                    runs.add((first + start, length, period))
        yield words, sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept).tolist()]


def find_periodic_runs(
    documents: DataFrame, least_length: int = 6, least_exponent: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Periodic runs of every whole text: one row (id, runs, collapsed) per input row.

    A word is a run of characters other than space and the controls 0x09-0x0D; case matters. ``runs`` lists (start,
    length, period), counted in words from 0, by start, then period: longest possible stretches with smallest period q
    and at least ``max(least_length, least_exponent * q)`` words. ``collapsed`` has the text's words, joined by one
    blank, without those that a run holds after its first q. Null, empty and blank texts have no runs and collapse to
    the empty text. Rows with equal or null ids are kept as they are; other columns of the input are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_arrays.string_buffers(batch.column(1))
            for first, last in text_arrays.slices(bounds):
                runs, collapsed = [], []
                for words, found in text_runs(data, bounds[first : last + 1], least_length, least_exponent):
                    runs.append([dict(zip(("start", "length", "period"), each)) for each in found])
                    collapsed.append(b" ".join(without_repeats(words, found)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["id", "runs", "collapsed"],
                )

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(find, "id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
