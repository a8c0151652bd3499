"""Passages that say the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, and which no neighbouring word continues.  Runs are found by
recompression.  Blocks of one repeated symbol and pairs of neighbouring symbols are
replaced by new symbols in turn, until a text is a single one.  Equal passages get
equal symbols but for a few at their ends, so these levels tell in a few steps how far
a text agrees with itself from two places on.

For every period there is a grid of places three periods apart.  A run of four or
more periods covers one of them, and from there it extends as far as the text agrees
with itself one period on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches

#: The least length of a run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are searched together; a longer text is searched alone.
WORDS = 200_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass
class Level:
    """Symbols of a text, and the symbols of the next level that they make up:
    symbol ``i`` is part of ``part_of[i]``, and ``j`` starts at ``first[j]``."""

    names: np.ndarray
    part_of: np.ndarray
    first: np.ndarray
    blocks: bool


class Grammar:
    """The levels of a sequence of numbers.

    Numbers below ``edges`` occur once each and are never joined with others.  The
    sequence starts and ends with one, so texts between them stay apart.
    """

    def __init__(self, names: np.ndarray, edges: int) -> None:
        self.levels: list[Level] = []
        self.edges, self.free = edges, int(names.max()) + 1
        rng = np.random.default_rng(11)
        while ((names[1:] >= edges) & (names[:-1] >= edges)).any():
            names = self._compress(names, None)
            names = self._compress(names, rng.integers(1 << 62, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        self.top = names

    def _compress(self, names: np.ndarray, factor: np.uint64 | None) -> np.ndarray:
        """The next level's symbols: blocks of equal ones or, given a random factor,
        pairs of a left and a right one.  The factor says which symbols are which."""
        if factor is None:
            joined = names[1:] == names[:-1]
        else:
            right = (names.astype(np.uint64) * factor >> np.uint64(63)).astype(bool)
            inner = names >= self.edges
            joined = ~right[:-1] & right[1:] & inner[1:] & inner[:-1]
        starts = np.append(True, ~joined)
        first = np.append(np.flatnonzero(starts), len(names))
        above = names[first[:-1]].copy()
        sizes = np.diff(first)
        made = np.flatnonzero(sizes > 1)
        second = sizes[made] if factor is None else names[first[made] + 1]
        rules, rule = np.unique(above[made] << 32 | second, return_inverse=True)
        above[made] = self.free + rule
        self.free += len(rules)
        self.levels.append(Level(names, np.cumsum(starts) - 1, first, factor is None))
        return above

    def agree(self, one: np.ndarray, two: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from each two different places on, to the right
        (``step`` 1) or to the left (-1).

        Going up, what is equal is passed by whole symbols of the next level; once
        they differ, their parts say where, level by level down.
        """
        p, q = one.copy(), two.copy()
        differ = []
        going = np.arange(len(p))
        for level in self.levels:
            same = level.names[p[going]] == level.names[q[going]]
            stopped, going = going[~same], going[same]
            a, b = level.part_of[p[going]], level.part_of[q[going]]
            left_a, left_b = self._left(level, p[going], a, step), self._left(level, q[going], b, step)
            whole = self._at_edge(level, p[going], a, step) & self._at_edge(level, q[going], b, step)
            passed = np.where(whole, 0, np.minimum(left_a, left_b)) * step
            p[going] += passed
            q[going] += passed
            up = whole | (left_a == left_b)
            differ.append(np.append(stopped, going[~up]))
            going = going[up]
            p[going], q[going] = level.part_of[p[going]], level.part_of[q[going]]
        for level, stopped in zip(reversed(self.levels), reversed(differ), strict=True):
            a, b = p[going], q[going]
            at = (level.first[a], level.first[b]) if step > 0 else (level.first[a + 1] - 1, level.first[b + 1] - 1)
            passed = np.minimum(self._left(level, at[0], a, step), self._left(level, at[1], b, step))
            passed = np.where(level.names[at[0]] == level.names[at[1]], passed, 0) * step
            p[going], q[going] = at[0] + passed, at[1] + passed
            going = np.append(going, stopped)
        return (p - one) * step

    @staticmethod
    def _left(level: Level, place: np.ndarray, whole: np.ndarray, step: int) -> np.ndarray | int:
        """Equal symbols from a place to the end of the symbol that they are part of."""
        if not level.blocks:
            return np.ones_like(place)
        return level.first[whole + 1] - place if step > 0 else place - level.first[whole] + 1

    @staticmethod
    def _at_edge(level: Level, place: np.ndarray, whole: np.ndarray, step: int) -> np.ndarray:
        return place == (level.first[whole] if step > 0 else level.first[whole + 1] - 1)


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """All runs of texts given as numbers: rows of text, start, length and period,
    in this order, with the smallest period where several fit."""
    sizes = np.array([len(t) for t in texts], np.int64)
    edges = len(texts) + 1
    begins = np.append(0, np.cumsum(sizes + 1)) + 1  # behind each text's edge
    names = np.empty(begins[-1], np.int64)
    names[begins - 1] = np.arange(edges)
    for begin, text in zip(begins, texts, strict=False):
        names[begin:begin + len(text)] = text + edges
    hits = [(np.zeros(0, np.int64),) * 2]
    for period in range(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1):
        grid = np.flatnonzero(names[:-period:3 * period] == names[period::3 * period])
        if len(grid):
            hits.append((grid * 3 * period, np.full(len(grid), period)))
    place, period = map(np.concatenate, zip(*hits, strict=True))
    if not len(place):
        return np.zeros((0, 4), np.int64)
    grammar = Grammar(names, edges)
    start = place - grammar.agree(place, place + period, -1) + 1
    length = place + period + grammar.agree(place, place + period, 1) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    text = np.searchsorted(begins, start[order], "right") - 1
    return np.column_stack([text, start[order] - begins[text], length[order], period[order]])


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """The runs of texts given as words, and their words without what runs repeat."""
    numbers = np.split(pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64),
                       np.cumsum([len(t) for t in texts])[:-1])
    runs = find_runs(numbers)
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for number, words in enumerate(texts):
        own = runs[ends[number]:ends[number + 1], 1:].tolist()
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield [dict(zip(("start", "length", "period"), run, strict=True)) for run in own], b" ".join(words).decode()


def with_runs(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with the struct ``into`` of ``runs``, every run's ``start``,
    ``length`` and ``period`` in words, and ``collapsed``: the text's words, joined
    by single spaces, of which each run keeps only its first period.

    Words are set apart by ASCII white space.  Null and empty texts have no runs and
    an empty ``collapsed``.  Runs may overlap; repeated rows are treated alike.  A
    column named ``into`` is replaced, and other columns stay as they are.
    """
    short_batches(docs.sparkSession)

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(batch: pd.Series) -> pd.DataFrame:
        rows, waiting, size = [], [], 0
        for value in batch:
            waiting.append((value or "").encode().split())
            size += len(waiting[-1])
            if size >= WORDS:
                rows += _searched(waiting)
                waiting, size = [], 0
        rows += _searched(waiting) if waiting else []
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(into, search(text))
