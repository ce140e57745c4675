"""Periodic runs of words: stretches that repeat a passage several times in a row.

The words of many texts form one sequence, from which a run-length grammar is made
by recompression: blocks of one symbol and then pairs of symbols get names of their
own, in turn, until each text is a handful of symbols.  Equal passages get equal
names except at their ends, so the number of words that two places have in common
follows from a few comparisons per level of the grammar.

A run of period q that repeats at least four times covers a multiple of 3q and the
place q behind it.  These places, about n log n in a text of n words, are all that
is looked at: the common extensions to both sides of such a pair are the run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galleria.llm.batches import slices, texts
from galleria.llm.words import mixed

#: Times that a passage stands in a row at least, and words of the shortest run.
REPEATS = 4
SHORTEST = 6
#: Bytes of text behind one grammar; a longer text has one of its own.
GRAMMAR_BYTES = 2 << 20
#: Pairs of places that are compared at a time.
PLACES = 1 << 18
#: Symbols per text at which the grammar ends.
_FEW = 8


@dataclass
class Level:
    """Symbols of the grammar at one height, and what the next height makes of them.

    ``bounds`` are the places between which a symbol of the next height lies, and
    ``above`` is for each place the last bound up to it.  Such a symbol is a block
    of equal symbols (``blocks``), or one or two symbols.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    blocks: bool

    def __post_init__(self):
        self.is_bound = np.zeros(len(self.symbols) + 1, bool)
        self.is_bound[self.bounds] = True
        self.above = np.cumsum(self.is_bound) - 1

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.symbols) - self.bounds[::-1], self.blocks)

    def agreeing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that agree from ``a`` and ``b`` on, up to the next bound of either."""
        same = self.symbols[a] == self.symbols[b]
        if not self.blocks:
            return same.astype(np.int64)
        return same * np.minimum(self.bounds[self.above[a] + 1] - a, self.bounds[self.above[b] + 1] - b)


class Grammar:
    """Common extensions of places in a sequence that begins and ends with a separator.

    A separator is a negative symbol that occurs once; extensions end there.
    """

    def __init__(self, symbols: np.ndarray):
        self.length, self.levels = len(symbols), []
        fresh, blocks = int(symbols.max(initial=0)) + 1, True
        while np.diff(np.flatnonzero(symbols < 0)).max(initial=0) > _FEW:
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                # Half of the symbols may begin a pair and the others may end one, drawn anew
                # for every level: two symbols that never part would keep the levels growing.
                drawn = mixed(mixed(symbols.astype(np.uint64)) + np.uint64(len(self.levels) * 0x9E3779B97F4A7C1 % 2**64))
                first = drawn >> np.uint64(40) & np.uint64(1) == 1
                joined = first[:-1] & ~first[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            bounds = np.flatnonzero(np.concatenate(([True], ~joined, [True])))
            self.levels.append(Level(symbols, bounds, blocks))
            starts, sizes = bounds[:-1], np.diff(bounds)
            several = np.flatnonzero(sizes > 1)
            names = symbols[starts]
            codes, found = pd.factorize(names[several] << 32 | (sizes[several] if blocks else symbols[starts[several] + 1]))
            names[several] = fresh + codes
            fresh += len(found)
            symbols, blocks = names, not blocks
        self.levels.append(Level(symbols, np.arange(len(symbols) + 1), False))
        self._mirror = [level.mirrored() for level in self.levels]

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from the places ``a`` and ``b`` on."""
        return _extensions(self.levels, a, b)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols that end just before the places ``a`` and ``b``."""
        return _extensions(self._mirror, self.length - a, self.length - b)


def _extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Climbs while both places lie between symbols of the next level, then descends to where the texts part."""
    p, q = a.copy(), b.copy()
    going, parted = np.arange(len(a)), []
    for level in levels[:-1]:
        x, y = p[going], q[going]
        inside = np.flatnonzero(~(level.is_bound[x] & level.is_bound[y]))
        steps = level.agreeing(x[inside], y[inside])
        x[inside] += steps
        y[inside] += steps
        higher = level.is_bound[x] & level.is_bound[y]
        p[going], q[going] = np.where(higher, level.above[x], x), np.where(higher, level.above[y], y)
        parted.append(going[~higher])
        going = going[higher]
    top, ended = levels[-1].symbols, going
    while len(going):
        going = going[top[p[going]] == top[q[going]]]
        p[going] += 1
        q[going] += 1
    for level, others in zip(levels[-2::-1], parted[::-1]):
        x, y = level.bounds[p[ended]], level.bounds[q[ended]]
        steps = level.agreeing(x, y)
        p[ended], q[ended] = x + steps, y + steps
        ended = np.concatenate((ended, others))
    return p - a


def _pairs(words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All multiples of 3q and their periods q in a text, some ``PLACES`` at a time."""
    periods = np.arange(1, words // REPEATS + 1)
    step = REPEATS - 1
    counts = (words - 1 - periods) // (step * periods) + 1
    for some in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(np.cumsum(counts) // PLACES)) + 1):
        period = np.repeat(periods[some], counts[some])
        number = np.arange(len(period)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])
        yield number * step * period, period


def find_runs(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of all runs, in this order, in texts given as word numbers.

    A run has its smallest period, ``REPEATS`` times that length or more, at least
    ``SHORTEST`` words, and no neighbour that continues it.
    """
    sizes = np.array([len(part) for part in parts], np.int64)
    offsets = np.cumsum(sizes + 1) - sizes
    symbols = np.full(int(sizes.sum()) + len(parts) + 1, -1, np.int64)
    separators = np.concatenate(([0], offsets + sizes))
    for offset, part in zip(offsets, parts):
        symbols[offset : offset + len(part)] = part
    symbols[separators] = -1 - np.arange(len(separators))
    grammar = Grammar(symbols)
    found, waiting, number = [np.zeros((0, 3), np.int64)], [], 0

    def extend() -> None:
        if waiting:
            places, periods = (np.concatenate(x) for x in zip(*waiting))
            starts = places - grammar.before(places, places + periods)
            ends = places + periods + grammar.after(places, places + periods)
            runs = np.stack((starts, ends, periods), axis=1)[ends - starts >= np.maximum(SHORTEST, REPEATS * periods)]
            found.append(_smallest_periods(runs))
            waiting.clear()

    for offset, size in zip(offsets, sizes):
        for places, periods in _pairs(int(size)):
            equal = np.flatnonzero(symbols[offset + places] == symbols[offset + places + periods])
            waiting.append((offset + places[equal], periods[equal]))
            number += len(equal)
            if number > PLACES:
                extend()
                number = 0
    extend()
    starts, ends, periods = _smallest_periods(np.concatenate(found)).T
    text = np.searchsorted(offsets, starts, side="right") - 1
    order = np.lexsort((periods, starts))
    return text[order], (starts - offsets[text])[order], (ends - starts)[order], periods[order]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each start and end: a multiple of a run's period gives the same stretch."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]]


def _collapsed(words: list[bytes], starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> str:
    """The words that no run holds behind its first period."""
    if len(starts):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, starts + periods, 1)
        np.add.at(depth, starts + lengths, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame, *, text_column: str = "text", runs_column: str = "runs", collapsed_column: str = "collapsed") -> DataFrame:
    """Finds in every text the passages that repeat four times or more in a row, and collapses them.

    Words are separated by spaces, tabs and line breaks, and compared exactly.
    Returns the documents without their text column, and with two columns that
    replace any of these names: ``runs``, an array of ``start`` (word number from 0),
    ``length`` and ``period`` in words, by start and then period; and ``collapsed``,
    the text with one period left of each run and single spaces between words.

    A run has its smallest period, at least six words, and cannot be continued to
    either side.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows are treated alike.  Rows do not move between tasks.
    """
    others = [name for name in documents.columns if name not in (text_column, runs_column, collapsed_column)]
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in others]).alias("others") if others else F.lit(0).alias("others"), F.col(f"`{text_column}`").alias("text"))

    def find(batches):
        for batch in slices(batches, "text", GRAMMAR_BYTES):
            numbers = defaultdict(count().__next__)
            words = [text.encode().split() for text in texts(batch, "text")]
            text, *runs = find_runs([np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)) for part in words])
            ends = np.searchsorted(text, np.arange(len(words) + 1))
            collapsed = [_collapsed(part, *(x[a:b] for x in runs)) for part, a, b in zip(words, ends, ends[1:])]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
            yield pa.record_batch([batch.column("others"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())], ["others", "runs", "collapsed"])

    result = T.StructType([rows.schema["others"], *T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")])
    found = rows.mapInArrow(find, result)
    return found.select(*[F.col("others")[name].alias(name) for name in others], F.col("runs").alias(runs_column), F.col("collapsed").alias(collapsed_column))
