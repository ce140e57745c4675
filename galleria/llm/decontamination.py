"""Finds test items of benchmarks inside training documents."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.llm.tables import stored
from galleria.llm.words import runs, word_hashes

#: Words of half a passage.  Passages overlap by half, so a test item's unit of this size lies within one.
HALF = 32
#: Units per block of an inverted list.
BLOCK = 8
#: Share of a unit's own BM25 score that a passage must reach.
THRESHOLD = 0.6
#: Share of the word runs of a question or an answer that must occur in the document.
OVERLAP = 0.6
RUN = 5
#: A question or an answer also counts as contained if so many of its words occur in a row, however long it is.
QUOTED = 50
#: Cells of the table of passages and blocks that is filled at a time.
CELLS = 1 << 20
#: Bytes of test items in one index; more items make more indexes, which every document is held against.
INDEX_BYTES = 16 << 20


def cut_units(question: str | None, answer: str | None) -> list[np.ndarray]:
    """The words of an item in parts of at most ``HALF``."""
    words = word_hashes(" ".join(filter(None, (question, answer))))
    return np.array_split(words, -(-len(words) // HALF)) if len(words) else []


@dataclass
class Statistics:
    """What scores depend on besides the item itself: number and mean length of all units, and in how many each term occurs."""

    units: int
    mean_length: float
    terms: np.ndarray
    found: np.ndarray

    @classmethod
    def of(cls, units: list[np.ndarray]) -> Statistics:
        terms, found = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, units)]), return_counts=True)
        return cls(len(units), sum(map(len, units)) / max(1, len(units)), terms, found)


@dataclass
class Posting:
    """A term's units in ascending order with their impacts, and the highest impact overall and by block."""

    units: list[int]
    impacts: list[float]
    highest: float
    by_block: dict[int, float]


class BenchmarkIndex:
    """BM25 inverted index over test items cut into units of at most ``HALF`` words.

    An impact is a term's share in the score that the unit gives itself, so a
    passage with all of a unit's terms scores 1.  Without ``statistics``, the items
    are taken for all there are.  The size is in proportion to the items.
    """

    def __init__(self, items: Iterable[tuple[object, str, str | None]], statistics: Statistics | None = None, k1: float = 1.2, b: float = 0.75):
        self.items, self.parts, self.unit_item, units = [], [], [], []
        for item, question, answer in items:
            found = cut_units(question, answer)
            if found:
                self.unit_item += [len(self.items)] * len(found)
                units += found
                self.items.append(item)
                self.parts.append([_run_set(text) for text in (question, answer)])
        known = statistics or Statistics.of(units)
        rarity = np.log1p((known.units - known.found + 0.5) / (known.found + 0.5))
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *units]))
        lists: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for unit, words in enumerate(units):
            terms, counts = np.unique(words, return_counts=True)
            weights = rarity[np.searchsorted(known.terms, terms)] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * len(words) / known.mean_length))
            for term, impact in zip(np.searchsorted(self.terms, terms).tolist(), (weights / weights.sum()).tolist()):
                lists[term].append((unit, impact))
        self.postings = {}
        for term, entries in sorted(lists.items()):
            by_block: dict[int, float] = {}
            for unit, impact in entries:
                by_block[unit // BLOCK] = max(by_block.get(unit // BLOCK, 0.0), impact)
            self.postings[term] = Posting([u for u, _ in entries], [i for _, i in entries], max(by_block.values()), by_block)
        # The block maxima of all lists in a row, for many passages at once.
        maxima = [posting.by_block for posting in self.postings.values()]
        self.highest = np.array([posting.highest for posting in self.postings.values()])
        self.begins = np.concatenate(([0], np.cumsum([len(found) for found in maxima], dtype=np.int64)))
        self.blocks = np.array([block for found in maxima for block in found], np.int64)
        self.maxima = np.array([impact for found in maxima for impact in found.values()])

    def leaks(self, text: str) -> list[tuple[object, float, float, float | None]]:
        """Items found in a document: (item, best score, overlap of the question, overlap of the answer)."""
        words = word_hashes(text)
        if not len(words) or not self.items:
            return []
        best: dict[int, float] = defaultdict(float)
        for terms in self.passages(words):
            for unit, score in self.search(terms):
                best[self.unit_item[unit]] = max(best[self.unit_item[unit]], score)
        found = []
        for item, score in sorted(best.items()):
            question, answer = (None if part is None else _contained(part, words) for part in self.parts[item])
            if all(share is None or share >= OVERLAP or _quoted(part, words) for part, share in zip(self.parts[item], (question, answer))):
                found.append((self.items[item], score, question, answer))
        return found

    def passages(self, words: np.ndarray) -> list[list[int]]:
        """The terms of each passage that can reach the threshold in some block.

        Passages whose terms' highest impacts don't add up to the threshold are passed
        over; for the others, the highest impacts in each block are added up.
        """
        places = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        halves = np.arange(len(words)) // HALF
        known = self.terms[places] == words
        distinct = np.unique(halves[known] * len(self.terms) + places[known])
        half, term = distinct // len(self.terms), distinct % len(self.terms)
        count = int(halves[-1]) + 1
        starts = np.searchsorted(half, np.arange(count + 1))
        width, least = len(self.unit_item) // BLOCK + 1, THRESHOLD - 1e-6
        bounds = np.append(np.bincount(half, self.highest[term], count), 0.0)
        possible, found = np.flatnonzero(bounds[:-1] + bounds[1:] >= least), []
        for some in np.array_split(possible, len(possible) * width // CELLS + 1):
            if len(some):
                # A passage is a half and the next one.
                own = np.unique(np.concatenate((some, np.minimum(some + 1, count - 1))))
                terms = np.concatenate([term[starts[k] : starts[k + 1]] for k in own])
                row = np.repeat(np.arange(len(own)), starts[own + 1] - starts[own])
                sizes = self.begins[terms + 1] - self.begins[terms]
                entries = np.arange(sizes.sum()) + np.repeat(self.begins[terms] - np.cumsum(sizes) + sizes, sizes)
                sums = np.bincount(np.repeat(row, sizes) * width + self.blocks[entries], self.maxima[entries], len(own) * width).reshape(len(own), width)
                at = np.searchsorted(own, some)
                after = np.where((some + 1 < count)[:, None], sums[np.minimum(at + 1, len(own) - 1)], 0.0)
                found += some[(sums[at] + after).max(axis=1) >= least].tolist()
        return [np.unique(term[starts[k] : starts[min(k + 2, count)]]).tolist() for k in found]

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All units that score ``THRESHOLD`` or more for a passage, by block-max WAND.

        The lists stand at their next unit.  In order of these units, the first
        list at which the highest impacts add up to the threshold gives the next
        candidate.  If the block maxima there stay below it, the block is passed
        over; otherwise the candidate is scored once all lists have reached it.
        """
        lists = [[self.postings[term].units[0], 0, self.postings[term]] for term in terms]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0])
            total, pivot = 0.0, None
            for cursor in lists:
                total += cursor[2].highest
                if total >= THRESHOLD:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            block = pivot // BLOCK
            ahead = [cursor for cursor in lists if cursor[0] <= pivot]
            if sum(cursor[2].by_block.get(block, 0.0) for cursor in ahead) < THRESHOLD:
                after = [cursor[0] for cursor in lists if cursor[0] > pivot]
                target = min([(block + 1) * BLOCK, *after])
            elif lists[0][0] == pivot:
                score = sum(cursor[2].impacts[cursor[1]] for cursor in ahead)
                if score >= THRESHOLD:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in ahead:
                units = cursor[2].units
                cursor[1] = bisect_left(units, target, cursor[1])
                cursor[0] = units[cursor[1]] if cursor[1] < len(units) else None
            lists = [cursor for cursor in lists if cursor[0] is not None]
        return found


def _run_set(text: str | None) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Length and distinct hashes of a text's word runs, and its possible long quotations; None without words."""
    words = word_hashes(text or "")
    return (min(RUN, len(words)), np.unique(runs(words, RUN)), runs(words, QUOTED) if len(words) >= QUOTED else words[:0]) if len(words) else None


def _contained(part: tuple[int, np.ndarray, np.ndarray], words: np.ndarray) -> float:
    length, wanted, _ = part
    return float(np.isin(wanted, runs(words, length)).mean()) if len(words) >= length else 0.0


def _quoted(part: tuple[int, np.ndarray, np.ndarray], words: np.ndarray) -> bool:
    """Whether ``QUOTED`` words of the part occur in a row."""
    return len(part[2]) > 0 and len(words) >= QUOTED and bool(np.isin(part[2], runs(words, QUOTED)).any())


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    result_column: str = "leaks",
) -> DataFrame:
    """Adds ``result_column``: the test items that a document contains.

    Every passage of every document queries a BM25 index of the test items.  Items
    above the threshold count if most word runs of the question, and of the answer
    where there is one, occur in the document; ``QUOTED`` words of it in a row are
    enough.  Each entry has ``item``, ``score``
    (share of the best unit's own score), ``question_overlap`` and
    ``answer_overlap`` (null without an answer); equal items with different ids
    are all listed.

    Case and white space do not matter.  Documents and items without words have no
    leaks; a null item id is kept.  A column of that name is replaced.  The
    indexes are broadcast; each holds at most about ``INDEX_BYTES`` of items, and all
    use the statistics of the whole benchmark.
    """
    spark = documents.sparkSession
    answer = F.col(f"`{answer_column}`") if answer_column else F.lit(None).cast("string")
    items = benchmark.select(F.col(f"`{item_column}`").cast("long").alias("item"), F.col(f"`{question_column}`").alias("question"), answer.alias("answer"))
    size = items.select(F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    count = size // INDEX_BYTES + 1
    part = F.pmod(F.xxhash64("question", "answer"), F.lit(count))
    units = stored(_units(items.withColumn("part", part)), "benchmark-units")
    found = stored(units.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("found")), "benchmark-terms")
    total, length = units.select(F.count(F.lit(1)), F.avg(F.size("words"))).first()

    def leaks(block: int) -> Column:
        own = units.where(F.col("part") == block).select(F.explode("words").alias("term")).distinct()
        terms, counts = (np.array(column, np.int64) for column in zip(*found.join(own, "term").collect() or [(0, 0)]))
        order = np.argsort(terms.view(np.uint64))
        statistics = Statistics(total, length or 1.0, terms.view(np.uint64)[order], counts[order])
        index = spark.sparkContext.broadcast(BenchmarkIndex(map(tuple, items.where(part == block).orderBy("item").collect()), statistics))

        @F.pandas_udf("array<struct<item: long, score: double, question_overlap: double, answer_overlap: double>>")
        def search(column: pd.Series) -> pd.Series:
            names = ["item", "score", "question_overlap", "answer_overlap"]
            return pd.Series([[dict(zip(names, leak)) for leak in index.value.leaks(text or "")] for text in column], dtype=object)

        return search(F.col(f"`{text_column}`"))

    return documents.withColumn(result_column, F.concat(*map(leaks, range(count))))


def _units(items: DataFrame) -> DataFrame:
    """``part`` and ``words`` (hashes) of every unit of the items."""

    def cut(batches):
        for batch in batches:
            rows = batch.to_pylist()
            units = [(row["part"], words.view(np.int64)) for row in rows for words in cut_units(row["question"], row["answer"])]
            yield pa.record_batch([pa.array([part for part, _ in units], pa.int64()), pa.array([words for _, words in units], pa.list_(pa.int64()))], ["part", "words"])

    return items.select(F.col("part").cast("long").alias("part"), "question", "answer").mapInArrow(cut, "part long, words array<long>")
