"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from galleria.llm.periodic_runs import Grammar, find_runs, periodic_runs


def plain_runs(words):
    """(start, length, period) of all runs."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place + period - start >= max(6, 4 * period):
                found.setdefault((start, place + period), period)
            place += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def drawn_text(draw):
    """Few or many different words, with stretches that repeat."""
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.choice([0, 1, 5, 30, 150, 400]))]
    for _ in range(draw.randint(0, 3) if words else 0):
        start, end = sorted(draw.randrange(len(words) + 1) for _ in range(2))
        period = draw.randint(1, 1 + (end - start) // 3)
        words[start:end] = [words[start + k % period] for k in range(end - start)]
    return words


def test_any_two_words_in_turn_are_one_run():
    for other in [1601, *range(1, 500)]:
        found = find_runs([np.array([0, other] * 10)])
        assert [x.tolist() for x in found] == [[0], [0], [20], [2]]


def test_runs_equal_a_search_through_all_periods():
    draw = random.Random(1)
    for _ in range(300):
        parts = [drawn_text(draw) for _ in range(draw.randint(0, 6))]
        found = [[] for _ in parts]
        for text, *run in zip(*find_runs([np.array(part, np.int64) for part in parts])):
            found[text].append(tuple(map(int, run)))
        assert found == [plain_runs(part) for part in parts]


def test_extensions_of_any_two_places():
    draw = random.Random(2)
    for _ in range(50):
        words = drawn_text(draw) + [7]
        grammar = Grammar(np.array([-1, *words, -2]))
        pairs = np.array([draw.sample(range(len(words) + 1), 2) for _ in range(40)]) + 1
        for (a, b), after, before in zip(pairs.tolist(), grammar.after(*pairs.T), grammar.before(*pairs.T)):
            text = [-1, *words, -2]
            ahead = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            behind = next(k for k in range(len(text)) if text[a - 1 - k] != text[b - 1 - k])
            assert (after, before) == (ahead, behind)


def test_runs_collapse_to_one_period(spark):
    rows = [(1, "so it goes\n" * 5 + "on and on", "x"), (1, "so it goes\n" * 5 + "on and on", "x"), (2, None, "x"), (3, " \t ", "x"), (None, "a b a b a B", "x"), (4, "ha " * 100_000, "x"), (5, "é\u00a0é " * 6 + "é", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("a.b", F.lit(1))
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(table).collect()}
    assert found == {
        1: ([(0, 15, 3)], "so it goes on and on"), 2: ([], ""), 3: ([], ""), None: ([], "a b a b a B"), 4: ([(0, 100_000, 1)], "ha"), 5: ([(0, 6, 1)], "é\u00a0é é"),
    }
    assert periodic_runs(table).count() == len(rows) and periodic_runs(table).columns == ["doc_id", "a.b", "runs", "collapsed"]
    assert periodic_runs(table.limit(0)).count() == 0
