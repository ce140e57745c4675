"""Operators against brute-force Python versions on random small inputs.

Inputs are random rows with nulls, exact copies and repeated keys.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from galleria.operators import grouping
from galleria.operators.cleaning import copies_after_first, copy_counts, drop_copy_at, keep_first
from galleria.operators.multiplicity import explode_range, repeat_rows
from galleria.operators.ranking import attach_ranks, both_ends, top_k
from galleria.plans.cleanup import price_pairs, work_ids
from galleria.plans.museums import orphan_references
from tests.builders import catalogue

SCHEMA = "k bigint, a string, b bigint"


def random_rows(seed: int, n: int = 60):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        row = (rng.choice([1, 2, 3, None]), rng.choice(["x", "y", "Y", " x", None]), rng.choice([1, 2, None]))
        rows.extend([row] * rng.choice([1, 1, 2, 3]))
    rng.shuffle(rows)
    return rows


def _order(row):
    a, b = row[1], row[2]
    return ((a is None), a or "", (b is None), b or 0)


def groups(rows):
    out = defaultdict(list)
    for r in rows:
        out[r[0]].append(r)
    for g in out.values():
        g.sort(key=_order)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_keep_first_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    got = Counter(map(tuple, keep_first(spark.createDataFrame(rows, SCHEMA), ["k"], ["a", "b"]).collect()))
    want = Counter(g[0] for g in groups(rows).values())
    assert got == want


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("position", [1, 2, 3])
def test_drop_copy_at_matches_brute_force(spark, seed, position):
    rows = random_rows(seed)
    got = Counter(map(tuple, drop_copy_at(spark.createDataFrame(rows, SCHEMA), ["k"], position, ["a", "b"]).collect()))
    want = Counter()
    for g in groups(rows).values():
        want.update(r for i, r in enumerate(g, start=1) if i != position)
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_copies_after_first_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    got = Counter(map(tuple, copies_after_first(spark.createDataFrame(rows, SCHEMA), ["k"], ["a", "b"]).collect()))
    want = Counter()
    for g in groups(rows).values():
        want.update(g[1:])
    assert got == want


def test_explode_range_splits_heavy_rows(spark):
    df = spark.createDataFrame([("a", 1, 1), ("b", 2, 4), ("c", 5, 14), ("d", 3, 2), ("e", None, 3)], "n string, lo bigint, hi bigint")
    got = Counter((r.n, r.i) for r in explode_range(df, F.col("lo"), F.col("hi"), "i", piece=3).collect())
    want = Counter([("a", 1)] + [("b", i) for i in range(2, 5)] + [("c", i) for i in range(5, 15)])
    assert got == want


def test_repeat_rows_keeps_exact_multiplicity(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 3)], "n string, c bigint")
    got = Counter(r.n for r in repeat_rows(df, "c").collect())
    assert got == Counter({"a": 7, "b": 1, "d": 3})
    from galleria.operators import multiplicity

    small = Counter(r.n for r in multiplicity.explode_range(df, F.lit(1), F.col("c"), "i", piece=2).drop("i", "c").collect())
    assert small == got


@pytest.mark.parametrize("seed", range(3))
def test_ranks_match_brute_force(spark, seed):
    rng = random.Random(seed)
    data = [(f"g{i}", rng.choice(["p", "q", None]), rng.randint(1, 6)) for i in range(40)]
    df = spark.createDataFrame(data, "g string, part string, cnt bigint")
    got = {r.g: (r.rnk, r.dense) for r in attach_ranks(df, "cnt", rank_col="rnk", dense_col="dense").collect()}
    values = sorted({c for _, _, c in data}, reverse=True)
    for g, _, c in data:
        assert got[g] == (1 + sum(1 for _, _, o in data if o > c), values.index(c) + 1)
    per_part = {(r.g): r.rnk for r in attach_ranks(df, "cnt", partition_by=["part"], rank_col="rnk").collect()}
    for g, p, c in data:
        assert per_part[g] == 1 + sum(1 for _, q, o in data if q == p and o > c)
    for k in (1, 3, 5):
        ranked = {r.g for r in top_k(df, "cnt", k, ties="rank").collect()}
        assert ranked == {g for g, _, c in data if 1 + sum(1 for _, _, o in data if o > c) <= k}
        dense = {r.g for r in top_k(df, "cnt", k, ties="dense").collect()}
        assert dense == {g for g, _, c in data if values.index(c) < k}
        cut = [r.g for r in top_k(df, "cnt", k, ties="cut", tiebreak=["g"]).collect()]
        assert cut == [g for g, _, _ in sorted(data, key=lambda t: (-t[2], t[0]))][:k]
    top, bottom = both_ends(df, "cnt", 3)
    n = len(data)
    rank = {g: 1 + sum(1 for _, _, o in data if o > c) for g, _, c in data}
    assert {r.g for r in top.collect()} == {g for g, r in rank.items() if r <= 3}
    assert {r.g for r in bottom.collect()} == {g for g, r in rank.items() if r > n - 3}


def test_keys_of_a_large_table_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 10)
    df = spark.range(100).selectExpr("IF(id < 3, NULL, id DIV 2) AS k", "id AS other")
    keys = grouping.spread(df, ["k"])
    assert keys.columns == ["k"] and keys.rdd.getNumPartitions() == 10
    assert grouping.spread(df.limit(80), ["k"]).rdd.getNumPartitions() < 8
    assert keys.distinct().rdd.getNumPartitions() == 10
    counts = {r.k: r.copies for r in copy_counts(df, ["k"]).collect()}
    assert counts == {None: 3} | {k: 2 for k in range(2, 50)}


def test_work_and_price_keys_of_large_tables_are_grouped_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 2)
    cat = catalogue(spark, works=[(k // 2,) for k in range(40)], product_size=[(k, k % 3, 1, 1) for k in range(30)] * 2)
    assert (work_ids(cat).rdd.getNumPartitions(), price_pairs(cat).rdd.getNumPartitions()) == (20, 30)
    found = {r.relation: (r.checked, r.orphans) for r in orphan_references(cat).collect()}
    assert found["product_size.work_id"] == (30, 10) and found["product_size.size_id"] == (30, 30)
