"""Mixing sources: targets, exact amounts, even spread and repeatable order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from galleria.llm.mixing import mix_sources, source_targets
from galleria.llm.queries import document_mix

SCHEMA = "doc_id long, source string, size long, words string"


def documents(spark):
    """A hot source, small ones, one without words, a missing source, id and size, and a repeated row."""
    rows = [(k, "hot", 10 + k % 7, "x") for k in range(600)] + [(k, "small", 30, "x") for k in range(10)] + [(1, "empty", 0, "x"), (2, "empty", None, "x")]
    return spark.createDataFrame(rows + [(k, None, 500, "x") for k in (1, 1, None)] + [(9, "long", 5000, "x")], SCHEMA)


def weights(spark):
    return spark.createDataFrame([("hot", 1), ("small", 5), ("empty", 2), (None, 1), ("long", 2), ("unknown", 9)], "source string, weight int")


def test_targets_end_at_three_times_the_source(spark):
    found = {r.source: (r.source_size, r.target) for r in source_targets(documents(spark), weights(spark)).collect()}
    hot = sum(10 + k % 7 for k in range(600))
    rest = hot + 300 + 1500 + 5000 - 900
    assert found == {"hot": (hot, rest / 4), "small": (300, 900.0), "empty": (0, 0.0), None: (1500, rest / 4), "long": (5000, rest / 2)}


def test_pieces_fill_the_targets_evenly(spark):
    rows = documents(spark)
    targets = source_targets(rows, weights(spark))
    found = mix_sources(rows, targets, block_words=16).orderBy("position", "first_word").collect()
    taken, uses, order = Counter(), defaultdict(Counter), []
    for r in found:
        assert 0 <= r.first_word and r.words > 0 and r.first_word + r.words <= r.size
        taken[r.source] += r.words
        uses[r.source][r.doc_id] += r.words
        order.append((r.source, r.words))
    wanted = {r.source: int(r.target) for r in targets.collect() if r.target}
    assert taken == wanted
    # No document is taken again before the others of its source were taken.
    assert set(uses["small"].values()) == {90} and all(r <= 3 * 5000 for r in uses["long"].values())
    # A quarter of the mix has a quarter of each source, up to a few blocks.
    quarter, seen = Counter(), 0
    for source, words in order:
        if seen >= sum(wanted.values()) / 4:
            break
        quarter[source] += words
        seen += words
    assert all(abs(quarter[s] - wanted[s] / 4) <= 6 * 16 for s in wanted)
    again = mix_sources(rows.repartition(7), targets, block_words=16).orderBy("position", "first_word").collect()
    assert Counter(again) == Counter(found)


def test_nothing_to_mix(spark):
    rows = documents(spark)
    for empty in (rows.limit(0), rows.where("size = 0")):
        assert mix_sources(empty, source_targets(empty, weights(spark))).count() == 0


def test_mix_of_a_table_set(spark, odd_dir):
    texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found, taken, sizes = document_mix(spark, odd_dir).collect(), Counter(), Counter()
    for source, size in texts.values():
        sizes[source] += size
    assert len(found) == len(texts)
    for r in found:
        source, size = texts[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    assert {texts[r.doc_id][0]: int(r.target) for r in found} == taken
