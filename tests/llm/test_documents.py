"""Sharding, near copies, benchmark leaks, languages, quality rules and the pipeline."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galleria.llm import decontamination, jaccard_join
from galleria.llm.batches import whole_groups
from galleria.llm.components import components
from galleria.llm.decontamination import BenchmarkIndex, THRESHOLD, find_leaks
from galleria.llm.jaccard_join import near_copies, subset_sizes
from galleria.llm.language import identify_language, is_held_out, learn_profiles
from galleria.llm.quality import apply_quality_rules, line_fails
from galleria.llm.sharding import assign_shards, cuts, number_slots, oversized
from galleria.llm.tables import stored
from galleria.llm.words import runs, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, words, vocabulary=300):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def test_cuts_minimise_the_largest_shard():
    draw = random.Random(4)
    for _ in range(200):
        sizes, shards = [draw.randrange(9) for _ in range(draw.randint(1, 7))], draw.randint(1, 4)
        largest = lambda inner: max(sum(sizes[a:b]) for a, b in zip([0, *inner], [*inner, len(sizes)]))
        best = min(largest(inner) for k in range(shards) for inner in combinations(range(1, len(sizes)), k) if k < shards) if len(sizes) > 1 else sum(sizes)
        found = cuts(sizes, shards)
        assert len(found) < shards and largest(found) == best


def test_cuts_leave_no_shard_short():
    draw = random.Random(8)
    sizes = [draw.randrange(100) for _ in range(4000)]
    inner = cuts(sizes, 40)
    found = [sum(sizes[a:b]) for a, b in zip([0, *inner], [*inner, len(sizes)])]
    assert len(found) == 40 and max(found) - min(found) <= 200
    assert cuts([], 3) == [0, 0] and cuts([0, 0], 1) == []


def test_oversized_groups_are_set_apart():
    assert oversized([1, 50, 1, 9, 1, 1], 4) == [1, 3] and oversized([3, 3, 3], 3) == [] and oversized([0, 0], 5) == []


def test_shards_keep_equal_keys_and_number_all_rows(spark):
    rows = spark.range(3000).selectExpr("id % 2900 AS doc_id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE concat('t', id) END AS text", "10L AS size", "'x' AS block_")
    found = number_slots(assign_shards(rows, 7, key=F.col("text"), size=F.col("size")), order="doc_id", blocks=5).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row.shard].append(row.slot)
        homes[row.text].add(row.shard)
    assert len(found) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert max(len(s) for shard, s in slots.items() if shard not in homes["hot"]) <= 1.2 * 2000 / 6
    assert number_slots(assign_shards(rows.limit(0), 7, key=F.col("text"), size=F.col("size")), order="doc_id").count() == 0


def brute_groups(rows, run=5, percent=80):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[k : k + run]) for k in range(max(1, len(words) - run + 1))} if words else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    return Counter((i, len(s), smallest[g] if s else i) for (i, _), s, g in zip(rows, sets, group))


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(9)
    rows = [(None, "A b c"), (0, None), (1, ""), (2, "a B  c"), (3, " \n"), (4, "x"), (4, "x"), (5, "É x"), (6, "é x")]
    for size in (5, 6, 8, 9, 10, 12, 14, 16, 20, 24, 30, 60, 200):
        base = [f"w{draw.randrange(90)}" for _ in range(size + 4)]
        for _ in range(14):
            copy = base[: draw.choice([None, None, -1, -2])]
            for _ in range(draw.randrange(1 + size // 20 + 1)):
                copy[draw.choice([0, -1, draw.randrange(len(copy))])] = f"e{draw.randrange(40)}"
            rows.append((100 + len(rows), " ".join(copy)))
    shared = prose(draw, 40)
    rows += [(1000 + k, f"{shared} {prose(draw, 6 + k % 5)}") for k in range(40)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, size int").repartition(4)
    assert Counter(map(tuple, near_copies(docs).collect())) == brute_groups(rows)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    """Texts from one template, too unlike to be copies, with a few real near copies between them."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    draw = random.Random(3)
    template = " ".join(f"t{k}" for k in range(60))
    rows = [(k, f"{template} {' '.join(f'o{draw.random()}' for _ in range(12))}") for k in range(90)]
    rows += [(200 + k, rows[k][1] + " more" * (k % 3)) for k in range(0, 90, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert Counter(map(tuple, near_copies(docs).collect())) == brute_groups(rows)


def test_counts_of_few_texts_take_little_room(spark):
    rows = spark.range(40).selectExpr("concat('one two three four five ', id) AS text").repartition(4)
    counted = jaccard_join._counts_by_task(rows, 5)
    assert counted.agg(F.sum(F.length("counts"))).first()[0] < 1_000_000
    frequencies = jaccard_join._frequencies(rows, 5)
    assert frequencies.sum() == 80 and frequencies.max() == 40


def test_groups_of_a_sorted_stream_cross_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 5, 5]
    table = pa.table({"key": keys, "place": range(len(keys))})
    for size in (1, 2, 3, 20):
        batches = [table.to_batches()[0].slice(0, 0), *table.to_batches(max_chunksize=size)]
        found = [rows["place"].to_pylist()[start:end] for rows, bounds in whole_groups(batches, ["key"]) for start, end in zip(bounds, bounds[1:])]
        assert found == [[0, 1], [2, 3, 4, 5, 6], [7], [8, 9]]


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_subset_sizes_cover_every_similar_partner():
    for a in range(1, 30):
        for b in range(a, 40):
            common = next((o for o in range(a + 1) if 100 * o >= 80 * (a + b - o)), None)
            if common is not None:
                assert any(k <= common for k in set(subset_sizes(a, 80)) & set(subset_sizes(b, 80)))


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    found = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_word_hashes_follow_words():
    assert len(set(word_hashes("a b\tc\nd a").tolist())) == 4
    assert word_hashes("Ab  É").tolist() == word_hashes(" aB\x0bÉ ").tolist() != word_hashes("ab é").tolist()
    assert len(runs(word_hashes("a b c"), 5)) == 1 and not len(runs(word_hashes(" "), 5))


def test_wand_finds_what_full_scoring_finds():
    draw = random.Random(2)
    index = BenchmarkIndex([(k, prose(draw, draw.randint(5, 70), 60), None) for k in range(60)])
    for _ in range(200):
        terms = sorted(draw.sample(range(len(index.terms)), 25))
        scores = defaultdict(float)
        for term in terms:
            for unit, impact in zip(index.postings[term].units, index.postings[term].impacts):
                scores[unit] += impact
        assert [u for u, _ in index.search(terms)] == sorted(u for u, s in scores.items() if s >= THRESHOLD)


def test_no_passage_is_passed_over_that_reaches_the_threshold(monkeypatch):
    monkeypatch.setattr(decontamination, "CELLS", 40)
    draw = random.Random(5)
    items = [(k, prose(draw, draw.randint(5, 90), 80), None) for k in range(50)]
    index = BenchmarkIndex(items)
    for _ in range(60):
        text = " ".join(draw.choice([prose(draw, draw.randint(0, 60), 90), draw.choice(items)[1]]) for _ in range(draw.randint(1, 4)))
        words, expected = word_hashes(text), []
        for start in range(0, len(words), 32):
            terms = set(words[start : start + 64].tolist())
            scores = defaultdict(float)
            for term, posting in index.postings.items():
                if int(index.terms[term]) in terms:
                    for unit, impact in zip(posting.units, posting.impacts):
                        scores[unit] += impact
            if any(score >= THRESHOLD for score in scores.values()):
                expected.append(sorted(term for term in index.postings if int(index.terms[term]) in terms))
        found = index.passages(words) if len(words) else []
        assert all(terms in found for terms in expected)


def test_long_quotations_count_and_parts_of_the_index_agree(spark, monkeypatch):
    draw = random.Random(6)
    long, short = prose(draw, 200, 5000), prose(draw, 40, 5000)
    items = spark.createDataFrame([(1, long), (2, short), (3, prose(draw, 30, 5000))], "item_id long, text string")
    quoted = " ".join(long.split()[70:140])
    docs = spark.createDataFrame([(1, f"{prose(draw, 90)} {quoted} {short}"), (2, " ".join(long.split()[70:100])), (3, None)], "doc_id long, text string")
    whole = find_leaks(docs, items).orderBy("doc_id").collect()
    assert [[leak.item for leak in r.leaks] for r in whole] == [[1, 2], [], []]
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 300)
    parts = find_leaks(docs, items).orderBy("doc_id").collect()
    assert [sorted(r.leaks) for r in parts] == [r.leaks for r in whole]


def test_leaks_need_question_and_answer(spark):
    draw = random.Random(3)
    question, answer, other = prose(draw, 50), prose(draw, 12), prose(draw, 12)
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, other, None), (None, question, answer)], "item_id long, text string, answer string")
    clean = prose(draw, 500)
    texts = [clean, f"{clean} {question.upper()}\n{answer} {clean}", f"{clean} {question} {clean}", None, "", other]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, item string")
    found = {r.doc_id: [leak.item for leak in r.leaks] for r in find_leaks(docs, items, answer_column="answer").collect()}
    assert found == {0: [], 1: [None, 1], 2: [], 3: [], 4: [], 5: [3]} or found == {0: [], 1: [1, None], 2: [], 3: [], 4: [], 5: [3]}
    assert all(r.leaks == [] for r in find_leaks(docs, items.limit(0), answer_column="answer").collect())


def test_languages_of_held_out_documents(spark, medium_dir):
    documents = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    profiles = learn_profiles(documents.where(~is_held_out(F.col("doc_id"))))
    right = identify_language(documents.where(is_held_out(F.col("doc_id"))), profiles).agg(F.avg((F.col("lang") == F.col("language.predicted")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 -",)], "text string")
    assert {tuple(r.language) for r in identify_language(odd, profiles).collect()} == {("und", 0.0)}
    assert identify_language(odd, learn_profiles(documents.limit(0))).first().language.predicted == "und"


def test_quality_measures_equal_brute_force(spark, odd_dir):
    draw = random.Random(5)
    # Made-up texts with repeated words, lines, symbols and white space.
    texts = [None, "", " \n\t", "a b c a b c d", "x\nx\n\n \nx", "a|b #c\x0bd", *[" ".join(draw.choice("abc\n") for _ in range(60)) for _ in range(40)]]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").limit(200))
    for row in apply_quality_rules(given).collect():
        text, found = row.text or "", row.quality
        words = WORD.findall(text)
        seen = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == expected
        assert found.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (found.base_failed and found.kept)


def test_quality_rules_remove_lines_and_reject_junk(spark):
    draw = random.Random(6)
    good = "\n".join(f"{prose(draw, 30, 5000)}." for _ in range(4))
    menus = "\n".join(" | ".join(f"item{k}" for k in range(start, start + 80)) for start in (0, 80, 160))
    texts = [f"{good}\nAll rights reserved.", f"{good}\n{menus}"]
    first, second = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert first.quality.kept and first.quality.clean_text == good
    assert not second.quality.kept and not second.quality.base_failed


def test_paragraphs_stay_that_mention_boilerplate(spark):
    paragraph = prose(random.Random(7), 80, 5000)
    texts = [f"In short, copyright {paragraph}", f"{paragraph}\nThe blog in question.", f"{paragraph}\nAll rights reserved.", f"{paragraph}\n© 2024 Example"]
    rows = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.clean_text for r in rows] == [*texts[:2], paragraph, paragraph] and all(r.quality.kept for r in rows)


def test_quotation_marks_are_no_menu(spark):
    prose_lines = ["Il répondit « oui » et puis « non » sans hésiter.", "Elle cria : « Viens ! »", "Je pars. »", "« Il a dit « oui » hier »", "»Kyllä», hän sanoi, »ja ei»"]
    menus = ["Home » Products » Shoes", "Read more »", "Home | About | Contact |", "Next ›"]
    rows = spark.createDataFrame([(line,) for line in prose_lines + menus], "line string")
    assert {r.line for r in rows.where(line_fails(F.col("line"))).collect()} == set(menus)


def test_languages_without_a_profile_are_dropped(spark, medium_dir):
    draw = random.Random(8)
    documents = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).where("size(split(text, ' ')) > 50")
    # Made-up texts: random letters, and words in another script.
    noise = [" ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(200)) for letters in ("abcdefghijklmnopqrstuvwxyz", "абвгдежзик")]
    added = spark.createDataFrame([(None, text, None, "made", len(text)) for text in noise], documents.schema)
    kept = corpus_pipeline.keep_known_languages(spark, documents.union(added), medium_dir)
    assert kept.where("source = 'made'").isEmpty() and kept.count() == documents.count()
    unlabelled = documents.limit(20).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, medium_dir).count() == 20


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    draw = random.Random(10)
    a, b, c, d, e = (prose(draw, 60, 5000) for _ in range(5))
    rows = [(1, a), (None, f"{a} end"), (None, b), (7, c), (7, f"{a} more"), (8, d), (8, f"{d} end"), (None, e), (None, f"{e} end")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "").collect()
    assert Counter((r.doc_id, r.text.split()[0]) for r in kept) == Counter((i, t.split()[0]) for i, t in [(1, a), (None, b), (7, c), (8, d), (None, e)])


@pytest.mark.parametrize("table_set", ["odd"])
def test_pipeline_keeps_clean_documents(spark, odd_dir, table_set):
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs, counts = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "pipeline-test")
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * documents.count()
    groups = near_copies(docs)
    assert groups.where("doc_id <> component_id").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
