"""Comparing exports, standard labels, nested records and price checks on hand-made rows and odd tables."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from galleria import jobs
from galleria.catalogue import Catalogue
from galleria.plans.changes import apply_changes, table_changes
from galleria.plans.cleanup import DEDUPE_KEYS
from galleria.plans.labels import composed, label_spellings, standard_tables, write_standard_catalogue
from galleria.plans.prices import price_outliers
from galleria.plans.records import write_work_records
from galleria.plans.upkeep import BY_WORK, arrange_by_work, open_by_work, read_snapshot, refresh_snapshot
from galleria.schemas import TABLE_NAMES
from galleria.sources.files import latest_run
from galleria.sources.parts import refresh
from tests.builders import catalogue, rows


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_outliers_lie_beyond_exact_limits(spark):
    usual = [(k, 1, price) for k, price in enumerate([10, 20, 20, 30, 90])]
    # Quartiles 20 and 30.01: the limits are 4.985 and 45.025.
    cents = [(k, 2, price) for k, price in enumerate([4.98, 4.99, 20, 20, 25, 30.01, 30.01, 45.02, 45.03])]
    fixed = [(k, None, 5) for k in range(5)] + [(9, None, 5.01), (10, None, None)]
    found = rows(price_outliers(catalogue(spark, product_size=usual + cents + fixed)), "size_id", "work_id", "sale_price", "side")
    assert [(size, work, str(price), side) for size, work, price, side in found] == [
        (1, 4, "90.00", "high"), (2, 0, "4.98", "low"), (2, 8, "45.03", "high"), (None, 9, "5.01", "high"),
    ]


def test_outliers_of_a_size_with_most_rows(spark):
    hot = spark.range(50_000).selectExpr("id AS work_id", "7L AS size_id", "CAST(100 + id % 50 AS DECIMAL(12,2)) AS sale_price", "CAST(1 AS DECIMAL(12,2)) AS regular_price")
    cat = catalogue(spark)
    cat = Catalogue({name: cat[name] for name in TABLE_NAMES} | {"product_size": hot.union(spark.sql("SELECT -1L, 7L, CAST(175 AS DECIMAL(12,2)), NULL"))})
    assert rows(price_outliers(cat), "work_id", "q1", "q3") == [(-1, 112, 137)]


@pytest.mark.parametrize("table", ["works", "product_size"])
def test_changes_turn_one_export_into_the_other(spark, odd_dir, table):
    keys, clean = DEDUPE_KEYS[table], Catalogue.read(spark, odd_dir).clean[table]
    value = clean.columns[2]
    old = clean.where("work_id % 10 <> 0")
    new = clean.where("work_id % 10 <> 1").withColumn(value, F.when(F.col("work_id") % 3 == 0, None).otherwise(F.col(value)))
    changes = table_changes(old, new, keys)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "removed", "changed"}
    assert same_rows(apply_changes(old, changes, keys), new)
    assert table_changes(new, new, keys).isEmpty() and same_rows(apply_changes(old.limit(0), table_changes(old.limit(0), new, keys), keys), new)


def test_changed_columns_become_rows(spark):
    schema = "work_id long, size_id long, price decimal(12,2), note string"
    old = spark.createDataFrame([], schema).union(spark.sql("SELECT 1L, 1L, 5, 'a ' UNION ALL SELECT 2L, NULL, 7, NULL UNION ALL SELECT 3L, 1L, 1, NULL"))
    new = spark.createDataFrame([], schema).union(spark.sql("SELECT 1L, 1L, 5, 'a' UNION ALL SELECT 2L, NULL, NULL, NULL UNION ALL SELECT 4L, 1L, 2, NULL"))
    assert rows(table_changes(old, new, ["work_id", "size_id"])) == [
        (1, 1, "changed", "note", "a ", "a"),
        (2, None, "changed", "price", "7.00", None),
        (3, 1, "removed", "note", None, None),
        (3, 1, "removed", "price", "1.00", None),
        (4, 1, "added", "note", None, None),
        (4, 1, "added", "price", None, "2.00"),
    ]


def test_composed_text_is_nfc(spark):
    texts = ["Caf\u00e9", "Cafe\u0301", "a\u0323\u0307", "\u1100\u1161\u11a8", "\u212b", "", "x\u0301\u0301", "\U0001d4b3e\u0308"]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", composed(F.col("text")).alias("nfc")).collect()
    assert [r.nfc for r in found] == [unicodedata.normalize("NFC", r.text) for r in found]


def test_most_common_spelling_is_the_standard(spark):
    cat = catalogue(
        spark,
        artist=[(1, "a", "Dutch", "Cafe\u0301"), (2, "b", "dutch", "Caf\u00e9"), (3, "c", " Dutch ", "CAF\u00c9"), (4, "d", None, "")],
        museum=[{"museum_id": 1, "city": "B", "country": "USA"}, {"museum_id": 2, "city": "b", "country": "United States"}],
        subject=[(1, "Sea"), (1, "sea"), (1, "sea "), (2, "sea"), (2, None), (3, "Sea"), (4, "Sea")],
    )
    spellings = label_spellings(cat)
    found = {(r.table_name, r.column_name, r.value): (r.standard, r.rows) for r in spellings.collect()}
    assert found == {
        ("artist", "nationality", "Dutch"): ("Dutch", 1), ("artist", "nationality", "dutch"): ("Dutch", 1), ("artist", "nationality", " Dutch "): ("Dutch", 1),
        ("artist", "style", "Cafe\u0301"): ("Caf\u00e9", 1), ("artist", "style", "Caf\u00e9"): ("Caf\u00e9", 1), ("artist", "style", "CAF\u00c9"): ("Caf\u00e9", 1), ("artist", "style", ""): ("", 1),
        ("museum", "city", "B"): ("B", 1), ("museum", "city", "b"): ("B", 1), ("museum", "country", "USA"): ("USA", 1), ("museum", "country", "United States"): ("United States", 1),
        ("subject", "subject", "Sea"): ("Sea", 3), ("subject", "subject", "sea"): ("Sea", 2), ("subject", "subject", "sea "): ("Sea", 1),
    }
    assert rows(standard_tables(cat, spellings)["subject"]) == [(1, "Sea"), (2, "Sea"), (2, None), (3, "Sea"), (4, "Sea")]


def test_standard_catalogue_stays_as_it_is(spark, odd_dir, scratch):
    cat = Catalogue.read(spark, odd_dir)
    first = write_standard_catalogue(spark, cat, f"{scratch}/once")
    assert not first.where("value <> standard").isEmpty()
    once = Catalogue.read(spark, latest_run(spark, f"{scratch}/once/catalogue"), is_clean=True)
    assert write_standard_catalogue(spark, once, f"{scratch}/twice").where("value <> standard").isEmpty()
    twice = Catalogue.read(spark, latest_run(spark, f"{scratch}/twice/catalogue"), is_clean=True)
    for name in TABLE_NAMES:
        assert same_rows(once[name], twice[name])
        assert once[name].count() == cat.clean[name].count() or name == "subject"


def test_one_record_per_work(spark, odd_dir, scratch):
    clean = Catalogue.read(spark, odd_dir).clean
    records = {r.work_id: r for r in write_work_records(clean, f"{scratch}/records.json").collect()}
    tables = {name: clean[name].collect() for name in TABLE_NAMES}
    artists, museums, labels, images = ({r[0]: r for r in tables[name]} for name in ("artist", "museum", "canvas_size", "image_link"))
    tags, prices = defaultdict(list), defaultdict(list)
    for r in tables["subject"]:
        if r.subject is not None:
            tags[r.work_id].append(r.subject)
    for r in tables["product_size"]:
        prices[r.work_id].append((r.size_id, labels[r.size_id].label if r.size_id in labels else None, r.sale_price, r.regular_price))
    assert len(records) == len(tables["works"])
    for w in tables["works"]:
        artist, museum, r = artists.get(w.artist_id), museums.get(w.museum_id), records[w.work_id]
        assert (r.name, r.style, r.image_url) == (w.name, w.style, images[w.work_id].url if w.work_id in images else None)
        assert r.artist == (artist and (artist.artist_id, artist.full_name, artist.nationality, artist.birth, artist.death))
        assert r.museum == (museum and (museum.museum_id, museum.name, museum.city, museum.state, museum.country))
        assert r.subjects == sorted(tags[w.work_id]) and [tuple(p) for p in r.prices] == sorted(prices[w.work_id], key=lambda p: p[0])


def test_record_of_a_work_with_very_many_tags(spark, scratch):
    cat = catalogue(spark, works=[(1, "tagged"), (2, 'a "quoted"\nname')], product_size=[(None, 3, 1, 1)])
    many = spark.range(100_000).selectExpr("1L AS work_id", "concat('tag ', id) AS subject")
    cat = Catalogue({name: cat[name] for name in TABLE_NAMES} | {"subject": many})
    found = {r.work_id: r for r in write_work_records(cat, f"{scratch}/records.json").collect()}
    assert len(found[1].subjects) == 100_000 and found[2].name == 'a "quoted"\nname'
    assert (found[2].subjects, found[2].prices, found[2].artist, found[2].museum, found[2].image_url) == ([], [], None, None, None)
    lines = [line for part in os.listdir(f"{scratch}/records.json") if part.startswith("part-") for line in open(f"{scratch}/records.json/{part}", encoding="utf-8")]
    assert sorted(json.loads(line)["work_id"] for line in lines) == [1, 2]


def test_tables_arranged_by_work_join_without_a_shuffle(spark, odd_dir, scratch):
    clean = Catalogue.read(spark, odd_dir).clean
    sizes = arrange_by_work(spark, clean, scratch, parts=8).orderBy("part").collect()
    tables = open_by_work(spark, scratch, parts=8)
    for name, column in BY_WORK.items():
        assert same_rows(tables[name], clean[name]) and sum(r[column] for r in sizes) == clean[name].count()
        for r in sizes:
            # The number of a file is that of its part.
            assert tables[name].where(F.col("_metadata.file_name").rlike(f"_0000{r.part}[.]")).count() == r[column]
    ids = reduce(lambda a, b: a.union(b), [clean[name].select("work_id") for name in BY_WORK]).where("work_id IS NOT NULL").distinct()
    assert [r.part for r in sizes] == list(range(8)) and sum(r.work_ids for r in sizes) == ids.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables["works"].join(tables["product_size"], "work_id").join(tables["subject"], "work_id").groupBy("work_id").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan and joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_arranged_part_may_be_empty(spark, scratch):
    sizes = arrange_by_work(spark, catalogue(spark, works=[(1, "a")], product_size=[(None, 1, 2, 3), (1, 1, 2, 3)]), scratch, parts=4)
    found = sizes.collect()
    assert len(found) == 4 and sum(r.works_rows + r.price_rows for r in found) == 3 and sum(r.work_ids for r in found) == 1


def test_snapshot_refresh_follows_the_export(spark, scratch):
    first = catalogue(spark, works=[(k, "same") for k in range(40)], image_link=[(1, None, "x"), (2, "u")])
    second = catalogue(spark, works=[(k, "new" if k == 7 else "same") for k in range(40)], image_link=[(1, None, None, "x")])
    assert {r.table_name: r.rows_added for r in refresh_snapshot(spark, first, scratch, parts=4).collect()}["works"] == 40
    found = {r.table_name: tuple(r)[1:] for r in refresh_snapshot(spark, second, scratch).collect()}
    assert found["works"] == (40, 40, 1, 1, 1) and found["artist"] == (0, 0, 0, 0, 0)
    assert found["image_link"][:4] == (2, 1, 1, 2) and rows(read_snapshot(spark, scratch).image_link) == [(1, None, None, "x")]


def test_first_snapshot_makes_every_table_once(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def counted(name):
        made.add(1)
        return name

    table = spark.range(20).select(F.col("id").alias("work_id"), F.udf(counted)(F.lit("Lilies")).alias("name"))
    found = refresh(spark, {"works": table}, scratch, parts=3)
    assert made.value == 20
    assert rows(found, "rows_before", "rows_after", "rows_added", "parts_written") == [(0, 20, 20, 3)]


def test_record_files_are_packed(spark, small_dir):
    records = jobs.work_records(spark, small_dir)
    assert records.inputFiles() and all(path.endswith(".json.gz") for path in records.inputFiles())
