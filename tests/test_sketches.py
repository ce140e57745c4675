"""Sketched answers stay inside their stated error against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.plans import artists, subjects
from galleria.schemas import TABLE_NAMES
from tests.builders import catalogue


def test_distinct_artists_estimate(spark, medium_dir):
    cat = Catalogue.read(spark, medium_dir)
    shown = cat.clean.works.join(cat.museum.select("museum_id", "country"), "museum_id")
    exact = {r.country: r.n for r in shown.groupBy("country").agg(F.count_distinct("artist_id").alias("n")).collect()}
    approx = {r.country: r.approx_artists for r in artists.approx_distinct_artists_per_country(cat).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[country] - n) <= allowed


def test_frequent_subjects_sketch(spark, medium_dir):
    cat = Catalogue.read(spark, medium_dir)
    clean = cat.clean.subject
    n = clean.count()
    exact = {r.subject: r.c for r in clean.where("subject IS NOT NULL").groupBy("subject").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.subject: r.approx_count for r in subjects.approx_top_subjects(cat).collect()}
    for subject, c in exact.items():
        if c >= 0.01 * n:
            assert subject in got
        if c < 0.009 * n:
            assert subject not in got
    for subject, estimate in got.items():
        assert abs(estimate - exact[subject]) <= 0.001 * n


def test_small_share_reports_every_subject_that_reaches_it(spark):
    # 400 subjects with 0.2% or more of the rows each, among 60,000 rare ones.
    common = spark.range(400 * 1000).selectExpr("id AS work_id", "concat('common ', id % 400) AS subject")
    rare = spark.range(60_000).selectExpr("id + 1000000 AS work_id", "concat('rare ', id) AS subject")
    cat = _tagged(spark, common.union(rare))
    got = {r.subject: r.approx_count for r in subjects.approx_top_subjects(cat, share=0.002).collect()}
    assert set(got) == {f"common {k}" for k in range(400)}
    assert all(abs(n - 1000) <= 0.001 * 460_000 for n in got.values())


def test_more_subjects_than_the_sketch_tracks(spark):
    tags = spark.range(400_000).selectExpr("id AS work_id", "CASE WHEN id % 50 = 0 THEN 'portrait' ELSE concat('tag ', id % 150000) END AS subject")
    got = subjects.approx_top_subjects(_tagged(spark, tags)).collect()
    assert [r.subject for r in got] == ["portrait"] and abs(got[0].approx_count - 8000) <= 400


def test_share_below_the_largest_sketch_is_an_error(spark):
    with pytest.raises(ValueError):
        subjects.approx_top_subjects(catalogue(spark), share=1e-6)


def test_distinct_artists_of_a_large_country(spark):
    works = spark.range(300_000).selectExpr("id AS work_id", "'w' AS name", "id % 100000 AS artist_id", "'s' AS style", "id % 7 AS museum_id")
    lost = spark.range(1).selectExpr("-1L AS work_id", "'w' AS name", "CAST(NULL AS BIGINT) AS artist_id", "'s' AS style", "99L AS museum_id")
    museums = spark.range(7).selectExpr("id AS museum_id", "'Large' AS country").union(spark.sql("SELECT 99L, 'Unsigned'"))
    frames = {name: catalogue(spark)[name] for name in TABLE_NAMES}
    got = dict(artists.approx_distinct_artists_per_country(Catalogue(frames | {"works": works.union(lost), "museum": museums})).collect())
    assert got["Unsigned"] == 0 and abs(got["Large"] - 100_000) <= 5000


def _tagged(spark, tags):
    return Catalogue({name: catalogue(spark)[name] for name in TABLE_NAMES} | {"subject": tags})
