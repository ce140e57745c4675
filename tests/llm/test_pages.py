"""WARC archives and URL verdicts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from galleria.llm.seekable import Archive, archive, read_archives
from galleria.llm.url_filter import judge_urls, train_url_model
from galleria.llm.warc import read_page, read_warc, write_warc


def test_warc_round_trip_stores_equal_payloads_once(spark, scratch):
    # Made-up pages.
    long, null_ids = "é" * 600, "n" * 1000
    rows = [(1, "http://a", long), (5, "http://b c\n", long), (3, None, long), (5, "http://b", long), (None, "http://d", long), (7, "u", "short"), (8, "u", "short"), (9, "u", None), (None, "u", null_ids), (None, "u", null_ids)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    write_warc(pages, f"{scratch}/warc")
    found = read_warc(spark, f"{scratch}/warc").collect()
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str)
    revisits = {(1, long), (3, long), (None, long)}
    expected = [
        (i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 5) if (i, h) in revisits else ("response", None))) for i, _, h in rows
    ]
    assert got == sorted(expected, key=str)
    single = [read_page(bytes(r.content), 7) for r in read_archives(spark, f"{scratch}/warc").collect()]
    assert [x[2] for x in single if x] == [b"short"]
    write_warc(pages.limit(0), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0


def test_damaged_frame_is_an_error():
    content = bytearray(archive([b"one" * 50, b"two" * 50], b"index"))
    assert list(Archive(bytes(content)).frames()) == [b"one" * 50, b"two" * 50] and Archive(bytes(content)).index == b"index"
    table = len(content) - 9 - 3 * 12
    content[table + 8] ^= 1
    with pytest.raises(ValueError):
        Archive(bytes(content)).frame(0)
    assert Archive(bytes(content)).frame(1) == b"two" * 50


def test_rules_come_before_the_model(spark):
    # Made-up labelled sites; held-out subdomains and paths must be told apart.
    labelled = [(f"https://{sub}{site}.test/{n}", label) for label, sites in ((1, ["spam-farm", "casino-win"]), (0, ["garden", "library"])) for site in sites for sub in ("", "www.") for n in (1, 22)]
    model = train_url_model(spark.createDataFrame([*labelled, (None, None)], "url string, blocked int"))
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    urls = ["http://M.Spam-Farm.TEST/9?x#y", "http://blog.library.test/3", "https://a.example.org/es/1", "https://example.org/en", "https://notorg/x", "https://x.org", "plain", None, "x://h?a/b"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), model, rules).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows] == [
        ("m.spam-farm.test", "/9"), ("blog.library.test", "/3"), ("a.example.org", "/es/1"), ("example.org", "/en"), ("notorg", "/x"), ("x.org", ""), ("", ""), ("", ""), ("h", ""),
    ]
    assert [r.rule for r in rows] == [None, None, "example.org/es/", "org/", None, None, None, None, None]
    assert [r.verdict for r in rows[:4]] == ["block", "allow", "block", "allow"] and all(r.verdict in ("allow", "block") for r in rows)


def test_verdicts_after_a_job_with_observed_counts(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    # Made-up labelled sites.
    model = train_url_model(spark.createDataFrame([("http://bad.test/", 1), ("http://fine.test/", 0)], "url string, blocked int"))
    pages = spark.createDataFrame([(1, "http://bad.test/"), (1, "http://bad.test/"), (2, "http://fine.test/")], "page_id long, url string").withColumn("rule", F.lit("x")).withColumn("host", F.lit("y"))
    assert [r.verdict for r in judge_urls(pages, model).orderBy("page_id").collect()] == ["block", "block", "allow"]
    assert judge_urls(pages.limit(0), model).count() == 0
