"""Streaming cleanup across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from galleria.__main__ import main
from galleria.catalogue import Catalogue
from galleria.plans import cleanup
from galleria.streaming.clean import clean_stream, current_hours, latest_subject_counts, subject_count_stream


def _split(df, folder, inbox, table, parts):
    """Write ``df`` as ``parts`` files that can later arrive in ``inbox``."""
    os.makedirs(folder, exist_ok=True)
    os.makedirs(inbox, exist_ok=True)
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"staging_{i}")
        piece.coalesce(1).write.parquet(path)
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append((os.path.join(path, name), os.path.join(inbox, f"{table}_{i}.parquet")))
    return paths


def _arrive(pair):
    src, dst = pair
    with open(src, "rb") as fh, open(dst, "wb") as out:
        out.write(fh.read())


def test_works_stream_survives_a_restart(spark, odd_dir, scratch):
    works = Catalogue.read(spark, odd_dir).works
    # Copies of works arrive in different files.
    inbox = os.path.join(scratch, "inbox")
    files = _split(works, os.path.join(scratch, "in"), inbox, "works", 3)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for pair in files[:2]:
        _arrive(pair)
    clean_stream(spark, inbox, "works", ["work_id"], target, checkpoint, glob="works*.parquet").awaitTermination()
    _arrive(files[2])
    clean_stream(spark, inbox, "works", ["work_id"], target, checkpoint, glob="works*.parquet").awaitTermination()
    # A third run with nothing new adds nothing.
    clean_stream(spark, inbox, "works", ["work_id"], target, checkpoint, glob="works*.parquet").awaitTermination()
    out = spark.read.parquet(target)
    assert out.count() == out.select("work_id").distinct().count()
    expected = cleanup.dedupe_works(works).select("work_id")
    assert out.select("work_id").exceptAll(expected).count() == 0
    assert expected.exceptAll(out.select("work_id")).count() == 0
    assert out.exceptAll(works).count() == 0


def test_subject_counts_stream_counts_pairs_once(spark, odd_dir, scratch):
    subject = Catalogue.read(spark, odd_dir).subject
    inbox = os.path.join(scratch, "inbox")
    files = _split(subject, os.path.join(scratch, "in"), inbox, "subject", 2)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    _arrive(files[0])
    subject_count_stream(spark, inbox, target, checkpoint, glob="subject*.parquet").awaitTermination()
    _arrive(files[1])
    subject_count_stream(spark, inbox, target, checkpoint, glob="subject*.parquet").awaitTermination()
    got = {r.subject: r.cnt for r in latest_subject_counts(spark, target).collect()}
    exact = cleanup.dedupe_subject(subject).groupBy("subject").agg(F.count(F.lit(1)).alias("cnt"))
    assert got == {r.subject: r.cnt for r in exact.collect()}


def test_price_stream_groups_null_keys(spark, odd_dir, scratch):
    prices = Catalogue.read(spark, odd_dir).product_size
    inbox = os.path.join(scratch, "inbox")
    files = _split(prices, os.path.join(scratch, "in"), inbox, "product_size", 2)
    for pair in files:
        _arrive(pair)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    keys = ["work_id", "size_id"]
    clean_stream(spark, inbox, "product_size", keys, target, checkpoint, glob="product_size*.parquet").awaitTermination()
    out = spark.read.parquet(target)
    expected = cleanup.dedupe_product_size(prices).select(*keys)
    assert out.count() == expected.count()
    assert out.select(*keys).exceptAll(expected).count() == 0
    assert out.exceptAll(prices).count() == 0


def test_stream_command_resumes_over_table_folders(spark, odd_dir, scratch):
    works = Catalogue.read(spark, odd_dir).works
    first, second = works.randomSplit([1.0, 1.0], seed=3)
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("tables", "out", "cp"))
    first.write.parquet(os.path.join(source, "works.parquet"))
    main(["stream", "works", source, target, checkpoint])
    assert spark.read.parquet(target).count() == first.select("work_id").distinct().count()
    second.write.mode("append").parquet(os.path.join(source, "works.parquet"))
    main(["stream", "works", source, target, checkpoint])
    out = spark.read.parquet(target)
    assert out.count() == out.select("work_id").distinct().count() == works.select("work_id").distinct().count()


def test_hours_stream_equals_clean_hours_after_every_batch(spark, odd_dir, scratch):
    hours = Catalogue.read(spark, odd_dir).museum_hours
    # Made-up ids beyond the precision of floats, nulls, and copies that arrive last but come first.
    late = "SELECT 9007199254740993L AS museum_id, 'Monday' AS day, {} AS open, {} AS close"
    parts = [*hours.randomSplit([1.0, 1.0], seed=5), *[spark.sql(late.format(*times)) for times in (("'b'", "'x'"), ("CAST(NULL AS STRING)", "'x'"), ("'a'", "CAST(NULL AS STRING)"), ("'a'", "'z'"))]]
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("tables", "out", "cp"))
    arrived = None
    for part in parts:
        part.write.mode("append").parquet(os.path.join(source, "museum_hours.parquet"))
        arrived = part if arrived is None else arrived.union(part)
        main(["stream", "museum_hours", source, target, checkpoint])
        got, expected = current_hours(spark, target), cleanup.clean_hours(arrived)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_batch_of_one_museum_writes_only_its_rows(spark, odd_dir, scratch):
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("tables", "out", "cp"))
    Catalogue.read(spark, odd_dir).museum_hours.write.parquet(os.path.join(source, "museum_hours.parquet"))
    main(["stream", "museum_hours", source, target, checkpoint])
    before = spark.read.parquet(target).count()
    new = spark.sql("SELECT -5L AS museum_id, 'Monday' AS day, explode(array('c', 'b', 'a')) AS open, 'x' AS close")
    new.write.mode("append").parquet(os.path.join(source, "museum_hours.parquet"))
    main(["stream", "museum_hours", source, target, checkpoint])
    log = spark.read.parquet(target)
    assert log.count() == before + 4 and log.where("museum_id = -5").groupBy("open").sum("copies").where("`sum(copies)` = 1").count() == 2
