"""Hot keys: one key holding a third of a table still gives exact results.

The tables are generated by Spark from a range; one work id (or one opening
day) holds a third of all rows, partly as exact copies, so the piecewise
expansion of heavy counts runs on real volumes.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from galleria.operators.cleaning import drop_copy_at, keep_first
from galleria.plans import cleanup
from galleria.schemas import SCHEMAS

ROWS = 300_000
HOT = ROWS // 3


@pytest.fixture(scope="module")
def hot_works(spark):
    ids = spark.range(ROWS).withColumn(
        "work_id", F.when(F.col("id") < HOT, F.lit(7)).otherwise(F.col("id"))
    )
    # The hot work has 1000 distinct titles, each repeated, so copies are both
    # exact repeats and different rows.
    works = ids.select(
        F.col("work_id").cast("long").alias("work_id"),
        F.concat(F.lit("t"), (F.col("id") % 1000).cast("string")).alias("name"),
        (F.col("id") % 13).cast("long").alias("artist_id"),
        F.lit("Baroque").alias("style"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 11).cast("long").alias("museum_id"),
    )
    return works.repartition(8)


def test_hot_key_keeps_its_first_copy(hot_works):
    clean = keep_first(hot_works, ["work_id"], ["name", "artist_id", "style", "museum_id"])
    assert clean.count() == ROWS - HOT + 1
    hot = clean.where("work_id = 7").collect()
    expected = (
        hot_works.where("work_id = 7")
        .orderBy(*[F.col(c).asc_nulls_last() for c in ("name", "artist_id", "style", "museum_id")])
        .first()
    )
    assert [tuple(r) for r in hot] == [tuple(expected)]


def test_hot_key_copy_numbers_are_complete(spark, hot_works):
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    tables = dict(empty, works=hot_works)
    report = cleanup.duplicate_report(tables)
    hot = report.where("work_id = 7")
    assert hot.count() == HOT - 1
    bounds = hot.agg(F.min("copy_no"), F.max("copy_no"), F.count_distinct("copy_no")).first()
    assert tuple(bounds) == (2, HOT, HOT - 1)
    assert report.count() == HOT - 1


def test_hot_day_drops_exactly_one_copy(spark):
    hours = spark.range(ROWS).select(
        F.when(F.col("id") < HOT, F.lit(1)).otherwise(F.col("id")).cast("long").alias("museum_id"),
        F.lit("Monday").alias("day"),
        F.when(F.col("id") < HOT, F.lit("09:00:AM")).otherwise(F.lit("10:00:AM")).alias("open"),
        F.lit("05:00:PM").alias("close"),
    )
    kept = drop_copy_at(hours, ["museum_id", "day"], 2, ["open", "close"])
    assert kept.count() == ROWS - 1
    assert kept.where("museum_id = 1").count() == HOT - 1
