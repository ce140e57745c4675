"""Removing repeated rows: the clean snapshot, its audit trail and its counts.

Works, prices, subject tags and image links keep one row per key; opening
hours lose exactly the second copy of a repeated (museum, day), so a third
copy survives.  Artists, museums and canvas sizes pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.cleaning import copy_counts, drop_copy_at, keep_first
from galleria.operators.grouping import spread
from galleria.operators.multiplicity import explode_range
from galleria.schemas import REPORT_KEY_COLUMNS, TABLE_NAMES
from galleria.sources.files import latest_run, publish, read_catalogue, row_counts, run_counts

# Copy order of each cleaned table: the columns compared, in turn, to pick the survivor.
WORKS_ORDER = ("name", "artist_id", "style", "museum_id")
PRODUCT_SIZE_ORDER = ("sale_price", "regular_price")
IMAGE_LINK_ORDER = ("url", "thumbnail_small_url", "thumbnail_large_url")
HOURS_ORDER = ("open", "close")

# Keys whose rows are copies of one another, per de-duplicated table.
DEDUPE_KEYS = {
    "works": ("work_id",),
    "product_size": ("work_id", "size_id"),
    "subject": ("work_id", "subject"),
    "image_link": ("work_id",),
}
HOURS_KEYS = ("museum_id", "day")


def dedupe_works(works: DataFrame) -> DataFrame:
    """One works row per work_id: the first by title, artist, style, museum."""
    return keep_first(works, DEDUPE_KEYS["works"], WORKS_ORDER)


def dedupe_product_size(product_size: DataFrame) -> DataFrame:
    """One price row per (work_id, size_id): the lowest sale, then regular, price."""
    return keep_first(product_size, DEDUPE_KEYS["product_size"], PRODUCT_SIZE_ORDER)


def dedupe_subject(subject: DataFrame) -> DataFrame:
    """One row per distinct (work_id, subject) tag, subjects compared exactly."""
    return keep_first(subject, DEDUPE_KEYS["subject"])


def dedupe_image_link(image_link: DataFrame) -> DataFrame:
    """One image record per work_id: the first by url, then thumbnails."""
    return keep_first(image_link, DEDUPE_KEYS["image_link"], IMAGE_LINK_ORDER)


def clean_hours(museum_hours: DataFrame) -> DataFrame:
    """Opening hours without the second copy of each repeated (museum_id, day).

    Copies are ordered by opening then closing text; days compare exactly, so
    'Monday' and 'MONDAY' are different groups.  Third and later copies stay.
    """
    return drop_copy_at(museum_hours, HOURS_KEYS, 2, HOURS_ORDER)


# How each cleaned table is derived from its raw table; others stay as they are.
CLEANERS = {
    "works": dedupe_works,
    "product_size": dedupe_product_size,
    "subject": dedupe_subject,
    "image_link": dedupe_image_link,
    "museum_hours": clean_hours,
}


def work_ids(cat: Catalogue) -> DataFrame:
    """Distinct non-null work ids: the same set in the raw and the clean works."""
    return spread(cat.works, ["work_id"]).where(F.col("work_id").isNotNull()).distinct()


def hours_days(cat: Catalogue) -> DataFrame:
    """Distinct (museum_id, day) of the hours: the same set before and after cleanup."""
    return cat.museum_hours.select("museum_id", "day").distinct()


def price_pairs(cat: Catalogue) -> DataFrame:
    """Distinct (work_id, size_id) price keys: exactly the clean price rows' keys."""
    return spread(cat.product_size, ["work_id", "size_id"]).distinct()


def clean_hours_per_museum(cat: Catalogue, name: str = "rows") -> DataFrame:
    """Clean opening-hours rows per museum_id, a null id being one group.

    Cleanup removes one row from every (museum_id, day) seen twice or more, so
    the count follows from per-day counts of the raw rows, hash aggregates
    only; a stored clean snapshot is counted directly.
    """
    if cat.has_stored_clean:
        return cat.clean.museum_hours.groupBy("museum_id").agg(F.count(F.lit(1)).alias(name))
    per_day = cat.museum_hours.groupBy("museum_id", "day").agg(F.count(F.lit(1)).alias("__rows"))
    kept = F.col("__rows") - F.when(F.col("__rows") >= 2, 1).otherwise(0)
    return per_day.groupBy("museum_id").agg(F.sum(kept).cast("long").alias(name))


def clean_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean snapshot of a raw catalogue, as lazy DataFrames."""
    return {name: CLEANERS[name](df) if name in CLEANERS else df for name, df in tables.items()}


def image_link_count(image_link: DataFrame) -> DataFrame:
    """One row: image records left after removing repeated work ids."""
    return image_link.select("work_id").distinct().agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_report(tables: Mapping[str, DataFrame] | Catalogue) -> DataFrame:
    """Every raw row the cleanup removes, as (table, key, copy position).

    Only the number of copies per key matters: a key with ``c`` rows loses
    copies 2..c (copy 2 only, for opening hours).  Keys are counted in tasks
    of a bounded number of rows; the copy numbers of all tables are then expanded in
    one pass, piecewise for heavy keys, so a key holding most of a table does
    not pin one task.
    """
    groups = [(table, keys) for table, keys in DEDUPE_KEYS.items()] + [("museum_hours", HOURS_KEYS)]
    counted = None
    for table, keys in groups:
        counts = copy_counts(tables[table], keys, "copies")
        cols = [F.lit(table).alias("table_name")]
        for name, kind in REPORT_KEY_COLUMNS:
            cols.append((F.col(name) if name in keys else F.lit(None)).cast(kind).alias(name))
        last = F.lit(2) if table == "museum_hours" else F.col("copies")
        part = counts.select(*cols, last.cast("long").alias("last_copy"))
        counted = part if counted is None else counted.unionByName(part)
    expanded = explode_range(counted, F.lit(2), F.col("last_copy"), "copy_no")
    return expanded.select("table_name", *[name for name, _ in REPORT_KEY_COLUMNS], "copy_no")


def write_clean_catalogue(spark: SparkSession, raw: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the clean snapshot of ``raw`` below ``target`` and publish it.

    The eight clean tables are written into a new run folder and published
    together only after all of them are written (``publish``), so a reader of
    the latest snapshot never sees a half-written one, and a rerun after a
    stop simply publishes a complete, identical snapshot.  Returns
    table_name, raw_rows, clean_rows and removed_rows.
    """
    raw_tables = {name: raw[name] for name in TABLE_NAMES}
    raw_rows = row_counts(raw_tables)
    folder = publish(spark, clean_tables(raw_tables), target, tag="clean")
    read = spark.createDataFrame([(n, raw_rows[n]) for n in TABLE_NAMES], "table_name string, raw_rows bigint")
    clean_rows = run_counts(spark, target, folder).withColumnRenamed("rows", "clean_rows")
    return read.join(clean_rows, "table_name").select(
        "table_name", "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows")
    )


def latest_snapshot(spark: SparkSession, target: str) -> str:
    """Folder of the most recently published clean snapshot below ``target``."""
    return latest_run(spark, target)


# SQL statements (DuckDB, over the raw tables) of the clean tables, for tests.
CLEAN_TABLES_SQL = """
clean_works AS (
  SELECT work_id, name, artist_id, style, museum_id FROM (
    SELECT *, row_number() OVER (PARTITION BY work_id
      ORDER BY name ASC NULLS LAST, artist_id ASC NULLS LAST, style ASC NULLS LAST, museum_id ASC NULLS LAST) AS rn
    FROM works) WHERE rn = 1),
clean_product_size AS (
  SELECT work_id, size_id, sale_price, regular_price FROM (
    SELECT *, row_number() OVER (PARTITION BY work_id, size_id
      ORDER BY sale_price ASC NULLS LAST, regular_price ASC NULLS LAST) AS rn
    FROM product_size) WHERE rn = 1),
clean_subject AS (SELECT DISTINCT work_id, subject FROM subject),
clean_image_link AS (
  SELECT work_id, url, thumbnail_small_url, thumbnail_large_url FROM (
    SELECT *, row_number() OVER (PARTITION BY work_id
      ORDER BY url ASC NULLS LAST, thumbnail_small_url ASC NULLS LAST, thumbnail_large_url ASC NULLS LAST) AS rn
    FROM image_link) WHERE rn = 1),
clean_hours AS (
  SELECT museum_id, "day", "open", "close" FROM (
    SELECT *, row_number() OVER (PARTITION BY museum_id, "day"
      ORDER BY "open" ASC NULLS LAST, "close" ASC NULLS LAST) AS rn
    FROM museum_hours) WHERE rn <> 2)
"""


def over_clean(body: str) -> str:
    """A SQL statement ``body`` that may read the clean_* tables."""
    return f"WITH {CLEAN_TABLES_SQL} SELECT * FROM ({body}) AS result"


DEDUPE_WORKS_SQL = over_clean("SELECT * FROM clean_works")
DEDUPE_PRODUCT_SIZE_SQL = over_clean("SELECT * FROM clean_product_size")
DEDUPE_SUBJECT_SQL = over_clean("SELECT * FROM clean_subject")
DEDUPE_IMAGE_LINK_SQL = over_clean("SELECT * FROM clean_image_link")
CLEAN_HOURS_SQL = over_clean("SELECT * FROM clean_hours")
IMAGE_LINK_COUNT_SQL = over_clean("SELECT count(*)::BIGINT AS row_count FROM clean_image_link")

DUPLICATE_REPORT_SQL = """
SELECT 'works' AS table_name, work_id, NULL::BIGINT AS size_id, NULL::VARCHAR AS subject,
       NULL::BIGINT AS museum_id, NULL::VARCHAR AS "day", rn AS copy_no
FROM (SELECT work_id, row_number() OVER (PARTITION BY work_id) AS rn FROM works) WHERE rn > 1
UNION ALL
SELECT 'product_size', work_id, size_id, NULL, NULL, NULL, rn
FROM (SELECT work_id, size_id, row_number() OVER (PARTITION BY work_id, size_id) AS rn FROM product_size) WHERE rn > 1
UNION ALL
SELECT 'subject', work_id, NULL, subject, NULL, NULL, rn
FROM (SELECT work_id, subject, row_number() OVER (PARTITION BY work_id, subject) AS rn FROM subject) WHERE rn > 1
UNION ALL
SELECT 'image_link', work_id, NULL, NULL, NULL, NULL, rn
FROM (SELECT work_id, row_number() OVER (PARTITION BY work_id) AS rn FROM image_link) WHERE rn > 1
UNION ALL
SELECT 'museum_hours', NULL, NULL, NULL, museum_id, "day", rn
FROM (SELECT museum_id, "day", row_number() OVER (PARTITION BY museum_id, "day") AS rn FROM museum_hours) WHERE rn = 2
"""

CLEAN_CATALOGUE_SQL = over_clean(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS raw_rows, "
        f"(SELECT count(*) FROM {clean})::BIGINT AS clean_rows, "
        f"((SELECT count(*) FROM {name}) - (SELECT count(*) FROM {clean}))::BIGINT AS removed_rows"
        for name, clean in (
            ("artist", "artist"),
            ("museum", "museum"),
            ("museum_hours", "clean_hours"),
            ("canvas_size", "canvas_size"),
            ("works", "clean_works"),
            ("product_size", "clean_product_size"),
            ("subject", "clean_subject"),
            ("image_link", "clean_image_link"),
        )
    )
)
