"""Prices: discount checks, the priciest sizes, price extremes and enrichment.

Extremes of a price column are one-row aggregates (partial per task, then
merged) used as scalar values, so finding the top or bottom rows is a filter
over the table and never a single-partition sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.grouping import count_by
from galleria.operators.membership import unmatched
from galleria.operators.ranking import top_k, value_bounds
from galleria.operators.cleaning import keep_first
from galleria.plans.cleanup import WORKS_ORDER, over_clean, price_pairs
from galleria.sources.files import write_table

HALF = Decimal("0.5")


def above_regular_count(cat: Catalogue) -> DataFrame:
    """One row: raw price rows (with a work) asking more than the regular price."""
    ps = cat.product_size
    hits = ps.where((F.col("sale_price") > F.col("regular_price")) & F.col("work_id").isNotNull())
    return hits.agg(F.count(F.lit(1)).alias("no_of_paintings"))


def below_half_price(cat: Catalogue) -> DataFrame:
    """Raw price rows asking under half the regular price, compared in decimal."""
    return cat.product_size.where(F.col("sale_price") < F.col("regular_price") * F.lit(HALF))


def _top_priced(ps: DataFrame) -> DataFrame:
    """Rows holding the highest sale price; every row when no price is set."""
    highest = ps.select(F.max("sale_price")).scalar()
    return ps.where(F.col("sale_price").eqNullSafe(highest))


def priciest_size(cat: Catalogue) -> DataFrame:
    """Canvas sizes carrying the highest raw sale price, once each."""
    ps = cat.product_size
    highest = ps.select(F.max("sale_price")).scalar()
    top_sizes = ps.where(F.col("sale_price") == highest).select("size_id")
    return cat.canvas_size.join(top_sizes, "size_id", "left_semi").select("size_id", "label")


def priciest_size_dense(cat: Catalogue) -> DataFrame:
    """Every top-priced raw price row with its canvas label, repeats kept."""
    top = _top_priced(cat.product_size).join(cat.canvas_size.select("size_id", "label"), "size_id")
    return top.select(F.col("label").alias("canva_size"), F.col("sale_price").alias("price"))


def priciest_size_rank(cat: Catalogue) -> DataFrame:
    """The same rows as ``priciest_size_dense``, under the rank answer's names."""
    top = _top_priced(cat.product_size).join(cat.canvas_size.select("size_id", "label"), "size_id")
    return top.select(F.col("label").alias("canva"), "sale_price")


def _with_clean_work(cat: Catalogue, rows: DataFrame, row_keys: tuple[str, ...]) -> DataFrame:
    """Each of ``rows`` (unique by ``row_keys``) joined to its clean works row.

    Without a stored clean snapshot the rows are joined to every raw copy of
    their work and the first copy in works copy order is kept per row; since
    cleanup chooses per work_id, this is the clean works row.  Only the joined
    rows are de-duplicated, so the works table is scanned once and never
    shuffled as a whole.
    """
    works_cols = ["work_id", "name", "artist_id", "style", "museum_id"]
    if cat.has_stored_clean:
        return rows.join(cat.clean.works.select(*works_cols), "work_id")
    joined = rows.join(cat.works.select(*works_cols), "work_id")
    return keep_first(joined, row_keys, WORKS_ORDER)


def _enrich(cat: Catalogue, rows: DataFrame, row_keys: tuple[str, ...] = ("work_id", "size_id")) -> DataFrame:
    """Join price rows to their work, the work's museum and artist, and the canvas."""
    works = _with_clean_work(cat, rows, row_keys).withColumnRenamed("name", "painting_name").drop("style")
    museums = cat.museum.select(
        "museum_id", F.col("name").alias("museum_name"), F.col("city").alias("museum_city"), "country"
    )
    return (
        works.join(museums, "museum_id")
        .join(cat.artist.select("artist_id", "full_name"), "artist_id")
        .join(cat.canvas_size.select("size_id", F.col("label").alias("canvas_label")), "size_id")
    )


def price_extremes_flagged(cat: Catalogue) -> DataFrame:
    """Highest- and lowest-priced clean price rows with artist, work, museum, canvas."""
    ps = cat.clean.product_size
    bounds = value_bounds(ps, "sale_price").select(F.struct("high", "low").alias("b")).scalar()
    high, low = bounds.getField("high"), bounds.getField("low")
    price = F.col("sale_price")
    extremes = ps.where((price == high) | (price == low)).withColumn(
        "cost_flag", F.when(price == high, F.lit("EXPENSIVE")).otherwise(F.lit("INEXPENSIVE"))
    )
    return _enrich(cat, extremes).select(
        "full_name", "sale_price", "painting_name", "museum_name", "museum_city", "canvas_label", "cost_flag"
    )


def price_extremes_ranked(cat: Catalogue) -> DataFrame:
    """The extremes found by ranking with null prices lowest, without a flag."""
    ps = cat.clean.product_size
    bounds = value_bounds(ps, "sale_price").select(F.struct("high", "low", "has_null").alias("b")).scalar()
    high, low, has_null = bounds.getField("high"), bounds.getField("low"), bounds.getField("has_null")
    price = F.col("sale_price")
    first_down = price.eqNullSafe(high)
    first_up = F.when(has_null, price.isNull()).otherwise(price == low)
    kept = ps.where(first_down | F.coalesce(first_up, F.lit(False)))
    return _enrich(cat, kept).select(
        F.col("painting_name").alias("painting"),
        "sale_price",
        F.col("full_name").alias("artist"),
        F.col("museum_name").alias("museum"),
        F.col("museum_city").alias("city"),
        F.col("canvas_label").alias("canvas"),
    )


def priced_works_enriched(cat: Catalogue) -> DataFrame:
    """Every displayed, priced clean work with artist, museum and canvas label.

    The works side is narrowed to displayed works of known artists before it
    meets the price table, the largest one.
    """
    c = cat.clean
    works = (
        c.works.select("work_id", F.col("name").alias("painting_name"), "artist_id", "museum_id")
        .join(c.museum.select("museum_id", F.col("name").alias("museum_name"), F.col("city").alias("museum_city"), "country"), "museum_id")
        .join(c.artist.select("artist_id", "full_name"), "artist_id")
    )
    sizes = c.canvas_size.select("size_id", F.col("label").alias("canvas_label"))
    joined = c.product_size.join(works, "work_id").join(sizes, "size_id")
    return joined.select(
        "work_id", "size_id", "sale_price", "regular_price", "painting_name", "full_name",
        "museum_name", "museum_city", "country", "canvas_label",
    )


def write_priced_works_enriched(cat: Catalogue, target: str) -> str:
    """Write ``priced_works_enriched`` as the table ``priced_works_enriched``."""
    return write_table(priced_works_enriched(cat), target, "priced_works_enriched")


def price_extremes_per_size(cat: Catalogue) -> DataFrame:
    """Per canvas size, the clean price rows at its highest and lowest sale price.

    Both ends are rank filters within the size, so each task sends only its own
    extreme rows of a size, however many rows the size has.  A size with a single
    price has it as its highest one only.
    """
    ps = cat.clean.product_size.where(F.col("sale_price").isNotNull() & F.col("size_id").isNotNull())
    ps = ps.select("size_id", "work_id", "sale_price")
    high = top_k(ps, "sale_price", 1, partition_by=["size_id"])
    low = top_k(ps, "sale_price", 1, descending=False, partition_by=["size_id"])
    low = low.join(high.select("size_id", "sale_price").distinct(), ["size_id", "sale_price"], "left_anti")
    return high.withColumn("cost_flag", F.lit("EXPENSIVE")).unionByName(low.withColumn("cost_flag", F.lit("INEXPENSIVE")))


def least_popular_sizes(cat: Catalogue, k: int = 3) -> DataFrame:
    """Canvas sizes ranked ``k`` or better by fewest clean price rows, ties kept.

    Clean price rows are one per distinct (work_id, size_id), so they are
    counted from the distinct raw keys.
    """
    counts = count_by(price_pairs(cat).where(F.col("size_id").isNotNull()), ["size_id"], "__n")
    sizes = cat.canvas_size.select("size_id", "label").join(counts, "size_id", "left")
    sizes = sizes.withColumn("no_of_paintings", F.coalesce(F.col("__n"), F.lit(0)).cast("long")).drop("__n")
    return top_k(sizes, "no_of_paintings", k, ties="rank", descending=False)


def museum_price_summary(cat: Catalogue) -> DataFrame:
    """Per museum: priced displayed works and their lowest and highest asking price.

    Clean price rows with a sale price are reduced to one row per work (a
    partial aggregate) before they meet the displayed clean works, then per
    museum: no_of_priced_works counts works with at least one priced size,
    lowest_price and highest_price span all their sizes.  Museums missing from
    the museum table are left out.
    """
    c = cat.clean
    per_work = (
        c.product_size.where(F.col("sale_price").isNotNull() & F.col("work_id").isNotNull())
        .groupBy("work_id")
        .agg(F.min("sale_price").alias("__low"), F.max("sale_price").alias("__high"))
    )
    shown = c.works.where(F.col("museum_id").isNotNull()).select("work_id", "museum_id")
    per_museum = per_work.join(shown, "work_id").groupBy("museum_id").agg(
        F.count(F.lit(1)).alias("no_of_priced_works"),
        F.min("__low").alias("lowest_price"),
        F.max("__high").alias("highest_price"),
    )
    named = per_museum.join(c.museum.select("museum_id", F.col("name").alias("museum_name")), "museum_id")
    return named.select("museum_id", "museum_name", "no_of_priced_works", "lowest_price", "highest_price")


def works_without_price(cat: Catalogue) -> DataFrame:
    """Clean works with no clean price row (null price work ids match nothing).

    Cleanup keeps at least one price row per work id, so the priced ids are the
    distinct raw ids and the price table needs no de-duplication here.
    """
    return unmatched(cat.clean.works, cat.product_size, "work_id").select("work_id", "name")


def price_outliers(cat: Catalogue) -> DataFrame:
    """Clean asking prices far outside the usual range of their canvas size.

    The usual range of a size reaches from its lower to its upper quartile, widened
    by one and a half times their distance at both ends; prices on its ends are
    usual.  Quartiles are prices that occur, read off the size's histogram of
    prices, so no task sorts the rows of a common size.  Limits are compared doubled,
    in exact decimals.
    """
    priced = cat.clean.product_size.where(F.col("sale_price").isNotNull()).select("size_id", "work_id", "sale_price")
    histogram = priced.groupBy("size_id", "sale_price").agg(F.count(F.lit(1)).alias("__rows"))
    size = Window.partitionBy("size_id")
    histogram = histogram.withColumn("__upto", F.sum("__rows").over(size.orderBy("sale_price"))).withColumn("__all", F.sum("__rows").over(size))
    quartiles = histogram.groupBy(F.col("size_id").alias("__size")).agg(
        *[F.min(F.when(4 * F.col("__upto") >= quarters * F.col("__all"), F.col("sale_price"))).alias(name) for name, quarters in (("q1", 1), ("q3", 3))]
    )
    low = 2 * F.col("sale_price") < 5 * F.col("q1") - 3 * F.col("q3")
    high = 2 * F.col("sale_price") > 5 * F.col("q3") - 3 * F.col("q1")
    judged = priced.join(quartiles, F.col("size_id").eqNullSafe(F.col("__size"))).withColumn("side", F.when(low, "low").when(high, "high"))
    return judged.where(F.col("side").isNotNull()).select("size_id", "work_id", "sale_price", "q1", "q3", "side")


ABOVE_REGULAR_COUNT_SQL = """
SELECT count(work_id)::BIGINT AS no_of_paintings FROM product_size WHERE sale_price > regular_price
"""

BELOW_HALF_PRICE_SQL = "SELECT * FROM product_size WHERE sale_price < regular_price * 0.5"

PRICIEST_SIZE_SQL = """
SELECT size_id, label FROM canvas_size WHERE size_id IN (
  SELECT size_id FROM product_size WHERE sale_price = (SELECT max(sale_price) FROM product_size))
"""

PRICED_WORKS_ENRICHED_SQL = over_clean("""
SELECT p.work_id, p.size_id, p.sale_price, p.regular_price, w.name AS painting_name, a.full_name,
       m.name AS museum_name, m.city AS museum_city, m.country, c.label AS canvas_label
FROM clean_product_size p JOIN clean_works w ON w.work_id = p.work_id
JOIN museum m ON m.museum_id = w.museum_id
JOIN artist a ON a.artist_id = w.artist_id
JOIN canvas_size c ON c.size_id = p.size_id
""")

PRICE_EXTREMES_PER_SIZE_SQL = over_clean("""
SELECT p.size_id, p.work_id, p.sale_price,
       CASE WHEN p.sale_price = b.high THEN 'EXPENSIVE' ELSE 'INEXPENSIVE' END AS cost_flag
FROM clean_product_size p JOIN (
  SELECT size_id, max(sale_price) AS high, min(sale_price) AS low FROM clean_product_size
  WHERE sale_price IS NOT NULL GROUP BY size_id) b
ON p.size_id = b.size_id WHERE p.sale_price = b.high OR p.sale_price = b.low
""")

LEAST_POPULAR_SIZES_SQL = over_clean("""
SELECT size_id, label, no_of_paintings FROM (
  SELECT c.size_id, c.label, count(p.size_id)::BIGINT AS no_of_paintings,
         rank() OVER (ORDER BY count(p.size_id) ASC) AS rnk
  FROM canvas_size c LEFT JOIN clean_product_size p ON p.size_id = c.size_id
  GROUP BY c.size_id, c.label)
WHERE rnk <= 3
""")

MUSEUM_PRICE_SUMMARY_SQL = over_clean("""
SELECT m.museum_id, m.name AS museum_name, count(DISTINCT w.work_id)::BIGINT AS no_of_priced_works,
       min(p.sale_price) AS lowest_price, max(p.sale_price) AS highest_price
FROM clean_product_size p JOIN clean_works w ON w.work_id = p.work_id
JOIN museum m ON m.museum_id = w.museum_id
WHERE p.sale_price IS NOT NULL
GROUP BY m.museum_id, m.name
""")

WORKS_WITHOUT_PRICE_SQL = over_clean("""
SELECT w.work_id, w.name FROM clean_works w
WHERE NOT EXISTS (SELECT 1 FROM clean_product_size p WHERE p.work_id = w.work_id)
""")

PRICE_OUTLIERS_SQL = over_clean("""
SELECT p.size_id, p.work_id, p.sale_price, q.q1, q.q3, CASE WHEN p.sale_price < q.q1 THEN 'low' ELSE 'high' END AS side
FROM clean_product_size p JOIN (
  SELECT size_id, min(sale_price) FILTER (4 * place >= n) AS q1, min(sale_price) FILTER (4 * place >= 3 * n) AS q3
  FROM (SELECT size_id, sale_price, row_number() OVER (PARTITION BY size_id ORDER BY sale_price) AS place, count(*) OVER (PARTITION BY size_id) AS n
        FROM clean_product_size WHERE sale_price IS NOT NULL)
  GROUP BY size_id) q ON p.size_id IS NOT DISTINCT FROM q.size_id
WHERE p.sale_price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.sale_price > q.q3 + 1.5 * (q.q3 - q.q1)
""")
