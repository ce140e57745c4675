"""Museums: empty ones, invalid cities, the largest collections and countries.

Counts are taken per museum on the works table before any join, so the large
table is reduced by a partial aggregate before it meets the museum table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.functions.text import contains_digit, is_numeric
from galleria.operators.cleaning import keep_first
from galleria.operators.grouping import count_by, spread
from galleria.operators.membership import unmatched
from galleria.operators.ranking import at_rank, attach_ranks, top_k
from galleria.plans.cleanup import over_clean, price_pairs, work_ids


def undisplayed_works(cat: Catalogue) -> DataFrame:
    """Titles of raw works rows with no museum, repeats kept."""
    return cat.works.where(F.col("museum_id").isNull()).select(F.col("name").alias("paintings"))


def empty_museums_not_in(cat: Catalogue) -> DataFrame:
    """Museums whose id is not among the raw works' museum ids, null-aware.

    One undisplayed work (a null museum id) empties the result, as ``NOT IN``
    does; ``empty_museums`` answers the plain question.
    """
    return unmatched(cat.museum, cat.works, "museum_id", null_aware=True)


def empty_museums(cat: Catalogue) -> DataFrame:
    """Museums that no raw works row points to."""
    return unmatched(cat.museum, cat.works, "museum_id")


def non_numeric_city(cat: Catalogue) -> DataFrame:
    """Museums whose city is not a number (null cities included)."""
    city = F.col("city")
    return cat.museum.where(city.isNull() | ~is_numeric(city)).select(
        F.col("name").alias("museum_name"), "city"
    )


def city_with_digit(cat: Catalogue) -> DataFrame:
    """Museums whose city holds a digit: invalid city information."""
    return cat.museum.where(contains_digit("city")).select(F.col("name").alias("museum_name"), "city")


def works_per_museum(cat: Catalogue) -> DataFrame:
    """Clean works rows per non-null museum_id, unknown museums included."""
    works = cat.clean.works.where(F.col("museum_id").isNotNull())
    return count_by(works, ["museum_id"], "no_of_paintings")


def top_museums(cat: Catalogue, k: int = 5) -> DataFrame:
    """Names of the ``k`` museums with most works, ties cut by smaller id."""
    kept = top_k(works_per_museum(cat), "no_of_paintings", k, ties="cut", tiebreak=["museum_id"])
    # At most k ids: a proven bound, so broadcasting them is safe.
    return cat.museum.join(F.broadcast(kept.select("museum_id")), "museum_id", "left_semi").select("name")


def top_museums_dense(cat: Catalogue, k: int = 5) -> DataFrame:
    """Names of all museums in the ``k`` highest work-count levels."""
    kept = top_k(works_per_museum(cat), "no_of_paintings", k, ties="dense")
    return cat.museum.join(kept.select("museum_id"), "museum_id", "left_semi").select("name")


def museum_rankings(cat: Catalogue) -> DataFrame:
    """Every museum id holding works, with its count and gapped and dense ranks."""
    ranked = attach_ranks(works_per_museum(cat), "no_of_paintings", rank_col="rnk", dense_col="dense_rnk")
    names = cat.museum.select("museum_id", "name")
    return ranked.join(names, "museum_id", "left").select("museum_id", "name", "no_of_paintings", "rnk", "dense_rnk")


def top_museums_per_country(cat: Catalogue, k: int = 3) -> DataFrame:
    """Within each country, museums ranked ``k`` or better by works, ties kept."""
    counted = works_per_museum(cat).join(cat.museum.select("museum_id", "name", "country"), "museum_id")
    ranked = top_k(counted, "no_of_paintings", k, ties="rank", partition_by=["country"], rank_col="rnk")
    return ranked.select("country", "museum_id", "name", "no_of_paintings", "rnk")


def works_per_country(cat: Catalogue) -> DataFrame:
    """Displayed clean works per country (null country a group)."""
    per_museum = works_per_museum(cat).join(cat.museum.select("museum_id", "country"), "museum_id")
    return per_museum.groupBy("country").agg(F.sum("no_of_paintings").cast("long").alias("no_of_paintings"))


def country_rankings(cat: Catalogue) -> DataFrame:
    """Every country by displayed works, with gapped rank."""
    return attach_ranks(works_per_country(cat), "no_of_paintings", rank_col="rnk")


def fifth_country(cat: Catalogue, n: int = 5) -> DataFrame:
    """Countries at exactly rank ``n`` by displayed works; empty when a tie skips it."""
    return at_rank(works_per_country(cat), "no_of_paintings", n)


def _in_valid_cities(cat: Catalogue) -> DataFrame:
    """Country and city of museums with a country and a digit-free city."""
    city, country = F.col("city"), F.col("country")
    return cat.museum.where(city.isNotNull() & country.isNotNull() & ~contains_digit(city)).select("country", "city")


def country_city_lists(cat: Catalogue) -> DataFrame:
    """Per country, its digit-free museum cities as a sorted list, with counts.

    ``collect_set`` is merged from per-task partial sets, so each country
    carries one entry per distinct city through the shuffle.
    """
    return _city_lists(_in_valid_cities(cat))


def _city_lists(valid: DataFrame) -> DataFrame:
    grouped = valid.groupBy("country").agg(
        F.array_sort(F.collect_set("city")).alias("__cities"),
        F.count(F.lit(1)).alias("no_of_museums"),
    )
    return grouped.select(
        "country",
        F.array_join("__cities", ", ").alias("cities"),
        F.size("__cities").cast("long").alias("no_of_cities"),
        "no_of_museums",
    )


def top_country_cities(cat: Catalogue) -> DataFrame:
    """Countries with the most distinct valid cities, ranked by city count."""
    return _leading_countries(cat, "no_of_cities")


def top_country_museums(cat: Catalogue) -> DataFrame:
    """Countries with the most museums in valid cities, ranked by museum count."""
    return _leading_countries(cat, "no_of_museums")


def _leading_countries(cat: Catalogue, by: str) -> DataFrame:
    """City lists of the countries with the highest count ``by``; other countries are only counted."""
    valid = _in_valid_cities(cat)
    counted = count_by(valid, ["country", "city"], "museums").groupBy("country").agg(
        F.count(F.lit(1)).alias("no_of_cities"), F.sum("museums").alias("no_of_museums")
    )
    leading = top_k(counted, by, 1, ties="rank").select("country")
    return _city_lists(valid.join(leading, "country", "left_semi")).select("country", "cities", "no_of_museums")


# Each relation: referring table, its column, and the table and key referred to.
RELATIONS = (
    ("works.artist_id", "works", "artist_id", "artist", "artist_id"),
    ("works.museum_id", "works", "museum_id", "museum", "museum_id"),
    ("museum_hours.museum_id", "museum_hours", "museum_id", "museum", "museum_id"),
    ("product_size.work_id", "product_size", "work_id", "works", "work_id"),
    ("product_size.size_id", "product_size", "size_id", "canvas_size", "size_id"),
    ("subject.work_id", "subject", "work_id", "works", "work_id"),
    ("image_link.work_id", "image_link", "work_id", "works", "work_id"),
)


def _clean_reference_counts(cat: Catalogue) -> DataFrame:
    """(relation, target, value, refs): non-null references per value in the clean tables.

    Works references need the surviving copy of each work.  Every other
    reference is a key column of its table, and cleanup only removes copies
    of a key, so its clean count follows from the raw keys with hash
    aggregates: one per distinct price (work, size) pair, tag pair or image
    work id, and for opening hours ``c - 1`` rows per (museum, day) seen
    ``c >= 2`` times.  A stored clean snapshot is counted directly.
    """
    def stacked(df: DataFrame, relation: str, target: str, column: str, refs: str | None = None) -> DataFrame:
        weight = F.col(refs) if refs else F.lit(1)
        return df.select(
            F.lit(relation).alias("relation"),
            F.lit(target).alias("target"),
            F.col(column).cast("long").alias("value"),
            weight.cast("long").alias("refs"),
        )

    c = cat.clean
    parts = [
        stacked(c.works, "works.artist_id", "artist", "artist_id"),
        stacked(c.works, "works.museum_id", "museum", "museum_id"),
    ]
    if cat.has_stored_clean:
        parts += [
            stacked(c.museum_hours, "museum_hours.museum_id", "museum", "museum_id"),
            stacked(c.product_size, "product_size.work_id", "works", "work_id"),
            stacked(c.product_size, "product_size.size_id", "canvas_size", "size_id"),
            stacked(c.subject, "subject.work_id", "works", "work_id"),
            stacked(c.image_link, "image_link.work_id", "works", "work_id"),
        ]
    else:
        days = count_by(cat.museum_hours, ["museum_id", "day"], "__rows")
        kept = days.withColumn("__kept", F.col("__rows") - F.when(F.col("__rows") >= 2, 1).otherwise(0))
        sizes = price_pairs(cat)
        parts += [
            stacked(kept, "museum_hours.museum_id", "museum", "museum_id", "__kept"),
            stacked(sizes, "product_size.work_id", "works", "work_id"),
            stacked(sizes, "product_size.size_id", "canvas_size", "size_id"),
            stacked(spread(cat.subject, ["work_id", "subject"]).distinct(), "subject.work_id", "works", "work_id"),
            stacked(spread(cat.image_link, ["work_id"]).distinct(), "image_link.work_id", "works", "work_id"),
        ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def museum_highlights(cat: Catalogue, levels: int = 3) -> DataFrame:
    """Per museum, the displayed works at its ``levels`` highest prices, ties kept, for a visitor's guide.

    A work's price is its highest asking price.  The levels are found among the
    distinct prices of a museum, so a museum with very many works, or very many
    at one price, is never sorted in one task.
    """
    asked = cat.clean.product_size.where("work_id IS NOT NULL AND sale_price IS NOT NULL").groupBy("work_id").agg(F.max("sale_price").alias("price"))
    priced = cat.clean.works.where(F.col("museum_id").isNotNull()).join(asked, "work_id")
    distinct = priced.select("museum_id", "price").distinct()
    highest = top_k(distinct, "price", levels, ties="cut", partition_by=["museum_id"], rank_col="price_level")
    museums = keep_first(cat.museum, ["museum_id"]).select("museum_id", F.col("name").alias("museum_name"))
    artists = keep_first(cat.artist, ["artist_id"]).select("artist_id", "full_name")
    shown = priced.join(highest.join(museums, "museum_id"), ["museum_id", "price"]).join(artists, "artist_id", "left")
    return shown.select("museum_id", "museum_name", "work_id", F.col("name").alias("painting_name"), "full_name", "price", F.col("price_level").cast("int").alias("price_level"))


def orphan_references(cat: Catalogue) -> DataFrame:
    """Per relation of the clean catalogue: references checked and orphans found.

    References of all relations are stacked into one (relation, target, value)
    table and summed per value in a single partial aggregate, so a heavily
    referenced id crosses the shuffle once per task; all referred keys are
    stacked into one distinct (target, value) table; one join tells which
    values resolve.
    """
    refs = _clean_reference_counts(cat).where(F.col("value").isNotNull())
    per_value = refs.groupBy("relation", "target", "value").agg(F.sum("refs").alias("refs"))
    keys = None
    for target, key in sorted({(t, k) for _, _, _, t, k in RELATIONS}):
        # Cleanup keeps one row per work_id, so raw works has the same key set.
        source = work_ids(cat) if target == "works" else cat.clean[target].select(key)
        part = source.select(F.lit(target).alias("target"), F.col(key).cast("long").alias("value"))
        keys = part if keys is None else keys.unionByName(part)
    known = keys.where(F.col("value").isNotNull()).distinct().withColumn("hit", F.lit(True))
    joined = per_value.join(known, ["target", "value"], "left")
    totals = joined.groupBy("relation").agg(
        F.sum("refs").cast("long").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("refs"))), F.lit(0)).cast("long").alias("orphans"),
    )
    names = cat.works.sparkSession.createDataFrame([(r[0],) for r in RELATIONS], "relation string")
    return names.join(totals, "relation", "left").select(
        "relation",
        F.coalesce("checked", F.lit(0)).cast("long").alias("checked"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
    )


UNDISPLAYED_WORKS_SQL = "SELECT name AS paintings FROM works WHERE museum_id IS NULL"

EMPTY_MUSEUMS_NOT_IN_SQL = """
SELECT m.* FROM museum m
WHERE m.museum_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM works w WHERE w.museum_id = m.museum_id)
  AND NOT EXISTS (SELECT 1 FROM works w WHERE w.museum_id IS NULL)
"""

EMPTY_MUSEUMS_SQL = """
SELECT m.* FROM museum m WHERE NOT EXISTS (SELECT 1 FROM works w WHERE w.museum_id = m.museum_id)
"""

NON_NUMERIC_CITY_SQL = r"""
SELECT name AS museum_name, city FROM museum
WHERE city IS NULL
   OR NOT regexp_matches(city, '^\s*[+-]?[$]?([0-9][0-9,]*[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
"""

CITY_WITH_DIGIT_SQL = "SELECT name AS museum_name, city FROM museum WHERE regexp_matches(city, '[0-9]')"

_PER_MUSEUM = """
per_museum AS (
  SELECT museum_id, count(*)::BIGINT AS no_of_paintings FROM clean_works
  WHERE museum_id IS NOT NULL GROUP BY museum_id)
"""

MUSEUM_RANKINGS_SQL = over_clean(f"""
WITH {_PER_MUSEUM}
SELECT p.museum_id, m.name, p.no_of_paintings,
       rank() OVER (ORDER BY p.no_of_paintings DESC)::BIGINT AS rnk,
       dense_rank() OVER (ORDER BY p.no_of_paintings DESC)::BIGINT AS dense_rnk
FROM per_museum p LEFT JOIN museum m ON m.museum_id = p.museum_id
""")

TOP_MUSEUMS_PER_COUNTRY_SQL = over_clean(f"""
WITH {_PER_MUSEUM}
SELECT country, museum_id, name, no_of_paintings, rnk FROM (
  SELECT m.country, p.museum_id, m.name, p.no_of_paintings,
         rank() OVER (PARTITION BY m.country ORDER BY p.no_of_paintings DESC)::BIGINT AS rnk
  FROM per_museum p JOIN museum m ON m.museum_id = p.museum_id)
WHERE rnk <= 3
""")

_PER_COUNTRY = """
per_country AS (
  SELECT m.country, count(*)::BIGINT AS no_of_paintings
  FROM clean_works w JOIN museum m ON m.museum_id = w.museum_id
  GROUP BY m.country)
"""

COUNTRY_RANKINGS_SQL = over_clean(f"""
WITH {_PER_COUNTRY}
SELECT country, no_of_paintings, rank() OVER (ORDER BY no_of_paintings DESC)::BIGINT AS rnk FROM per_country
""")

FIFTH_COUNTRY_SQL = over_clean(f"""
WITH {_PER_COUNTRY}
SELECT country, no_of_paintings FROM (
  SELECT country, no_of_paintings, rank() OVER (ORDER BY no_of_paintings DESC) AS rnk FROM per_country)
WHERE rnk = 5
""")

_CITY_LISTS = """
valid AS (
  SELECT * FROM museum
  WHERE city IS NOT NULL AND country IS NOT NULL AND NOT regexp_matches(city, '[0-9]')),
lists AS (
  SELECT country,
         array_to_string(list_sort(list(DISTINCT city)), ', ') AS cities,
         count(DISTINCT city)::BIGINT AS no_of_cities,
         count(*)::BIGINT AS no_of_museums
  FROM valid GROUP BY country)
"""

COUNTRY_CITY_LISTS_SQL = f"WITH {_CITY_LISTS} SELECT country, cities, no_of_cities, no_of_museums FROM lists"

TOP_COUNTRY_CITIES_SQL = f"""
WITH {_CITY_LISTS}
SELECT country, cities, no_of_museums FROM lists
WHERE no_of_cities = (SELECT max(no_of_cities) FROM lists)
"""

TOP_COUNTRY_MUSEUMS_SQL = f"""
WITH {_CITY_LISTS}
SELECT country, cities, no_of_museums FROM lists
WHERE no_of_museums = (SELECT max(no_of_museums) FROM lists)
"""


def _orphan_sql(relation: str, table: str, column: str, target: str, key: str) -> str:
    return f"""
SELECT '{relation}' AS relation, count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = r.{column}))::BIGINT AS orphans
FROM {table} r WHERE r.{column} IS NOT NULL
"""


ORPHAN_REFERENCES_SQL = over_clean(
    " UNION ALL ".join(
        _orphan_sql(*spec)
        for spec in (
            ("works.artist_id", "clean_works", "artist_id", "artist", "artist_id"),
            ("works.museum_id", "clean_works", "museum_id", "museum", "museum_id"),
            ("museum_hours.museum_id", "clean_hours", "museum_id", "museum", "museum_id"),
            ("product_size.work_id", "clean_product_size", "work_id", "clean_works", "work_id"),
            ("product_size.size_id", "clean_product_size", "size_id", "canvas_size", "size_id"),
            ("subject.work_id", "clean_subject", "work_id", "clean_works", "work_id"),
            ("image_link.work_id", "clean_image_link", "work_id", "clean_works", "work_id"),
        )
    )
)

MUSEUM_HIGHLIGHTS_SQL = over_clean("""
SELECT museum_id, museum_name, work_id, painting_name, full_name, price, price_level::INTEGER AS price_level FROM (
  SELECT m.museum_id, m.name AS museum_name, w.work_id, w.name AS painting_name, a.full_name, p.price,
         dense_rank() OVER (PARTITION BY m.museum_id ORDER BY p.price DESC) AS price_level
  FROM clean_works w
  JOIN museum m ON m.museum_id = w.museum_id
  JOIN (SELECT work_id, max(sale_price) AS price FROM clean_product_size GROUP BY work_id) p ON p.work_id = w.work_id
  LEFT JOIN artist a ON a.artist_id = w.artist_id
  WHERE p.price IS NOT NULL)
WHERE price_level <= 3
""")
