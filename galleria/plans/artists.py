"""Artists: the most prolific ones and where their works are shown.

Works are first reduced to distinct (artist, museum) pairs, a partial
aggregate, so a prolific artist with millions of works in a few museums
crosses the shuffle as a few rows before meeting the museum table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.grouping import count_by, distinct_count_by, sorted_list_by
from galleria.operators.ranking import attach_ranks, top_k
from galleria.plans.cleanup import over_clean

# Size of the distinct-count sketch as a power of two: 14 gives a relative
# standard deviation of 0.8%, so three deviations stay well inside a 5% error.
SKETCH_BITS = 14

# Ages beyond this are not taken for a living artist's.
LONGEST_LIFE = 110


def works_per_artist(cat: Catalogue) -> DataFrame:
    """Clean works rows per artist_id, a null artist_id being one group."""
    return count_by(cat.clean.works, ["artist_id"], "no_of_paints")


def top_artists(cat: Catalogue, k: int = 5) -> DataFrame:
    """Artists ranked ``k`` or better by works, ties kept.

    Ranking comes before the name lookup, so the null group and unknown ids
    take up ranks and are then dropped, not replaced.
    """
    kept = top_k(works_per_artist(cat), "no_of_paints", k, ties="rank")
    return cat.artist.join(kept, "artist_id").select("full_name", "no_of_paints")


def artist_rankings(cat: Catalogue) -> DataFrame:
    """Every artist id (null included) by works, with gapped rank and name."""
    ranked = attach_ranks(works_per_artist(cat), "no_of_paints", rank_col="rnk")
    names = cat.artist.select("artist_id", "full_name")
    return ranked.join(names, "artist_id", "left").select("artist_id", "full_name", "no_of_paints", "rnk")


def shown_pairs(cat: Catalogue) -> DataFrame:
    """Distinct (artist_id, country) of displayed clean works in known museums."""
    pairs = cat.clean.works.where(F.col("museum_id").isNotNull()).select("artist_id", "museum_id").distinct()
    return pairs.join(cat.museum.select("museum_id", "country"), "museum_id").select("artist_id", "country")


def multi_country_by_id(cat: Catalogue) -> DataFrame:
    """Artists by id shown in two or more countries (null country counts as one).

    ``no_of_paintings`` holds the country count, under its historical column name.
    """
    counted = distinct_count_by(shown_pairs(cat), ["artist_id"], "country", "no_of_paintings")
    many = counted.where(F.col("no_of_paintings") >= 2)
    joined = cat.artist.join(many, "artist_id").select("full_name", "no_of_paintings")
    return joined.orderBy(F.col("no_of_paintings").desc())


def multi_country_by_name(cat: Catalogue) -> DataFrame:
    """Artist names shown in more than one country; namesakes merge."""
    pairs = cat.clean.works.where(F.col("museum_id").isNotNull()).select("artist_id", "museum_id").distinct()
    named = pairs.join(cat.artist.select("artist_id", "full_name"), "artist_id").join(
        cat.museum.select("museum_id", "country"), "museum_id"
    )
    counted = distinct_count_by(named, ["full_name"], "country", "no_of_countries")
    many = counted.where(F.col("no_of_countries") > 1).select(F.col("full_name").alias("artist"), "no_of_countries")
    return many.orderBy(F.col("no_of_countries").desc())


def artist_country_lists(cat: Catalogue) -> DataFrame:
    """Per artist with displayed works: sorted non-null countries and their number."""
    lists = sorted_list_by(shown_pairs(cat), ["artist_id"], "country", "countries", size="no_of_countries")
    names = cat.artist.select("artist_id", "full_name")
    return lists.join(names, "artist_id", "left").select("artist_id", "full_name", "countries", "no_of_countries")


def approx_distinct_artists_per_country(cat: Catalogue, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct artists with displayed works, per country.

    A HyperLogLog sketch per museum is built in every task and merged; only
    these sketches meet the museum table and are merged again per country, so
    no single work is joined and a museum with many works moves no more than
    one with few.
    """
    displayed = cat.clean.works.where(F.col("museum_id").isNotNull())
    sketches = displayed.groupBy("museum_id").agg(F.hll_sketch_agg("artist_id", sketch_bits).alias("artists"))
    shown = sketches.join(cat.museum.select("museum_id", "country"), "museum_id")
    return shown.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("artists")).cast("long").alias("approx_artists"))


def artist_lifespan_styles(cat: Catalogue, as_of: int = 2026) -> DataFrame:
    """Artists and their clean works per nationality, main style and life status.

    An artist without a year of death is presumed living if born at most
    ``LONGEST_LIFE`` years before ``as_of``, and unknown otherwise.  Works are
    counted per artist before they meet the artists.
    """
    status = (
        F.when(F.col("death").isNotNull(), "deceased")
        .when(F.col("birth") >= as_of - LONGEST_LIFE, "presumed living")
        .otherwise("unknown")
    )
    known = works_per_artist(cat).where(F.col("artist_id").isNotNull())
    people = cat.artist.select("artist_id", "nationality", "style", status.alias("life_status")).join(known, "artist_id", "left")
    return people.groupBy("nationality", "style", "life_status").agg(
        F.count(F.lit(1)).alias("artists"), F.coalesce(F.sum("no_of_paints"), F.lit(0)).cast("long").alias("works")
    )


_PER_ARTIST = """
per_artist AS (SELECT artist_id, count(*)::BIGINT AS no_of_paints FROM clean_works GROUP BY artist_id)
"""

ARTIST_RANKINGS_SQL = over_clean(f"""
WITH {_PER_ARTIST}
SELECT p.artist_id, a.full_name, p.no_of_paints, rank() OVER (ORDER BY p.no_of_paints DESC)::BIGINT AS rnk
FROM per_artist p LEFT JOIN artist a ON a.artist_id = p.artist_id
""")

_SHOWN = """
shown AS (
  SELECT DISTINCT w.artist_id, m.country FROM clean_works w JOIN museum m ON m.museum_id = w.museum_id)
"""

MULTI_COUNTRY_BY_ID_SQL = over_clean(f"""
WITH {_SHOWN}
SELECT a.full_name, c.no_of_paintings FROM artist a JOIN (
  SELECT artist_id, count(*)::BIGINT AS no_of_paintings FROM shown GROUP BY artist_id HAVING count(*) >= 2) c
ON a.artist_id = c.artist_id
""")

ARTIST_COUNTRY_LISTS_SQL = over_clean(f"""
WITH {_SHOWN}
SELECT s.artist_id, a.full_name,
       coalesce(array_to_string(list_sort(list(s.country) FILTER (WHERE s.country IS NOT NULL)), ', '), '') AS countries,
       count(s.country)::BIGINT AS no_of_countries
FROM shown s LEFT JOIN artist a ON a.artist_id = s.artist_id
GROUP BY s.artist_id, a.full_name
""")
