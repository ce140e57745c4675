"""Painting styles: popularity overall and per museum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.grouping import count_by
from galleria.operators.ranking import attach_ranks, both_ends, top_k
from galleria.plans.cleanup import over_clean


def style_counts(cat: Catalogue) -> DataFrame:
    """Every style (null a group) with its clean works count and gapped rank."""
    counted = count_by(cat.clean.works, ["style"], "no_of_paintings")
    return attach_ranks(counted, "no_of_paintings", rank_col="rnk")


def museum_style_counts(cat: Catalogue) -> DataFrame:
    """Works per (museum_id, style) of displayed works, ranked within each museum."""
    works = cat.clean.works.where(F.col("museum_id").isNotNull())
    counted = count_by(works, ["museum_id", "style"], "no_of_paintings")
    return attach_ranks(counted, "no_of_paintings", partition_by=["museum_id"], rank_col="rnk").select(
        "museum_id", "style", "no_of_paintings", "rnk"
    )


def style_extremes(cat: Catalogue, k: int = 3) -> DataFrame:
    """The ``k`` most and least popular non-null styles, labelled.

    The bottom is the test ``rank > n - k``, which drops a tie
    straddling its boundary; a style at both ends is ``Most Popular``.
    """
    counted = count_by(cat.clean.works.where(F.col("style").isNotNull()), ["style"], "cnt")
    top, bottom = both_ends(counted, "cnt", k)
    most = top.select("style", F.lit("Most Popular").alias("remarks"))
    least = bottom.join(top.select("style"), "style", "left_anti").select("style", F.lit("Least Popular").alias("remarks"))
    return most.unionByName(least)


def top_style_top_pair(cat: Catalogue) -> DataFrame:
    """The largest (museum, style) pair, only if its style is the top style.

    Pairs score their non-null style rows, so a null-style pair scores 0.  The
    top style is the single style with most rows over all clean works, a tie
    going to the smallest style.  Often empty.
    """
    works = cat.clean.works
    pairs = works.where(F.col("museum_id").isNotNull()).groupBy("museum_id", "style").agg(
        F.count("style").alias("no_of_paintings")
    )
    candidates = top_k(pairs, "no_of_paintings", 1, ties="rank")
    styles = count_by(works.where(F.col("style").isNotNull()), ["style"], "cnt")
    top_style = top_k(styles, "cnt", 1, ties="cut", tiebreak=["style"]).select("style")
    # One row at most: a proven bound for the broadcast.
    chosen = candidates.join(F.broadcast(top_style), "style", "left_semi")
    return chosen.join(cat.museum.select("museum_id", "name"), "museum_id").select("name", "style", "no_of_paintings")


def top_style_museum(cat: Catalogue) -> DataFrame:
    """Museums holding most works of the most popular style or styles.

    Works are counted per museum and style first; styles are totalled, ranked and
    matched on these counts.
    """
    per_pair = count_by(cat.clean.works, ["museum_id", "style"], "cnt")
    styles = per_pair.groupBy("style").agg(F.sum("cnt").alias("cnt"))
    top_styles = top_k(styles, "cnt", 1, ties="rank").where(F.col("style").isNotNull()).select("style")
    shown = per_pair.where(F.col("museum_id").isNotNull()).join(top_styles, "style", "left_semi")
    named = shown.join(cat.museum.select("museum_id", "name"), "museum_id")
    counted = named.groupBy("museum_id", "name", "style").agg(F.sum("cnt").cast("long").alias("no_of_paintings"))
    top = top_k(counted, "no_of_paintings", 1, ties="rank")
    return top.select(F.col("name").alias("museum_name"), "style", "no_of_paintings")


STYLE_COUNTS_SQL = over_clean("""
SELECT style, count(*)::BIGINT AS no_of_paintings, rank() OVER (ORDER BY count(*) DESC)::BIGINT AS rnk
FROM clean_works GROUP BY style
""")

MUSEUM_STYLE_COUNTS_SQL = over_clean("""
SELECT museum_id, style, count(*)::BIGINT AS no_of_paintings,
       rank() OVER (PARTITION BY museum_id ORDER BY count(*) DESC)::BIGINT AS rnk
FROM clean_works WHERE museum_id IS NOT NULL GROUP BY museum_id, style
""")
