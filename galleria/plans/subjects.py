"""Subject tags: the most common subjects, exact and sketched."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.grouping import count_by
from galleria.operators.ranking import attach_ranks, top_k
from galleria.plans.cleanup import over_clean, work_ids

# Share of rows a subject must reach to be reported.  The frequent-items sketch
# errs by at most 3.5 rows in as many rows as it tracks items; it tracks so many
# that this stays below a 27th of the share.  At 0.95% every subject with 1% or
# more of the rows is reported and none under 0.9%.
FREQUENT_SHARE = 0.0095
TRACKED_PER_SHARE = 95
MOST_TRACKED = 1_000_000


def tagged_works(cat: Catalogue) -> DataFrame:
    """Clean subject rows whose work exists in clean works.

    Cleanup keeps exactly one row per work_id, so the existing ids are the
    distinct raw ids: a hash aggregate on one column, no survivor choice.
    """
    return cat.clean.subject.join(work_ids(cat), "work_id", "left_semi")


def subject_counts(cat: Catalogue) -> DataFrame:
    """Every subject (null a group) by tagged existing works, with gapped rank."""
    counted = count_by(tagged_works(cat), ["subject"], "no_of_paintings")
    return attach_ranks(counted, "no_of_paintings", rank_col="rnk")


def top_subjects(cat: Catalogue, k: int = 10) -> DataFrame:
    """Subjects ranked ``k`` or better among existing works, ties kept."""
    counted = count_by(tagged_works(cat), ["subject"], "no_of_paintings")
    return top_k(counted, "no_of_paintings", k, ties="rank").select("subject")


def frequent_subjects(cat: Catalogue, threshold: int = 1000) -> DataFrame:
    """Subjects with more than ``threshold`` clean rows, orphan tags included."""
    return count_by(cat.clean.subject, ["subject"], "cnt").where(F.col("cnt") > threshold)


def approx_top_subjects(cat: Catalogue, share: float = FREQUENT_SHARE) -> DataFrame:
    """Frequent subjects and estimated row counts from one pass over the tags.

    A mergeable frequent-items sketch of the non-null subjects is built per
    task and combined, together with the row count, in a single aggregate; no
    per-subject shuffle happens.  The sketch grows with 1 / ``share``, and all
    subjects that can reach the share are reported; a share too small for the
    largest sketch is an error.
    """
    tracked = math.ceil(TRACKED_PER_SHARE / share)
    if tracked > MOST_TRACKED:
        raise ValueError(f"share must be at least {TRACKED_PER_SHARE / MOST_TRACKED}")
    reported = math.ceil(1.1 / share) + 1
    sketch = cat.clean.subject.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(
            f"approx_top_k(subject, {reported}, {tracked}) FILTER (WHERE subject IS NOT NULL)"
        ).alias("items"),
    )
    items = sketch.select("n", F.explode("items").alias("item"))
    return items.where(F.col("item.count") >= F.col("n") * share).select(
        F.col("item.item").alias("subject"), F.col("item.count").cast("long").alias("approx_count")
    )


_PER_SUBJECT = """
per_subject AS (
  SELECT s.subject, count(*)::BIGINT AS no_of_paintings
  FROM clean_subject s WHERE s.work_id IN (SELECT work_id FROM clean_works) GROUP BY s.subject)
"""

SUBJECT_COUNTS_SQL = over_clean(f"""
WITH {_PER_SUBJECT}
SELECT subject, no_of_paintings, rank() OVER (ORDER BY no_of_paintings DESC)::BIGINT AS rnk FROM per_subject
""")

TOP_SUBJECTS_SQL = over_clean(f"""
WITH {_PER_SUBJECT}
SELECT subject FROM (SELECT subject, rank() OVER (ORDER BY no_of_paintings DESC) AS rnk FROM per_subject)
WHERE rnk <= 10
""")

FREQUENT_SUBJECTS_SQL = over_clean("""
SELECT subject, count(*)::BIGINT AS cnt FROM clean_subject GROUP BY subject HAVING count(*) > 1000
""")
