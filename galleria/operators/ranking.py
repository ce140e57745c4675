"""Ranking with explicit tie handling.

Three meanings of "top k" appear in catalogue questions and give different
rows on ties:

* ``cut``   - exactly k rows, ties at the cut broken by a tiebreak column;
* ``rank``  - every row whose gapped rank (1, 1, 3, ...) is at most k;
* ``dense`` - every row whose dense rank (1, 1, 2, ...) is at most k.

Plans stay distributed.  A rank filter directly above a window lets Spark
apply a partial group limit in every task before the shuffle, so a global top
k moves at most k rows (plus ties) per task.  Full rankings of every group are
computed from the histogram of values: the rank of a value is one more than
the number of rows with a better value, and the histogram of counts has at
most about sqrt(2N) distinct entries for N counted rows, so no single task
ever sorts all groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(by: str, descending: bool) -> Column:
    return F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    ties: str = "rank",
    descending: bool = True,
    partition_by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked ``k`` or better by ``by`` under the chosen tie rule.

    ``ties`` is ``'cut'``, ``'rank'`` or ``'dense'``.  With ``'cut'`` the
    ``tiebreak`` columns (ascending) decide which tied rows make the cut.  The
    rank is kept in ``rank_col`` when given.
    """
    order = [_ordering(by, descending)]
    if ties == "cut":
        order += [F.col(c).asc_nulls_last() for c in tiebreak]
        if not partition_by and rank_col is None:
            return df.orderBy(*order).limit(k)
        fn = F.row_number()
    elif ties == "rank":
        fn = F.rank()
    elif ties == "dense":
        fn = F.dense_rank()
    else:
        raise ValueError(f"unknown tie rule {ties!r}")
    name = rank_col or "__rank"
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn(name, fn.over(w)).where(F.col(name) <= k)
    ranked = ranked.withColumn(name, F.col(name).cast("long"))
    return ranked if rank_col else ranked.drop(name)


def at_rank(df: DataFrame, by: str, n: int, descending: bool = True, rank_col: str | None = None) -> DataFrame:
    """Rows whose gapped rank is exactly ``n``; empty when a tie skips ``n``."""
    name = rank_col or "__rank"
    w = Window.orderBy(_ordering(by, descending))
    ranked = df.withColumn(name, F.rank().over(w)).where(F.col(name) == n)
    ranked = ranked.withColumn(name, F.col(name).cast("long"))
    return ranked if rank_col else ranked.drop(name)


def attach_ranks(
    df: DataFrame,
    by: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    rank_col: str | None = "rnk",
    dense_col: str | None = None,
) -> DataFrame:
    """Every row with its gapped and/or dense rank by ``by`` within ``partition_by``.

    Equal values share a rank; null values rank last.  Built from the histogram
    of ``(partition, value)`` pairs, so the windows only see distinct values.
    """
    ties = "__ties"
    hist = df.groupBy(*partition_by, by).agg(F.count(F.lit(1)).alias(ties))
    w = Window.partitionBy(*partition_by).orderBy(_ordering(by, descending))
    if rank_col:
        better = F.sum(ties).over(w.rowsBetween(Window.unboundedPreceding, -1))
        hist = hist.withColumn(rank_col, (F.coalesce(better, F.lit(0)) + F.lit(1)).cast("long"))
    if dense_col:
        hist = hist.withColumn(dense_col, F.row_number().over(w).cast("long"))
    hist = hist.drop(ties)
    keys = [*partition_by, by]
    a, b = df.alias("__v"), hist.alias("__h")
    cond = [F.col(f"__v.`{c}`").eqNullSafe(F.col(f"__h.`{c}`")) for c in keys]
    extra = [c for c in (rank_col, dense_col) if c]
    return a.join(b, cond, "inner").select(
        *[F.col(f"__v.`{c}`").alias(c) for c in df.columns], *[F.col(f"__h.`{c}`") for c in extra]
    )


def both_ends(df: DataFrame, by: str, k: int) -> tuple[DataFrame, DataFrame]:
    """The top and the bottom of one descending ranking, as two DataFrames.

    With ``n`` rows and gapped descending rank ``r``, the top is ``r <= k`` and
    the bottom is ``r > n - k``.  The bottom test equals "at most ``k`` rows have
    a value at or below this one", so it drops a tie that straddles its
    boundary.  Both ends are found with group-limited windows: only rows with
    ascending rank ``<= k`` can be at the bottom.
    """
    top = top_k(df, by, k, ties="rank", descending=True)
    candidates = top_k(df, by, k, ties="rank", descending=False, rank_col="__asc")
    at_or_below = F.col("__asc") + F.count(F.lit(1)).over(Window.partitionBy(by)) - F.lit(1)
    bottom = candidates.withColumn("__at_or_below", at_or_below)
    bottom = bottom.where(F.col("__at_or_below") <= k).drop("__asc", "__at_or_below")
    return top, bottom


def value_bounds(df: DataFrame, value: str) -> DataFrame:
    """One row: the largest and smallest non-null ``value`` and whether any is null."""
    return df.agg(
        F.max(value).alias("high"),
        F.min(value).alias("low"),
        F.max(F.col(value).isNull()).alias("has_null"),
    )
