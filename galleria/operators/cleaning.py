"""Copy handling: keep one row per key, drop a given copy, count copies.

Copies of a key are put in a fixed order (columns compared one after another,
ascending, nulls after values, text by code point) so that the survivor does
not depend on input order or partitioning.

Every operator here is safe when one key holds a large share of the table:

* ``keep_first`` is a ``row_number() = 1`` filter, which Spark turns into a
  partial per-partition group limit before the shuffle, so a hot key sends one
  row per map task, not all of its rows.
* ``drop_copy_at`` and ``copies_after_first`` first collapse exact copies into
  counted variants (a partial aggregate), look only at the first few variants
  of each key through the same group limit, and expand the counts again with
  ``repeat_rows``, which splits heavy counts over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galleria.operators.grouping import spread
from galleria.operators.multiplicity import repeat_rows

COUNT = "__copies"


def copy_order(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> list[Column]:
    """Sort expressions that put the copies of a key in a total order.

    ``order`` names the columns compared first; the remaining non-key columns
    follow in schema order, so rows that differ anywhere never tie.
    """
    first = [c for c in (order or []) if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in first]
    return [F.col(c).asc_nulls_last() for c in first + rest]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first copy in copy order, unchanged.

    Null keys group together.  Applying it twice changes nothing.
    """
    if set(df.columns) <= set(keys):
        return df.distinct()
    position = "__position"
    w = Window.partitionBy(*keys).orderBy(*copy_order(df, keys, order))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) == 1).drop(position)


def variants(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of occurrences in ``__copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COUNT))


def _null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    a, b = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.`{c}`").eqNullSafe(F.col(f"__r.`{c}`")) for c in columns]
    return a.join(b, cond, how)


def _leading_variants(
    counted: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str] | None, upto: int
) -> DataFrame:
    """The first ``upto`` variants of each key, with the copies that precede each."""
    rank, before = "__rank", "__before"
    w = Window.partitionBy(*keys).orderBy(*copy_order(counted.select(*columns), keys, order))
    lead = counted.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= upto)
    w_lead = Window.partitionBy(*keys).orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    return lead.withColumn(before, F.coalesce(F.sum(COUNT).over(w_lead), F.lit(0)))


def drop_copy_at(
    df: DataFrame, keys: Sequence[str], position: int, order: Sequence[str] | None = None
) -> DataFrame:
    """Remove exactly the copy at ``position`` (1-based) of every key.

    Keys with fewer copies are unchanged; copies after ``position`` stay.
    """
    return drop_counted_copy_at(variants(df), keys, position, order)


def drop_counted_copy_at(
    counted: DataFrame, keys: Sequence[str], position: int, order: Sequence[str] | None = None
) -> DataFrame:
    """``drop_copy_at`` for rows that come as ``variants``: distinct, with their number in ``__copies``."""
    columns = [c for c in counted.columns if c != COUNT]
    lead = _leading_variants(counted, columns, keys, order, position)
    target = lead.where(
        (F.col("__before") < position) & (F.col("__before") + F.col(COUNT) >= position)
    ).select(*columns, F.lit(1).alias("__drop"))
    joined = _null_safe_join(counted, target, columns, "left")
    kept = joined.select(
        *[F.col(f"__l.`{c}`").alias(c) for c in columns],
        (F.col(f"__l.{COUNT}") - F.coalesce(F.col("__r.__drop"), F.lit(0))).alias(COUNT),
    )
    return repeat_rows(kept, COUNT)


def copies_after_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Every row that is not the first copy of its key, repeats kept."""
    columns = df.columns
    counted = variants(df)
    first = _leading_variants(counted, columns, keys, order, 1).select(*columns, F.lit(1).alias("__first"))
    joined = _null_safe_join(counted, first, columns, "left")
    later = joined.select(
        *[F.col(f"__l.`{c}`").alias(c) for c in columns],
        (F.col(f"__l.{COUNT}") - F.coalesce(F.col("__r.__first"), F.lit(0))).alias(COUNT),
    )
    return repeat_rows(later, COUNT)


def copy_counts(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Number of rows per key (null keys group together), for keys seen twice or more."""
    return spread(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
