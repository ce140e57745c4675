"""Grouped counts and sorted value lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows per task when a large table is grouped by keys that are mostly distinct (some 100 MB of groups).
GROUPED_ROWS = 1 << 19


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The columns ``keys`` of a table, dealt out by key to tasks of about ``GROUPED_ROWS`` rows.

    Grouping the result by these keys needs no other shuffle.  A compressed file holds
    far more rows than its size suggests; grouped where they are read, their keys
    would fill the memory of a task.  A table for up to eight tasks stays as it is.
    """
    rows = df.select(*keys)
    tasks = -(-rows.count() // GROUPED_ROWS)
    return rows.repartition(tasks, *keys) if tasks > 8 else rows


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt", counting: str | None = None) -> DataFrame:
    """Rows (or non-null ``counting`` values) per key; a null key is a group."""
    measure = F.count(F.col(counting)) if counting else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def distinct_count_by(df: DataFrame, keys: Sequence[str], value: str, name: str, nulls_count: bool = True) -> DataFrame:
    """Distinct ``value`` per key, a null value counting as one when ``nulls_count``.

    Distinct pairs are formed first by a partial aggregate, so a key with many
    rows shuffles one row per distinct value.
    """
    pairs = df.select(*keys, value).distinct()
    if not nulls_count:
        pairs = pairs.where(F.col(value).isNotNull())
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sorted_list_by(
    df: DataFrame, keys: Sequence[str], value: str, name: str, separator: str = ", ", size: str | None = None
) -> DataFrame:
    """Distinct non-null ``value`` per key, sorted by code point and joined.

    Pairs are made distinct before the list is built, so each group carries
    one entry per distinct value.  A key whose values are all null gets an
    empty text and a size of 0.
    """
    pairs = df.select(*keys, value).distinct()
    values = F.array_sort(F.collect_list(value))
    out = pairs.groupBy(*keys).agg(values.alias("__values"))
    out = out.withColumn(name, F.array_join("__values", separator))
    if size:
        out = out.withColumn(size, F.size("__values").cast("long"))
    return out.drop("__values")
