"""Existence tests between tables: the two kinds of anti join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched(left: DataFrame, right: DataFrame, on: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``left`` whose ``on`` value occurs nowhere in ``right``.

    Plain exclusion (``NOT EXISTS``) keeps left rows with a null key.  Null-aware
    exclusion (``NOT IN``) returns nothing when ``right`` holds a null, because
    the unknown value might match, and never returns a null left key.  The null
    test is one scalar aggregate, so no side is broadcast whole.
    """
    ids = right.select(on).where(F.col(on).isNotNull()).distinct()
    plain = left.join(ids, on, "left_anti")
    if not null_aware:
        return plain
    right_has_null = right.select(F.coalesce(F.max(F.col(on).isNull()), F.lit(False))).scalar()
    return plain.where(F.col(on).isNotNull() & ~right_has_null)
