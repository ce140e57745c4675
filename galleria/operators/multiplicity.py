"""Turn counted rows back into repeated rows without overloading one task.

Several jobs compress exact copies into one row with a count before they
shuffle, so that a row repeated a billion times travels as one row.  When the
copies have to be written out again, a huge count would make a single task
emit all of them.  ``explode_range`` splits large counts into fixed-size pieces
and spreads the pieces over the cluster before expanding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counts up to this size are expanded where they are; larger ones are cut into
# pieces of this size and redistributed first.
PIECE = 1 << 16


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, piece: int = PIECE
) -> DataFrame:
    """One output row per integer ``first..last`` of each input row, in ``name``.

    Rows with ``last < first`` (or a null bound) produce nothing.
    """
    lo, hi, part, start = "__lo", "__hi", "__piece", "__start"
    spans = (
        df.withColumn(lo, first.cast("long"))
        .withColumn(hi, last.cast("long"))
        .where(F.col(hi) >= F.col(lo))
    )
    width = F.col(hi) - F.col(lo) + F.lit(1)
    small = (
        spans.where(width <= piece)
        .withColumn(name, F.explode(F.sequence(F.col(lo), F.col(hi))))
        .drop(lo, hi)
    )
    pieces = (
        spans.where(width > piece)
        .withColumn(
            part,
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(hi) - F.col(lo)) / piece).cast("long"))),
        )
        # Hash on the piece number and the whole row, so that the pieces of one
        # heavy row land on different tasks.
        .repartition(F.col(part), *[F.col(c) for c in df.columns])
        .withColumn(start, F.col(lo) + F.col(part) * piece)
    )
    large = pieces.withColumn(
        name, F.explode(F.sequence(F.col(start), F.least(F.col(hi), F.col(start) + F.lit(piece - 1))))
    ).drop(lo, hi, part, start)
    return small.unionByName(large)


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Each row ``count`` times, without the count column; counts below 1 vanish."""
    copy = "__copy"
    return explode_range(df, F.lit(1), F.col(count), copy).drop(copy, count)
