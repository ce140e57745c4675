"""Written intermediate tables, size-checked broadcasts and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galleria.workspace import fresh_folder

#: Rows up to which a table of a few numbers a row is sent to every executor (a few MB).
BROADCAST_ROWS = 50_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Later steps then depend on files instead of on the work that made them, so a
    lost executor costs one step.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows; otherwise Spark joins it by a shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def totals_before(rows: DataFrame, order: Sequence[str], value: Column, name: str = "before") -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows that come earlier by the columns ``order`` (nulls first).

    Tasks get consecutive ranges of rows, add up within their range and then know
    from the sums of the others where it begins.  So no task holds more than its
    share, however many rows have equal values in the first columns.  Columns that
    begin with ``_range`` are dropped.
    """
    ranges = stored(rows.withColumn("_range_value", value.cast("long")).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.groupBy("_range").agg(F.sum("_range_value").alias("_range_sum")).select("_range", F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0)).alias("_range_begin"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_range_value").over(within), F.lit(0))
    return ranges.withColumn(name, total).join(F.broadcast(begins), "_range").withColumn(name, F.col(name) + F.col("_range_begin")).select(*rows.columns, name)
