"""Connected components of links between rows, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in ``links`` (``a``, ``b``).

    In each round a node takes the smallest label among its own and its
    neighbours', and then that label's label, so labels cross a chain in steps
    that double.  Rounds are written tables; they end when no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jumped = lower.join(labels.select(F.col("node").alias("step"), F.col("component").alias("next")), "step")
        found = stored(jumped.select("node", "old", F.least("step", "next").alias("component")), "labels")
        labels = found.select("node", "component")
        if found.where("old <> component").isEmpty():
            return labels
