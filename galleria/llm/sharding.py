"""Shards of nearly equal size that keep related documents together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ordered atomic groups that shards are cut from, whatever the size of the table.
GROUPS = 1 << 16


def cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` runs so that the largest run is as small as possible.

    Binary search for the smallest capacity with which a greedy pass, filling one
    shard after the other, gets by with the given number.  Within that capacity
    every cut lies as near as it can to an equal share of what is left, so the last
    shards aren't left short.  Returns the index after each run but the last; runs may be empty.
    """
    ends = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            start = reach(start, capacity)
        return start == len(sizes)

    low, high = max([*sizes, -(-ends[-1] // shards)], default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    # The first place of each cut from which the shards after it can still hold the rest.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    found, start = [], 0
    for left in range(shards, 1, -1):
        share = ends[start] + (ends[-1] - ends[start]) / left
        after = bisect_left(ends, share)
        nearest = after - 1 if after and share - ends[after - 1] < ends[after] - share else after
        start = min(max(nearest, earliest[left - 1], start), reach(start, low))
        found.append(start)
    return found


def oversized(sizes: Sequence[int], shards: int) -> list[int]:
    """Places of the sizes that exceed an equal share of what is left without them; fewer than ``shards``."""
    found: list[int] = []
    while True:
        share = (sum(sizes) - sum(sizes[k] for k in found)) / (shards - len(found))
        larger = [k for k, size in enumerate(sizes) if size > share]
        if len(larger) == len(found):
            return found
        found = larger


def assign_shards(rows: DataFrame, shards: int, *, key: Column, size: Column, groups: int = GROUPS) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) so that the sums of ``size`` are nearly equal and equal keys stay together.

    Keys are dealt by their hash to ``groups`` ordered atomic groups; their sizes
    are summed by Spark.  A group larger than an equal share is a shard alone, and
    of the others consecutive ones form a shard (``cuts``).  Only
    these sums reach the driver, and only the ``groups`` rows that say which
    group lies in which shard are broadcast.  Use at least some hundred groups per shard.  Null
    keys are one key; a null size counts as 0.  Rows do not move between tasks.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    sums = dict(rows.groupBy(group.alias("group")).agg(F.sum(F.coalesce(size, F.lit(0))).alias("size")).collect())
    sizes = [sums.get(k, 0) for k in range(groups)]
    alone = oversized(sizes, shards)
    inner = cuts([size * (k not in alone) for k, size in enumerate(sizes)], shards - len(alone))
    own, bounds = (F.array(*map(F.lit, places)).cast("array<long>") for places in (alone, inner))
    place = F.array_position(own, F.col("group_of_shard"))
    shard = F.when(place > 0, place - 1).otherwise(len(alone) + F.size(F.filter(bounds, lambda bound: bound <= F.col("group_of_shard")))).cast("int")
    lookup = rows.sparkSession.range(groups).withColumnRenamed("id", "group_of_shard").select("group_of_shard", shard.alias("shard"))
    return rows.withColumn("group_of_shard", group).join(F.broadcast(lookup), "group_of_shard").drop("group_of_shard")


def number_slots(rows: DataFrame, *, order: str, blocks: int = 256) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    Shards are numbered in blocks by the hash of the column ``order``, so no task
    holds a whole shard; a count of rows per block tells where each block starts.
    Rows with equal or null values in ``order`` are numbered in any order.
    """
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(F.col(f"`{order}`")), F.lit(blocks)))
    counts = blocked.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = counts.select("shard", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(F.col(f"`{order}`")))
    return blocked.withColumn("within", within).join(starts, ["shard", "block"]).withColumn("slot", F.col("before") + F.col("within") - 1).drop("block", "before", "within")
