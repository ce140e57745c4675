"""Groups of near copies: documents linked by the Jaccard similarity of their word runs.

The join is exact.  It treats sets by their size:

* light sets list every subset of the sizes that a partner must share with them,
  so two of them are similar only if they meet in the list of a common subset;
* heavy sets list their rarest members, as many as a partner can lack and one
  more, so two similar ones meet in the list of a common member.

The boundary is the largest size for which subsets cost less than the expected
length of the lists.  Sets near it take part in both ways.

Lists are scanned without forming their pairs: the first set, the one with the
most widespread members, is compared with all others.  Comparisons between the
others follow only where a list still has sets of different groups, and a group
of near copies is then one group.  Long lists are compared in blocks, each pair
of blocks by itself.  Equal sets count as one throughout.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.llm.batches import slices, texts, whole_groups
from galleria.llm.components import components
from galleria.llm.tables import broadcast_if_small, stored
from galleria.llm.words import mixed, runs, word_hashes

#: Counters for the frequency of word runs; several runs share one.
CELLS = 1 << 22
#: Counters that are summed together.
_CHUNK = 1 << 16
#: Cells of the parities that tell different sets apart without comparing them.
PARITIES = 2048
#: Sets of a list that are compared with as many others at a time.
BLOCK = 256
#: Largest size that may count as light.
LIGHT_LIMIT = 24


def required(size: int, percent: int) -> int:
    """Members that a set of ``size`` shares at least with any similar set of its size or smaller."""
    return -(-percent * size // 100)


def subset_sizes(size: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set has in common with some similar set of its size or larger."""
    return sorted({min(size, required(other, percent)) for other in range(size, 100 * size // percent + 1)})


def light_boundary(list_length: float, percent: int) -> int:
    """Largest set size for which all subsets are cheaper than lists of the expected length."""
    sizes = [n for n in range(1, LIGHT_LIMIT + 1) if sum(comb(n, k) for k in subset_sizes(n, percent)) <= (n - required(n, percent) + 1) * list_length]
    return max(sizes, default=0)


def _cells(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(42)).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(counts.tobytes())


def _unpacked(content: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.int64)


def _counts_by_task(rows: DataFrame, run: int) -> DataFrame:
    """The number of a task's texts with a run in each cell, in arrays of ``_CHUNK`` cells.

    Most of these numbers are small, so the arrays are compressed.
    """

    def count(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in slices(batches, "text"):
            members = [np.unique(runs(word_hashes(text), run)) for text in texts(batch, "text")]
            counts += np.bincount(_cells(np.concatenate(members)), minlength=CELLS)
        chunks = np.split(counts, CELLS // _CHUNK)
        group = [TaskContext.get().partitionId() % 256] * len(chunks)
        yield pa.record_batch([pa.array(range(len(chunks))), pa.array(group), pa.array(map(_packed, chunks), pa.binary())], ["chunk", "part", "counts"])

    return rows.select("text").mapInArrow(count, "chunk long, part long, counts binary")


def _frequencies(rows: DataFrame, run: int) -> np.ndarray:
    """The number of texts with a run in each cell, over all texts.

    The result orders members and so decides speed, not which sets are linked.
    Tasks count in arrays of a fixed size, which are summed in two steps.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(_unpacked(x) for x in table["counts"].to_pylist())
        return pa.table({"chunk": table["chunk"][:1], "part": table["part"][:1], "counts": pa.array([_packed(total)], pa.binary())})

    counted = _counts_by_task(rows, run)
    schema = counted.schema
    summed = counted.groupBy("chunk", "part").applyInArrow(add, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    frequencies = np.zeros(CELLS, np.int64)
    for row in summed:
        frequencies[row["chunk"] * _CHUNK :][:_CHUNK] = _unpacked(row["counts"])
    return frequencies


def _levels(frequencies: np.ndarray) -> tuple[np.ndarray, float]:
    """Frequencies on a logarithmic scale, with 128 added where a cell stands out, and the mean number of sets on a run's list."""
    mean = frequencies.mean()
    wide = frequencies > 4 + mean + 5 * mean**0.5
    levels = np.minimum(127, 4 * np.log2(frequencies + 1.0)).astype(np.uint8) | (wide * np.uint8(128))
    return levels, 1 + float(((frequencies[wide] - mean) ** 2).sum()) / max(1, int(frequencies.sum()))


def _keys(members: np.ndarray, ordered: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """The lists that a set stands on."""
    size, keys = len(members), []
    if size <= boundary:
        for length in subset_sizes(size, percent):
            chosen = np.array(list(combinations(range(size), length)))
            keys.append(mixed(members[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(length)))
    if size >= required(boundary + 1, percent):
        keys.append(ordered[: size - required(size, percent) + 1])
    return np.concatenate(keys)


def _node(members: np.ndarray, level: np.ndarray) -> int:
    """Names a set: 7 bits for the share of widespread members, 56 of a hash.

    So the largest node of a list has the most widespread members.
    """
    name = int(mixed(members.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members)))[0]) >> 8
    return int(127 * np.count_nonzero(level >= 128) // len(members)) << 56 | name


def _parities(members: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` cells, whether an odd number of members falls into it."""
    odd = np.bincount((members & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def _may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """False only for sets whose sizes or parities differ by more than similar ones can.

    A cell with different parities has a member that only one of the sets has.
    """
    differing = F.aggregate(F.zip_with(left["parities"], right["parities"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    a, b = left["size"], right["size"]
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (differing * (100 + percent) <= (a + b) * (100 - percent))


def _described(rows: DataFrame, levels, boundary: int, run: int, percent: int) -> DataFrame:
    """Per row ``id``, ``size`` of its set, ``node``, ``parities`` and ``keys``, the lists it stands on."""

    def describe(batches):
        for batch in slices(batches, "text"):
            found = []
            for text in texts(batch, "text"):
                members = np.unique(runs(word_hashes(text), run))
                if len(members):
                    level = levels.value[_cells(members)]
                    keys = _keys(members, members[np.lexsort((members, level))], boundary, percent)
                    found.append((len(members), _node(members, level), _parities(members), keys.view(np.int64)))
                else:
                    found.append((0, None, None, None))
            size, node, parities, keys = zip(*found)
            yield pa.record_batch(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(parities, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "size", "node", "parities", "keys"],
            )

    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, size long, node long, parities array<long>, keys array<long>")


def _scan_lists(sets: DataFrame) -> DataFrame:
    """``key``, ``first`` and ``node`` for every set on a list but its first; lists of any length pass in a stream."""

    def scan(batches):
        last_key, last_first = None, 0
        for batch in batches:
            key, node = (batch.column(name).to_numpy() for name in ("key", "node"))
            if len(key):
                begins = np.append(last_key is None or key[0] != last_key, key[1:] != key[:-1])
                at = np.maximum.accumulate(np.where(begins, np.arange(len(key)), -1))
                first = np.where(at >= 0, node[at], last_first)
                last_key, last_first = key[-1], first[-1]
                other = node != first
                yield pa.record_batch([pa.array(key[other]), pa.array(first[other]), pa.array(node[other])], ["key", "first", "node"])

    lists = sets.select(F.explode("keys").alias("key"), "node")
    return lists.repartition("key").sortWithinPartitions("key", F.desc("node")).mapInArrow(scan, "key long, first long, node long").distinct()


def _similar(close: DataFrame, rows: DataFrame, sets: DataFrame, levels, run: int, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose sets are similar, compared in full.

    The sets are made again from the text of one document each.
    """

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def linked(x: np.ndarray, y: np.ndarray) -> bool:
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)

        return pd.Series([linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right)], dtype=bool)

    def compared(batches):
        for batch in slices(batches, "text"):
            found = [np.unique(runs(word_hashes(text), run)) for text in texts(batch, "text")]
            yield pa.record_batch([pa.array([_node(x, levels.value[_cells(x)]) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["node", "members"])

    close = stored(close.distinct(), "close-pairs")
    nodes = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = broadcast_if_small(stored(sets.join(nodes, "node").select(F.col("id").alias("wanted")).distinct(), "compared-rows"))
    source = rows.where("text is not null").join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    words = source.mapInArrow(compared, "node long, members binary").where("node is not null").groupBy("node").agg(F.first("members").alias("members"))
    left, right = (words.select(F.col("node").alias(name), F.col("members").alias(f"members_{name}")) for name in "ab")
    return close.join(left, "a").join(right, "b").where(similar("members_a", "members_b")).select("a", "b")


def _with_first(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list's first set and another that may be similar."""
    a, b = (sets.select(F.col("node").alias(name), F.struct("size", "parities").alias(f"set_{name}")) for name in "ab")
    pairs = lists.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    return pairs.join(a, "a").join(b, "b").where(_may_be_similar(F.col("set_a"), F.col("set_b"), percent)).select("a", "b")


def _across_groups(lists: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs on a common list, without its first set, that lie in different groups and may be similar."""
    grouped = lists.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("long")
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), blocks.alias("blocks")).where("low < high").select("key", "blocks")
    described = stored(grouped.join(mixed, "key").join(sets.select("node", "size", "parities"), "node").withColumn("block", F.pmod("node", "blocks")), "mixed-lists")

    def compare(batches):
        for rows, bounds in whole_groups(batches, ["key", "low", "high"]):
            node, group, size, later = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("node", "group", "size", "later"))
            parities = rows.column("parities").flatten().to_numpy().reshape(len(node), PARITIES // 64)
            found = [np.empty((2, 0), np.int64)]
            for start, end in zip(bounds, bounds[1:]):
                of_list, sizes, second = group[start:end], size[start:end], later[start:end]
                different = (of_list[:, None] != of_list) & (100 * sizes[:, None] >= percent * sizes) & (100 * sizes >= percent * sizes[:, None])
                # Of two blocks only pairs across them count, and within one block each pair once.
                a, b = np.nonzero(different & (second > second[:, None]) if second.any() else np.triu(different)) + np.int64(start)
                if len(a):
                    differing = np.bitwise_count(parities[a] ^ parities[b]).sum(axis=1, dtype=np.int64)
                    close = differing * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                    found.append(np.sort([node[a[close]], node[b[close]]], axis=0))
            b, a = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    # Every pair of blocks is compared by itself, so a long list is spread over tasks.
    sides = described.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = sides.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).alias("later"), "node", "group", "size", "parities")
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sides.repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(compare, "a long, b long")


def near_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", run: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: documents connected by a similarity of ``percent`` or more.

    A document's set holds the distinct runs of ``run`` words in its whole text, in
    which A-Z count as lower case; a shorter text is one run.  Two documents link
    if the common part of their sets is ``percent`` of the union or more.

    Returns one row per document: the id column, ``n_shingles`` (size of the set)
    and ``component_id``, the smallest id in the group.  Documents without words
    link with nothing and keep their own id.  Repeated rows and equal ids are kept
    as they are; a null id takes part, and is a group's id only if it has no other.
    Other columns are not read.  Sets and runs are told apart by 63- and 64-bit
    hashes.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    found_levels, list_length = _levels(_frequencies(rows, run))
    levels = documents.sparkSession.sparkContext.broadcast(found_levels)
    sets = stored(_described(rows, levels, light_boundary(list_length, percent), run, percent), "sets")
    lists = stored(_scan_lists(sets.where("node is not null")), "lists")

    one = stored(sets.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "size", "parities")).alias("set")).select("node", "set.*"), "distinct-sets")

    links = stored(_similar(_with_first(lists, one, percent), rows, one, levels, run, percent), "links")
    rest = _similar(_across_groups(lists, one, components(links), percent), rows, one, levels, run, percent)
    groups = components(links.union(rest))

    grouped = sets.join(groups, "node", "left").select("id", "size", F.coalesce("component", "node").alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))

