"""Mixes the documents of several sources in given shares, evenly over the whole mix.

Every source is a stream of words: its documents in a shuffled order, again from the
start when they run out, cut into blocks of equal length.  The mix is a row of
slots, one for each block.  Slot t goes to the source in whose share the t-th point
of the van der Corput sequence falls, and gets that source's next block.  The points
spread so evenly that each stretch of the mix has the shares of the whole.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.llm.tables import broadcast_if_small, stored, totals_before
from galleria.operators.multiplicity import explode_range

#: Words of a document that are taken in one piece at most, and of a slot in the mix.
BLOCK_WORDS = 2048


def source_targets(documents: DataFrame, weights: DataFrame, *, source_column: str = "source", size_column: str = "size", max_uses: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words that a mix as large as all documents takes from each source.

    Targets are in proportion to ``weight`` in ``weights`` (``source``, ``weight``),
    but end at ``max_uses`` times the size of the source; the rest is shared by the
    others until none is above.  A null source is a source; one without a weight
    gets nothing; a null size counts as 0.
    """
    sizes = documents.groupBy(F.col(f"`{source_column}`").alias("source")).agg(F.sum(F.coalesce(F.col(f"`{size_column}`"), F.lit(0))).cast("long").alias("source_size"))
    weighed = sizes.join(weights.select(F.col("source").alias("weighed"), "weight"), F.col("source").eqNullSafe(F.col("weighed")), "left")
    sources = stored(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"), (max_uses * F.col("source_size")).alias("limit")), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Words per weight; it rises until no further source reaches its limit.
    level, reached = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        found = sources.agg(F.count_if(full).alias("sources"), F.sum(F.when(full, F.col("limit"))).alias("words"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if found["sources"] == reached:
            break
        reached, level = found["sources"], (total - (found["words"] or 0)) / found["weight"] if found["weight"] else inf
    target = F.when(F.col("weight") > 0, F.least(F.col("limit").cast("double"), F.col("weight") * level)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, targets: DataFrame, *, id_column: str = "doc_id", source_column: str = "source", size_column: str = "size", block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """The mix as pieces of documents: ``position`` of the slot, ``first_word`` in the document and number of ``words``.

    ``targets`` comes from ``source_targets`` for the same documents.  A source gives
    as many words as its target has, and none of its documents is begun a second time
    before all of them were taken once.  The order of the documents follows from
    their ids and ``seed``, so that a rerun gives the same mix.

    Returns all columns of ``documents`` for each piece (a column with one of the new
    names is replaced), in no order; positions ascend with gaps.  Documents without
    words or without a turn have no piece.  Null and repeated ids are documents like
    others.  ``documents`` is read twice.
    """
    names = [name for name in documents.columns if name not in ("position", "first_word", "words")]
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias("document"), F.col(f"`{source_column}`").alias("source"), F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{size_column}`"), F.lit(0)).cast("long").alias("size")
    )
    wanted = F.floor("target")
    sources = totals_before(targets.select("source", "source_size", wanted.alias("wanted")), ["source"], F.col("source_size"), "size_before")
    slots = F.ceil(F.col("wanted") / block_words)
    sources = stored(totals_before(sources, ["source"], slots, "first_slot").withColumn("slots", slots), "source-slots")
    count = sources.agg(F.sum("slots")).first()[0] or 0

    # Equal numbers of bits, reversed, are the van der Corput points of base 2.
    bits = max(1, (count - 1).bit_length())
    point = F.col("first_slot") + F.col("number")
    position = F.conv(F.reverse(F.lpad(F.bin(point), bits, "0")), 2, 10).cast("long")
    turns = explode_range(sources.select("source", "first_slot", "slots"), F.lit(0), F.col("slots") - 1, "number").select("source", position.alias("position"))
    turns = totals_before(turns, ["source", "position"], F.lit(1), "block").select("position", "block")

    ordered = totals_before(rows.where("size > 0").withColumn("drawn", F.xxhash64("id", F.lit(seed))), ["source", "drawn", "id", "size"], F.col("size"))
    known = broadcast_if_small(sources.where("slots > 0").withColumnRenamed("source", "known"))
    streams = ordered.join(known, F.col("source").eqNullSafe(F.col("known"))).withColumn("use", F.explode(F.expr("sequence(0, (wanted - 1) div source_size)")))
    streams = streams.withColumn("begin", F.col("use") * F.col("source_size") + F.col("before") - F.col("size_before")).where("begin < wanted")
    streams = streams.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("wanted")))
    pieces = streams.withColumn("part", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    first, last = F.greatest("begin", F.col("part") * block_words), F.least("end", (F.col("part") + 1) * block_words)
    pieces = pieces.select("document", (F.col("first_slot") + F.col("part")).alias("block"), (first - F.col("begin")).alias("first_word"), (last - first).alias("words"))
    return pieces.join(turns, "block").select("document.*", "position", "first_word", "words")
