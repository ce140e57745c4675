"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Documents are the leaves of one tree per source, in ascending order of their ids,
and the roots of these trees are the leaves of a last one.  A node is the digest of
up to three consecutive ones below it.

The place of a leaf comes from bitmaps, not from sorting the documents: every task
notes its ids as bits, 64 to a cell, equal cells are merged, and a directory holds the
number of bits before each cell.  A document's place is that number and the bits
before its own.  Nodes are then gathered by their place in arrays of 729, in which
six levels of the tree are computed at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.llm.tables import broadcast_if_small, stored, totals_before

#: Nodes under one parent, and levels that are computed in one array.
FAN = 3
DEPTH = 6
SPAN = FAN**DEPTH

#: Cell of documents without an id; it comes before all others.
_NO_ID = -(1 << 58)

#: From the digests of an array's nodes, those of each level above, until one is left or the array's share is done.
_LEVELS = f"""
aggregate(
  sequence(1, {DEPTH}),
  array(transform(members, member -> member.digest)),
  (levels, height) -> if(nodes <= power({FAN}, height - 1), levels, concat(levels, array(transform(
    sequence(0, cast(ceil(size(levels[height - 1]) / {FAN}) as int) - 1),
    parent -> sha2(array_join(slice(levels[height - 1], {FAN} * parent + 1, {FAN}), ''), 256)
  ))))
)
"""
#: For each node of an array, its siblings at each level.
_PROOFS = f"""
transform(members, (member, place) -> named_struct(
  'member', member,
  'proof', transform(slice(levels, 1, size(levels) - 1), (level, height) -> transform(
    array(cast(floor(place / power({FAN}, height)) as int)),
    node -> named_struct(
      'before', array_join(slice(level, node - node % {FAN} + 1, node % {FAN}), ''),
      'after', array_join(slice(level, node + 2, {FAN} - 1 - node % {FAN}), ''))
  )[0])
))
"""


def leaf_digest(values: Sequence[Column | str]) -> Column:
    """SHA-256, as lower-case hex, of values written one after the other with their lengths; null is ``-``."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a document's digest and its proof lead to; that of the manifest if the document is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every node with its ``proof`` and ``top``, the root of its ``tree``; and the root of each tree.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps), ``nodes`` (their number
    in the tree), ``digest`` and ``item``, which is handed through.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("members")
    arrays = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("block")).agg(F.first("nodes").alias("nodes"), members)
    arrays = stored(arrays.withColumn("levels", F.expr(_LEVELS)), "tree-levels")
    tops = arrays.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / SPAN).alias("nodes"), F.expr("levels[size(levels) - 1][0]").alias("digest"))
    if arrays.where(F.col("nodes") > SPAN).isEmpty():
        above = tops.select("tree", F.col("place").alias("block"), F.col("digest").alias("top"), F.expr("slice(array(named_struct('before', '', 'after', '')), 1, 0)").alias("higher"))
    else:
        above = _tree(tops.withColumn("item", F.col("place")))[0].select("tree", F.col("item").alias("block"), "top", F.col("proof").alias("higher"))
    proofs = arrays.join(above, ["tree", "block"]).select("tree", "top", "higher", F.explode(F.expr(_PROOFS)).alias("node"))
    roots = above.groupBy("tree").agg(F.first("top").alias("digest"))
    return proofs.select("tree", "top", "node.member.item", "node.member.digest", F.concat("node.proof", "higher").alias("proof")), roots


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their source, and the number of leaves of each source.

    Of rows that share source and id, one takes the place of the id; the others
    follow behind the last id of the source, in the order of their digests.
    """
    cell, bit = F.coalesce(F.shiftright("id", 6), F.lit(_NO_ID)), F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")
    leaves = leaves.withColumn("cell", cell)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    cells = leaves.groupBy("source", "cell").agg(F.bit_or(mask).alias("bits"), F.count(F.lit(1)).alias("rows"))
    directory = stored(totals_before(cells, ["source", "cell"], F.bit_count("bits")), "directory")
    sources = directory.groupBy("source").agg(F.min("before").alias("begin"), F.sum(F.bit_count("bits")).cast("long").alias("ids"), F.sum("rows").alias("nodes"))
    sources = broadcast_if_small(stored(sources, "sources"))

    ranked = leaves
    repeated = directory.where(F.col("rows") > F.bit_count("bits")).select("source", "cell")
    extra = None
    if not repeated.isEmpty():
        copies = leaves.join(repeated, ["source", "cell"])
        first = copies.groupBy("source", "id").agg(F.min(F.struct("digest", "row")).alias("first")).select("first.row")
        later = totals_before(copies.join(first, "row", "left_anti").select("source", "digest", "row"), ["source", "digest", "row"], F.lit(1), "number")
        later = stored(later, "later-copies")
        begins = later.groupBy("source").agg(F.min("number").alias("first_number"))
        extra = later.join(begins, "source").join(sources, "source").select("row", (F.col("ids") + F.col("number") - F.col("first_number")).alias("place"))
        ranked = leaves.join(extra.select("row"), "row", "left_anti")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))))
    placed = ranked.join(directory.select("source", "cell", "bits", "before"), ["source", "cell"]).join(sources, "source").withColumn("place", F.col("before") - F.col("begin") + lower)
    columns = ["source", "item", "digest", "nodes", "place"]
    placed = placed.select(columns)
    if extra is not None:
        placed = placed.unionByName(leaves.join(extra, "row").join(sources, "source").select(columns))
    return placed


def merkle_manifest(
    documents: DataFrame, columns: Sequence[str], *, id_column: str = "doc_id", source_column: str = "source", keep: Sequence[str] = ()
) -> DataFrame:
    """Digest and proof of every document, and the roots they belong to.

    The ``leaf`` of a document is ``leaf_digest`` of ``columns``.  Leaves of a source
    ascend by id (an integer).  While a level has several nodes, every three
    consecutive ones become the digest of their hex texts; the last run may be
    shorter.  What remains is the source's ``subroot``, and the subroots, ordered by
    source (null first, then by bytes), lead to the ``root`` in the same way.

    Returns one row per document: the id column, the source column, the columns in
    ``keep`` (of types that can be ordered), ``leaf``, ``subroot``, ``root`` and
    ``proof``, the siblings at each level as ``before`` and ``after``, from which
    ``folded_root`` recomputes the root.  A null id comes before all others.  Rows
    that share source and id are leaves too: one has the place of the id, the others
    follow behind the source's last id.  An empty table has no root.
    """
    names = [id_column, source_column, *keep]
    item = F.struct(*[F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(names)])
    # "-" for null comes before ":", with which all others begin.
    source = F.coalesce(F.concat(F.lit(":"), F.col(f"`{source_column}`").cast("string")), F.lit("-"))
    leaves = documents.select(
        F.monotonically_increasing_id().alias("row"), source.alias("source"), F.col(f"`{id_column}`").cast("long").alias("id"), leaf_digest([F.col(f"`{name}`") for name in columns]).alias("digest"), item.alias("item")
    )
    trees, subroots = _tree(_places(stored(leaves, "leaves")).withColumnRenamed("source", "tree"))
    numbered = stored(totals_before(subroots, ["tree"], F.lit(1), "place"), "numbered-sources")
    top, _ = _tree(numbered.select(F.lit("").alias("tree"), "place", F.lit(numbered.count()).alias("nodes"), "digest", F.col("tree").alias("item")))
    top = broadcast_if_small(stored(top.select(F.col("item").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("higher")), "subroots"))
    return trees.join(top, "tree").select(
        *[F.col("item")[f"c{k}"].alias(name) for k, name in enumerate(names)], F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "higher").alias("proof")
    )
