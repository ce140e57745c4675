"""Merkle manifest: digests, places and proofs against a plain computation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from galleria.llm.manifest import folded_root, leaf_digest, merkle_manifest

SCHEMA = "doc_id long, source string, text string, item string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def expected_roots(rows):
    """Root of each source and of all, ids unique."""
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        sources[row[1]].append(leaf(*row[:3]))
    roots = {source: root(leaves) for source, leaves in sources.items()}
    return roots, root([roots[s] for s in sorted(roots, key=lambda s: (s is not None, (s or "").encode()))])


def test_proofs_lead_to_the_roots(spark):
    # One source with several arrays of nodes, sparse and negative ids, a missing id, source and text.
    rows = [(k * k * 97 - 5000, "large", f"text {k}", "x") for k in range(2300)]
    rows += [(k, s, None if k == 3 else "é\n" * k, "x") for s, n in (("", 1), (None, 2), ("Ω", 4), ("a", 10)) for k in range(n)] + [(None, "a", "", "x")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "source", "text"], keep=["item"])
    got = found.withColumn("folded", folded_root("leaf", "proof")).withColumn("changed", folded_root(leaf_digest([F.lit("other")]), "proof")).collect()
    roots, whole = expected_roots(rows)
    assert sorted((r.leaf, r.subroot, r.item) for r in got) == sorted((leaf(*r[:3]), roots[r[1]], "x") for r in rows)
    assert {(r.root, r.folded) for r in got} == {(whole, whole)} and all(r.changed != whole for r in got)


def test_rows_with_a_common_id_are_leaves_too(spark):
    rows = [(1, "s", "b", None), (1, "s", "a", None), (1, "s", "a", None), (None, "s", "x", None), (None, "s", "y", None), (2, "s", "c", None)]
    results = [merkle_manifest(spark.createDataFrame(rows[::step], SCHEMA), ["text"]).select("leaf", "root", folded_root("leaf", "proof").alias("folded")).collect() for step in (1, -1)]
    for got in results:
        assert sorted(r.leaf for r in got) == sorted(leaf(r[2]) for r in rows) and all(r.folded == r.root for r in got)
    assert results[0][0].root == results[1][0].root


def test_one_document_is_its_own_root_and_none_have_no_root(spark):
    one = spark.createDataFrame([(7, None, "x", None)], SCHEMA)
    row = merkle_manifest(one, ["text"]).first()
    assert row.leaf == row.subroot == row.root == leaf("x") and row.proof == []
    assert merkle_manifest(one.limit(0), ["text"]).count() == 0
