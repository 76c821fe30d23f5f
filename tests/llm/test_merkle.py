"""The manifest against trees built by a plain recursive function."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from landfall.llm import merkle

SCHEMA = "doc_id long, source string, text string, leaf string, tree long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the digests before and after the way up from each node."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place - place % fanout
            run = nodes[start : start + fanout]
            proofs[i].append(("".join(run[: place - start]), "".join(run[place - start + 1 :])))
            places[i] = place // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, text), doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_proofs([leaf for *_, leaf, _ in sorted(groups[s])], fanout) for s in order]
    root, upper = plain_proofs([subroot for subroot, _ in trees], fanout)
    return [
        (source, doc_id, leaf, subroot, root, own + above)
        for source, (subroot, proofs), above in zip(order, trees, upper)
        for (*_, leaf, doc_id), own in zip(sorted(groups[source]), proofs)
    ]


def manifest(rows, **sizes):
    documents = rows.withColumn("received", F.lower("text"))
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    received = merkle.leaf_digest(F.col("doc_id"), F.col("received"))
    return merkle.manifest(documents, leaf, F.col("source"), F.col("doc_id"), received, **sizes)


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (3, 2), (16, 3)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    rng = random.Random(fanout)
    sources = [None, "", "é", "z", *"abcdefg"]
    rows = [(i, rng.choice(["hot", rng.choice(sources)]), rng.choice(["A", "b", None, ""])) for i in range(150)]
    rows += [(None, "hot", "x"), (None, None, None), (7, "hot", "twice"), (7, "hot", "twice"), (1, "alone", "Y" * 10**6)]
    rows = [(*row, "own", 1) for row in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest(table, fanout=fanout, levels=levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    result = found.withColumn("changed", merkle.fold(F.col("kept"), F.col("proof"))).collect()
    own = [(r.group, r.key, r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in result]
    assert sorted(own, key=repr) == sorted(plain_manifest(rows, fanout), key=repr)
    assert all(r.folded == r.root for r in result)
    assert {r.leaf == r.kept for r in result} == {True, False}
    assert all((r.changed == r.root) == (r.leaf == r.kept) for r in result)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "text", "own", 1)], SCHEMA)
    (row,) = manifest(one).collect()
    assert row.root == row.subroot == row.leaf == plain_leaf(1, "text")
    assert row.proof == []
    assert manifest(one.limit(0)).collect() == []
