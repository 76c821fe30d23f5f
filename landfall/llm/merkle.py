"""Merkle manifest of a dataset: a root digest for all rows, and for each row a proof that it belongs to it.

Each group of rows is a tree. Its leaves are the rows' digests in order of their keys, and every `FANOUT`
consecutive nodes have the SHA-256 of their digests as their parent, until one node is left. The roots of
the groups, in order of the groups, are the leaves of the last tree.

1. The rows are numbered in order, and each `FANOUT ** LEVELS` of a group make a block, which hashes its own
   subtree.
2. The blocks then swap roots in a butterfly exchange. In each round, every block meets one block from each
   of the subtrees beside its own and hashes their common parent. All blocks of a subtree do the same work,
   so each ends up with all digests above it, and none are handed down.

The exchange needs a shuffle of the blocks for each level above them, so the rounds grow with the logarithm of
the rows. A group that holds most rows has as many more blocks.

Null groups form one group, the first. Null keys come first in their group, and rows that share a key are in
order of their digests, so repeated rows are leaves of their own. An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.components import saved
from landfall.plans.ordering import numbered

FANOUT = 16
#: Levels of the tree that one block holds: 4,096 rows by default.
LEVELS = 3


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text, or `-` if null."""
    texts = [value.cast("string") for value in values]
    written = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(w, F.lit("-")) for w in written)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the manifest's, if neither was changed."""
    return F.aggregate(
        proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256)
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings to the root's children."""
    siblings = F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _siblings(nodes: Column, start: Column, place: Column, fanout: int) -> Column:
    """The digests before and after node `place` of the run of nodes that begins at `start`."""
    start, place = start.cast("int"), place.cast("int")
    return F.struct(
        _joined(F.slice(nodes, start + 1, place)).alias("before"),
        _joined(F.slice(nodes, start + place + 2, fanout - 1 - place)).alias("after"),
    )


def _parents(nodes: str, fanout: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
    return F.transform(starts, lambda start: F.sha2(_joined(F.slice(nodes, start, fanout)), 256))


def _blocks(leaves: DataFrame, groups: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Each block's rows and the nodes of its subtree: `nodes0` are the leaves, the last is its root."""
    block = F.floor((F.col("place") - F.col("first")) / fanout**levels)
    blocks = (
        leaves.withColumnRenamed("group", "own")
        .join(groups, F.col("own").eqNullSafe(F.col("group")))
        .groupBy("tree", "group", "n", block.alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "kept"))).alias("rows"))
        .withColumn("nodes0", F.col("rows.leaf"))
    )
    for level in range(levels):
        below = f"nodes{level}"
        above = F.when(F.col("n") > fanout**level, _parents(below, fanout)).otherwise(F.col(below))
        blocks = blocks.withColumn(f"nodes{level + 1}", above)
    return saved(blocks)


def _swap(blocks: DataFrame, active: Column, fanout: int) -> DataFrame:
    """One round of the exchange among the blocks of each `run` of sibling subtrees.

    A subtree is the `child`-th of its run and has `members` blocks. Those with the same `member` number meet.
    If the last subtree has fewer blocks than the widest, which has `slots`, they go to several meetings.
    """
    state = [c for c in blocks.columns if c not in ("run", "child", "member", "members", "slots")]
    seats = F.when(active, F.sequence("member", F.col("slots") - 1, "members")).otherwise(F.array("member"))
    own = F.when(F.col("slot") == F.col("member"), F.struct(*state, active.alias("active")))
    present = F.struct("child", "digest", own.alias("own"))
    met = (
        blocks.withColumn("slot", F.explode(seats))
        .groupBy("run", "slot")
        .agg(F.array_sort(F.collect_list(present)).alias("met"))
        .select(F.col("met.digest").alias("digests"), F.explode("met").alias("block"))
        .where("block.own IS NOT NULL")
        .select("digests", "block.child", "block.own.*")
    )
    siblings = _siblings(F.col("digests"), F.lit(0), F.col("child"), fanout)
    return met.select(
        *(c for c in state if c not in ("digest", "upper")),
        F.when(F.col("active"), F.sha2(_joined(F.col("digests")), 256)).otherwise(F.col("digest")).alias("digest"),
        F.when(F.col("active"), F.concat("upper", F.array(siblings))).otherwise(F.col("upper")).alias("upper"),
    )


def _exchange(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """`subroot`, `root` and `upper`, the proof above the block, for each block of each tree."""
    count = F.ceil(F.col("n") / fanout**levels).alias("count")
    root = F.element_at(f"nodes{levels}", 1).alias("digest")
    index = numbered(blocks.select("tree", "block", count, root), "tree", "block", name="at")
    most, trees = index.agg(F.max("count"), F.max("tree") + 1).first()
    empty = F.array().cast("array<struct<before:string,after:string>>")
    state = index.withColumn("upper", empty)

    width = 1  # Blocks of one full subtree.
    while width < (most or 0):
        node = F.floor(F.col("block") / width)
        run = F.floor(node / fanout)
        fits = lambda start: F.least(F.lit(width).cast("long"), F.col("count") - start * width)
        state = _swap(
            state.select(
                "*",
                F.struct("tree", run.alias("number")).alias("run"),
                (node % fanout).alias("child"),
                (F.col("block") % width).alias("member"),
                fits(node).alias("members"),
                fits(run * fanout).alias("slots"),
            ),
            F.col("count") > width,
            fanout,
        )
        width *= fanout

    state = state.withColumn("subroot", F.col("digest"))
    width = 1  # Trees under one node of the last tree.
    while width < (trees or 0):
        node = F.floor(F.col("tree") / width)
        run = F.floor(F.col("node") / fanout)
        nodes = (
            index.groupBy(node.alias("node"))
            .agg(F.min("at").alias("start"), F.count("*").alias("members"))
            .withColumn("slots", F.max("members").over(Window.partitionBy(run)))
        )
        placed = state.withColumn("node", node).join(nodes, "node")
        placed = placed.select(
            *state.columns,
            run.alias("run"),
            (F.col("node") % fanout).alias("child"),
            (F.col("at") - F.col("start")).alias("member"),
            "members",
            "slots",
        )
        state = _swap(placed, F.lit(True), fanout)
        width *= fanout
    return state.select("tree", "block", "subroot", F.col("digest").alias("root"), "upper")


def _lower_proofs(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One line for each row of the blocks, with its proof up to the block's root.

    The rows go out by runs of siblings first, so no row carries its whole block.
    """
    active = lambda level: F.col("n") > fanout**level

    def run(number: Column) -> Column:
        above = []
        for level in range(1, levels):
            node = F.floor(number / fanout ** (level - 1))
            start = F.floor(node / fanout) * fanout
            above.append(F.when(active(level), _siblings(F.col(f"nodes{level}"), start, node - start, fanout)))
        rows = F.slice("rows", number * fanout + 1, fanout)
        proof = F.array_compact(F.array(*above)) if above else F.array()
        return F.struct(rows.alias("run"), proof.cast("array<struct<before:string,after:string>>").alias("above"))

    last = F.floor((F.size("rows") - 1) / fanout).cast("int")
    runs = F.inline(F.transform(F.sequence(F.lit(0), last), run))
    rows = blocks.select("tree", "group", "n", "block", runs)
    rows = rows.select("*", F.posexplode("run").alias("place", "row"))
    own = _siblings(F.col("run.leaf"), F.lit(0), F.col("place"), fanout)
    lower = F.when(active(0), F.concat(F.array(own), "above")).otherwise(F.col("above"))
    return rows.select("tree", "group", "block", "row.key", "row.leaf", "row.kept", lower.alias("lower"))


def manifest(
    rows: DataFrame,
    leaf: Column,
    group: Column,
    key: Column,
    keep: Column | None = None,
    fanout: int = FANOUT,
    levels: int = LEVELS,
) -> DataFrame:
    """One line for each row: `group`, `key`, `leaf`, `subroot` of its group, `root`, `proof` and `kept`.

    A proof lists, from the leaf's level up to the root's children, the digests `before` and `after` the node
    on the way, joined. `fold` recomputes the root from it. `keep` is any column of `rows` to return with them.
    """
    kept = F.lit(None).cast("string") if keep is None else keep
    named = (group.alias("group"), key.alias("key"), leaf.alias("leaf"), kept.alias("kept"))
    leaves = numbered(rows.select(*named), "group", "key", "leaf")
    groups = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    blocks = _blocks(leaves, numbered(groups, "first", name="tree"), fanout, levels)
    upper = _exchange(blocks, fanout, levels)
    lines = _lower_proofs(blocks, fanout, levels).join(upper, ["tree", "block"])
    proof = F.concat("lower", "upper").alias("proof")
    return lines.select("group", "key", "leaf", "subroot", "root", proof, "kept")
