"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves of one tree for each source; 16 neighbours at a time become their
parent, and the roots of the sources form a tree of their own.  Consecutive
leaves of a source form superblocks.  First every superblock is reduced to its
root, and the few nodes above are built level by level.  Then the leaves of each
superblock are grouped with the outer nodes that their proofs need: that one
task finishes the lower levels, joins the proofs and folds each leaf to the root.
So no task ever holds more than a superblock, however large a source is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessweave.workspace import Scratch

RUN = 16
BLOCK_LEVELS = 3  # levels of a superblock: 4,096 leaves
PROOF = "id string, leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, ``-`` for NULL, so rows can't run together."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``at``, their place 0, 1, 2 ... within each ``tree`` by ``order``, and ``n``, the tree's number of rows.

    Rows are sorted into ranges over the whole table, so a large tree is numbered in many parts at once.
    """
    ranges = scratch.write(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()))
    parts = Window.partitionBy(tree)
    before = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranges.groupBy(tree, "part").agg(F.count(F.lit(1)).alias("size")).select(
        tree, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"), F.sum("size").over(parts).alias("n")
    )
    place = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(firsts, on=[tree, "part"]).withColumn("at", F.col("first") + F.col("place")).drop("part", "first", "place")


def block_roots(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """(tree, at, n, digest) of every superblock; ``n`` is the tree's number of superblocks."""
    size = RUN**levels
    blocks = leaves.groupBy("tree", F.floor(F.col("at") / size).alias("at")).agg(
        F.ceil(F.max("n") / size).alias("n"), F.sort_array(F.collect_list(F.struct("at", "leaf")))["leaf"].alias("nodes")
    )
    for _ in range(levels):
        firsts = F.sequence(F.lit(1), F.size("nodes"), F.lit(RUN))
        parents = F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice("nodes", i, F.lit(RUN)), ""), 256))
        # A tree of one superblock ends as soon as one node is left.
        blocks = blocks.withColumn("nodes", F.when((F.col("n") > 1) | (F.size("nodes") > 1), parents).otherwise(F.col("nodes")))
    return blocks.select("tree", "at", "n", F.get("nodes", F.lit(0)).alias("digest"))


def climb(nodes: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Roots (tree, digest), and for every one of ``nodes`` the runs above it: (tree, at, level, place, run).

    ``place`` is where the node's own ancestor stands in the run of up to 16.
    """
    start = now = scratch.write(nodes)
    largest = start.agg(F.max("n")).first()[0] or 0
    roots = now.filter("n = 1")
    above = start.select("tree", "at", F.lit(0).alias("level"), F.lit(0).alias("place"), F.array("digest").alias("run")).limit(0)
    level = 0
    while largest > 1:
        parent = F.floor(F.col("at") / RUN).alias("at")
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"]
        runs = scratch.write(now.filter("n > 1").groupBy("tree", parent).agg(F.ceil(F.max("n") / RUN).alias("n"), run.alias("run")))
        own = F.floor(F.col("at") / RUN**level)
        mine = start.select("tree", "at", (own % RUN).cast("int").alias("place"), F.floor(own / RUN).alias("up"))
        found = mine.join(runs.select("tree", F.col("at").alias("up"), "run"), on=["tree", "up"])
        above = above.unionByName(found.select("tree", "at", F.lit(level).alias("level"), "place", "run"))
        now = runs.select("tree", "at", "n", F.sha2(F.array_join("run", ""), 256).alias("digest"))
        roots = roots.unionByName(now.filter("n = 1"))
        largest = -(-largest // RUN)
        level += 1
    return roots.select("tree", "digest"), above


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Proof and folded root of each leaf of one superblock, from its leaves and the runs above it."""
    leaves = leaves.sort_values("at")
    layers = [list(leaves["leaf"])]
    alone = len(leaves) == leaves["n"].iloc[0]
    while len(layers) <= levels and not (alone and len(layers[-1]) == 1):
        layers.append([_digest(layers[-1][i : i + RUN]) for i in range(0, len(layers[-1]), RUN)])
    outer = outer.sort_values(["top", "level"])
    above = [(list(run[:place]), list(run[place + 1 :])) for place, run in zip(outer["place"], outer["run"])]
    in_tree = int((outer["top"] == 0).sum())
    tail = "".join("".join(left + right) for left, right in above).encode()

    def rise(node: str, runs: list) -> str:
        for left, right in runs:
            node = _digest([*left, node, *right])
        return node

    subroot = rise(layers[-1][0], above[:in_tree])
    folded = {layers[-1][0]: rise(subroot, above[in_tree:])}
    proofs, ends = [], []
    for at, node in enumerate(leaves["shown"]):
        siblings = []
        for layer in layers[:-1]:
            first = at - at % RUN
            left, right = layer[first:at], layer[at + 1 : first + RUN]
            siblings += left + right
            node = _digest([*left, node, *right])
            at //= RUN
        proofs.append(hashlib.sha256("".join(siblings).encode() + tail).hexdigest())
        if node not in folded:
            folded[node] = rise(node, above)
        ends.append(folded[node])
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["leaf"], "subroot": subroot, "proof_sha256": proofs, "folded_root": ends})


def manifest(rows: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of every one of ``rows``.

    ``rows`` has source, id, leaf (a row's digest) and shown, the digest that a
    holder of the row presents; ``verified`` tells whether that leads to the
    root.  Leaves stand in the order of their ids, NULL first; rows with one id
    stand in the order of their digests.  A NULL source is a source of its own.
    """
    scratch = Scratch(rows.sparkSession, "merkle")
    # A key that is never NULL and sorts like the source, NULL first.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("")).alias("tree")
    # Repeated rows may be exchanged for one another; their number only spreads them over ranges.
    leaves = rows.select(tree, F.col("id").cast("long").alias("id"), "leaf", "shown", F.monotonically_increasing_id().alias("row"))
    leaves = scratch.write(leaves)  # sorting into ranges reads its input twice
    leaves = numbered(leaves, "tree", ["id", "leaf", "shown", "row"], scratch).drop("row")
    leaves = scratch.write(leaves.withColumn("id", F.col("id").cast("string")))  # pandas has no whole numbers beside NULL
    subroots, above = climb(block_roots(leaves, levels), scratch)
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", ["source"], scratch)
    sources = scratch.write(sources)
    top, over = climb(sources.select("tree", "at", "n", "digest"), scratch)
    root = top.first()

    size = RUN**levels
    leaves = leaves.withColumn("block", F.floor(F.col("at") / size))
    blocks = leaves.groupBy("tree", "block").agg(F.count(F.lit(1)).alias("size"))
    of_source = over.join(sources.select("at", "source"), on="at").select(F.col("source").alias("tree"), "level", "place", "run")
    outer = above.select("tree", F.col("at").alias("block"), F.lit(0).alias("top"), "level", "place", "run").unionByName(
        blocks.join(of_source, on="tree").select("tree", "block", F.lit(1).alias("top"), "level", "place", "run")
    )
    keys = ["tree", "block"]
    proofs = leaves.groupBy(*keys).cogroup(outer.groupBy(*keys)).applyInPandas(lambda a, b: _prove(a, b, levels), PROOF)
    of_all = F.lit(root["digest"] if root else None).cast("string")
    proofs = proofs.select(F.col("id").cast("long").alias("id"), "leaf", "subroot", of_all.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == of_all).alias("verified"))
    result = Scratch(rows.sparkSession, "merkle-manifest").write(proofs)
    scratch.clear()
    return result
