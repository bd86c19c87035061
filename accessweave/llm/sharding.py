"""Shard assignment by a hierarchical weighted hash tree: region, rack, shard.

At every node a row draws one number per child from its key and the child's
name, scaled by the child's weight, and descends into the smallest.  Draws do
not depend on siblings, so when a weight changes, rows move only into or out of
the subtree whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# regions -> racks -> shard weights
Tree = list[list[list[float]]]

SLICES_PER_SHARD = 1024


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> Tree:
    """A tree whose shards all weigh the same."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_added_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own, so that no other subtree changes weight."""
    return [*tree, [[weight]]]


def _draw(key: Column, children: list[tuple[str, float]]) -> Column:
    """Index of the child a key descends into: exponential draws with the weights as rates, smallest wins."""
    if len(children) == 1:
        return F.lit(0)
    draws = []
    for index, (name, weight) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(index).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def _branch(on: Column, options: list[Column]) -> Column:
    """The option numbered ``on``; only that one is evaluated."""
    chosen = F.when(on == 0, options[0])
    for index, option in enumerate(options[1:], 1):
        chosen = chosen.when(on == index, option)
    return chosen


def assign_shards(df: DataFrame, key_column: str, tree: Tree, name: str) -> DataFrame:
    """``df`` with the shard number of each row in column ``name``; shards are numbered in tree order.

    Only the key and the tree decide.  Rows with a NULL key share one shard.
    """
    weight = lambda racks: sum(map(sum, racks))
    key = F.col(key_column)
    region_of = _draw(key, [(f"{r}", weight(racks)) for r, racks in enumerate(tree)])
    df = df.withColumn("_region", region_of)
    rack_of = [_draw(key, [(f"{r}/{k}", sum(rack)) for k, rack in enumerate(racks)]) for r, racks in enumerate(tree)]
    df = df.withColumn("_rack", _branch(F.col("_region"), rack_of))
    first = 0
    by_region = []
    for r, racks in enumerate(tree):
        by_rack = []
        for k, rack in enumerate(racks):
            by_rack.append(_draw(key, [(f"{r}/{k}/{s}", w) for s, w in enumerate(rack)]) + F.lit(first))
            first += len(rack)
        by_region.append(_branch(F.col("_rack"), by_rack))
    return df.withColumn(name, _branch(F.col("_region"), by_region).cast("int")).drop("_region", "_rack")


def number_slots(df: DataFrame, shard_column: str, key_column: str, slices: int = SLICES_PER_SHARD) -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2 ... without gaps within each shard.

    Every shard is numbered in ``slices`` parts at once.  The parts' first
    numbers come from a count per part, a table of shards x slices rows, which
    bounds what is broadcast.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(key_column), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy(shard_column, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard_column).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(shard_column, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard_column, "_slice").orderBy(key_column)
    numbered = sliced.withColumn("_number", F.row_number().over(within) - 1)
    return (
        numbered.join(F.broadcast(firsts), on=[shard_column, "_slice"])
        .withColumn("slot", F.col("_first") + F.col("_number"))
        .drop("_slice", "_first", "_number")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document over 24 equal shards, and its shard once a 25th is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = even_tree()
    placed = assign_shards(docs, "doc_id", tree, "shard")
    placed = assign_shards(number_slots(placed, "shard", "doc_id"), "doc_id", with_added_shard(tree), "grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
