"""Strongly connected components of a directed graph given as an edge table.

Vertices get a random order.  Every vertex learns the first vertex that reaches
it and the first one it reaches; if they are the same, that vertex names its
component.  The members of a component always agree on both, so an edge whose
ends disagree joins two components and is dropped.  What is left is treated
the same way in a new order until no edge remains.  Several orders are tried at
once, because each drops other edges.

A vertex also takes over what the vertex it points at has learned.  Steps thus
double in length, and a long cycle needs few rounds.  Every table holds at most
one row for each vertex or edge and is written to the shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessweave.workspace import Scratch, shuffled_if_large


ORDERS = 4


def _vertex(id: str) -> Column:
    """A vertex whose place in an order is random but always the same."""
    return F.struct(F.col("order"), F.xxhash64("order", id).alias("place"), F.col(id).alias("id")).alias(id)


def _first_of(candidates: list[DataFrame]) -> DataFrame:
    """The first known vertex before (``up``) and after (``down``) every vertex ``v``."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), candidates)
    return rows.groupBy("v").agg(F.min("up").alias("up"), F.min("down").alias("down"))


def _reach(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(v, up, down): the first vertex that reaches ``v`` and the first one that ``v`` reaches, both perhaps ``v`` itself."""
    itself = lambda end: links.select(F.col(end).alias("v"), F.col(end).alias("up"), F.col(end).alias("down"))
    neighbours = [
        links.select(F.col("dst").alias("v"), F.col("src").alias("up")),
        links.select(F.col("src").alias("v"), F.col("dst").alias("down")),
    ]
    marks = shuffled_if_large(scratch.write(_first_of([itself("src"), itself("dst"), *neighbours])))
    state = None
    while True:
        now = marks.agg(F.bit_xor(F.xxhash64("v", "up", "down"))).first()[0]
        if now == state:
            return marks
        state = now

        def learned(rows: DataFrame, of: str, what: str) -> DataFrame:
            """``what`` the vertex in column ``of`` knows, for ``v``."""
            return rows.join(marks.select(F.col("v").alias(of), what), on=of).select("v", what)

        learnt = _first_of([
            marks,
            learned(links.select("src", F.col("dst").alias("v")), "src", "up"),
            learned(links.select("dst", F.col("src").alias("v")), "dst", "down"),
            learned(marks.select("v", F.col("up").alias("far")), "far", "up"),
            learned(marks.select("v", F.col("down").alias("far")), "far", "down"),
        ])
        marks = shuffled_if_large(scratch.write(learnt))
        scratch.keep_last(1)


def _without_dead_ends(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``links`` without most of those that begin where none ends or end where none begins: they are on no cycle."""
    rows, before = links.count(), None
    while before is None or rows < 0.9 * before:
        ends, starts = links.select(F.col("dst").alias("src")), links.select(F.col("src").alias("dst"))
        links = links.join(ends, on="src", how="left_semi").join(starts, on="dst", how="left_semi").select("src", "dst")
        links = shuffled_if_large(scratch.write(links))
        scratch.keep_last(1)
        rows, before = links.count(), rows
    return links


def strong_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex whose component is named after another member; all others name their own.

    ``edges`` has ``src`` and ``dst`` of one type, structs included; repeats,
    self links and NULL ends are ignored.
    """
    spark = edges.sparkSession
    stored, marked, found = (Scratch(spark, f"strong-{name}") for name in ("links", "marks", "components"))
    links = shuffled_if_large(stored.write(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()))
    links = _without_dead_ends(links, stored)
    components = []
    first_order = 0
    while links.count():
        orders = F.explode(F.sequence(F.lit(first_order), F.lit(first_order + ORDERS - 1))).alias("order")
        ordered = links.select("src", "dst", orders).select(_vertex("src"), _vertex("dst"))
        marks = _reach(ordered, marked)
        # All members are named in the same orders, so the first of these gives all the same name.
        named = marks.filter(F.col("up") == F.col("down")).groupBy("v.id").agg(F.min_by("up.id", "up.order").alias("component"))
        components.append(found.write(named.filter(F.col("id") != F.col("component"))))
        undecided = marks.filter(F.col("up") != F.col("down"))
        at = lambda end: undecided.select(F.col("v").alias(end), "up", "down")
        agreeing = ordered.join(at("src"), on="src").join(at("dst"), on=["dst", "up", "down"])
        agreements = agreeing.groupBy("src.id", F.col("dst.id").alias("to")).agg(F.count(F.lit(1)).alias("n"))
        links = stored.write(agreements.filter(F.col("n") == ORDERS).select(F.col("id").alias("src"), F.col("to").alias("dst")))
        stored.keep_last(1)
        first_order += ORDERS
    marked.clear()
    if not components:
        return links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return shuffled_if_large(reduce(DataFrame.unionByName, components))
