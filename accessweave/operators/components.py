"""Connected components of an undirected graph given as an edge table.

Rounds of large-star and small-star steps: every vertex points its larger
neighbours, then its smaller ones, at the smallest vertex it knows.  The edge
table never grows, and the rounds needed grow with the logarithm of the number
of vertices, not with the length of the longest chain.  Each round is written
to the shared checkpoint folder, and earlier rounds are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessweave.workspace import Scratch


class ComponentsDidNotConverge(RuntimeError):
    """Edges were still changing when the round limit was reached."""


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest vertex among it and all its neighbours."""
    both = edges.select(F.col("lo").alias("lo"), F.col("lo").alias("_near")).unionByName(
        edges.select(F.col("hi").alias("lo"), F.col("lo").alias("_near"))
    )
    smallest = both.groupBy("lo").agg(F.min("_near").alias("_smallest"))
    return edges.join(smallest, on="lo").select("hi", F.col("_smallest").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("_smallest"))
    others = (
        edges.join(smallest, on="hi")
        .filter(F.col("lo") != F.col("_smallest"))
        .select(F.col("lo").alias("hi"), F.col("_smallest").alias("lo"))
    )
    return others.unionByName(smallest.select("hi", F.col("_smallest").alias("lo"))).distinct()


def component_labels(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) of every vertex linked to a smaller one; all others are their own component.

    ``edges`` has ``src`` and ``dst`` of one orderable type; direction, repeats,
    self links and NULL ends are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.write(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    state = None
    rounds = 0
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        state = now
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise ComponentsDidNotConverge(f"components still changing after {max_rounds} rounds")
        links = scratch.write(_small_star(_large_star(links)))
        scratch.keep_last(1)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) with component the smallest id connected to ``id``.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (direction
    ignored).  Edges touching a vertex not in ``vertices`` are ignored.
    """
    ids = vertices.select("id").distinct()
    inner = (
        edges.select("src", "dst")
        .join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi")
        .join(ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi")
    )
    return ids.join(component_labels(inner, max_rounds), on="id", how="left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
