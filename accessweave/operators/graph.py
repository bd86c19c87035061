"""The permission graph: active relationships, directed edges, delegators and relay edges.

One relationship row holds two independent directed edges: A->B carries the
code ``is_permission_a_b`` (what A may do to B) and B->A carries
``is_permission_b_a``.  Code 1 grants VIEW and EDIT, code 2 grants VIEW only,
anything else nothing.  Only delegators (organizations and households that are
not deleted) pass access on, along *relay* edges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessweave.functions import expressions as X


def active_relationships(relationships: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows in force on ``as_of``: active, with both date ends inclusive and a NULL end open.

    Stored values and repeated rows are kept.  A row ending before it starts
    never qualifies.
    """
    return relationships.filter(X.active_on(as_of))


def _directed_halves(relationships: DataFrame, extra: list[str]) -> DataFrame:
    """Both directions of every row as (src, dst, direction, code, *extra)."""

    def half(src: str, dst: str, direction: str, code: str):
        return F.struct(
            F.col(src).alias("src"),
            F.col(dst).alias("dst"),
            F.lit(direction).alias("direction"),
            F.col(code).alias("code"),
            *[F.col(c).alias(c) for c in extra],
        )

    both = F.array(
        half("contact_id_a", "contact_id_b", "a_b", "is_permission_a_b"),
        half("contact_id_b", "contact_id_a", "b_a", "is_permission_b_a"),
    )
    return relationships.select(F.inline(both))


def directed_edges(
    relationships: DataFrame,
    as_of: dt.date | str | None,
    levels: tuple[str, ...] = X.LEVELS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Edges (src, dst, direction, level, *extra) of the rows active on ``as_of``, repeats kept.

    With ``as_of`` None no date filter is applied; callers that reason about
    time keep ``start_date`` and ``end_date`` in ``extra``.
    """
    rows = relationships if as_of is None else active_relationships(relationships, as_of)
    # Only rows whose code carries some access can produce an edge; this test
    # sits next to the scan and is pushed into it.
    rows = rows.filter(X.carries_access(F.col("is_permission_a_b")) | X.carries_access(F.col("is_permission_b_a")))
    halves = _directed_halves(rows, list(extra)).filter(X.carries_access(F.col("code")))
    edges = halves.select("src", "dst", "direction", F.explode(X.code_levels(F.col("code"))).alias("level"), *extra)
    if tuple(levels) != X.LEVELS:
        edges = edges.filter(F.col("level").isin(*levels))
    return edges


def permission_edges(
    relationships: DataFrame, as_of: dt.date | str, levels: tuple[str, ...] = X.LEVELS
) -> DataFrame:
    """One row per distinct (src, dst, direction, level) of the relationships active on ``as_of``."""
    return directed_edges(relationships, as_of, levels).distinct()


def delegators(contacts: DataFrame) -> DataFrame:
    """Organizations and households that are not deleted; the type match is exact."""
    return contacts.filter(X.is_delegator(F.col("contact_type"), F.col("is_deleted"))).select(
        "contact_id", "contact_type"
    )


def relay_edges(edges: DataFrame, contacts: DataFrame) -> DataFrame:
    """Edges leaving a delegator; an A->B edge also needs its target in ``contacts``."""
    sources = delegators(contacts).select(F.col("contact_id").alias("src"))
    from_delegators = edges.join(sources, on="src", how="left_semi")
    known = contacts.select(F.col("contact_id").alias("dst"))
    a_b = from_delegators.filter(F.col("direction") == "a_b").join(known, on="dst", how="left_semi")
    b_a = from_delegators.filter(F.col("direction") == "b_a")
    return a_b.unionByName(b_a)


@dataclass
class AccessGraph:
    """Edges and relay edges of one date, prepared once and shared by several grant jobs.

    ``relay`` has columns (contact_id, level, target): the delegator, the level
    and the contact it passes access on to.
    """

    edges: DataFrame
    relay: DataFrame
    contacts: DataFrame


def build_access_graph(
    contacts: DataFrame,
    relationships: DataFrame,
    as_of: dt.date | str,
    levels: tuple[str, ...] = X.LEVELS,
    with_relationship_id: bool = False,
    store: Callable[[DataFrame], DataFrame] = lambda edges: edges,
) -> AccessGraph:
    """Edges of ``as_of`` and their deduplicated relay edges.

    Nothing is cached: every job reads the relationships as they are stored when it runs.
    ``store`` may write the edges and read them back, which saves deriving them for each join.
    """
    extra = ("relationship_id",) if with_relationship_id else ()
    edges = store(directed_edges(relationships, as_of, levels, extra))
    relay = relay_edges(edges, contacts).select(
        F.col("src").alias("contact_id"), "level", F.col("dst").alias("target"), *extra
    )
    if with_relationship_id:
        # Keep one relationship per relay edge: the smallest id explains it.
        relay = relay.groupBy("contact_id", "level", "target").agg(F.min("relationship_id").alias("relationship_id"))
    else:
        relay = relay.distinct()
    return AccessGraph(edges, relay, contacts)
