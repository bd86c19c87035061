"""Grants: which contacts each principal may view or edit.

For a principal ``p`` and a level ``L`` (all edges and relay edges at ``L``):

    direct(p)     = targets of p's own edges
    step(S)       = targets of relay edges leaving a member of S
    effective(p)  = direct(p) plus step(direct(p))           (second degree off)
    transitive(p) = smallest S holding direct(p) with step(S) inside S   (on)

EDIT therefore needs an all-EDIT path, and a path back to ``p`` (or a self
link) grants ``p`` itself.  Every principal and both levels are computed in
one plan; the level is always a join key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators import skew
from accessweave.operators.graph import AccessGraph, delegators
from accessweave.operators.strong_components import strong_components
from accessweave.workspace import materialize, shuffled_if_large

GRANT_KEYS = ["principal_id", "level", "contact_id"]
# Within both bounds, delegators are followed one by one (see transitive_grants).
FEW_GRANTS = 1_000_000
FEW_ROUNDS = 20


class RoundLimitReached(RuntimeError):
    """The transitive closure had not converged within the allowed rounds."""


class GrantLimitReached(RuntimeError):
    """The transitive closure found more grants than it was allowed to."""


def eligible_principals(principals: DataFrame) -> DataFrame:
    """Principals that hold grants: everyone but those allowed to edit all contacts."""
    return principals.filter(X.not_true(F.col("edit_all"))).select("principal_id")


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when a key repeats; a repeated key would multiply every joined row."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    sample = repeated.limit(3).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise ValueError(f"{what}: key {keys} repeats, for example {shown}")


def direct_edges_of(graph: AccessGraph, principals: DataFrame) -> DataFrame:
    """Edges whose source is one of ``principals``, as (principal_id, level, contact_id, *extra)."""
    seeds = principals.select(F.col("principal_id").alias("src")).distinct()
    own = graph.edges.join(seeds, on="src", how="left_semi")
    extra = [c for c in own.columns if c not in ("src", "dst", "direction", "level")]
    return own.select(
        F.col("src").alias("principal_id"), "level", F.col("dst").alias("contact_id"), *extra
    )


def direct_grants(graph: AccessGraph, principals: DataFrame) -> DataFrame:
    """Distinct targets of each principal's own edges; contacts are not consulted."""
    return direct_edges_of(graph, principals).select(*GRANT_KEYS).distinct()


def step(graph: AccessGraph, grants: DataFrame) -> DataFrame:
    """One inheritance step: targets of relay edges leaving granted delegators, at the same level.

    Repeats are kept; callers deduplicate.  Extra columns of ``grants`` are
    carried through, and the relay edge's ``relationship_id`` is exposed as
    ``via`` when the graph keeps it.
    """
    relay = graph.relay
    if "relationship_id" in relay.columns:
        relay = relay.withColumnRenamed("relationship_id", "via")
    joined = skew.grid_join(relay, grants, ["contact_id", "level"], F.col("target"), F.col("principal_id"))
    extra = [c for c in joined.columns if c not in ("contact_id", "target", "principal_id", "level")]
    return joined.select("principal_id", "level", F.col("target").alias("contact_id"), *extra)


def inherited_grants(graph: AccessGraph, grants: DataFrame) -> DataFrame:
    """Distinct targets one inheritance step adds to ``grants``."""
    return step(graph, grants.select(*GRANT_KEYS)).select(*GRANT_KEYS).distinct()


def repeated_effective_grants(graph: AccessGraph, principals: DataFrame) -> DataFrame:
    """:func:`effective_grants`, once for each way they are given: for callers that group them anyway."""
    graph = replace(graph, relay=materialize(graph.relay, "relay-edges"))
    direct = direct_grants(graph, principals)
    return direct.unionByName(step(graph, direct).select(*GRANT_KEYS))


def effective_grants(graph: AccessGraph, principals: DataFrame) -> DataFrame:
    """Direct grants plus exactly one inherited step; the answer with second degree off."""
    return repeated_effective_grants(graph, principals).distinct()


def grant_sources(graph: AccessGraph, principals: DataFrame) -> DataFrame:
    """Effective grants labeled ``direct``, ``inherited`` or ``both`` by how they are given.

    One shuffle on the grant key combines the two kinds; nothing is collected.
    """
    direct = direct_grants(graph, principals)
    tagged = direct.withColumn("_direct", F.lit(True)).withColumn("_inherited", F.lit(False)).unionByName(
        step(graph, direct).select(*GRANT_KEYS).withColumn("_direct", F.lit(False)).withColumn("_inherited", F.lit(True))
    )
    kinds = tagged.groupBy(*GRANT_KEYS).agg(F.max("_direct").alias("_d"), F.max("_inherited").alias("_i"))
    source = F.when(F.col("_d") & F.col("_i"), F.lit("both")).when(F.col("_d"), F.lit("direct")).otherwise(
        F.lit("inherited")
    )
    return kinds.select(*GRANT_KEYS, source.alias("source"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write to the shared checkpoint folder and read back, cutting lineage (survives lost executors)."""
    return materialize(df, "grant-round")


def closure(
    graph: AccessGraph,
    direct: DataFrame,
    max_rounds: int | None = None,
    dedupe: Callable[[DataFrame], DataFrame] | None = None,
    on_round: Callable[[DataFrame, int], DataFrame] | None = None,
    known: DataFrame | None = None,
    max_grants: int | None = None,
) -> DataFrame:
    """Semi-naive fixpoint of :func:`step` from ``direct``.

    Each round joins only the rows added in the round before (the frontier),
    removes rows already known and stops when nothing is new.  Cycles end
    because a row is never added twice.  Every round's new rows are written
    to the shared checkpoint folder, so the plan never grows with depth.  If
    ``max_rounds`` is given and reached before convergence,
    :class:`RoundLimitReached` is raised, and :class:`GrantLimitReached` if
    more than ``max_grants`` are found; the result is never truncated.

    ``dedupe`` reduces candidate rows to one per grant (default: distinct
    grants), and ``on_round`` decorates the new rows of round ``n`` (direct
    grants are round 1).  The known set is the union of all rounds and of
    ``known``: grants that are followed already and not returned.
    """
    # All rounds read the relay edges; written once, they are not derived anew in each.
    graph = replace(graph, relay=materialize(graph.relay, "relay-edges"))
    dedupe = dedupe or (lambda df: df.select(*GRANT_KEYS).distinct())
    decorate = on_round or (lambda df, n: df)
    first = dedupe(direct)
    if known is not None:
        first = first.join(known, on=GRANT_KEYS, how="left_anti")
    first = _checkpoint(decorate(first, 1))
    rounds = [first]
    frontier, frontier_rows = first, first.count()
    found = frontier_rows
    n = 1
    while frontier_rows > 0:
        if max_grants is not None and found > max_grants:
            raise GrantLimitReached(f"more than {max_grants} grants after {n} rounds")
        n += 1
        if max_rounds is not None and n > max_rounds:
            raise RoundLimitReached(f"transitive grants did not converge within {max_rounds} rounds")
        candidates = dedupe(step(graph, frontier))
        seen = rounds[0].select(*GRANT_KEYS) if known is None else known.select(*GRANT_KEYS).unionByName(rounds[0].select(*GRANT_KEYS))
        for r in rounds[1:]:
            seen = seen.unionByName(r.select(*GRANT_KEYS))
        new = _checkpoint(decorate(candidates.join(shuffled_if_large(seen), on=GRANT_KEYS, how="left_anti"), n))
        # Counting a written table reads file footers only.
        frontier, frontier_rows = new, new.count()
        found += frontier_rows
        if frontier_rows:
            rounds.append(new)
    result = rounds[0]
    for r in rounds[1:]:
        result = result.unionByName(r)
    return shuffled_if_large(result)


def _grouped_by_reach(among: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """A function that replaces delegators which reach each other along ``among`` by one of them."""
    vertex = lambda contact: F.struct("level", F.col(contact).alias("contact_id"))
    groups = strong_components(among.select(vertex("contact_id").alias("src"), vertex("target").alias("dst")))
    groups = groups.select("id.level", F.col("id.contact_id").alias("_member"), F.col("component.contact_id").alias("_group"))

    def grouped(df: DataFrame, contact: str) -> DataFrame:
        named = df.join(groups.withColumnRenamed("_member", contact), on=["level", contact], how="left")
        return named.withColumn(contact, F.coalesce("_group", contact)).select(*df.columns).distinct()

    return grouped


def transitive_grants(
    graph: AccessGraph, principals: DataFrame, max_rounds: int | None = None, few_edges: int | None = None, few_rounds: int = FEW_ROUNDS
) -> DataFrame:
    """Grants with second degree on: inherited along chains of any length.

    Only delegators pass access on, so the rounds follow them alone: first all
    delegators each principal reaches are found, then one last step adds
    everyone these give access to.

    Delegators that reach each other give the same access.  Following each such
    group as one saves rows and, on long cycles, rounds, but finding the groups
    takes far more work than following delegators that reach few others.  So they
    are first followed one by one, for at most ``few_rounds`` rounds and as long as
    this finds no more grants than ``few_edges`` (by default the number of relay
    edges, or :data:`FEW_GRANTS` if that is larger).  The grants are the same either way.
    """
    graph = replace(graph, relay=materialize(graph.relay, "relay-edges"))
    relay, direct = graph.relay, direct_grants(graph, principals)
    carriers = delegators(graph.contacts).select("contact_id")
    held = direct.join(carriers, on="contact_id", how="left_semi")
    among = relay.join(carriers.withColumnRenamed("contact_id", "target"), on="target", how="left_semi").select(*relay.columns)

    def given(relay: DataFrame, among: DataFrame, held: DataFrame, rounds: int | None, most: int | None = None) -> DataFrame:
        reached = closure(replace(graph, relay=among), held, max_rounds=rounds, max_grants=most)
        return direct.unionByName(step(replace(graph, relay=relay), reached).select(*GRANT_KEYS)).distinct()

    most = max(relay.count(), FEW_GRANTS) if few_edges is None else few_edges
    try:
        return given(relay, among, held, few_rounds if max_rounds is None else min(few_rounds, max_rounds), most)
    except GrantLimitReached:
        pass
    except RoundLimitReached:
        if max_rounds is not None and max_rounds <= few_rounds:
            raise
    grouped = _grouped_by_reach(among)
    between = grouped(grouped(among, "contact_id"), "target").filter(F.col("contact_id") != F.col("target"))
    return given(grouped(relay, "contact_id"), between, grouped(held, "contact_id"), max_rounds)


def grants_with_hops(graph: AccessGraph, principals: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Transitive grants with ``hops``, the least number of edges on a path giving each.

    Breadth-first rounds find every grant first along a shortest path, so the
    round a grant is added in is its hop count.
    """
    return closure(
        graph,
        direct_grants(graph, principals),
        max_rounds=max_rounds,
        on_round=lambda df, n: df.withColumn("hops", F.lit(n).cast("int")),
    )


def grants_with_paths(graph: AccessGraph, principals: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Transitive grants with ``hops`` and ``path``: relationship ids of one shortest chain giving each.

    Among the shortest chains the smallest id sequence is kept.  ``graph``
    must be built with relationship ids.
    """
    own = direct_edges_of(graph, principals)
    seed = own.select(*GRANT_KEYS, F.array(F.col("relationship_id")).alias("path"))

    def dedupe(df: DataFrame) -> DataFrame:
        if "via" in df.columns:
            df = df.select(*GRANT_KEYS, F.concat(F.col("path"), F.array(F.col("via"))).alias("path"))
        return df.groupBy(*GRANT_KEYS).agg(F.min("path").alias("path"))

    return closure(
        graph,
        seed,
        max_rounds=max_rounds,
        dedupe=dedupe,
        on_round=lambda df, n: df.withColumn("hops", F.lit(n).cast("int")),
    )


def pending_delegators(graph: AccessGraph, grants: DataFrame) -> DataFrame:
    """Organizations and households, deleted or not, that one more step would add.

    Counts per (principal_id, level); zero counts are omitted.  Empty on a
    transitive grant set.
    """
    typed = graph.contacts.filter(F.col("contact_type").isin(*X.DELEGATOR_TYPES)).select("contact_id")
    added = inherited_grants(graph, grants).join(grants.select(*GRANT_KEYS), on=GRANT_KEYS, how="left_anti")
    return (
        added.join(typed, on="contact_id", how="left_semi")
        .groupBy("principal_id", "level")
        .agg(F.count(F.lit(1)).alias("n_pending"))
    )


def grant_counts(grants: DataFrame, principals: DataFrame, levels: tuple[str, ...] = X.LEVELS) -> DataFrame:
    """Size of each principal's permitted set per level, zeros included."""
    sizes = grants.groupBy("principal_id", "level").agg(F.count(F.lit(1)).alias("n_contacts"))
    grid = principals.select("principal_id").withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels])))
    return grid.join(sizes, on=["principal_id", "level"], how="left").select(
        "principal_id", "level", F.coalesce(F.col("n_contacts"), F.lit(0)).cast("long").alias("n_contacts")
    )


def diff_grants(before: DataFrame, after: DataFrame) -> DataFrame:
    """Grants present on one side only: ``added`` (only after) or ``revoked`` (only before); either side may repeat them.

    One shuffle on the grant key; neither side is collected.
    """
    tagged = before.select(*GRANT_KEYS, F.lit(1).alias("_side")).unionByName(
        after.select(*GRANT_KEYS, F.lit(2).alias("_side"))
    )
    sides = tagged.groupBy(*GRANT_KEYS).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    change = F.when(F.col("_lo") == F.lit(2), F.lit("added")).otherwise(F.lit("revoked"))
    return sides.filter(F.col("_lo") == F.col("_hi")).select(*GRANT_KEYS, change.alias("change"))
