"""Jobs that compute, store and summarize grants.

Each job takes a session and the folder holding the tables, reads only the
columns it needs and returns a DataFrame; the evaluation date defaults to
:data:`DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessweave.functions import expressions as X
from accessweave.operators import enforce as E
from accessweave.operators.components import connected_components
from accessweave.operators import grants as G
from accessweave.operators import graph as GR
from accessweave.plans.common import DEFAULT_AS_OF, Tables, access_graph, as_date, compute_grants, grants_for, rank_top
from accessweave.sources import snapshots

GRANT_COLUMNS = ["principal_id", "level", "contact_id"]


def active_relationships(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Relationship rows in force on ``as_of``, repeats kept."""
    return GR.active_relationships(Tables(spark, root).relationships(), as_date(as_of))


def permission_edges(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct directed permission edges, one row per level each carries."""
    return GR.permission_edges(Tables(spark, root).relationships(), as_date(as_of))


def delegators(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that pass access on."""
    return GR.delegators(Tables(spark, root).contacts())


def direct_grants(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Targets of each grant-holding principal's own edges, before inheritance."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    return G.direct_grants(graph, G.eligible_principals(t.principals()))


def inherited_grants(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One inheritance step from the direct grants."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    direct = G.direct_grants(graph, G.eligible_principals(t.principals()))
    return G.inherited_grants(graph, direct)


def _grants(t: Tables, as_of: dt.date, transitive: bool = False) -> DataFrame:
    return grants_for(t, as_of, transitive)


def _snapshot(spark: SparkSession, root: str, as_of: dt.date | str, transitive: bool, location: str | None) -> DataFrame:
    t = Tables(spark, root)
    day = as_date(as_of)
    principals = t.principals()
    G.assert_unique(principals, ["principal_id"], "principals")
    grants = compute_grants(t.contacts(), t.relationships(), principals, day, transitive)
    where = location or snapshots.grant_snapshot_location(spark, day, transitive)
    version = snapshots.save_grants(grants, where)
    return snapshots.load_grants(spark, where, version)


def grant_snapshot(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, location: str | None = None
) -> DataFrame:
    """Effective VIEW and EDIT grants at ``as_of``, stored as a new snapshot version and read back.

    Fails if a principal id repeats.  The snapshot lands in its own folder per
    date and inheritance setting, split by level.
    """
    return _snapshot(spark, root, as_of, False, location)


def transitive_grant_snapshot(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, location: str | None = None
) -> DataFrame:
    """Grants with second-degree inheritance on, stored like :func:`grant_snapshot`."""
    return _snapshot(spark, root, as_of, True, location)


def grant_sources(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each effective grant with how it is given: direct, inherited through a delegator, or both.

    Revoking a grant labeled ``both`` needs two changes; auditors use the label
    to find the relationship to look at.
    """
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    return G.grant_sources(graph, G.eligible_principals(t.principals()))


def pending_delegators(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Organizations and households one more step would add to each effective grant set."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    grants = G.effective_grants(graph, G.eligible_principals(t.principals()))
    return G.pending_delegators(graph, grants).select(
        "principal_id", "level", F.col("n_pending").cast("long").alias("n_pending")
    )


def grant_counts(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Size of each principal's effective set per level, zeros included."""
    t = Tables(spark, root)
    grants = _grants(t, as_date(as_of))
    return G.grant_counts(grants, G.eligible_principals(t.principals()))


def transitive_grant_counts(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Size of each principal's set per level with second-degree inheritance on, zeros included."""
    t = Tables(spark, root)
    grants = _grants(t, as_date(as_of), transitive=True)
    return G.grant_counts(grants, G.eligible_principals(t.principals()))


def second_degree_gain(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Effective and transitive set sizes per principal and level, and the difference."""
    t = Tables(spark, root)
    day = as_date(as_of)
    eligible = G.eligible_principals(t.principals())
    graph = access_graph(t.contacts(), t.relationships(), day)
    effective = G.grant_counts(G.effective_grants(graph, eligible), eligible).withColumnRenamed(
        "n_contacts", "n_effective"
    )
    transitive = G.grant_counts(G.transitive_grants(graph, eligible), eligible).withColumnRenamed(
        "n_contacts", "n_transitive"
    )
    both = effective.join(transitive, on=["principal_id", "level"], how="inner")
    return both.select(
        "principal_id",
        "level",
        "n_effective",
        "n_transitive",
        (F.col("n_transitive") - F.col("n_effective")).cast("long").alias("n_gained"),
    )


def top_principals_by_reach(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 100
) -> DataFrame:
    """The ``k`` principals viewing the most contacts with second degree on."""
    t = Tables(spark, root)
    grants = _grants(t, as_date(as_of), transitive=True)
    sizes = (
        grants.filter(F.col("level") == F.lit(X.VIEW))
        .groupBy("principal_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_contacts"))
    )
    return rank_top(sizes, "n_contacts", "principal_id", k).select("rank", "principal_id", "n_contacts")


def contact_exposure(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How many principals hold each contact, per level."""
    grants = _grants(Tables(spark, root), as_date(as_of))
    return grants.groupBy("contact_id", "level").agg(F.count(F.lit(1)).cast("long").alias("n_principals"))


def approx_contact_exposure(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, lg_size: int = 14
) -> DataFrame:
    """Estimated principals per granted contact and level, without building the grants.

    The principals that hold a contact directly are kept as a sketch of at most
    2^``lg_size`` bytes; delegators pass theirs on along relay edges, and each
    contact merges what it gets.  The standard error is about 1 / 2^(lg_size / 2).
    """
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    own = G.direct_edges_of(graph, G.eligible_principals(t.principals()))
    held = own.groupBy("contact_id", "level").agg(F.hll_sketch_agg("principal_id", lg_size).alias("_users"))
    passed = graph.relay.join(held, on=["contact_id", "level"]).select(F.col("target").alias("contact_id"), "level", "_users")
    users = F.hll_sketch_estimate(F.hll_union_agg("_users")).cast("double")
    return held.unionByName(passed).groupBy("contact_id", "level").agg(users.alias("n_principals_est"))


def deleted_contact_grants(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Grants pointing at deleted contacts."""
    t = Tables(spark, root)
    grants = _grants(t, as_date(as_of))
    deleted = t.contacts().filter(F.col("is_deleted") == F.lit(True)).select("contact_id")
    return grants.join(deleted, on="contact_id", how="left_semi").select(*GRANT_COLUMNS)


def viewable_contacts(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Contact records each grant-holding principal may view, through its relationships.

    ``transitive`` follows chains of any length; ``grants_at`` names a stored snapshot to use instead.
    """
    t = Tables(spark, root)
    grants = grants_for(t, as_date(as_of), transitive, grants_at)
    rows = t.contacts().select("contact_id", "display_name")
    return E.permitted_rows(rows, grants, X.VIEW).select("principal_id", "contact_id", "display_name")


def editable_contacts(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Contact records each grant-holding principal may edit.

    ``transitive`` follows chains of any length; ``grants_at`` names a stored snapshot to use instead.
    """
    t = Tables(spark, root)
    grants = grants_for(t, as_date(as_of), transitive, grants_at)
    rows = t.contacts().select("contact_id", "display_name", "is_deleted")
    return E.permitted_rows(rows, grants, X.EDIT).select("principal_id", "contact_id", "display_name", "is_deleted")


def contact_search_filter(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Contact search widened by grants: own record plus every contact granted at VIEW.

    ``transitive`` follows chains of any length; ``grants_at`` names a stored snapshot to use instead.
    """
    t = Tables(spark, root)
    grants = grants_for(t, as_date(as_of), transitive, grants_at)
    eligible = G.eligible_principals(t.principals())
    rows = t.contacts().select("contact_id", "display_name", "contact_type", "is_deleted")
    return E.own_record_or_granted(rows, grants, eligible, X.VIEW).select(
        "principal_id", "contact_id", "display_name", "contact_type", "is_deleted"
    )


def permitted_emails(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Email rows each grant-holding principal may see through its VIEW grants.

    ``transitive`` follows chains of any length; ``grants_at`` names a stored snapshot to use instead.
    """
    t = Tables(spark, root)
    grants = grants_for(t, as_date(as_of), transitive, grants_at)
    emails = t.read("contact_emails").select("email_id", "contact_id", "email", "is_primary")
    return E.permitted_rows(emails, grants, X.VIEW).select(
        "principal_id", "email_id", "contact_id", "email", "is_primary"
    )


def _hops(t: Tables, as_of: dt.date) -> DataFrame:
    graph = access_graph(t.contacts(), t.relationships(), as_of)
    return G.grants_with_hops(graph, G.eligible_principals(t.principals()))


def grant_path_lengths(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every transitive grant with the length of its shortest chain."""
    return _hops(Tables(spark, root), as_date(as_of)).select(*GRANT_COLUMNS, "hops")


def grant_depth_summary(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per principal and level: grants, deepest chain, and grants only second degree gives."""
    hops = _hops(Tables(spark, root), as_date(as_of))
    return hops.groupBy("principal_id", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n_contacts"),
        F.max("hops").cast("int").alias("max_hops"),
        F.count(F.when(F.col("hops") >= 3, True)).cast("long").alias("n_second_degree"),
    )


def self_grant_principals(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Principals granted their own record, with the chain length that does it."""
    hops = _hops(Tables(spark, root), as_date(as_of))
    return hops.filter(F.col("contact_id") == F.col("principal_id")).select("principal_id", "level", "hops")


def grant_explanations(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every transitive grant with one shortest chain of relationship ids that gives it."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of), with_relationship_id=True)
    paths = G.grants_with_paths(graph, G.eligible_principals(t.principals()))
    return paths.select(*GRANT_COLUMNS, "hops", F.col("path").alias("relationship_ids"))


def sampled_access_review(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 5, seed: int = 17
) -> DataFrame:
    """Up to ``k`` VIEW grants per principal, chosen uniformly at random and reproducibly.

    Each grant gets a seeded hash as its random key; the ``k`` smallest keys
    per principal win.  Spark applies the row-number limit before the
    shuffle (a partial group limit), so a principal with millions of grants
    never sends more than ``k`` rows per task.
    """
    grants = _grants(Tables(spark, root), as_date(as_of)).filter(F.col("level") == F.lit(X.VIEW))
    keyed = grants.withColumn("_key", F.xxhash64(F.lit(seed), F.col("principal_id"), F.col("contact_id")))
    ranked = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("principal_id").orderBy("_key", "contact_id"))
    )
    return ranked.filter(F.col("_rn") <= F.lit(k)).select("principal_id", "contact_id")


def approx_grant_size_quantiles(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of set sizes per level (zeros included)."""
    t = Tables(spark, root)
    counts = G.grant_counts(_grants(t, as_date(as_of)), G.eligible_principals(t.principals()))
    q = F.percentile_approx("n_contacts", [0.5, 0.9, 0.99], accuracy)
    per_level = counts.groupBy("level").agg(q.alias("_q"))
    return per_level.select(
        "level",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def delegator_fanout(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct contacts each delegator passes access on to in one step, per level."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    return graph.relay.groupBy("contact_id", "level").agg(F.count(F.lit(1)).cast("long").alias("n_targets"))


def delegator_components(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Access domains: delegators linked, either way, by VIEW relay edges between them."""
    t = Tables(spark, root)
    graph = access_graph(t.contacts(), t.relationships(), as_date(as_of))
    vertices = GR.delegators(t.contacts()).select(F.col("contact_id").alias("id"))
    links = graph.relay.filter(F.col("level") == F.lit(X.VIEW)).select(
        F.col("contact_id").alias("src"), F.col("target").alias("dst")
    )
    labels = connected_components(vertices, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, on="component", how="inner").select(
        F.col("id").alias("contact_id"), F.col("component").alias("component_id"), "component_size"
    )
