"""Jobs that decide API requests and report on them.

Requests arrive more than once under the same id; every job first keeps one
delivery per request (the earliest received).  Grants are computed only for
the principals that appear in the requests, once per principal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators import questions as Q
from accessweave.operators.graph import active_relationships
from accessweave.plans.common import DEFAULT_AS_OF, Tables, access_graph, as_date, rank_top
from accessweave.sources import snapshots
from accessweave.workspace import Scratch, new_folder

DECISION_COLUMNS = ["request_id", "principal_id", "status", "level", "record_decision", "metadata_decision"]


def resolve_principals(spark: SparkSession, root: str) -> DataFrame:
    """Each principal's contact type and status (anonymous, bypass, unknown or checked)."""
    t = Tables(spark, root)
    return E.resolve_principals(t.principals(), t.contacts()).select("principal_id", "contact_type", "status")


def required_level(spark: SparkSession, root: str) -> DataFrame:
    """Access level each request's action needs; delete needs only VIEW."""
    requests = E.first_deliveries(Tables(spark, root).requests())
    return E.required_level(requests).select("request_id", "action", "level")


def _sender_grants(
    t: Tables, requests: DataFrame, as_of: dt.date, transitive: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Grants of the grant-holding principals that sent ``requests``, and those holding any VIEW grant.

    Holding any VIEW grant is the same as holding a direct one (inherited
    grants need a direct grant first), so holders come from the direct grants.
    """
    senders = requests.select("principal_id").distinct()
    seeds = G.eligible_principals(t.principals()).join(senders, on="principal_id", how="left_semi")
    graph = access_graph(t.contacts(), t.relationships(), as_of)
    holders = E.view_holders(G.direct_grants(graph, seeds))
    return (G.transitive_grants if transitive else G.effective_grants)(graph, seeds), holders


def _asked_grants(
    t: Tables, requests: DataFrame, resolved: DataFrame, as_of: dt.date, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Effective grants of the records asked for, and the senders that hold any VIEW grant; no full grant set is built."""
    active = active_relationships(t.relationships(), as_of)
    questions = Q.record_questions(E.required_level(E.request_status(requests, resolved)))
    found = Q.ways(questions, Q.timed_edges(active), t.contacts(), scratch)
    grants = found.select("principal_id", "level", F.col("record_id").alias("contact_id")).distinct()
    senders = requests.select("principal_id").distinct()
    by_a = active.filter(X.carries_access(F.col("is_permission_a_b"))).select(F.col("contact_id_a").alias("principal_id"))
    by_b = active.filter(X.carries_access(F.col("is_permission_b_a"))).select(F.col("contact_id_b").alias("principal_id"))
    holders = by_a.unionByName(by_b).join(senders, on="principal_id", how="left_semi")
    return grants, holders.distinct()


def request_grants(t: Tables, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Effective grants of the grant-holding principals that sent ``requests``."""
    return _sender_grants(t, requests, as_of)[0]


def decide(
    t: Tables, as_of: dt.date, transitive: bool = False, grants_at: str | None = None, scratch: Scratch | None = None
) -> DataFrame:
    """Decisions for every distinct request (not stored); they read tables in ``scratch``."""
    scratch = scratch or Scratch(t.spark, "request-decisions")
    requests = E.first_deliveries(t.requests())
    resolved = E.resolve_principals(t.principals(), t.contacts())
    if grants_at:
        grants, holders = snapshots.load_grants(t.spark, grants_at), None
    elif transitive:
        grants, holders = _sender_grants(t, requests, as_of, transitive)
    else:
        grants, holders = _asked_grants(t, requests, resolved, as_of, scratch)
    return E.authorize(requests, grants, resolved, holders=holders)


def authorize_requests(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    location: str | None = None,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Decide a batch of requests and store the decision table; returns the stored table.

    ``transitive`` follows chains of any length; ``grants_at`` names a stored snapshot to use instead.
    """
    t = Tables(spark, root)
    scratch = Scratch(spark, "request-decisions")
    decisions = decide(t, as_date(as_of), transitive, grants_at, scratch).select(*DECISION_COLUMNS)
    where = location or new_folder(spark, "request_decisions")
    path = snapshots.save_version(decisions, where)
    scratch.clear()
    return spark.read.parquet(path).select(*DECISION_COLUMNS)


def request_decision_summary(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Daily counts of record decisions per entity and action."""
    d = decide(Tables(spark, root), as_date(as_of))
    return (
        d.withColumn("day", X.utc_day(F.col("ts")))
        .groupBy("day", "entity", "action", "record_decision")
        .agg(F.count(F.lit(1)).cast("long").alias("n_requests"))
    )


def denied_request_principals(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, k: int = 50
) -> DataFrame:
    """The ``k`` principals refused most often on contact records."""
    d = decide(Tables(spark, root), as_date(as_of))
    denied = (
        d.filter(F.col("record_decision") == F.lit(E.DENY))
        .groupBy("principal_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_denied"))
    )
    return rank_top(denied, "n_denied", "principal_id", k).select("rank", "principal_id", "n_denied")


def view_only_deletes(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Deletes allowed on records the principal may only view."""
    t = Tables(spark, root)
    day = as_date(as_of)
    requests = E.first_deliveries(t.requests())
    grants = request_grants(t, requests, day)
    resolved = E.resolve_principals(t.principals(), t.contacts())
    d = E.authorize(requests, grants, resolved)
    allowed = d.filter((F.col("record_decision") == F.lit(E.ALLOW)) & (F.col("action") == F.lit("delete")))
    editable = grants.filter(F.col("level") == F.lit(X.EDIT)).select(
        "principal_id", F.col("contact_id").alias("record_id")
    )
    return allowed.join(editable, on=["principal_id", "record_id"], how="left_anti").select(
        "request_id", "principal_id", "record_id"
    )


def unknown_principal_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests from non-anonymous ids with no principal or no contact record."""
    t = Tables(spark, root)
    requests = E.first_deliveries(t.requests()).filter(
        F.col("principal_id").isNotNull() & (F.col("principal_id") != F.lit(0))
    )
    known = t.principals().select("principal_id").join(
        t.contacts().select(F.col("contact_id").alias("principal_id")), on="principal_id", how="left_semi"
    )
    stray = requests.join(known, on="principal_id", how="left_anti")
    return stray.groupBy("principal_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day of request time: requests, those over an hour late, and the largest delay."""
    requests = E.first_deliveries(Tables(spark, root).requests())
    delay_us = F.unix_micros(F.col("received_ts")) - F.unix_micros(F.col("ts"))
    return (
        requests.withColumn("day", X.utc_day(F.col("ts")))
        .withColumn("_delay_us", delay_us)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_requests"),
            F.count(F.when(F.col("_delay_us") > F.lit(3_600_000_000), True)).cast("long").alias("n_late"),
            F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def approx_daily_requesters(spark: SparkSession, root: str, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct requesting users per day (HyperLogLog++, merged map-side)."""
    requests = Tables(spark, root).requests().filter(
        F.col("principal_id").isNotNull() & (F.col("principal_id") != F.lit(0))
    )
    return (
        requests.withColumn("day", X.utc_day(F.col("ts")))
        .groupBy("day")
        .agg(F.approx_count_distinct("principal_id", rsd).cast("double").alias("n_principals_est"))
    )


def principal_access_report(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per principal: status, set sizes (NULL when unrestricted), requests and refusals."""
    t = Tables(spark, root)
    day = as_date(as_of)
    resolved = E.resolve_principals(t.principals(), t.contacts())
    eligible = G.eligible_principals(t.principals())
    graph = access_graph(t.contacts(), t.relationships(), day)
    counts = G.grant_counts(G.effective_grants(graph, eligible), eligible)
    sizes = counts.groupBy("principal_id").agg(
        F.max(F.when(F.col("level") == F.lit(X.VIEW), F.col("n_contacts"))).alias("n_view"),
        F.max(F.when(F.col("level") == F.lit(X.EDIT), F.col("n_contacts"))).alias("n_edit"),
    )
    d = decide(t, day)
    traffic = d.groupBy("principal_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.count(F.when(F.col("record_decision") == F.lit(E.DENY), True)).cast("long").alias("n_denied"),
    )
    out = resolved.select("principal_id", "status").join(sizes, on="principal_id", how="left").join(
        traffic, on="principal_id", how="left"
    )
    return out.select(
        "principal_id",
        "status",
        F.col("n_view").cast("long").alias("n_view"),
        F.col("n_edit").cast("long").alias("n_edit"),
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("long").alias("n_requests"),
        F.coalesce(F.col("n_denied"), F.lit(0)).cast("long").alias("n_denied"),
    )
