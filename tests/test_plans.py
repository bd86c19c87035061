"""Plan checks: grant building stays in the JVM, never forms a Cartesian product, and prunes columns."""

import datetime as dt

from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph
from accessweave.plans.common import Tables
from accessweave.workspace import FEW_ROWS, materialize

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grant_plans(spark, small_tables):
    t = Tables(spark, small_tables)
    g = build_access_graph(t.contacts(), t.relationships(), dt.date(2026, 6, 30))
    seeds = G.eligible_principals(t.principals())
    for df in (G.direct_grants(g, seeds), G.effective_grants(g, seeds)):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text, op
        assert "description" not in text, "unused relationship columns must be pruned at the scan"
        assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in text


def test_job_plans_prune_and_stay_in_the_jvm(spark, small_tables):
    from accessweave.plans import grant_jobs, history_jobs, request_jobs

    jobs = [
        grant_jobs.viewable_contacts(spark, small_tables),
        grant_jobs.contact_search_filter(spark, small_tables),
        grant_jobs.permitted_emails(spark, small_tables),
        request_jobs.decide(Tables(spark, small_tables), dt.date(2026, 6, 30)),
        history_jobs.grant_count_history(spark, small_tables),
    ]
    for df in jobs:
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text, op
        assert "description" not in text and "created_date" not in text


def test_large_stored_tables_are_not_broadcast(spark):
    """Their files are small, but their rows would all pass through the driver."""
    ids = spark.range(FEW_ROWS + 1)
    large, small = materialize(ids, "many-ids"), materialize(spark.range(10), "few-ids")
    assert "BroadcastHashJoin" not in plan_text(ids.join(large, on="id"))
    assert "BroadcastHashJoin" in plan_text(ids.join(small, on="id"))


def test_undoing_writes_derives_edges_once(spark, small_tables, monkeypatch):
    """Several joins read the edges, so what they are handed must be a plain stored table."""
    from accessweave.plans import audit_jobs

    decide, plans = audit_jobs.Q.decide_at, []

    def watched(requests, edges, *rest):
        plans.append(plan_text(edges))
        return decide(requests, edges, *rest)

    monkeypatch.setattr(audit_jobs.Q, "decide_at", watched)
    audit_jobs.undo_faulty_writes(spark, small_tables)
    assert len(plans) == 2
    assert not any("Exchange" in plan for plan in plans)
