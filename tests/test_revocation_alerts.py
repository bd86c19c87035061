"""Revocation alerts equal the grants the writes take away, found by recomputing grants in full."""
from accessweave.streaming import jobs as S


def test_relationships_are_searched_for_repeats_once(spark, small_tables, monkeypatch):
    """Several joins of every batch read the relationships, so they must come from a plain stored table."""
    count, plans = S.L.count_chains, []

    def watched(contacts, relationships, *rest):
        plans.append(relationships._jdf.queryExecution().executedPlan().toString())
        return count(contacts, relationships, *rest)

    monkeypatch.setattr(S.L, "count_chains", watched)
    S.stream_grant_refresh(spark, small_tables)
    assert len(plans) == 1 and "Exchange" not in plans[0]
