"""Properties that hold on any input: containment between grant sets, level order, idempotence."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from accessweave.operators import grants as G
from accessweave.operators import policies as P
from accessweave.operators.graph import build_access_graph
from accessweave.plans.common import Tables

AS_OF = dt.date(2026, 6, 30)


def keys(df):
    return {tuple(r) for r in df.select(*G.GRANT_KEYS).collect()}


def test_grant_containment_and_levels(spark, small_tables):
    t = Tables(spark, small_tables)
    g = build_access_graph(t.contacts(), t.relationships(), AS_OF)
    seeds = G.eligible_principals(t.principals())
    direct, effective, transitive = (
        keys(G.direct_grants(g, seeds)),
        keys(G.effective_grants(g, seeds)),
        keys(G.transitive_grants(g, seeds)),
    )
    assert direct <= effective <= transitive
    for grants in (direct, effective, transitive):
        edit = {(p, c) for p, level, c in grants if level == "EDIT"}
        view = {(p, c) for p, level, c in grants if level == "VIEW"}
        assert edit <= view
    closure = G.transitive_grants(g, seeds)
    assert G.pending_delegators(g, closure).count() == 0


def test_backfill_is_idempotent(spark, small_tables):
    t = Tables(spark, small_tables)
    policies = t.type_policies()
    once = P.backfill_policies(t.read("relationships"), policies).drop("changed")
    again = P.backfill_policies(once, policies)
    assert again.filter(F.col("changed")).count() == 0


def test_repeated_principal_fails(spark):
    # Made-up principals table with one id twice.
    principals = spark.createDataFrame([(1, False), (1, True), (2, None)], "principal_id long, edit_all boolean")
    with pytest.raises(ValueError, match="repeats"):
        G.assert_unique(principals, ["principal_id"], "principals")
    G.assert_unique(principals.filter("principal_id = 2"), ["principal_id"], "principals")
