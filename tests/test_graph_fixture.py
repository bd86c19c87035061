"""Grants on the hand-worked graph: direct, one step, any depth, and their edge cases."""

from collections import defaultdict

import fixtures as fx
from pyspark.sql import functions as F

from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph


def as_sets(df):
    out = defaultdict(set)
    for r in df.collect():
        out[(r["principal_id"], r["level"])].add(r["contact_id"])
    return out


def graph(spark):
    return build_access_graph(fx.contacts(spark), fx.relationships(spark), fx.AS_OF)


def test_direct_effective_transitive(spark):
    g = graph(spark)
    seeds = G.eligible_principals(fx.principals(spark))
    direct = as_sets(G.direct_grants(g, seeds))
    effective = as_sets(G.effective_grants(g, seeds))
    transitive = as_sets(G.transitive_grants(g, seeds))
    assert direct[(1, "VIEW")] == {2, 7, 9}
    assert direct[(1, "EDIT")] == {2, 7}
    assert effective[(1, "VIEW")] == {1, 2, 3, 7, 9, 99}
    assert effective[(1, "EDIT")] == {2, 3, 7, 99}
    assert transitive[(1, "VIEW")] == {1, 2, 3, 4, 5, 7, 9, 99}
    assert transitive[(1, "EDIT")] == {2, 3, 7, 99}
    for sets in (direct, effective, transitive):
        assert sets[(10, "EDIT")] == {1}
        assert not sets[(6, "VIEW")]
        assert not sets[(5, "VIEW")], "unrestricted principals hold no grant rows"


def test_round_limit_raises_instead_of_truncating(spark):
    g = graph(spark)
    seeds = G.eligible_principals(fx.principals(spark))
    try:
        G.transitive_grants(g, seeds, max_rounds=2)
    except G.RoundLimitReached:
        return
    raise AssertionError("a round limit below the graph depth must raise")


def test_hops_are_shortest_paths(spark):
    g = graph(spark)
    hops = {
        (r["level"], r["contact_id"]): r["hops"]
        for r in G.grants_with_hops(g, G.eligible_principals(fx.principals(spark))).collect()
        if r["principal_id"] == 1
    }
    assert hops[("VIEW", 2)] == 1
    assert hops[("VIEW", 3)] == 2
    assert hops[("VIEW", 4)] == 3
    assert hops[("VIEW", 5)] == 4
    assert hops[("VIEW", 1)] == 2


def test_pending_delegators(spark):
    g = graph(spark)
    effective = G.effective_grants(g, G.eligible_principals(fx.principals(spark)))
    pending = {(r["principal_id"], r["level"]): r["n_pending"] for r in G.pending_delegators(g, effective).collect()}
    assert pending == {(1, "VIEW"): 1}
    transitive = G.transitive_grants(g, G.eligible_principals(fx.principals(spark)))
    assert G.pending_delegators(g, transitive).count() == 0


def test_permitted_rows(spark):
    g = graph(spark)
    effective = G.effective_grants(g, G.eligible_principals(fx.principals(spark)))
    rows = E.permitted_rows(fx.contacts(spark), effective, "VIEW")
    seen = {r["contact_id"] for r in rows.filter(F.col("principal_id") == 1).collect()}
    assert seen == {1, 2, 3, 7, 9}


def test_duplicate_rows_change_nothing(spark):
    doubled = fx.RELATIONSHIP_ROWS + fx.RELATIONSHIP_ROWS
    g1 = graph(spark)
    g2 = build_access_graph(fx.contacts(spark), fx.relationships(spark, doubled), fx.AS_OF)
    seeds = G.eligible_principals(fx.principals(spark))
    assert as_sets(G.transitive_grants(g1, seeds)) == as_sets(G.transitive_grants(g2, seeds))


def test_second_degree_closure(spark):
    g = graph(spark)
    seeds = G.eligible_principals(fx.principals(spark))
    transitive = as_sets(G.transitive_grants(g, seeds))
    assert transitive[(1, "VIEW")] == {1, 2, 3, 4, 5, 7, 9, 99}
    assert transitive[(1, "EDIT")] == {2, 3, 7, 99}
    assert transitive[(10, "EDIT")] == {1}


def test_grant_sources(spark):
    g = graph(spark)
    rows = G.grant_sources(g, G.eligible_principals(fx.principals(spark))).collect()
    got = {r["contact_id"]: r["source"] for r in rows if r["principal_id"] == 1 and r["level"] == "VIEW"}
    assert got == {2: "direct", 7: "direct", 9: "direct", 1: "inherited", 3: "inherited", 99: "inherited"}


def test_grant_explanation_chain(spark):
    g = build_access_graph(fx.contacts(spark), fx.relationships(spark), fx.AS_OF, with_relationship_id=True)
    rows = G.grants_with_paths(g, G.eligible_principals(fx.principals(spark))).collect()
    paths = {(r["principal_id"], r["level"], r["contact_id"]): (r["hops"], list(r["path"])) for r in rows}
    # 1 -> 2 (row 1, the smaller of rows 1 and 16) -> 3 (row 2) -> 4 (row 3) -> 5 (row 4)
    assert paths[(1, "VIEW", 5)] == (4, [1, 2, 3, 4])
    assert paths[(1, "VIEW", 2)] == (1, [1])
    assert paths[(1, "EDIT", 99)] == (2, [1, 15])


def test_delegator_components(spark):
    from accessweave.operators.components import connected_components
    from accessweave.operators.graph import delegators

    g = graph(spark)
    vertices = delegators(fx.contacts(spark)).select(F.col("contact_id").alias("id"))
    links = g.relay.filter(F.col("level") == "VIEW").select(
        F.col("contact_id").alias("src"), F.col("target").alias("dst")
    )
    labels = {r["id"]: r["component"] for r in connected_components(vertices, links).collect()}
    assert labels == {2: 2, 3: 2, 4: 2}
