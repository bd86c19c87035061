"""Groups of vertices that reach each other, and second-degree grants that follow each group as one."""

import random

import pytest
from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph
from accessweave.operators.strong_components import strong_components
from accessweave.sources import schemas
from test_random_graphs import AS_OF


def reachable(start, edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    seen, waiting = set(), [start]
    while waiting:
        for b in after.get(waiting.pop(), set()) - seen:
            seen.add(b)
            waiting.append(b)
    return seen


def cycles_and_noise(seed):
    """A cycle of 60, one of 25 that it leads to, a chain, and random edges among others."""
    rng = random.Random(seed)
    large, small = rng.sample(range(60), 60), rng.sample(range(60, 85), 25)
    edges = [*zip(large, large[1:] + large[:1]), *zip(small, small[1:] + small[:1]), (large[3], small[7])]
    edges += [(i, i + 1) for i in range(85, 100)] + [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(40)]
    return edges


def test_components_match_mutual_reachability(spark):
    edges = cycles_and_noise(5)
    found = strong_components(spark.createDataFrame(edges + edges[:3] + [(None, 1), (1, None)], "src long, dst long")).collect()
    names = {r.id: r.component for r in found}
    assert len(names) == len(found)
    reach = {v: reachable(v, edges) for v in range(130)}
    for v in range(130):
        for w in range(v):
            assert (names.get(v, v) == names.get(w, w)) == (v in reach[w] and w in reach[v]), (v, w)


def test_no_edges(spark):
    assert strong_components(spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")).count() == 0


@pytest.mark.parametrize("limits", [{"few_edges": 0}, {"few_rounds": 3}])
def test_grants_through_large_cycles(spark, limits):
    """Organizations pass access on in large cycles; every seventh edge is for viewing only."""
    edges = cycles_and_noise(6)
    contacts = spark.createDataFrame([(i, "Individual" if i >= 125 else "Organization", None, False, None, None, None) for i in range(130)], schemas.CONTACTS)
    codes = {edge: 2 if k % 7 == 0 else 1 for k, edge in enumerate(edges)}
    rows = [(k, a, b, 1, True, None, None, code, 0, None, None, None) for k, ((a, b), code) in enumerate(codes.items())]
    graph = build_access_graph(contacts, spark.createDataFrame(rows, schemas.RELATIONSHIPS), AS_OF)
    users = [0, 70, 90, 110, 127]
    found = {tuple(r) for r in G.transitive_grants(graph, spark.createDataFrame([(u,) for u in users], "principal_id long"), **limits).collect()}
    expected = set()
    for level, allowed in (("VIEW", (1, 2)), ("EDIT", (1,))):
        own = [e for e, code in codes.items() if code in allowed]
        relay = [e for e in own if e[0] < 125]
        for user in users:
            direct = {b for a, b in own if a == user}
            expected |= {(user, level, c) for c in direct.union(*(reachable(d, relay) for d in direct))}
    assert found == expected


def test_delegators_that_reach_few_others_are_not_grouped(spark, monkeypatch):
    """Finding groups takes far more work than following the few delegators a user reaches, however many there are."""
    monkeypatch.setattr(G, "strong_components", lambda edges: pytest.fail("groups were sought"))
    contacts = spark.createDataFrame([(i, "Organization", None, False, None, None, None) for i in range(40)], schemas.CONTACTS)
    rows = [(i, i, i + 1, 1, True, None, None, 1, 0, None, None, None) for i in range(39) if i != 3]
    graph = build_access_graph(contacts, spark.createDataFrame(rows, schemas.RELATIONSHIPS), AS_OF)
    found = G.transitive_grants(graph, spark.createDataFrame([(0,)], "principal_id long"), few_edges=8)
    assert {tuple(r) for r in found.collect()} == {(0, level, c) for level in ("VIEW", "EDIT") for c in (1, 2, 3)}
