"""Random small graphs: Spark grants equal a plain breadth-first search."""

import datetime as dt
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph
from accessweave.sources import schemas

AS_OF = dt.date(2024, 6, 15)
N = 8
TYPES = ["Individual", "Organization", "Household", "organization"]

edge = st.tuples(
    st.integers(1, N + 1),  # N + 1 has no contact row
    st.integers(1, N + 1),
    st.sampled_from([0, 1, 2, 3, None]),
    st.sampled_from([0, 1, 2, None]),
    st.booleans(),
)
graphs = st.tuples(
    st.lists(st.sampled_from(TYPES), min_size=N, max_size=N),
    st.lists(st.booleans(), min_size=N, max_size=N),
    st.lists(edge, min_size=0, max_size=18),
)


def levels(code):
    return {1: {"VIEW", "EDIT"}, 2: {"VIEW"}}.get(code, set())


def distances(types, deleted, rows):
    """Breadth-first hop counts of every transitive grant."""
    exists = set(range(1, N + 1))
    delegator = {i for i in exists if types[i - 1] in ("Organization", "Household") and not deleted[i - 1]}
    edges, relay = set(), set()
    for a, b, ab, ba, active in rows:
        if not active:
            continue
        for src, dst, code, direction in ((a, b, ab, "a_b"), (b, a, ba, "b_a")):
            for level in levels(code):
                edges.add((src, dst, level))
                if src in delegator and (direction == "b_a" or dst in exists):
                    relay.add((src, dst, level))
    out = {}
    for p in range(1, N + 2):
        for level in ("VIEW", "EDIT"):
            dist = {d: 1 for s, d, lv in edges if s == p and lv == level}
            queue = deque(sorted(dist))
            while queue:
                node = queue.popleft()
                for s, d, lv in sorted(relay):
                    if s == node and lv == level and d not in dist:
                        dist[d] = dist[node] + 1
                        queue.append(d)
            out.update({(p, level, c): h for c, h in dist.items()})
    return out


def expected(types, deleted, rows, transitive):
    exists = set(range(1, N + 1))
    delegator = {i for i in exists if types[i - 1] in ("Organization", "Household") and not deleted[i - 1]}
    edges, relay = set(), set()
    for a, b, ab, ba, active in rows:
        if not active:
            continue
        for src, dst, code, direction in ((a, b, ab, "a_b"), (b, a, ba, "b_a")):
            for level in levels(code):
                edges.add((src, dst, level))
                if src in delegator and (direction == "b_a" or dst in exists):
                    relay.add((src, dst, level))
    out = set()
    for p in range(1, N + 2):
        for level in ("VIEW", "EDIT"):
            direct = {d for s, d, lv in edges if s == p and lv == level}
            seen = set(direct)
            queue = deque(direct)
            depth = 0 if not transitive else None
            while queue:
                node = queue.popleft()
                for s, d, lv in relay:
                    if s == node and lv == level and d not in seen and (transitive or node in direct):
                        seen.add(d)
                        if transitive:
                            queue.append(d)
            out |= {(p, level, c) for c in seen}
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_grants_match_breadth_first_search(spark, graph):
    types, deleted, rows = graph
    contacts = spark.createDataFrame(
        [(i, types[i - 1], None, deleted[i - 1], None, None, None) for i in range(1, N + 1)], schemas.CONTACTS
    )
    rels = spark.createDataFrame(
        [(k, a, b, 1, act, None, None, ab, ba, None, None, None) for k, (a, b, ab, ba, act) in enumerate(rows)]
        or [(0, 1, 1, 1, False, None, None, 0, 0, None, None, None)],
        schemas.RELATIONSHIPS,
    )
    principals = spark.createDataFrame([(p, False) for p in range(1, N + 2)], "principal_id long, edit_all boolean")
    g = build_access_graph(contacts, rels, AS_OF)
    seeds = G.eligible_principals(principals)
    got_eff = {tuple(r) for r in G.effective_grants(g, seeds).collect()}
    got_tr = {tuple(r) for r in G.transitive_grants(g, seeds).select(*G.GRANT_KEYS).collect()}
    assert got_eff == expected(types, deleted, rows, transitive=False)
    assert got_tr == expected(types, deleted, rows, transitive=True)
    got_hops = {(r[0], r[1], r[2]): r[3] for r in G.grants_with_hops(g, seeds).collect()}
    assert got_hops == distances(types, deleted, rows)
