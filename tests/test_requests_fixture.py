"""Record and metadata decisions on the hand-worked graph."""

import datetime as dt

import fixtures as fx

from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph
from accessweave.sources import schemas

# (principal, version, entity, action, record, record decision, metadata decision)
CASES = [
    (1, 4, "Contact", "update", 3, "allow", "abstain"),
    (1, 4, "Contact", "get", 9, "allow", "abstain"),
    (1, 4, "Contact", "update", 9, "deny", "abstain"),
    (1, 4, "Contact", "delete", 9, "allow", "abstain"),
    (1, 4, "Contact", "get", 4, "deny", "abstain"),
    (1, 4, "Contact", "create", None, "deny", "abstain"),
    (1, 3, "Contact", "get", 2, "abstain", "abstain"),
    (1, 4, "Email", "getFields", None, "abstain", "allow"),
    (6, 4, "Email", "getActions", None, "abstain", "abstain"),
    (6, 4, "Contact", "get", 6, "deny", "abstain"),
    (0, 4, "Contact", "get", 2, "abstain", "abstain"),
    (5, 4, "Contact", "update", 6, "abstain", "abstain"),
    (77, 4, "Contact", "get", 2, "deny", "abstain"),
]


def test_decisions(spark):
    ts = dt.datetime(2024, 6, 15, 12, 0)
    rows = [(i, ts, ts, c[0], c[1], c[2], c[3], c[4]) for i, c in enumerate(CASES)]
    requests = spark.createDataFrame(rows, schemas.ACCESS_REQUESTS)
    principals = fx.principals(spark)
    g = build_access_graph(fx.contacts(spark), fx.relationships(spark), fx.AS_OF)
    grants = G.effective_grants(g, G.eligible_principals(principals))
    resolved = E.resolve_principals(principals, fx.contacts(spark))
    decided = {r["request_id"]: r for r in E.authorize(requests, grants, resolved).collect()}
    for i, case in enumerate(CASES):
        assert (decided[i]["record_decision"], decided[i]["metadata_decision"]) == case[5:], case
    assert decided[12]["status"] == "unknown"


def test_first_delivery_wins(spark):
    early = dt.datetime(2026, 1, 1, 10, 0)
    late = dt.datetime(2026, 1, 3, 10, 0)
    rows = [
        (1, early, late, None, 4, "Contact", "get", 2),
        (1, early, early, 5, 4, "Contact", "get", 2),
    ]
    firsts = E.first_deliveries(spark.createDataFrame(rows, schemas.ACCESS_REQUESTS)).collect()
    assert len(firsts) == 1 and firsts[0]["principal_id"] == 5
