"""A hub organization: its members see each other, whether or not its join is spread over several cells."""

import datetime as dt

from accessweave.operators import grants as G
from accessweave.operators import skew
from accessweave.operators.graph import build_access_graph
from accessweave.sources import schemas

AS_OF = dt.date(2024, 6, 15)
MEMBERS = 300


def test_hub_grants(spark, monkeypatch):
    # Made-up organization 1 with MEMBERS individuals; each member may view the
    # organization and the organization passes view access back to every member.
    contacts = [(1, "Organization", "Hub", False, None, None, None)] + [
        (i, "Individual", f"Member {i}", False, None, None, None) for i in range(2, MEMBERS + 2)
    ]
    rels = [(i, i, 1, 5, True, None, None, 2, 2, None, None, None) for i in range(2, MEMBERS + 2)]
    contacts_df = spark.createDataFrame(contacts, schemas.CONTACTS)
    rels_df = spark.createDataFrame(rels, schemas.RELATIONSHIPS)
    principals = spark.createDataFrame([(i, False) for i in range(2, MEMBERS + 2)], "principal_id long, edit_all boolean")
    seeds = G.eligible_principals(principals)
    graph = build_access_graph(contacts_df, rels_df, AS_OF)
    want = {(i, "VIEW", j) for i in range(2, MEMBERS + 2) for j in range(1, MEMBERS + 2)}
    for cell_side in (4096, 50):
        monkeypatch.setattr(skew.heavy_keys, "__defaults__", (cell_side,))
        monkeypatch.setattr(skew.grid_join, "__defaults__", (cell_side,))
        got = [tuple(r) for r in G.effective_grants(graph, seeds).select("principal_id", "level", "contact_id").collect()]
        assert len(got) == len(want) and set(got) == want
