"""The original single-relationship cases: nothing is granted by a relationship with no flags."""

import datetime as dt

from pyspark.sql import functions as F

from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators.graph import build_access_graph
from accessweave.sources import schemas


def test_search_with_and_without_own_record_rule(spark):
    today = dt.date(2024, 1, 1)
    contacts = spark.createDataFrame(
        [(1, "Individual", "Logged in", False, None, None, None), (2, "Individual", "Other", False, None, None, None)],
        schemas.CONTACTS,
    )
    rels = spark.createDataFrame([(1, 1, 2, 1, True, today, None, 0, 0, None, None, None)], schemas.RELATIONSHIPS)
    principals = spark.createDataFrame([(1, False)], "principal_id long, edit_all boolean")
    g = build_access_graph(contacts, rels, today)
    grants = G.effective_grants(g, G.eligible_principals(principals))
    widened = E.permitted_rows_or(contacts, grants, principals, "VIEW", F.col("contact_id") == F.col("principal_id"))
    assert [r["contact_id"] for r in widened.collect()] == [1]
    assert E.permitted_rows(contacts, grants, "VIEW").count() == 0
