"""Filters and decisions with second-degree inheritance, and over a stored grant snapshot."""

import datetime as dt

import fixtures as fx
import pytest

from accessweave.plans import grant_jobs, request_jobs
from accessweave.sources import schemas, snapshots
from accessweave.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    fx.contacts(spark).write.parquet(f"{root}/contacts.parquet")
    fx.relationships(spark).write.parquet(f"{root}/relationships.parquet")
    fx.principals(spark).write.parquet(f"{root}/principals.parquet")
    ts = dt.datetime(2024, 6, 15, 12, 0)
    # Made-up requests: contact 3 is one step behind contact 2, contact 4 two steps.
    rows = [(1, ts, ts, 1, 4, "Contact", "get", 3), (2, ts, ts, 1, 4, "Contact", "get", 4)]
    spark.createDataFrame(rows, schemas.ACCESS_REQUESTS).write.parquet(f"{root}/access_requests.parquet")
    return root


def viewed(df):
    return {r.contact_id for r in df.collect() if r.principal_id == 1}


def test_filters(spark, tables, tmp_path):
    near = viewed(grant_jobs.viewable_contacts(spark, tables, fx.AS_OF))
    far = viewed(grant_jobs.viewable_contacts(spark, tables, fx.AS_OF, transitive=True))
    assert far - near == {4, 5} and near < far
    where = str(tmp_path / "grants")
    grant_jobs.transitive_grant_snapshot(spark, tables, fx.AS_OF, where)
    assert viewed(grant_jobs.viewable_contacts(spark, tables, fx.AS_OF, grants_at=where)) == far
    assert viewed(grant_jobs.contact_search_filter(spark, tables, fx.AS_OF, grants_at=where)) == far
    snapshots.save_grants(spark.createDataFrame([(1, "VIEW", 3)], "principal_id long, level string, contact_id long"), where)
    assert viewed(grant_jobs.viewable_contacts(spark, tables, fx.AS_OF, grants_at=where)) == {3}


@pytest.mark.parametrize("decide", [request_jobs.authorize_requests, stream_jobs.stream_authorize_requests])
def test_decisions(spark, tables, tmp_path, decide):
    answers = lambda **how: [r.record_decision for r in decide(spark, tables, fx.AS_OF, **how).orderBy("request_id").collect()]
    assert answers() == ["allow", "deny"]
    assert answers(transitive=True) == ["allow", "allow"]
    where = str(tmp_path / "grants")
    snapshots.save_grants(spark.createDataFrame([(1, "VIEW", 4)], "principal_id long, level string, contact_id long"), where)
    assert answers(grants_at=where) == ["deny", "allow"]
