"""Tables with many rows are never sent whole through the driver, however small their files are."""

import re

import fixtures as fx
import pytest
from pyspark.sql import functions as F

from accessweave import workspace
from accessweave.operators import enforce as E
from accessweave.operators import skew
from accessweave.operators.graph import build_access_graph
from accessweave.plans.common import Tables
from accessweave.sources import ingest, snapshots


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "FEW_ROWS", -1)  # every table counts as large
    for name in ("contacts", "relationships", "principals"):
        getattr(fx, name)(spark).write.parquet(f"{tmp_path}/{name}.parquet")
    return Tables(spark, str(tmp_path))


def joins(df):
    """How often the plan sends one side to every task, and how often it shuffles both."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_contacts_and_users(tables):
    assert joins(E.resolve_principals(tables.principals(), tables.contacts())) == (0, 1)


def top_join(df):
    return re.search(r"\w+Join", df._jdf.queryExecution().sparkPlan().toString())[0]


def test_stored_grants_and_contacts(spark, tables, tmp_path):
    few = tables.read("principals").select("principal_id")
    snapshots.save_grants(spark.createDataFrame([(1, "VIEW", 3)], "principal_id long, level string, contact_id long"), f"{tmp_path}/grants")
    assert top_join(few.join(snapshots.load_grants(spark, f"{tmp_path}/grants"), on="principal_id")) == "SortMergeJoin"
    clean = ingest.ingest_contacts(spark, tables.root, f"{tmp_path}/clean")
    assert top_join(few.join(clean, few.principal_id == clean.contact_id)) == "SortMergeJoin"


def test_inherited_grants(tables):
    # A few delegators held by many users: both sides look small to Spark.
    held = tables.read("relationships").select("contact_id_a", F.col("contact_id_b").alias("target"))
    users = tables.read("relationships").select("contact_id_a", F.col("contact_id_b").alias("user"))
    assert top_join(skew.grid_join(held, users, ["contact_id_a"], F.col("target"), F.col("user"))) == "SortMergeJoin"


def test_access_graph(tables):
    graph = build_access_graph(tables.contacts(), tables.relationships(), fx.AS_OF)
    broadcast, shuffled = joins(graph.relay)
    assert broadcast == 0 and shuffled > 0
