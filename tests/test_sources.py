"""Readers and ingestion: declared schemas, exact round trips and quarantine."""

import os
import tempfile

import duckdb

from accessweave.sources import ingest, schemas
from accessweave.sources.tables import read_graph, read_principals, read_table


def test_read_graph_round_trip(spark, small_tables):
    graph = read_graph(spark, small_tables)
    assert graph.contacts.columns == ["contact_id", "contact_type", "display_name", "is_deleted"]
    assert graph.relationships.columns == schemas.GRAPH_RELATIONSHIP_COLUMNS
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    graph.relationships.write.parquet(os.path.join(out, "relationships.parquet"))
    again = read_table(spark, out, "relationships").select(*schemas.GRAPH_RELATIONSHIP_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, graph.relationships.collect()), key=repr)
    raw = duckdb.sql(f"SELECT count(*) FROM '{small_tables}/relationships.parquet'").fetchall()[0][0]
    assert again.count() == raw
    assert read_principals(spark, small_tables).columns == ["principal_id", "edit_all"]


def test_ingest_quarantines_repeated_and_empty(spark):
    # Made-up contact rows: one repeated id, one NULL id and empty text fields.
    rows = [
        (1, "Individual", "", False, "", None, None),
        (2, "", "Two", False, "x", None, None),
        (2, "Organization", "Two again", False, None, None, None),
        (None, "Household", "No id", False, None, None, None),
    ]
    result = ingest.clean_contacts(spark.createDataFrame(rows, schemas.CONTACTS))
    clean = {r["contact_id"]: r for r in result.clean.collect()}
    assert set(clean) == {1}
    assert clean[1]["display_name"] is None and clean[1]["external_identifier"] is None
    assert result.quarantine.count() == 3
