"""Versions of relationships and decisions by them: worked examples, and agreement with the merge at chosen moments."""

import datetime as dt

from pyspark.sql import functions as F
from accessweave.operators import versions as V
from accessweave.sources import schemas
from accessweave.workspace import Scratch

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def day(n, hour=0):
    return T0 + dt.timedelta(days=n, hours=hour)


def base_row(spark, *ids):
    rows = [(i, 1, 2, 3, True, None, None, 1, 0, None, T0, T0) for i in ids]
    return spark.createDataFrame(rows, schemas.RELATIONSHIPS)


def write(write_id, ts, op, relationship_id, type_key="3", a_b=1, b=2):
    return (write_id, ts, "Relationship", op, relationship_id, 1, b, type_key, True, None, None, a_b, 0)


def test_versions_of_one_relationship(spark):
    writes = spark.createDataFrame([
        write(1, day(0), "edit", 1),  # changes nothing
        write(2, day(1), "edit", 1, a_b=2),
        write(3, day(1), "edit", 1, a_b=0),  # the same moment: the larger id counts
        write(4, day(1, 5), "edit", 1, a_b=0),
        write(5, day(2), "delete", 1),
        write(6, day(3), "edit", 1, type_key="x"),  # no usable type: the first row holds again
        write(7, day(2), "delete", 2),  # never stored
        write(8, day(4), "create", 2, type_key="05_a_b"),
        write(9, day(9), "edit", 3, type_key=None),
    ], schemas.TABLES["relationship_writes"])
    scratch = Scratch(spark, "test-versions")
    found = V.relationship_versions(base_row(spark, 1, 4), writes, scratch)
    got = {(r.relationship_id, r.stored_from, r.stored_to, r.relationship_type_id, r.is_permission_a_b) for r in found.collect()}
    at = lambda moment: spark.range(1).select(F.timestamp_micros(F.lit(int(moment.timestamp()) * 10**6)).alias("t")).first().t
    assert got == {
        (1, None, at(day(1)), 3, 1), (1, at(day(1)), at(day(2)), 3, 0), (1, at(day(3)), None, 3, 1),
        (2, at(day(4)), None, 5, 1), (4, None, None, 3, 1),
    }
    empty = writes.limit(0)
    assert V.relationship_versions(base_row(spark, 1), empty, scratch).count() == 1
    assert V.relationship_versions(base_row(spark, 1).limit(0), empty, scratch).count() == 0
    scratch.clear()
