"""Stored snapshots: a new version replaces the old one whole, so revoked grants disappear."""

import os
import tempfile

from accessweave.sources import schemas, snapshots


def test_new_snapshot_drops_revoked_grants(spark):
    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "grants")
    first = spark.createDataFrame([(1, "VIEW", 2), (1, "EDIT", 2), (3, "EDIT", 4)], schemas.GRANTS)
    snapshots.save_grants(first, where)
    # The second snapshot has no EDIT rows at all: a level partition left from the
    # first version must not survive.
    second = spark.createDataFrame([(1, "VIEW", 2)], schemas.GRANTS)
    snapshots.save_grants(second, where)
    latest = {tuple(r) for r in snapshots.load_grants(spark, where).collect()}
    assert latest == {(1, "VIEW", 2)}


def test_versions_are_kept_and_readable(spark):
    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "grants")
    v1 = snapshots.save_grants(spark.createDataFrame([(1, "VIEW", 2)], schemas.GRANTS), where)
    snapshots.save_grants(spark.createDataFrame([(5, "VIEW", 6)], schemas.GRANTS), where)
    assert {tuple(r) for r in snapshots.load_grants(spark, where, v1).collect()} == {(1, "VIEW", 2)}
