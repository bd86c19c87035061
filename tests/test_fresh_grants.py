import shutil

import pyarrow.parquet as pq
from accessweave.plans import grant_jobs


def test_revoked_relationships_grant_nothing_in_the_same_session(spark, small_tables, tmp_path):
    """The relationship file is replaced from outside Spark between two runs."""
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("contacts", "relationships", "principals"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tables / f"{name}.parquet")
    before = grant_jobs.grant_snapshot(spark, str(tables)).count()
    everything = pq.read_table(f"{small_tables}/relationships.parquet")
    pq.write_table(everything.slice(0, 0), tables / "relationships.parquet")
    assert before > 0
    assert grant_jobs.grant_snapshot(spark, str(tables)).count() == 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()
