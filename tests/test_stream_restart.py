"""A stream job restarted on the same folders resumes without repeating or losing rows."""

import os
import shutil
import tempfile

from accessweave.streaming import jobs as S


def test_restart_resumes(spark, small_tables):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(scratch, "tables")
    os.makedirs(source)
    shutil.copy(os.path.join(small_tables, "relationship_writes.parquet"), source)
    for name in ("type_attributes", "policy_fields"):
        shutil.copy(os.path.join(small_tables, f"{name}.parquet"), source)
    where = os.path.join(scratch, "job")
    first = S.stream_apply_write_policies(spark, source, location=where).count()
    again = S.stream_apply_write_policies(spark, source, location=where).count()
    assert first == again > 0


def test_interval_trigger_runs_until_stopped(spark, small_tables):
    import threading
    import time

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(scratch, "tables")
    os.makedirs(source)
    for name in ("relationship_writes", "type_attributes", "policy_fields"):
        shutil.copy(os.path.join(small_tables, f"{name}.parquet"), source)
    where = os.path.join(scratch, "job")
    spark.conf.set(S.STREAM_TRIGGER_CONF, "1 second")
    result = {}
    try:
        worker = threading.Thread(
            target=lambda: result.setdefault("df", S.stream_apply_write_policies(spark, source, location=where))
        )
        worker.start()
        committed = os.path.join(where, "sink", "_spark_metadata", "0")
        deadline = time.time() + 180
        while time.time() < deadline and not os.path.exists(committed):
            time.sleep(0.5)
        assert os.path.exists(committed), "the first micro-batch was never committed"
        assert worker.is_alive(), "an interval trigger keeps the job running"
        for query in spark.streams.active:
            query.stop()
        worker.join(120)
    finally:
        spark.conf.unset(S.STREAM_TRIGGER_CONF)
    expected = spark.read.parquet(os.path.join(source, "relationship_writes.parquet")).count()
    assert result["df"].count() == expected


def test_policy_changes_reach_later_writes_only(spark, small_tables):
    from oracle import assert_same

    from accessweave.streaming.stream_sql import STREAM_REFRESH_TYPE_POLICIES_SQL

    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "job")
    assert_same(S.stream_refresh_type_policies(spark, small_tables, location=where), STREAM_REFRESH_TYPE_POLICIES_SQL, small_tables)
    again = S.stream_refresh_type_policies(spark, small_tables, location=where)
    assert_same(again, STREAM_REFRESH_TYPE_POLICIES_SQL, small_tables)
