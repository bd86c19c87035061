"""Streams fed one file per micro-batch, with redeliveries and late writes in later files, equal batch jobs."""

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from oracle import assert_same, normalize, spark_rows

from accessweave.operators import enforce as E
from accessweave.plans import request_jobs
from accessweave.plans.common import Tables
from accessweave.streaming import jobs as S
from accessweave.streaming.stream_sql import STREAM_AUTHORIZE_LIVE_ACCESS_SQL

STATIC = ("contacts", "relationships", "principals", "type_attributes", "policy_fields")


def split_table(source_root, target_root, name, order_by, parts=3):
    """Copy table ``name`` as a folder of ``parts`` files in ``order_by`` order (arrival order)."""
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    folder = os.path.join(target_root, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
        time.sleep(0.05)


def staged(small_tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        shutil.copy(os.path.join(small_tables, f"{name}.parquet"), root)
    split_table(small_tables, root, "access_requests", "received_ts")
    split_table(small_tables, root, "relationship_writes", "write_id")
    return root


def test_request_streams_over_several_batches(spark, small_tables):
    root = staged(small_tables)
    firsts = S.stream_dedup_requests(spark, root, max_files_per_trigger=1)
    want = E.first_deliveries(Tables(spark, root).requests())
    assert normalize(spark_rows(firsts.select(*want.columns))) == normalize(spark_rows(want))
    decided = S.stream_authorize_requests(spark, root, max_files_per_trigger=1)
    assert normalize(spark_rows(decided)) == normalize(spark_rows(request_jobs.authorize_requests(spark, root)))


def test_hourly_counts_over_several_batches(spark, small_tables):
    root = staged(small_tables)
    counts = S.stream_decision_counts_hourly(spark, root, max_files_per_trigger=1)
    decided = request_jobs.decide(Tables(spark, root), request_jobs.DEFAULT_AS_OF)
    want = decided.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "record_decision").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests")
    )
    assert normalize(spark_rows(counts)) == normalize(spark_rows(want))


def test_live_decisions_do_not_depend_on_the_batches(spark, small_tables):
    root = staged(small_tables)
    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "job")
    found = S.stream_authorize_live_access(spark, root, location=where, max_files_per_trigger=1)
    assert_same(found, STREAM_AUTHORIZE_LIVE_ACCESS_SQL, small_tables)
    # A restart with nothing new neither repeats nor loses decisions.
    assert_same(S.stream_authorize_live_access(spark, root, location=where), STREAM_AUTHORIZE_LIVE_ACCESS_SQL, small_tables)


def test_live_decisions_resume_after_a_stop(spark, small_tables):
    root = staged(small_tables)
    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "job")
    folder = os.path.join(root, "access_requests.parquet")
    partial = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")
    os.makedirs(os.path.join(partial, "access_requests.parquet"))
    for name in STATIC:
        shutil.copy(os.path.join(root, f"{name}.parquet"), partial)
    shutil.copytree(os.path.join(root, "relationship_writes.parquet"), os.path.join(partial, "relationship_writes.parquet"))
    shutil.copy(os.path.join(folder, "part-0.parquet"), os.path.join(partial, "access_requests.parquet"))
    first = S.stream_authorize_live_access(spark, partial, location=where).count()
    for part in ("part-1.parquet", "part-2.parquet"):
        shutil.copy(os.path.join(folder, part), os.path.join(partial, "access_requests.parquet"))
        time.sleep(0.05)
    found = S.stream_authorize_live_access(spark, partial, location=where)
    assert 0 < first < found.count()
    assert_same(found, STREAM_AUTHORIZE_LIVE_ACCESS_SQL, small_tables)
