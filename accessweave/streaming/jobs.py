"""Structured Streaming jobs: the batch operators applied to arriving writes and requests.

Every job reads its table as a file stream under the declared schema, keeps
its progress in a checkpoint folder and writes to a sink folder, both under
``location``.  Restarting a job with the same ``location`` resumes where it
stopped: file sinks and the batch-idempotent tables of
:mod:`accessweave.streaming.state` apply each micro-batch exactly once.
The jobs run with ``availableNow`` (process what has arrived, then stop)
unless the session sets ``spark.accessweave.streamTrigger`` to an interval,
in which case they keep running on that interval until stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators import live_grants as L
from accessweave.operators import merge as M
from accessweave.operators import policies as P
from accessweave.operators import questions as Q
from accessweave.operators import versions as V
from accessweave.plans.common import DEFAULT_AS_OF, Tables, as_date, compute_grants
from accessweave.plans.request_jobs import DECISION_COLUMNS
from accessweave.sources import schemas, snapshots
from accessweave.sources.tables import table_path
from accessweave.streaming.state import AppendTable, VersionedTable
from accessweave.workspace import Scratch, new_folder

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("principal_id", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("record_decision", T.StringType(), True),
        T.StructField("metadata_decision", T.StringType(), True),
    ]
)

WRITE_COLUMNS = ["write_id", "entity", "op", "type_key", "is_permission_a_b", "is_permission_b_a", "changed"]
CORRECTED_SCHEMA = T.StructType(
    [T.StructField("changed", T.BooleanType()) if c == "changed" else schemas.TABLES["relationship_writes"][c] for c in WRITE_COLUMNS]
)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root`` in arrival order, with its declared schema.

    The table is either a folder ``<name>.parquet/`` whose files arrive over
    time, or a single file ``<name>.parquet`` directly under ``root``.
    """
    reader = spark.readStream.format("parquet").schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(root, name)
    if _is_folder(spark, folder):
        return reader.load(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)


# Session setting for long-running deployments: a processing-time interval such
# as "5 minutes".  Unset, a job processes what has arrived and stops.
STREAM_TRIGGER_CONF = "spark.accessweave.streamTrigger"


def _start(spark: SparkSession, writer, checkpoint: str):
    """Start a stream over the available data or, when configured, on a fixed interval."""
    interval = spark.conf.get(STREAM_TRIGGER_CONF, None)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream to completion (available data) or, when configured, on a fixed interval until stopped."""
    query = _start(spark, writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_after(spark: SparkSession, first, first_checkpoint: str, second, second_checkpoint: str) -> None:
    """Run two streams of which the second relies on what the first has stored.

    Over the available data they run one after the other; with an interval
    trigger, side by side.  If the first fails, the second is stopped as well.
    """
    source = _start(spark, first, first_checkpoint)
    try:
        if not spark.conf.get(STREAM_TRIGGER_CONF, None):
            source.awaitTermination()
        user = _start(spark, second, second_checkpoint)
        while not user.awaitTermination(1):
            if source.exception() is not None:
                user.stop()
        for query in (source, user):
            if query.exception() is not None:
                raise query.exception()
    finally:
        source.stop()


def _folders(spark: SparkSession, location: str | None, name: str) -> tuple[str, str]:
    where = (location or new_folder(spark, name)).rstrip("/")
    return f"{where}/sink", f"{where}/checkpoint"


def stream_apply_write_policies(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Apply type policies to relationship writes as they arrive; returns the sink table."""
    t = Tables(spark, root)
    sink, checkpoint = _folders(spark, location, "stream_corrected_writes")
    policies = P.pivot_policies(t.read("type_attributes"), t.read("policy_fields"))
    corrected = P.apply_write_policies(read_stream(spark, root, "relationship_writes"), policies)
    _run(spark, corrected.select(*WRITE_COLUMNS).writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink).select(*WRITE_COLUMNS)


def stream_refresh_type_policies(
    spark: SparkSession, root: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply type policies to arriving writes while administrators change them; returns the corrected writes.

    One stream stores the setting changes and, after each batch of them, a new
    version of the policy table.  The other corrects writes by the policies in
    force at the write's own ``ts``, so later changes never alter earlier
    writes.  With an interval trigger both run side by side, and changes must
    arrive before the writes they govern.
    """
    t = Tables(spark, root)
    sink, checkpoint = _folders(spark, location, "stream_policy_refresh")
    changes = AppendTable(spark, f"{sink}/setting_changes")
    policies = VersionedTable(spark, f"{sink}/type_policies")
    corrected = AppendTable(spark, f"{sink}/writes")
    change_schema = schemas.TABLES["type_attribute_changes"]

    def store_policies(batch_id: int) -> None:
        versions = P.policy_versions(t.read("type_attributes"), changes.read(change_schema), t.read("policy_fields"))
        policies.write(versions.repartition(1), batch_id)

    def take_changes(batch: DataFrame, batch_id: int) -> None:
        changes.append(batch, batch_id)
        store_policies(batch_id)

    def correct(batch: DataFrame, batch_id: int) -> None:
        corrected.append(P.apply_policies_in_force(batch, policies.read()).select(*WRITE_COLUMNS), batch_id)

    store_policies(-1)
    edits = read_stream(spark, root, "type_attribute_changes", max_files_per_trigger).writeStream.foreachBatch(take_changes)
    writes = read_stream(spark, root, "relationship_writes", max_files_per_trigger).writeStream.foreachBatch(correct)
    _run_after(spark, edits, f"{checkpoint}/changes", writes, f"{checkpoint}/writes")
    return corrected.read(CORRECTED_SCHEMA)


def stream_authorize_requests(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    location: str | None = None,
    max_files_per_trigger: int | None = None,
    transitive: bool = False,
    grants_at: str | None = None,
) -> DataFrame:
    """Decide requests as they arrive against a stored grant snapshot; redeliveries add nothing.

    The snapshot is the latest at ``grants_at``, or else one made at the start, with ``transitive`` inheritance if asked.
    """
    t = Tables(spark, root)
    day = as_date(as_of)
    sink, checkpoint = _folders(spark, location, "stream_request_decisions")
    snapshot_at = f"{sink.rsplit('/', 1)[0]}/grant_snapshot"
    if not grants_at:
        grants_at = snapshot_at
        snapshots.save_grants(compute_grants(t.contacts(), t.relationships(), t.principals(), day, transitive), grants_at)
    stored = snapshots.load_grants(spark, grants_at)
    resolved = E.resolve_principals(t.principals(), t.contacts())
    table = AppendTable(spark, sink)

    def decide(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        table.append(E.authorize(new_requests(batch), stored, resolved).select(*DECISION_COLUMNS), batch_id)

    arrivals = request_arrivals(read_stream(spark, root, "access_requests", max_files_per_trigger))
    _run_updates(arrivals, decide, checkpoint)
    return table.read(DECISION_SCHEMA)


def request_arrivals(requests: DataFrame) -> DataFrame:
    """Per request id: its earliest-received copy so far, and when it was first and last seen.

    A streaming aggregation in update mode: each micro-batch emits the ids it
    touched.  ``current_timestamp()`` is the micro-batch time in a stream, so
    an id whose first and last sighting are this batch is new in this batch.
    State per id lives in the state store, not in Python.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    order = F.struct("received_ts", *[c for c in cols if c != "received_ts"])
    seen = requests.withColumn("_seen", F.current_timestamp())
    return seen.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), order).alias("_copy"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_requests(arrivals_batch: DataFrame) -> DataFrame:
    """Requests of a micro-batch of :func:`request_arrivals` that were never seen before, as stored."""
    fresh = arrivals_batch.filter(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select("request_id", "_copy.*").select(*schemas.ACCESS_REQUESTS.names)


def _run_updates(arrivals: DataFrame, handle, checkpoint: str) -> None:
    _run(arrivals.sparkSession, arrivals.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def stream_dedup_requests(
    spark: SparkSession, root: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drop redelivered requests, keeping each request's first delivery; returns the sink table."""
    sink, checkpoint = _folders(spark, location, "stream_first_deliveries")
    table = AppendTable(spark, sink)

    def emit(batch: DataFrame, batch_id: int) -> None:
        table.append(new_requests(batch), batch_id)

    arrivals = request_arrivals(read_stream(spark, root, "access_requests", max_files_per_trigger))
    _run_updates(arrivals, emit, checkpoint)
    return table.read(schemas.ACCESS_REQUESTS)


def stream_authorize_live_access(
    spark: SparkSession, root: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decide each arriving request by the relationships as they were stored when it was made; returns the decisions.

    One stream stores the relationship writes, the other decides requests by
    them.  A write counts for every request made at or after its ``ts``, and for
    none before, in whatever order and batches the rows arrive; only a write that
    arrives after a request it governs was decided comes too late for it.  Of a
    redelivered request the copy that arrives first decides.
    """
    t = Tables(spark, root)
    sink, checkpoint = _folders(spark, location, "stream_live_decisions")
    saved, decisions = AppendTable(spark, f"{sink}/writes"), AppendTable(spark, f"{sink}/decisions")
    policies = P.pivot_policies(t.read("type_attributes"), t.read("policy_fields"))
    base = t.read("relationships").dropDuplicates(["relationship_id"])
    resolved = E.resolve_principals(t.principals(), t.contacts())
    write_schema = schemas.TABLES["relationship_writes"]

    def store(batch: DataFrame, batch_id: int) -> None:
        corrected = M.relationship_writes_of(P.apply_write_policies(batch, policies))
        saved.append(corrected.select(*write_schema.names), batch_id)

    def decide(batch: DataFrame, batch_id: int) -> None:
        scratch = Scratch(spark, "live-decisions")
        edges = Q.timed_edges(V.relationship_versions(base, saved.read(write_schema), scratch))
        decided = Q.decide_at(new_requests(batch), edges, t.contacts(), resolved, scratch)
        decisions.append(decided.select(*DECISION_COLUMNS), batch_id)
        scratch.clear()

    writes = read_stream(spark, root, "relationship_writes", max_files_per_trigger).writeStream.foreachBatch(store)
    arrivals = request_arrivals(read_stream(spark, root, "access_requests", max_files_per_trigger))
    requests = arrivals.writeStream.outputMode("update").foreachBatch(decide)
    _run_after(spark, writes, f"{checkpoint}/writes", requests, f"{checkpoint}/requests")
    return decisions.read(DECISION_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("record_decision", T.StringType(), True),
        T.StructField("n_requests", T.LongType(), True),
    ]
)


def stream_decision_counts_hourly(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly counts of record decisions by event time, correct under late and repeated arrivals.

    Redeliveries are dropped by :func:`request_arrivals` (state per request
    id), so each request reaches the counts once, however late.  Each batch
    adds its counts to the stored table and records a new version.
    """
    t = Tables(spark, root)
    day = as_date(as_of)
    sink, checkpoint = _folders(spark, location, "stream_hourly_decisions")
    counts = VersionedTable(spark, sink)
    grants = compute_grants(t.contacts(), t.relationships(), t.principals(), day)
    snapshot_at = f"{sink}_grants"
    stored = snapshots.load_grants(spark, snapshot_at, snapshots.save_grants(grants, snapshot_at))
    resolved = E.resolve_principals(t.principals(), t.contacts())

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if counts.applied(batch_id):
            return
        decided = E.authorize(new_requests(batch), stored, resolved)
        fresh = decided.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "record_decision").agg(
            F.count(F.lit(1)).cast("long").alias("n_requests")
        )
        before = counts.read(HOURLY_SCHEMA, before=batch_id)
        total = fresh if before is None else before.unionByName(fresh)
        merged = total.groupBy("window_start", "record_decision").agg(
            F.sum("n_requests").cast("long").alias("n_requests")
        )
        # Coalescing would run the last aggregation in one task, which holds memory for every shuffle partition.
        counts.write(merged.repartition(1), batch_id)

    arrivals = request_arrivals(read_stream(spark, root, "access_requests", max_files_per_trigger))
    _run_updates(arrivals, add_batch, checkpoint)
    result = counts.read(HOURLY_SCHEMA)
    return result if result is not None else spark.createDataFrame([], HOURLY_SCHEMA)


CHAIN_SCHEMA = T.StructType([*schemas.GRANTS, T.StructField(L.CHAINS, T.LongType(), True)])

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("principal_id", T.LongType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("contact_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def merged_relationships(spark: SparkSession, location: str) -> M.MergeResult:
    """The relationships that :func:`stream_merge_relationship_writes` keeps at ``location``, and the writes it can't use.

    Other jobs may call this while the stream runs; they see every finished batch.
    """
    sink, _ = _folders(spark, location, "stream_merged_relationships")
    first = VersionedTable(spark, f"{sink}/relationships").read(schemas.RELATIONSHIPS)
    if first is None:
        raise FileNotFoundError(f"no relationships stored at {location}")
    last = M.last_writes(AppendTable(spark, f"{sink}/writes").read(schemas.TABLES["relationship_writes"]))
    return M.MergeResult(M.merged_table(first, last), M.quarantined(last))


def stream_merge_relationship_writes(
    spark: SparkSession, root: str, location: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert arriving relationship writes into the stored relationship table; returns that table.

    The relationships are stored once, when the stream first starts.  A batch
    then appends its writes and leaves all earlier files alone, so its cost
    follows from the batch, not from the table.  Reading picks the last write
    of each relationship, so a write that arrives late never wins.
    """
    t = Tables(spark, root)
    where = location or new_folder(spark, "stream_merged_relationships")
    sink, checkpoint = _folders(spark, where, "stream_merged_relationships")
    first, saved = VersionedTable(spark, f"{sink}/relationships"), AppendTable(spark, f"{sink}/writes")
    policies = P.pivot_policies(t.read("type_attributes"), t.read("policy_fields"))
    if first.latest() is None:
        first.write(t.read("relationships").dropDuplicates(["relationship_id"]).select(*M.RELATIONSHIP_COLUMNS), -1)

    def store(batch: DataFrame, batch_id: int) -> None:
        corrected = M.relationship_writes_of(P.apply_write_policies(batch, policies))
        saved.append(corrected.select(*schemas.TABLES["relationship_writes"].names), batch_id)

    writes = read_stream(spark, root, "relationship_writes", max_files_per_trigger)
    _run(spark, writes.writeStream.foreachBatch(store), checkpoint)
    return merged_relationships(spark, where).relationships


def _refresh(
    spark: SparkSession, root: str, as_of: dt.date, location: str | None, max_files_per_trigger: int | None = None
) -> tuple[AppendTable, AppendTable]:
    """Fold arriving writes into the live grants; returns the tables of counted chains and of revocation alerts.

    Every batch appends its writes, the chains it changed and its alerts; what
    earlier batches stored stays as it is.
    """
    t = Tables(spark, root)
    sink, checkpoint = _folders(spark, location, "stream_live_grants")
    saved, chains, alerts = (AppendTable(spark, f"{sink}/{name}") for name in ("writes", "grant_chains", "revocation_alerts"))
    policies = P.pivot_policies(t.read("type_attributes"), t.read("policy_fields"))
    # Every batch reads the relationships several times: stored once, they are not searched for repeats each time.
    kept = Scratch(spark, "live-relationships")
    read = t.relationships().dropDuplicates(["relationship_id"])
    unread = {f.name: F.lit(None).cast(f.dataType) for f in schemas.RELATIONSHIPS if f.name not in read.columns}
    base = kept.write(read).withColumns(unread)
    eligible = G.eligible_principals(t.principals())
    write_schema = schemas.TABLES["relationship_writes"]
    if not chains.applied(-1):
        counted = Scratch(spark, "live-chains")
        chains.append(L.count_chains(t.contacts(), base, eligible, as_of, counted), -1)
        counted.clear()

    def fold(batch: DataFrame, batch_id: int) -> None:
        if alerts.applied(batch_id):
            return
        scratch = Scratch(spark, "live-grants")
        corrected = M.relationship_writes_of(P.apply_write_policies(batch, policies)).select(*write_schema.names)
        saved.append(corrected, batch_id)
        last = lambda until: scratch.write(M.last_writes(saved.read(write_schema, before=until)))
        before, after = (M.merged_table(base, last(until)) for until in (batch_id, batch_id + 1))
        named = scratch.write(corrected.select("relationship_id").distinct())
        changes = scratch.write(L.changed_chains(t.contacts(), before, after, named, eligible, as_of, scratch))
        # Grants the batch touched that held before it and no longer do.
        touched = chains.read(CHAIN_SCHEMA, before=batch_id).join(changes.select(*G.GRANT_KEYS), on=G.GRANT_KEYS, how="left_semi")
        revoked = L.held(touched).join(L.held(touched.unionByName(changes)), on=G.GRANT_KEYS, how="left_anti")
        chains.append(changes, batch_id)
        alerts.append(revoked.select(*G.GRANT_KEYS, F.lit(batch_id).cast("long").alias("batch_id")), batch_id)
        scratch.clear()

    writes = read_stream(spark, root, "relationship_writes", max_files_per_trigger)
    _run(spark, writes.writeStream.foreachBatch(fold), checkpoint)
    kept.clear()
    return chains, alerts


def stream_grant_refresh(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a live grant table current as relationship writes arrive; returns the live table.

    Each batch counts only the chains through relationships it changed (see
    :mod:`accessweave.operators.live_grants`); grants it doesn't touch are not
    written again.
    """
    chains, _ = _refresh(spark, root, as_date(as_of), location, max_files_per_trigger)
    return L.held(chains.read(CHAIN_SCHEMA))


def stream_revocation_alerts(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, location: str | None = None
) -> DataFrame:
    """One alert per grant an arriving batch of writes removes, with the batch that removed it."""
    _, alerts = _refresh(spark, root, as_date(as_of), location)
    return alerts.read(ALERT_SCHEMA)

