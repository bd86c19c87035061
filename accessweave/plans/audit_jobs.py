"""Audits of stored relationships and past decisions: what was stored when, what faulty writes did, which access is used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators import enforce as E
from accessweave.operators import graph as GR
from accessweave.operators import merge as M
from accessweave.operators import questions as Q
from accessweave.operators import versions as V
from accessweave.plans.common import DEFAULT_AS_OF, Tables, as_date
from accessweave.plans.write_jobs import corrected_relationship_writes
from accessweave.sources import snapshots
from accessweave.workspace import Scratch, new_folder

VERSION_COLUMNS = ["relationship_id", "stored_from", "stored_to", *V.STATE]


def _stored(table: DataFrame, location: str) -> DataFrame:
    return table.sparkSession.read.schema(table.schema).parquet(snapshots.save_version(table, location))


def relationship_versions(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every version each relationship has had and when it was stored, as a table."""
    t = Tables(spark, root)
    base = t.read("relationships").dropDuplicates(["relationship_id"])
    scratch = Scratch(spark, "relationship-versions")
    versions = V.relationship_versions(base, corrected_relationship_writes(t), scratch).select(*VERSION_COLUMNS)
    found = _stored(versions, location or new_folder(spark, "relationship_versions"))
    scratch.clear()
    return found


def saved_in(first: dt.datetime, last: dt.datetime) -> Column:
    """Writes with ``first <= ts < last``, in UTC."""
    return (F.col("ts") >= F.lit(first.replace(tzinfo=dt.timezone.utc))) & (F.col("ts") < F.lit(last.replace(tzinfo=dt.timezone.utc)))


def undo_faulty_writes(
    spark: SparkSession,
    root: str,
    faulty: Column | None = None,
    location: str | None = None,
) -> DataFrame:
    """Requests that faulty writes decided wrongly; also stores the relationships as they would be without those writes.

    ``faulty`` is a condition over the writes (by default those of March 2026).
    Every request is decided twice by the relationships stored at its own
    moment, with and without the faulty writes.  An ``allow`` in the result was
    wrongly given, a ``deny`` wrongly refused.
    """
    faulty = saved_in(dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)) if faulty is None else faulty
    t = Tables(spark, root)
    where = location or new_folder(spark, "undone_writes")
    scratch = Scratch(spark, "undone-writes")
    writes = scratch.write(corrected_relationship_writes(t).withColumn("_faulty", F.coalesce(faulty, F.lit(False))))
    base = t.read("relationships").dropDuplicates(["relationship_id"])
    good = writes.filter("not _faulty").drop("_faulty")
    repaired = M.merge_writes(base, M.last_writes(good))
    snapshots.save_version(repaired.relationships, f"{where}/relationships")
    states = scratch.write(base.select("relationship_id", *V.STATE))

    # Nothing differs before the first faulty write.
    first = writes.filter("_faulty").agg(F.min("ts")).first()[0]
    requests = scratch.write(E.first_deliveries(t.requests()).filter(F.lit(False) if first is None else F.col("ts") >= F.lit(first)))
    resolved = E.resolve_principals(t.principals(), t.contacts())

    def decided(saved: DataFrame) -> DataFrame:
        # Stored, because three joins read all edges.
        edges = scratch.write(Q.timed_edges(V.relationship_versions(states, saved, scratch)))
        return scratch.write(Q.decide_at(requests, edges, t.contacts(), resolved, scratch))

    right = decided(good).select("request_id", F.col("record_decision").alias("_right"))
    both = decided(writes.drop("_faulty")).join(right, on="request_id").filter(F.col("record_decision") != F.col("_right"))
    found = _stored(both.select("request_id", "ts", "principal_id", "record_id", "level", "record_decision"), f"{where}/wrong_decisions")
    scratch.clear()
    return found


def least_privilege_flags(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, location: str | None = None
) -> DataFrame:
    """The lowest permission code of each relationship and direction that keeps all access used so far.

    An allowed request uses every relationship that could have given it access,
    not only one of them, so no past request would be refused.
    """
    t = Tables(spark, root)
    relationships = GR.active_relationships(t.relationships().dropDuplicates(["relationship_id"]), as_date(as_of))
    scratch = Scratch(spark, "used-access")
    asked = E.required_level(E.request_status(E.first_deliveries(t.requests()), E.resolve_principals(t.principals(), t.contacts())))
    questions = scratch.write(Q.record_questions(asked).groupBy(*Q.QUESTION).agg(F.count(F.lit(1)).alias("n")))
    ways = Q.ways(questions, Q.timed_edges(relationships), t.contacts(), scratch)
    steps = ways.select(*Q.QUESTION, F.explode("steps").alias("step")).select(*Q.QUESTION, "step.*").distinct()
    keys = ["relationship_id", "direction"]
    used = steps.join(questions, on=Q.QUESTION).groupBy(*keys).agg(
        F.sum("n").alias("n_requests"), F.max(F.col("level") == X.EDIT).alias("edited")
    )
    flags = relationships.select("relationship_id", F.inline(F.array(*[
        F.struct(F.lit(way).alias("direction"), F.col(f"is_permission_{way}").alias("stored_flag")) for way in ("a_b", "b_a")
    ])))
    code = F.when(F.col("edited"), X.CODE_EDIT).when(F.col("n_requests") > 0, X.CODE_VIEW).otherwise(0)
    proposals = flags.filter(X.carries_access(F.col("stored_flag"))).join(used, on=keys, how="left").select(
        *keys, "stored_flag", code.alias("proposed_flag"), F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests")
    )
    found = _stored(proposals, location or new_folder(spark, "least_privilege_flags"))
    scratch.clear()
    return found
