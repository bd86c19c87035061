"""Every version a relationship has had, with the period in which it was stored.

The stored table at a moment is the table before the first write with the last
write to each relationship folded in (see :mod:`accessweave.operators.merge`).
So a relationship changes only at its writes; writes that change nothing start
no version.  Relationships nobody wrote to are passed on without a shuffle of
their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators.merge import WRITE_FIELDS, write_type_id
from accessweave.workspace import Scratch

STATE = [
    "contact_id_a",
    "contact_id_b",
    "relationship_type_id",
    "is_active",
    "start_date",
    "end_date",
    "is_permission_a_b",
    "is_permission_b_a",
]

# Stands for the time before the first write.
BEGINNING = -(1 << 62)


def with_neighbour(rows: DataFrame, value: Column, name: str, forward: bool = False) -> DataFrame:
    """``rows`` with ``name``: ``value`` (never NULL) of the relationship's row before, or after, by ``at``.

    Rows are compared within each day, then each day's last row with the next
    day's first.  So a task holds one day of a relationship, or one row a day,
    however often it is written.
    """
    beside, outermost = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    daily = rows.withColumn("_day", F.floor(F.col("at") / X.MICROS_PER_DAY))
    keys = ["relationship_id", "_day"]
    ends = daily.groupBy(*keys).agg(outermost(value, F.col("at")).alias("_end"))
    other_day = beside("_end").over(Window.partitionBy("relationship_id").orderBy("_day"))
    within = beside(value).over(Window.partitionBy(*keys).orderBy("at"))
    found = daily.withColumn("_near", within).join(ends.select(*keys, other_day.alias("_far")), on=keys)
    return found.withColumn(name, F.coalesce("_near", "_far")).drop("_day", "_near", "_far")


def relationship_versions(base: DataFrame, writes: DataFrame, scratch: Scratch) -> DataFrame:
    """(relationship_id, stored_from, stored_to, *STATE): one row per period in which a relationship stayed the same.

    ``base`` has one row per relationship, ``writes`` the policy-corrected
    relationship writes.  ``stored_to`` is the first moment after the period;
    NULL ends are open.  There is no row for times without the relationship.
    Versions of written relationships are stored in ``scratch``, which the result reads.
    """
    fields = F.struct("op", write_type_id(F.col("type_key")).alias("relationship_type_id"), *WRITE_FIELDS)
    saves = writes.groupBy("relationship_id", "ts").agg(F.max_by(fields, "write_id").alias("w"))
    saves = scratch.write(saves)
    written = scratch.write(saves.select("relationship_id").distinct())
    stored = base.select("relationship_id", F.struct(*STATE).alias("stored"))
    before = stored.join(written, on="relationship_id", how="left_semi")
    saved = F.struct(*[F.col("w")[c].alias(c) for c in STATE])
    # After a delete there is nothing; a write without a usable type leaves the first row in place.
    state = F.when(F.col("w.op") == "delete", None).when(F.col("w.relationship_type_id").isNotNull(), saved).otherwise(F.col("stored"))
    steps = saves.join(before, on="relationship_id", how="left").select("relationship_id", F.unix_micros("ts").alias("at"), state.alias("state"))
    steps = steps.unionByName(before.select("relationship_id", F.lit(BEGINNING).alias("at"), F.col("stored").alias("state")))

    steps = with_neighbour(steps, F.struct("state"), "last")
    changes = steps.filter(~F.col("state").eqNullSafe(F.col("last.state"))).drop("last")
    periods = with_neighbour(changes, F.col("at"), "next", forward=True).filter(F.col("state").isNotNull())
    changed = scratch.write(periods.select(
        "relationship_id",
        F.when(F.col("at") != BEGINNING, F.timestamp_micros("at")).alias("stored_from"),
        F.timestamp_micros("next").alias("stored_to"),
        "state.*",
    ))
    always = F.lit(None).cast("timestamp")
    same = stored.join(written, on="relationship_id", how="left_anti")
    return changed.unionByName(same.select("relationship_id", always.alias("stored_from"), always.alias("stored_to"), "stored.*"))
