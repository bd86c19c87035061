"""Point-in-time jobs: grants and decisions as they stood on past dates.

One plan answers any number of dates: grants carry one bit for each (see
:mod:`accessweave.operators.date_sets`), and requests are decided by the edges in
force at their own time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.operators import date_sets as DS
from accessweave.operators import enforce as E
from accessweave.operators import grants as G
from accessweave.operators import questions as Q
from accessweave.plans.common import DEFAULT_AS_OF, Tables, as_date
from accessweave.plans.quality_jobs import month_ends
from accessweave.plans.request_jobs import DECISION_COLUMNS
from accessweave.workspace import Scratch


def _by_date(t: Tables, dates: list[dt.date]) -> DataFrame:
    return DS.grants_by_date(t.contacts(), t.relationships(), G.eligible_principals(t.principals()), dates)


def grant_snapshot_diff(
    spark: SparkSession,
    root: str,
    old_as_of: dt.date | str = dt.date(2026, 3, 31),
    new_as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Grants gained or lost between two dates."""
    dates = [as_date(old_as_of), as_date(new_as_of)]
    before, after = (DS.holds_on(dates, day) for day in dates)
    return _by_date(Tables(spark, root), dates).filter(before != after).select(
        *G.GRANT_KEYS, F.when(after, "added").otherwise("revoked").alias("change")
    )


def grant_count_history(
    spark: SparkSession, root: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Each principal's set size per level at every month end of the first half of 2026."""
    days = sorted(set(dates) if dates else month_ends(dt.date(2026, 1, 31), 6))
    return DS.counts_by_date(_by_date(Tables(spark, root), days), days)


def authorize_requests_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Decide every request with the grants in force on the UTC day it was made."""
    t = Tables(spark, root)
    resolved = E.resolve_principals(t.principals(), t.contacts())
    scratch = Scratch(spark, "past-decisions")
    decided = Q.decide_at(E.first_deliveries(t.requests()), Q.timed_edges(t.relationships()), t.contacts(), resolved, scratch)
    return decided.select(*DECISION_COLUMNS)
