"""Grants on many dates at once: one row per grant, with one bit for each date on which it holds.

An edge has a bit for every date its relationship is in force.  A chain of edges
holds where all of them do (AND), a grant where any of its chains does (OR), so
rows and shuffles don't grow with the number of dates.  Dates are spread over as
many integer columns as they need.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators import graph as GR
from accessweave.operators import skew
from accessweave.operators.grants import GRANT_KEYS

BITS = 63


def _columns(dates: list[dt.date]) -> list[str]:
    return [f"dates_{i}" for i in range(-(-len(dates) // BITS))]


def _any(columns: list[str]) -> Column:
    return reduce(Column.__or__, [F.col(c) != 0 for c in columns])


def _united(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key that holds on the dates of all its rows."""
    return df.groupBy(*keys).agg(*[F.bit_or(c).alias(c) for c in columns])


def holds_on(dates: list[dt.date], day: dt.date) -> Column:
    """Whether a row of :func:`grants_by_date`, made for ``dates``, holds on ``day``."""
    word, bit = divmod(dates.index(day), BITS)
    return F.col(f"dates_{word}").bitwiseAND(F.lit(1 << bit)) != 0


def grants_by_date(contacts: DataFrame, relationships: DataFrame, principals: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(principal_id, level, contact_id, dates_0, ...) of every effective grant that holds on one of ``dates``."""
    columns = _columns(dates)
    rows = relationships
    for i, name in enumerate(columns):
        bits = [F.when(X.active_on(day), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long")) for bit, day in enumerate(dates[i * BITS : (i + 1) * BITS])]
        rows = rows.withColumn(name, reduce(Column.bitwiseOR, bits))
    edges = GR.directed_edges(rows.filter(F.col("is_active") & _any(columns)), None, extra=tuple(columns))

    own = edges.join(principals.select(F.col("principal_id").alias("src")).distinct(), on="src", how="left_semi")
    direct = _united(own.select(F.col("src").alias("principal_id"), "level", F.col("dst").alias("contact_id"), *columns), GRANT_KEYS, columns)
    relay = GR.relay_edges(edges, contacts).select(F.col("src").alias("contact_id"), "level", F.col("dst").alias("target"), *columns)
    relay = _united(relay, ["contact_id", "level", "target"], columns).withColumnsRenamed({c: f"_relay_{c}" for c in columns})

    chains = skew.grid_join(relay, direct, ["contact_id", "level"], F.col("target"), F.col("principal_id"))
    inherited = chains.select(
        "principal_id", "level", F.col("target").alias("contact_id"), *[F.col(c).bitwiseAND(F.col(f"_relay_{c}")).alias(c) for c in columns]
    ).filter(_any(columns))
    return _united(direct.unionByName(inherited), GRANT_KEYS, columns)


def counts_by_date(grants: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(as_of, principal_id, level, n_contacts) of the rows of :func:`grants_by_date`; sizes of 0 are left out."""
    sizes = grants.groupBy("principal_id", "level").agg(F.array(*[F.count_if(holds_on(dates, day)) for day in dates]).alias("_sizes"))
    days = F.array(*[X.as_date(day) for day in dates])
    dated = sizes.select("principal_id", "level", F.inline(F.arrays_zip(days.alias("as_of"), F.col("_sizes").alias("n_contacts"))).alias("as_of", "n_contacts"))
    return dated.filter(F.col("n_contacts") > 0).select("as_of", "principal_id", "level", "n_contacts")
