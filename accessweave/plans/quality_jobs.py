"""Data-quality and housekeeping reports over the stored relationships."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.functions import expressions as X
from accessweave.operators.lookup import lookup_endpoint
from accessweave.plans.common import DEFAULT_AS_OF, Tables, as_date

# Names of the rules a stored relationship can break.
RULE_BAD_CODE = "bad_code"
RULE_END_BEFORE_START = "end_before_start"
RULE_MODIFIED_BEFORE_CREATED = "modified_before_created"
RULE_SELF_LINK = "self_link"
RULE_UNKNOWN_TYPE = "unknown_type"


def _distinct(t: Tables, *columns: str) -> DataFrame:
    """One row per relationship_id with the given columns (repeated rows are copies)."""
    return t.read("relationships").select("relationship_id", *columns).dropDuplicates(["relationship_id"])


def invalid_relationship_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every relationship breaking a rule, with the sorted names of all rules it breaks."""
    t = Tables(spark, root)
    rels = _distinct(
        t,
        "contact_id_a",
        "contact_id_b",
        "relationship_type_id",
        "start_date",
        "end_date",
        "is_permission_a_b",
        "is_permission_b_a",
        "created_date",
        "modified_date",
    )
    types = t.read("relationship_types").select("relationship_type_id", F.lit(True).alias("_known"))
    joined = rels.join(types, on="relationship_type_id", how="left")

    def bad(code: str):
        return F.col(code).isNotNull() & ~F.col(code).isin(0, 1, 2)

    checks = [
        (RULE_BAD_CODE, bad("is_permission_a_b") | bad("is_permission_b_a")),
        (RULE_END_BEFORE_START, F.col("end_date") < F.col("start_date")),
        (RULE_MODIFIED_BEFORE_CREATED, F.col("modified_date") < F.col("created_date")),
        (RULE_SELF_LINK, F.col("contact_id_a") == F.col("contact_id_b")),
        (RULE_UNKNOWN_TYPE, F.col("_known").isNull()),
    ]
    names = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks])
    problems = F.array_sort(F.filter(names, lambda n: n.isNotNull()))
    return joined.select("relationship_id", problems.alias("problems")).filter(F.size("problems") > 0)


def dangling_relationship_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Relationships whose endpoints have no contact row, and which side is missing."""
    t = Tables(spark, root)
    rels = _distinct(t, "contact_id_a", "contact_id_b", "is_active")
    ids = t.contacts().select("contact_id")
    both = lookup_endpoint(lookup_endpoint(rels, ids, "contact_id_a", {}), ids, "contact_id_b", {})
    miss_a = F.col("_found_contact_id_a").isNull()
    miss_b = F.col("_found_contact_id_b").isNull()
    missing = F.when(miss_a & miss_b, F.lit("both")).when(miss_a, F.lit("a")).when(miss_b, F.lit("b"))
    return both.filter(miss_a | miss_b).select(
        "relationship_id", "contact_id_a", "contact_id_b", "is_active", missing.alias("missing")
    )


def duplicate_relationships(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Contact pairs holding the same type more than once on ``as_of``."""
    rels = Tables(spark, root).relationships().filter(X.active_on(as_date(as_of)))
    groups = rels.groupBy("contact_id_a", "contact_id_b", "relationship_type_id").agg(
        F.count_distinct("relationship_id").cast("long").alias("n_relationships"),
        F.min("relationship_id").alias("first_relationship_id"),
    )
    return groups.filter(F.col("n_relationships") >= 2)


def relationship_type_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Relationships whose endpoints have the wrong contact type for their relationship type."""
    t = Tables(spark, root)
    rels = _distinct(t, "contact_id_a", "contact_id_b", "relationship_type_id")
    types = t.read("relationship_types").select("relationship_type_id", "contact_type_a", "contact_type_b")
    typed = rels.join(types, on="relationship_type_id", how="inner")
    contacts = t.contacts()
    looked = lookup_endpoint(typed, contacts, "contact_id_a", {"contact_type": "_type_a"})
    looked = lookup_endpoint(looked, contacts, "contact_id_b", {"contact_type": "_type_b"})

    def mismatch(side: str):
        expected = F.col(f"contact_type_{side}")
        stored = F.col(f"_type_{side}")
        return expected.isNotNull() & F.col(f"_found_contact_id_{side}").isNotNull() & ~stored.eqNullSafe(expected)

    side = (
        F.when(mismatch("a") & mismatch("b"), F.lit("both"))
        .when(mismatch("a"), F.lit("a"))
        .when(mismatch("b"), F.lit("b"))
    )
    return looked.select("relationship_id", "relationship_type_id", side.alias("side")).filter(
        F.col("side").isNotNull()
    )


def expiring_permission_relationships(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, horizon_days: int = 30
) -> DataFrame:
    """Active relationships carrying access whose end date falls within the horizon."""
    day = as_date(as_of)
    last = day + dt.timedelta(days=horizon_days)
    rels = Tables(spark, root).relationships()
    expiring = rels.filter(
        X.active_on(day)
        & (F.col("end_date") > X.as_date(day))
        & (F.col("end_date") <= X.as_date(last))
        & (X.carries_access(F.col("is_permission_a_b")) | X.carries_access(F.col("is_permission_b_a")))
    )
    return expiring.dropDuplicates(["relationship_id"]).select(
        "relationship_id",
        "contact_id_a",
        "contact_id_b",
        "relationship_type_id",
        "end_date",
        F.datediff(F.col("end_date"), X.as_date(day)).cast("int").alias("days_left"),
    )


def active_relationship_history(
    spark: SparkSession, root: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Relationships in force per type at each month end, and how many carry access.

    Repeated rows go first; then every type's rows are counted for all dates at
    once, so only a row per type is ever expanded.
    """
    days = dates or month_ends(dt.date(2025, 7, 31), 12)
    rels = Tables(spark, root).relationships().filter(F.col("is_active")).dropDuplicates(["relationship_id"])
    access = X.carries_access(F.col("is_permission_a_b")) | X.carries_access(F.col("is_permission_b_a"))
    counted = [
        F.struct(
            X.as_date(day).alias("as_of"),
            F.count(F.when(X.active_on(day), True)).alias("n_active"),
            F.count(F.when(X.active_on(day) & access, True)).alias("n_with_access"),
        )
        for day in days
    ]
    per_type = rels.groupBy("relationship_type_id").agg(F.array(*counted).alias("_days"))
    rows = per_type.select("relationship_type_id", F.inline("_days")).filter(F.col("n_active") > 0)
    return rows.select("as_of", "relationship_type_id", "n_active", "n_with_access")


def month_ends(first: dt.date, n: int) -> list[dt.date]:
    """``n`` consecutive month-end dates starting with the month of ``first``."""
    out = []
    year, month = first.year, first.month
    for _ in range(n):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out
