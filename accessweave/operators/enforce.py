"""Enforcement: filter tables by grants and decide API requests.

A principal's status decides how it is treated, first match wins:
``anonymous`` (id 0 or NULL), ``bypass`` (may edit all contacts),
``unknown`` (no principal or contact row), else ``checked``.  Grants and
filters treat ``unknown`` like ``checked``; record decisions deny it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessweave.functions import expressions as X

ANONYMOUS = "anonymous"
BYPASS = "bypass"
UNKNOWN = "unknown"
CHECKED = "checked"

ALLOW = "allow"
DENY = "deny"
ABSTAIN = "abstain"


def _status(principal_id: Column, edit_all: Column, has_principal: Column, has_contact: Column) -> Column:
    return (
        F.when(principal_id.isNull() | (principal_id == F.lit(0)), F.lit(ANONYMOUS))
        .when(F.coalesce(edit_all, F.lit(False)), F.lit(BYPASS))
        .when(~has_principal | ~has_contact, F.lit(UNKNOWN))
        .otherwise(F.lit(CHECKED))
    )


def resolve_principals(principals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each principal with its contact's stored type and its status."""
    kinds = contacts.select(F.col("contact_id").alias("principal_id"), "contact_type", F.lit(True).alias("_has_contact"))
    joined = principals.select("principal_id", "edit_all").join(kinds, on="principal_id", how="left")
    return joined.select(
        "principal_id",
        "contact_type",
        "edit_all",
        _status(F.col("principal_id"), F.col("edit_all"), F.lit(True), F.col("_has_contact").isNotNull()).alias(
            "status"
        ),
    )


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy with the smallest ``received_ts``."""
    cols = [c for c in requests.columns if c != "request_id"]
    picked = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_ts", *[c for c in cols if c != "received_ts"])).alias("_r")
    )
    return picked.select("request_id", "_r.*")


def required_level(requests: DataFrame, edit_actions: tuple[str, ...] = X.EDIT_ACTIONS) -> DataFrame:
    """Adds ``level``: EDIT for the edit actions (exact match), VIEW for every other action, delete included."""
    return requests.withColumn("level", X.required_level(F.col("action"), edit_actions))


def request_status(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds the requesting principal's ``status``.

    ``resolved`` comes from :func:`resolve_principals` and holds one row per
    id, so the join never multiplies requests.
    """
    known = resolved.select("principal_id", F.col("status").alias("_resolved"))
    anonymous = F.col("principal_id").isNull() | (F.col("principal_id") == F.lit(0))
    status = F.when(anonymous, F.lit(ANONYMOUS)).otherwise(F.coalesce(F.col("_resolved"), F.lit(UNKNOWN)))
    return requests.join(known, on="principal_id", how="left").withColumn("status", status).drop("_resolved")


def record_decision_expr(granted: Column) -> Column:
    """Record decision from ``status``, request fields and whether the record is granted at ``level``."""
    in_scope = (F.col("api_version") == F.lit(4)) & (F.col("entity") == F.lit("Contact"))
    return (
        F.when(~in_scope | ~F.col("status").isin(CHECKED, UNKNOWN), F.lit(ABSTAIN))
        .when((F.col("status") == F.lit(CHECKED)) & F.coalesce(granted, F.lit(False)), F.lit(ALLOW))
        .otherwise(F.lit(DENY))
    )


def metadata_decision_expr(holds_view: Column) -> Column:
    """Metadata decision: allow listings to checked principals holding any VIEW grant; never deny."""
    allowed = (
        (F.col("api_version") == F.lit(4))
        & F.col("action").isin(*X.METADATA_ACTIONS)
        & F.col("entity").isin(*X.METADATA_ENTITIES)
        & (F.col("status") == F.lit(CHECKED))
        & F.coalesce(holds_view, F.lit(False))
    )
    return F.when(allowed, F.lit(ALLOW)).otherwise(F.lit(ABSTAIN))


def authorize_records(
    requests: DataFrame, grants: DataFrame, grant_key: str = "record_id"
) -> DataFrame:
    """Adds ``record_decision`` (allow, deny or abstain) for version 4 requests on Contact records.

    ``requests`` carries ``status`` and ``level``.  Checked principals are
    allowed when the record is granted at the required level; checked
    principals without that grant, unknown principals and missing record ids
    are denied; everything else abstains.  Grants are unique per key, so the
    left join never multiplies requests.
    """
    granted = grants.select(
        "principal_id", "level", F.col("contact_id").alias(grant_key), F.lit(True).alias("_granted")
    )
    joined = requests.join(granted, on=["principal_id", "level", grant_key], how="left")
    return joined.withColumn("record_decision", record_decision_expr(F.col("_granted"))).drop("_granted")


def view_holders(grants: DataFrame) -> DataFrame:
    """Principals holding at least one VIEW grant."""
    return grants.filter(F.col("level") == F.lit(X.VIEW)).select("principal_id").distinct()


def authorize_metadata(requests: DataFrame, grants: DataFrame, holders: DataFrame | None = None) -> DataFrame:
    """Adds ``metadata_decision``: allow field and action listings to checked VIEW holders; never deny.

    ``holders`` (distinct ``principal_id``) may be given instead of deriving it
    from ``grants``; a principal's direct grants suffice, since every
    inherited grant needs a direct one.
    """
    holders = (view_holders(grants) if holders is None else holders).withColumn("_holds_view", F.lit(True))
    joined = requests.join(holders, on="principal_id", how="left")
    return joined.withColumn("metadata_decision", metadata_decision_expr(F.col("_holds_view"))).drop("_holds_view")


def authorize(
    requests: DataFrame,
    grants: DataFrame,
    resolved: DataFrame,
    edit_actions: tuple[str, ...] = X.EDIT_ACTIONS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Record and metadata decisions for deduplicated requests."""
    with_status = request_status(requests, resolved)
    leveled = required_level(with_status, edit_actions)
    return authorize_metadata(authorize_records(leveled, grants), grants, holders)


def permitted_rows(rows: DataFrame, grants: DataFrame, level: str, key: str = "contact_id") -> DataFrame:
    """Row-level filter: for each principal, the rows whose ``key`` it is granted at ``level``.

    No grants means no rows.  Returns ``principal_id`` plus the row's columns.
    Unrestricted (bypass) principals are not listed; they see the table as is.
    Contacts granted to very many principals are split by adaptive execution.
    """
    granted = grants.filter(F.col("level") == F.lit(level)).select(
        "principal_id", F.col("contact_id").alias(key)
    )
    return granted.join(rows, on=key)


def permitted_rows_or(
    rows: DataFrame,
    grants: DataFrame,
    principals: DataFrame,
    level: str,
    base: Column,
    key: str = "contact_id",
) -> DataFrame:
    """Widen an existing rule: a row passes when ``base`` holds **or** a grant at ``level`` allows it.

    ``base`` is a condition over ``principal_id`` and the row's columns.  It
    is used as a join condition between ``principals`` and ``rows``, so it
    should contain an equality (such as ``contact_id == principal_id``) for
    Spark to plan an equi-join.  The granted branch keeps only rows where
    ``base`` is not true (false or NULL), so the branches are disjoint and a
    row passing both appears once without a deduplication shuffle.  With no
    grants, ``base`` alone decides.
    """
    ids = principals.select("principal_id")
    by_base = ids.join(rows, on=base, how="inner")
    granted = (
        permitted_rows(rows, grants, level, key)
        .join(ids, on="principal_id", how="left_semi")
        .filter(~F.coalesce(base, F.lit(False)))
    )
    return by_base.unionByName(granted.select(*by_base.columns))


def own_record_or_granted(
    rows: DataFrame, grants: DataFrame, principals: DataFrame, level: str, key: str = "contact_id"
) -> DataFrame:
    """Each principal's own row (``key`` equal to its id) plus every row granted to it at ``level``."""
    return permitted_rows_or(rows, grants, principals, level, F.col(key) == F.col("principal_id"), key)
