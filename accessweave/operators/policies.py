"""Per-relationship-type permission policies.

A policy gives, per direction (``a_b``, ``b_a``), a permission value and a
mode: 0 Default (fill an unset flag when a relationship is created) or
1 Override (force the flag).  A NULL mode is Default.  Three jobs apply
policies and each follows its own rule, so they share no expression:

* :func:`apply_write_policies` - flags of relationship writes as they are saved;
* :func:`backfill_policies` - all stored relationships of Override types;
* :func:`preview_policies` - what a form would show for a chosen type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessweave.functions import expressions as X

# Names of the four policy settings inside their custom-field group.
POLICY_SETTINGS = ("permission_a_b", "permission_a_b_mode", "permission_b_a", "permission_b_a_mode")
POLICY_GROUP = "relationship_access_policy"
DIRECTIONS = ("a_b", "b_a")
OPPOSITE = {"a_b": "b_a", "b_a": "a_b"}


def _parse_int(text: Column) -> Column:
    """Optional minus sign and digits after trimming white space, else NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^-?[0-9]+$"), trimmed.try_cast("int"))


def pivot_policies(type_attributes: DataFrame, policy_fields: DataFrame, group: str = POLICY_GROUP) -> DataFrame:
    """One policy row per relationship type from raw ``custom_<field_id>`` attributes.

    Only fields of ``group`` named like a policy setting count; a type with a
    setting twice keeps the larger value.  Values that are not integers read
    as NULL.
    """
    fields = policy_fields.filter(
        (F.col("field_group") == F.lit(group)) & F.col("field_name").isin(*POLICY_SETTINGS)
    ).select(F.concat(F.lit("custom_"), F.col("field_id").cast("string")).alias("field_key"), "field_name")
    counted = type_attributes.join(fields, on="field_key", how="inner").select(
        "relationship_type_id", "field_name", _parse_int(F.col("field_value")).alias("value")
    )
    pivoted = counted.groupBy("relationship_type_id").pivot("field_name", list(POLICY_SETTINGS)).agg(F.max("value"))
    return pivoted.select("relationship_type_id", *[F.col(s).cast("int").alias(s) for s in POLICY_SETTINGS])


def lookup_policies(rows: DataFrame, type_policies: DataFrame, key: str = "type_key") -> DataFrame:
    """Attach the four settings of the type named by ``key``'s text before its first '_'.

    Ids compare as decimal text, so '05' or ' 5' match nothing; an unknown or
    missing key gives NULLs.  A missing ``key`` column raises.
    """
    prefix = X.type_key_prefix(rows[key])
    policies = type_policies.select(
        F.col("relationship_type_id").cast("string").alias("_type_text"),
        *[F.col(s) for s in POLICY_SETTINGS],
        F.lit(True).alias("_has_policy"),
    )
    # Policies are one row per type, so this left join never multiplies rows.
    keyed = rows.withColumn("_type_text", prefix)
    return keyed.join(policies, on="_type_text", how="left").drop("_type_text")


def _override(mode: Column) -> Column:
    return F.coalesce(mode, F.lit(0)) != F.lit(0)


def policy_versions(type_attributes: DataFrame, changes: DataFrame, policy_fields: DataFrame) -> DataFrame:
    """Policy rows with the time from which (``valid_from``) and until which (``valid_to``, exclusive) each holds.

    ``type_attributes`` holds the settings before the first change; NULL ends
    are open.  Of several changes to one setting the latest counts, ties to the
    largest ``change_id``.  Grows with the edits to a type, never with writes.
    """
    first = type_attributes.select(
        "relationship_type_id", "field_key", "field_value", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("change_id")
    )
    settings = first.unionByName(changes.select(*first.columns))
    starts = settings.select("relationship_type_id", F.col("ts").alias("valid_from")).distinct()
    following = F.lead("valid_from").over(Window.partitionBy("relationship_type_id").orderBy(F.col("valid_from").asc_nulls_first()))
    versions = starts.withColumn("valid_to", following)
    in_place = settings.join(versions, on="relationship_type_id").filter(F.col("ts").isNull() | (F.col("ts") <= F.col("valid_from")))
    period = ["relationship_type_id", "valid_from", "valid_to"]
    current = in_place.groupBy(*period, "field_key").agg(F.max_by("field_value", F.struct("ts", "change_id")).alias("field_value"))
    # Each version is pivoted like a type of its own.
    as_type = current.withColumn("relationship_type_id", F.struct(*period))
    return pivot_policies(as_type, policy_fields).select("relationship_type_id.*", *POLICY_SETTINGS)


def apply_policies_in_force(writes: DataFrame, versions: DataFrame) -> DataFrame:
    """:func:`apply_write_policies` with the policies of each write's own ``ts``; see :func:`policy_versions`."""
    periods = versions.select(
        F.col("relationship_type_id").cast("string").alias("_type_text"), "valid_from", "valid_to", *POLICY_SETTINGS, F.lit(True).alias("_has_policy")
    )
    in_force = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ts"))) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    same_type = X.type_key_prefix(F.col("type_key")) == F.col("_type_text")
    return _corrected(writes.join(periods, on=same_type & in_force, how="left").drop("_type_text", "valid_from", "valid_to"))


def apply_write_policies(writes: DataFrame, type_policies: DataFrame, key: str = "type_key") -> DataFrame:
    """Flags of pending relationship writes after their type's policy.

    A write is eligible when its entity is exactly ``Relationship``, it is not
    a delete and its type has a policy (the key's suffix is ignored).  Per
    direction, Override with a value forces the flag; otherwise a value fills
    a NULL flag on create (a stored 0 is kept).  Adds ``changed``.
    """
    return _corrected(lookup_policies(writes, type_policies, key))


def _corrected(looked: DataFrame) -> DataFrame:
    eligible = (
        (F.col("entity") == F.lit("Relationship"))
        & (F.col("op") != F.lit("delete"))
        & F.col("_has_policy").isNotNull()
    )
    out = looked
    changed = F.lit(False)
    for d in DIRECTIONS:
        flag = F.col(f"is_permission_{d}")
        value = F.col(f"permission_{d}")
        mode = F.col(f"permission_{d}_mode")
        new = (
            F.when(eligible & _override(mode) & value.isNotNull(), value)
            .when(eligible & value.isNotNull() & (F.col("op") == F.lit("create")) & flag.isNull(), value)
            .otherwise(flag)
        )
        out = out.withColumn(f"_new_{d}", new)
        changed = changed | X.differs(F.col(f"_new_{d}"), flag)
    out = out.withColumn("changed", changed)
    for d in DIRECTIONS:
        out = out.withColumn(f"is_permission_{d}", F.col(f"_new_{d}")).drop(f"_new_{d}")
    return out.drop("_has_policy", *POLICY_SETTINGS)


def enforced_policies(type_policies: DataFrame) -> DataFrame:
    """Policies where either direction is Override."""
    return type_policies.filter(_override(F.col("permission_a_b_mode")) | _override(F.col("permission_b_a_mode")))


def backfill_policies(relationships: DataFrame, type_policies: DataFrame) -> DataFrame:
    """Stored relationships with the flags of Override types forced to the policy values.

    When either direction of a type is Override, **both** flags take the
    policy values, NULL included, on every row of that type, active or not.
    Other rows keep their flags.  Adds ``changed``; running it again on its
    output changes nothing.
    """
    enforced = enforced_policies(type_policies).select(
        "relationship_type_id",
        F.col("permission_a_b").alias("_forced_a_b"),
        F.col("permission_b_a").alias("_forced_b_a"),
        F.lit(True).alias("_enforced"),
    )
    joined = relationships.join(enforced, on="relationship_type_id", how="left")
    matched = F.col("_enforced").isNotNull()
    changed = F.lit(False)
    for d in DIRECTIONS:
        joined = joined.withColumn(
            f"_new_{d}", F.when(matched, F.col(f"_forced_{d}")).otherwise(F.col(f"is_permission_{d}"))
        )
        changed = changed | X.differs(F.col(f"_new_{d}"), F.col(f"is_permission_{d}"))
    joined = joined.withColumn("changed", changed)
    for d in DIRECTIONS:
        joined = joined.withColumn(f"is_permission_{d}", F.col(f"_new_{d}"))
    return joined.select(*relationships.columns, "changed")


def preview_policies(drafts: DataFrame, type_policies: DataFrame, key: str = "type_key") -> DataFrame:
    """Flags a form would show after choosing a type, which flags it locks, and whether any changed.

    For direction ``d`` the value used is ``permission_d`` when the key ends in
    ``a_b``, else the opposite direction's value; modes are never swapped.
    The flag takes the value when it is set and the mode is Override or the
    relationship is new.  ``locked_d`` is true exactly for Override.
    """
    looked = lookup_policies(drafts, type_policies, key)
    has_policy = F.col("_has_policy").isNotNull()
    forward = F.col(key).endswith("a_b")
    out = looked
    changed = F.lit(False)
    for d in DIRECTIONS:
        flag = F.col(f"is_permission_{d}")
        value = F.when(forward, F.col(f"permission_{d}")).otherwise(F.col(f"permission_{OPPOSITE[d]}"))
        mode = F.col(f"permission_{d}_mode")
        takes = has_policy & value.isNotNull() & (_override(mode) | F.coalesce(F.col("is_new"), F.lit(False)))
        out = out.withColumn(f"_new_{d}", F.when(takes, value).otherwise(flag))
        out = out.withColumn(f"locked_{d}", has_policy & _override(mode))
        changed = changed | X.differs(F.col(f"_new_{d}"), flag)
    out = out.withColumn("changed", changed)
    for d in DIRECTIONS:
        out = out.withColumn(f"is_permission_{d}", F.col(f"_new_{d}")).drop(f"_new_{d}")
    return out.drop("_has_policy", *POLICY_SETTINGS)
