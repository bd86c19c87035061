"""Column expressions shared by the access jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access levels, and the permission codes stored on relationships:
# 0 none, 1 edit (which includes view), 2 view only.
VIEW = "VIEW"
EDIT = "EDIT"
LEVELS = (VIEW, EDIT)
CODE_EDIT = 1
CODE_VIEW = 2

# Contact types that pass access on to the contacts they are related to.
DELEGATOR_TYPES = ("Organization", "Household")

# API actions that need EDIT access; every other action, delete included,
# needs only VIEW.
EDIT_ACTIONS = ("create", "update", "save")

# Metadata actions and the entities whose metadata relationship grants open.
METADATA_ACTIONS = ("getFields", "getActions")
METADATA_ENTITIES = ("Contact", "Email")

MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str) -> Column:
    text = value if isinstance(value, str) else value.isoformat()
    return F.lit(text).cast("date")


def active_on(as_of: dt.date | str, prefix: str = "") -> Column:
    """Relationship row is active and its dates contain ``as_of``, both ends inclusive."""
    day = as_date(as_of)
    start = F.col(f"{prefix}start_date")
    end = F.col(f"{prefix}end_date")
    return (
        F.col(f"{prefix}is_active")
        & (start.isNull() | (start <= day))
        & (end.isNull() | (end >= day))
    )


def code_levels(code: Column) -> Column:
    """Access levels a permission code carries, as an array."""
    return (
        F.when(code == F.lit(CODE_EDIT), F.array(F.lit(VIEW), F.lit(EDIT)))
        .when(code == F.lit(CODE_VIEW), F.array(F.lit(VIEW)))
        .otherwise(F.array().cast("array<string>"))
    )


def carries_access(code: Column) -> Column:
    return code.isin(CODE_EDIT, CODE_VIEW)


def is_delegator(contact_type: Column, is_deleted: Column) -> Column:
    """Exact, case-sensitive type match; a NULL deletion flag does not qualify."""
    return contact_type.isin(*DELEGATOR_TYPES) & (is_deleted == F.lit(False))


def not_true(flag: Column) -> Column:
    """NULL counts as false."""
    return ~F.coalesce(flag, F.lit(False))


def type_key_prefix(type_key: Column) -> Column:
    """Text of a type key before its first '_' (the whole key if there is none)."""
    return F.substring_index(type_key, "_", 1)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def required_level(action: Column, edit_actions: tuple[str, ...] = EDIT_ACTIONS) -> Column:
    return F.when(action.isin(*edit_actions), F.lit(EDIT)).otherwise(F.lit(VIEW))


def differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality."""
    return ~a.eqNullSafe(b)
