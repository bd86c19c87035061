"""Declared schemas of the tables the access jobs read.

Every reader casts to these types once, at the source, so later jobs never
infer a type from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONTACTS = _schema(
    ("contact_id", LONG),
    ("contact_type", STR),
    ("display_name", STR),
    ("is_deleted", BOOL),
    ("external_identifier", STR),
    ("created_date", TS),
    ("modified_date", TS),
)

RELATIONSHIPS = _schema(
    ("relationship_id", LONG),
    ("contact_id_a", LONG),
    ("contact_id_b", LONG),
    ("relationship_type_id", LONG),
    ("is_active", BOOL),
    ("start_date", DATE),
    ("end_date", DATE),
    ("is_permission_a_b", INT),
    ("is_permission_b_a", INT),
    ("description", STR),
    ("created_date", TS),
    ("modified_date", TS),
)

RELATIONSHIP_TYPES = _schema(
    ("relationship_type_id", LONG),
    ("name_a_b", STR),
    ("name_b_a", STR),
    ("label_a_b", STR),
    ("label_b_a", STR),
    ("description", STR),
    ("contact_type_a", STR),
    ("contact_type_b", STR),
    ("is_reserved", BOOL),
    ("is_active", BOOL),
)

TYPE_ATTRIBUTE_CHANGES = _schema(
    ("change_id", LONG),
    ("ts", TS),
    ("relationship_type_id", LONG),
    ("field_key", STR),
    ("field_value", STR),
)

TYPE_ATTRIBUTES = _schema(
    ("relationship_type_id", LONG),
    ("field_key", STR),
    ("field_value", STR),
)

POLICY_FIELDS = _schema(
    ("field_id", INT),
    ("field_group", STR),
    ("field_name", STR),
    ("label", STR),
    ("is_active", BOOL),
)

PRINCIPALS = _schema(
    ("principal_id", LONG),
    ("username", STR),
    ("edit_all", BOOL),
    ("roles", T.ArrayType(STR, True)),
    ("last_login", TS),
)

ACCESS_REQUESTS = _schema(
    ("request_id", LONG),
    ("ts", TS),
    ("received_ts", TS),
    ("principal_id", LONG),
    ("api_version", INT),
    ("entity", STR),
    ("action", STR),
    ("record_id", LONG),
)

RELATIONSHIP_WRITES = _schema(
    ("write_id", LONG),
    ("ts", TS),
    ("entity", STR),
    ("op", STR),
    ("relationship_id", LONG),
    ("contact_id_a", LONG),
    ("contact_id_b", LONG),
    ("type_key", STR),
    ("is_active", BOOL),
    ("start_date", DATE),
    ("end_date", DATE),
    ("is_permission_a_b", INT),
    ("is_permission_b_a", INT),
)

FORM_DRAFTS = _schema(
    ("draft_id", LONG),
    ("relationship_id", LONG),
    ("editor_id", LONG),
    ("is_new", BOOL),
    ("type_key", STR),
    ("is_permission_a_b", INT),
    ("is_permission_b_a", INT),
    ("opened_at", TS),
)

CONTACT_EMAILS = _schema(
    ("email_id", LONG),
    ("contact_id", LONG),
    ("email", STR),
    ("location_type", STR),
    ("is_primary", BOOL),
    ("on_hold", BOOL),
)

# Grants are the one table every enforcement job shares.
GRANTS = _schema(("principal_id", LONG), ("level", STR), ("contact_id", LONG))

TYPE_POLICIES = _schema(
    ("relationship_type_id", LONG),
    ("permission_a_b", INT),
    ("permission_a_b_mode", INT),
    ("permission_b_a", INT),
    ("permission_b_a_mode", INT),
)

TABLES: dict[str, T.StructType] = {
    "contacts": CONTACTS,
    "relationships": RELATIONSHIPS,
    "relationship_types": RELATIONSHIP_TYPES,
    "type_attributes": TYPE_ATTRIBUTES,
    "type_attribute_changes": TYPE_ATTRIBUTE_CHANGES,
    "policy_fields": POLICY_FIELDS,
    "principals": PRINCIPALS,
    "access_requests": ACCESS_REQUESTS,
    "relationship_writes": RELATIONSHIP_WRITES,
    "form_drafts": FORM_DRAFTS,
    "contact_emails": CONTACT_EMAILS,
}

# Relationship columns the graph jobs need; the rest is carried only by
# ingestion and merge jobs.
GRAPH_RELATIONSHIP_COLUMNS = [
    "relationship_id",
    "contact_id_a",
    "contact_id_b",
    "relationship_type_id",
    "is_active",
    "start_date",
    "end_date",
    "is_permission_a_b",
    "is_permission_b_a",
]
