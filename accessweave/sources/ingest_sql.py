"""Reference SQL for the ingestion jobs (DuckDB, tables as views under their names).

Used only by the tests.
"""

INGEST_CONTACTS_SQL = """
WITH c AS (
  SELECT contact_id, nullif(contact_type, '') AS contact_type, nullif(display_name, '') AS display_name, is_deleted,
    nullif(external_identifier, '') AS external_identifier, created_date, modified_date
  FROM contacts
)
SELECT * FROM c
WHERE contact_id IS NOT NULL AND contact_id IN (SELECT contact_id FROM contacts GROUP BY contact_id HAVING count(*) = 1)
"""

INGEST_RELATIONSHIPS_SQL = """
WITH r AS (
  SELECT DISTINCT relationship_id, contact_id_a, contact_id_b, relationship_type_id, is_active, start_date, end_date,
    is_permission_a_b, is_permission_b_a, nullif(description, '') AS description, created_date, modified_date
  FROM relationships
)
SELECT * FROM r
WHERE relationship_id IS NOT NULL AND contact_id_a IS NOT NULL AND contact_id_b IS NOT NULL
  AND relationship_type_id IS NOT NULL
  AND relationship_id IN (SELECT relationship_id FROM r GROUP BY relationship_id HAVING count(*) = 1)
"""
