"""Reference SQL for the data-quality reports (DuckDB, tables as views under their names).

Used only by the tests.
"""

from accessweave.plans.grant_sql import GRAPH_CTES

INVALID_RELATIONSHIP_ROWS_SQL = """
WITH rel AS (SELECT DISTINCT * EXCLUDE (description) FROM relationships),
flags AS (
  SELECT relationship_id, list_sort(list_filter([
    CASE WHEN (is_permission_a_b IS NOT NULL AND is_permission_a_b NOT IN (0, 1, 2))
           OR (is_permission_b_a IS NOT NULL AND is_permission_b_a NOT IN (0, 1, 2)) THEN 'bad_code' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END,
    CASE WHEN modified_date < created_date THEN 'modified_before_created' END,
    CASE WHEN contact_id_a = contact_id_b THEN 'self_link' END,
    CASE WHEN relationship_type_id NOT IN (SELECT relationship_type_id FROM relationship_types)
         THEN 'unknown_type' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM rel
)
SELECT relationship_id, problems FROM flags WHERE len(problems) > 0
"""

DANGLING_RELATIONSHIP_ENDPOINTS_SQL = """
WITH rel AS (SELECT DISTINCT relationship_id, contact_id_a, contact_id_b, is_active FROM relationships)
SELECT relationship_id, contact_id_a, contact_id_b, is_active,
  CASE WHEN a.contact_id IS NULL AND b.contact_id IS NULL THEN 'both'
       WHEN a.contact_id IS NULL THEN 'a' ELSE 'b' END AS missing
FROM rel
LEFT JOIN contacts a ON a.contact_id = rel.contact_id_a
LEFT JOIN contacts b ON b.contact_id = rel.contact_id_b
WHERE a.contact_id IS NULL OR b.contact_id IS NULL
"""

DUPLICATE_RELATIONSHIPS_SQL = f"""
WITH {GRAPH_CTES}
SELECT contact_id_a, contact_id_b, relationship_type_id,
  CAST(count(DISTINCT relationship_id) AS BIGINT) AS n_relationships, min(relationship_id) AS first_relationship_id
FROM active GROUP BY ALL HAVING count(DISTINCT relationship_id) >= 2
"""

RELATIONSHIP_TYPE_MISMATCH_SQL = """
WITH rel AS (SELECT DISTINCT relationship_id, contact_id_a, contact_id_b, relationship_type_id FROM relationships),
checked AS (
  SELECT r.relationship_id, r.relationship_type_id,
    t.contact_type_a IS NOT NULL AND a.contact_id IS NOT NULL AND a.contact_type IS DISTINCT FROM t.contact_type_a
      AS bad_a,
    t.contact_type_b IS NOT NULL AND b.contact_id IS NOT NULL AND b.contact_type IS DISTINCT FROM t.contact_type_b
      AS bad_b
  FROM rel r JOIN relationship_types t ON t.relationship_type_id = r.relationship_type_id
  LEFT JOIN contacts a ON a.contact_id = r.contact_id_a
  LEFT JOIN contacts b ON b.contact_id = r.contact_id_b
)
SELECT relationship_id, relationship_type_id,
  CASE WHEN bad_a AND bad_b THEN 'both' WHEN bad_a THEN 'a' ELSE 'b' END AS side
FROM checked WHERE bad_a OR bad_b
"""

EXPIRING_PERMISSION_RELATIONSHIPS_SQL = f"""
WITH {GRAPH_CTES}
SELECT DISTINCT relationship_id, contact_id_a, contact_id_b, relationship_type_id, end_date,
  CAST(end_date - DATE '2026-06-30' AS INTEGER) AS days_left
FROM active
WHERE end_date > DATE '2026-06-30' AND end_date <= DATE '2026-06-30' + INTERVAL 30 DAY
  AND (is_permission_a_b IN (1, 2) OR is_permission_b_a IN (1, 2))
"""

ACTIVE_RELATIONSHIP_HISTORY_SQL = """
WITH days AS (
  SELECT CAST(last_day(DATE '2025-07-01' + to_months(i)) AS DATE) AS as_of FROM range(12) t(i)
)
SELECT d.as_of, r.relationship_type_id, CAST(count(DISTINCT r.relationship_id) AS BIGINT) AS n_active,
  CAST(count(DISTINCT r.relationship_id) FILTER (WHERE r.is_permission_a_b IN (1, 2) OR r.is_permission_b_a IN (1, 2))
       AS BIGINT) AS n_with_access
FROM days d JOIN relationships r
  ON r.is_active AND (r.start_date IS NULL OR r.start_date <= d.as_of) AND (r.end_date IS NULL OR r.end_date >= d.as_of)
GROUP BY ALL
"""
