"""Reference SQL for the access review jobs (DuckDB, tables as views under their names).

Used only by the tests.  The evaluation date is 2026-06-30.
"""

from accessweave.plans.grant_sql import GRAPH_CTES, TRANSITIVE_CTES
from accessweave.plans.request_sql import REQUEST_CTES
from accessweave.sources import ingest_sql

# Direct and inherited chains with the days on which all their relationships are in force.
GRANT_TIMELINE_SQL = """
WITH rel AS (
  SELECT *, coalesce(start_date, DATE '0001-01-01') AS lo, coalesce(end_date, DATE '9999-12-31') AS hi
  FROM relationships WHERE is_active
),
halves AS (
  SELECT contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code, lo, hi FROM rel
  UNION ALL
  SELECT contact_id_b, contact_id_a, 'b_a', is_permission_b_a, lo, hi FROM rel
),
edges AS (
  SELECT src, dst, direction, 'VIEW' AS level, lo, hi FROM halves WHERE code IN (1, 2)
  UNION SELECT src, dst, direction, 'EDIT', lo, hi FROM halves WHERE code = 1
),
direct AS (
  SELECT src AS principal_id, level, dst AS contact_id, lo, hi FROM edges
  WHERE src IN (SELECT principal_id FROM principals WHERE NOT coalesce(edit_all, false))
),
chains AS (
  SELECT * FROM direct
  UNION
  SELECT d.principal_id, d.level, e.dst, greatest(d.lo, e.lo), least(d.hi, e.hi)
  FROM direct d JOIN edges e ON e.src = d.contact_id AND e.level = d.level
  WHERE e.src IN (SELECT contact_id FROM contacts WHERE contact_type IN ('Organization', 'Household') AND is_deleted = false)
    AND (e.direction = 'b_a' OR e.dst IN (SELECT contact_id FROM contacts))
),
reached AS (
  SELECT *, max(hi) OVER (PARTITION BY principal_id, level, contact_id ORDER BY lo, hi
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM chains WHERE lo <= hi
),
runs AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR date_diff('day', reach, lo) > 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY principal_id, level, contact_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run
  FROM reached
)
SELECT principal_id, level, contact_id, nullif(min(lo), DATE '0001-01-01') AS valid_from,
  nullif(max(hi), DATE '9999-12-31') AS valid_to
FROM runs GROUP BY principal_id, level, contact_id, run
"""

# The same graph without a look at dates or is_active.
_EVER_CTES = """
ever_halves AS (
  SELECT contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code FROM relationships
  UNION ALL
  SELECT contact_id_b, contact_id_a, 'b_a', is_permission_b_a FROM relationships
),
ever_edges AS (
  SELECT src, dst, direction, 'VIEW' AS level FROM ever_halves WHERE code IN (1, 2)
  UNION SELECT src, dst, direction, 'EDIT' FROM ever_halves WHERE code = 1
),
ever AS (
  SELECT src AS principal_id, level, dst AS contact_id FROM ever_edges
  UNION
  SELECT d.src, d.level, e.dst FROM ever_edges d JOIN ever_edges e ON e.src = d.dst AND e.level = d.level
  WHERE e.src IN (SELECT contact_id FROM delegator) AND (e.direction = 'b_a' OR e.dst IN (SELECT contact_id FROM contacts))
)
"""

EXPLAIN_DENIED_REQUESTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {TRANSITIVE_CTES}, {_EVER_CTES}, {REQUEST_CTES}
SELECT q.request_id, q.principal_id, q.record_id, q.level,
  CASE WHEN q.status = 'unknown' THEN 'unknown_user'
       WHEN q.record_id IS NULL THEN 'no_record'
       WHEN q.level = 'EDIT' AND (q.principal_id, 'VIEW', q.record_id) IN (SELECT (principal_id, level, contact_id) FROM effective) THEN 'view_only'
       WHEN (q.principal_id, q.level, q.record_id) IN (SELECT (principal_id, level, contact_id) FROM hops) THEN 'second_degree'
       WHEN (q.principal_id, q.level, q.record_id) IN (SELECT (principal_id, level, contact_id) FROM ever) THEN 'not_in_force'
       ELSE 'no_access' END AS reason
FROM decisions q WHERE q.record_decision = 'deny'
"""

# Every chain with all its relationship ids; a relationship matters to a grant when it is in all of the grant's chains.
RELATIONSHIP_REVOCATION_IMPACT_SQL = f"""
WITH {GRAPH_CTES},
id_edges AS (
  SELECT relationship_id AS id, contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, unnest(CASE is_permission_a_b WHEN 1 THEN ['VIEW', 'EDIT'] WHEN 2 THEN ['VIEW'] END) AS level FROM active
  UNION
  SELECT relationship_id, contact_id_b, contact_id_a, 'b_a', unnest(CASE is_permission_b_a WHEN 1 THEN ['VIEW', 'EDIT'] WHEN 2 THEN ['VIEW'] END) FROM active
),
own AS (SELECT * FROM id_edges WHERE src IN (SELECT principal_id FROM eligible)),
chains AS (
  SELECT src AS principal_id, level, dst AS contact_id, id AS id1, id AS id2 FROM own
  UNION
  SELECT o.src, o.level, e.dst, o.id, e.id FROM own o JOIN id_edges e ON e.src = o.dst AND e.level = o.level
  WHERE e.src IN (SELECT contact_id FROM delegator) AND (e.direction = 'b_a' OR e.dst IN (SELECT contact_id FROM contacts))
),
sizes AS (SELECT principal_id, level, contact_id, count(*) AS n FROM chains GROUP BY ALL),
members AS (
  SELECT principal_id, level, contact_id, id, count(*) AS n
  FROM (SELECT principal_id, level, contact_id, unnest(list_distinct([id1, id2])) AS id FROM chains) GROUP BY ALL
),
lost AS (SELECT m.* FROM members m JOIN sizes s USING (principal_id, level, contact_id, n))
SELECT a.relationship_id, count(l.id) AS n_grants, count(DISTINCT l.principal_id) AS n_principals
FROM (SELECT DISTINCT relationship_id FROM active WHERE is_permission_a_b IN (1, 2) OR is_permission_b_a IN (1, 2)) a
LEFT JOIN lost l ON l.id = a.relationship_id GROUP BY a.relationship_id
"""

_CLEAN_GRAPH = GRAPH_CTES.replace("FROM contacts", "FROM clean_contacts").replace("FROM relationships", "FROM clean_relationships")

PUBLISH_CONTACT_DIRECTORIES_SQL = f"""
WITH RECURSIVE clean_contacts AS ({ingest_sql.INGEST_CONTACTS_SQL}), clean_relationships AS ({ingest_sql.INGEST_RELATIONSHIPS_SQL}),
{_CLEAN_GRAPH}, {TRANSITIVE_CTES}
SELECT h.principal_id, h.contact_id, c.display_name, c.contact_type,
  (h.principal_id, h.contact_id) IN (SELECT (principal_id, contact_id) FROM hops WHERE level = 'EDIT') AS can_edit,
  (SELECT arg_min(email, email_id) FROM contact_emails e
   WHERE e.contact_id = h.contact_id AND is_primary AND NOT on_hold AND email <> '') AS email
FROM hops h JOIN clean_contacts c ON c.contact_id = h.contact_id AND NOT c.is_deleted
WHERE h.level = 'VIEW'
"""
