"""Reference SQL for the write-merge jobs (DuckDB, tables as views under their names).

Used only by the tests.
"""

from accessweave.plans.grant_sql import GRAPH_CTES, TRANSITIVE_CTES
from accessweave.plans.policy_sql import POLICY_CTES

MERGE_CTES = """
cw AS (
  SELECT w.write_id, w.ts, w.op, w.relationship_id, w.contact_id_a, w.contact_id_b, w.type_key, w.is_active,
    w.start_date, w.end_date, a.is_permission_a_b, a.is_permission_b_a
  FROM relationship_writes w JOIN applied a ON a.write_id = w.write_id
  WHERE w.entity = 'Relationship' AND w.relationship_id IS NOT NULL
),
lw AS (
  SELECT * FROM cw QUALIFY row_number() OVER (PARTITION BY relationship_id ORDER BY ts DESC, write_id DESC) = 1
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(type_key, '_', 1), '[0-9]+')
              AND TRY_CAST(split_part(type_key, '_', 1) AS BIGINT) > 0
         THEN TRY_CAST(split_part(type_key, '_', 1) AS BIGINT) END AS tid
  FROM lw
),
base AS (SELECT DISTINCT * FROM relationships),
merged AS (
  SELECT b.* FROM base b
  WHERE b.relationship_id NOT IN (SELECT relationship_id FROM typed WHERE op = 'delete' OR tid IS NOT NULL)
  UNION ALL
  SELECT t.relationship_id, t.contact_id_a, t.contact_id_b, t.tid AS relationship_type_id, t.is_active,
    t.start_date, t.end_date, t.is_permission_a_b, t.is_permission_b_a, b.description,
    CASE WHEN b.relationship_id IS NULL THEN t.ts ELSE b.created_date END AS created_date,
    t.ts AS modified_date
  FROM typed t LEFT JOIN base b ON b.relationship_id = t.relationship_id
  WHERE t.op <> 'delete' AND t.tid IS NOT NULL
)
"""

MERGE_RELATIONSHIP_WRITES_SQL = f"WITH {POLICY_CTES},\n{MERGE_CTES}\nSELECT * FROM merged"

GRANTS_AFTER_WRITES_SQL = (
    f"WITH {POLICY_CTES},\n{MERGE_CTES},\n"
    + GRAPH_CTES.replace("SELECT * FROM relationships", "SELECT * FROM merged", 1)
    + "\nSELECT principal_id, level, contact_id FROM effective"
)

_TRANSITIVE_SELECT = "SELECT DISTINCT principal_id, level, contact_id FROM hops"

SECOND_DEGREE_CHANGES_AFTER_WRITES_SQL = (
    f"WITH before AS (WITH RECURSIVE {GRAPH_CTES}, {TRANSITIVE_CTES} {_TRANSITIVE_SELECT}),\n"
    + f"after AS (WITH RECURSIVE {POLICY_CTES},\n{MERGE_CTES},\n"
    + GRAPH_CTES.replace("SELECT * FROM relationships", "SELECT * FROM merged", 1)
    + f", {TRANSITIVE_CTES} {_TRANSITIVE_SELECT})\n"
    + "SELECT *, 'added' AS change FROM (FROM after EXCEPT FROM before)\n"
    + "UNION ALL SELECT *, 'revoked' AS change FROM (FROM before EXCEPT FROM after)"
)

AFFECTED_PRINCIPALS_SQL = f"""
WITH RECURSIVE {GRAPH_CTES}, {TRANSITIVE_CTES},
rw AS (SELECT * FROM relationship_writes WHERE entity = 'Relationship'),
touched AS (
  SELECT contact_id_a AS contact_id FROM rw UNION SELECT contact_id_b FROM rw
  UNION SELECT r.contact_id_a FROM relationships r WHERE r.relationship_id IN (SELECT relationship_id FROM rw)
  UNION SELECT r.contact_id_b FROM relationships r WHERE r.relationship_id IN (SELECT relationship_id FROM rw)
)
SELECT principal_id FROM eligible
WHERE principal_id IN (SELECT contact_id FROM touched)
   OR principal_id IN (SELECT h.principal_id FROM hops h WHERE h.contact_id IN (SELECT contact_id FROM touched))
"""

CONCURRENT_WRITES_SQL = """
SELECT relationship_id, ts, CAST(count(*) AS BIGINT) AS n_writes, max(write_id) AS kept_write_id
FROM relationship_writes
WHERE entity = 'Relationship' AND relationship_id IS NOT NULL
GROUP BY relationship_id, ts HAVING count(*) >= 2
"""
