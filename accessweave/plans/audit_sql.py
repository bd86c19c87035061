"""Reference SQL for the audits (DuckDB, tables as views under their names).

Used only by the tests.
"""

from accessweave.plans import grant_sql, policy_sql, request_sql, write_sql

_FIELDS = "contact_id_a, contact_id_b, relationship_type_id, is_active, start_date, end_date, is_permission_a_b, is_permission_b_a"


def version_ctes(name: str, writes: str) -> str:
    """Versions of all relationships, as view ``name``, when only ``writes`` (a query over cw) were made."""
    return f"""
{name}_steps AS (
  SELECT relationship_id, NULL AS ts, {{'s': ROW({_FIELDS})}} AS state FROM base
  UNION ALL
  SELECT w.relationship_id, w.ts, CASE
    WHEN w.op = 'delete' THEN NULL
    WHEN TRY_CAST(regexp_extract(w.type_key, '^([0-9]+)(_.*)?$', 1) AS BIGINT) > 0
      THEN {{'s': ROW(w.contact_id_a, w.contact_id_b, TRY_CAST(regexp_extract(w.type_key, '^([0-9]+)(_.*)?$', 1) AS BIGINT), w.is_active,
        w.start_date, w.end_date, w.is_permission_a_b, w.is_permission_b_a)}}
    WHEN b.relationship_id IS NOT NULL
      THEN {{'s': ROW(b.contact_id_a, b.contact_id_b, b.relationship_type_id, b.is_active, b.start_date, b.end_date, b.is_permission_a_b, b.is_permission_b_a)}}
    END
  FROM ({writes}) w LEFT JOIN base b ON b.relationship_id = w.relationship_id
  QUALIFY row_number() OVER (PARTITION BY w.relationship_id, w.ts ORDER BY w.write_id DESC) = 1
),
{name}_changes AS (
  SELECT * FROM (SELECT *, lag(state) OVER (PARTITION BY relationship_id ORDER BY ts NULLS FIRST) AS before FROM {name}_steps)
  WHERE state IS DISTINCT FROM before
),
{name} AS (
  SELECT relationship_id, ts AS stored_from, stored_to, state.s[1] AS contact_id_a, state.s[2] AS contact_id_b, state.s[3] AS relationship_type_id,
    state.s[4] AS is_active, state.s[5] AS start_date, state.s[6] AS end_date, state.s[7] AS is_permission_a_b, state.s[8] AS is_permission_b_a
  FROM (SELECT *, lead(ts) OVER (PARTITION BY relationship_id ORDER BY ts NULLS FIRST) AS stored_to FROM {name}_changes)
  WHERE state IS NOT NULL
)"""


def decision_ctes(name: str, versions: str) -> str:
    """Each request's decisions, as view ``name``, by the ``versions`` stored and in force when it was made."""
    return f"""
{name}_edges AS (
  SELECT *, unnest(CASE code WHEN 1 THEN ['VIEW', 'EDIT'] WHEN 2 THEN ['VIEW'] END) AS level FROM (
    SELECT contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code, stored_from, stored_to, start_date, end_date
    FROM {versions} WHERE is_active
    UNION ALL
    SELECT contact_id_b, contact_id_a, 'b_a', is_permission_b_a, stored_from, stored_to, start_date, end_date FROM {versions} WHERE is_active
  )
),
{name}_own AS (
  SELECT q.request_id, q.record_id, q.level AS needed, e.level, e.dst, q.ts FROM req_status q JOIN {name}_edges e ON e.src = q.principal_id
  WHERE coalesce(e.stored_from <= q.ts, true) AND coalesce(e.stored_to > q.ts, true)
    AND coalesce(e.start_date <= CAST(q.ts AT TIME ZONE 'UTC' AS DATE), true) AND coalesce(e.end_date >= CAST(q.ts AT TIME ZONE 'UTC' AS DATE), true)
),
{name}_granted AS (
  SELECT request_id FROM {name}_own WHERE dst = record_id AND level = needed
  UNION
  SELECT o.request_id FROM {name}_own o JOIN {name}_edges e ON e.src = o.dst AND e.dst = o.record_id AND e.level = o.level
  WHERE o.level = o.needed
    AND coalesce(e.stored_from <= o.ts, true) AND coalesce(e.stored_to > o.ts, true)
    AND coalesce(e.start_date <= CAST(o.ts AT TIME ZONE 'UTC' AS DATE), true) AND coalesce(e.end_date >= CAST(o.ts AT TIME ZONE 'UTC' AS DATE), true)
    AND e.src IN (SELECT contact_id FROM contacts WHERE contact_type IN ('Organization', 'Household') AND is_deleted = false)
    AND (e.direction = 'b_a' OR e.dst IN (SELECT contact_id FROM contacts))
),
{name} AS (
  SELECT request_id, principal_id, status, level,
    CASE WHEN api_version <> 4 OR entity <> 'Contact' OR status NOT IN ('checked', 'unknown') THEN 'abstain'
         WHEN status = 'checked' AND request_id IN (SELECT request_id FROM {name}_granted) THEN 'allow' ELSE 'deny' END AS record_decision,
    CASE WHEN api_version = 4 AND action IN ('getFields', 'getActions') AND entity IN ('Contact', 'Email') AND status = 'checked'
              AND request_id IN (SELECT request_id FROM {name}_own WHERE level = 'VIEW') THEN 'allow' ELSE 'abstain' END AS metadata_decision,
    ts, record_id
  FROM req_status
)"""


_REQUESTS = request_sql.REQUEST_CTES.split("decisions AS (")[0].rstrip().rstrip(",")
_WRITES = f"WITH {policy_sql.POLICY_CTES},\n{write_sql.MERGE_CTES}"

RELATIONSHIP_VERSIONS_SQL = f"{_WRITES},\n{version_ctes('versions', 'SELECT * FROM cw')}\nSELECT * FROM versions"

LIVE_DECISIONS = f"""
{_WRITES},
{version_ctes('versions', 'SELECT * FROM cw')},
{_REQUESTS},
{decision_ctes('live', 'versions')}
SELECT request_id, principal_id, status, level, record_decision, metadata_decision FROM live
"""

_FAULTY = "ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'"

UNDO_FAULTY_WRITES_SQL = f"""
{_WRITES},
{version_ctes('versions', 'SELECT * FROM cw')},
{version_ctes('repaired', f'SELECT * FROM cw WHERE NOT ({_FAULTY})')},
{_REQUESTS},
{decision_ctes('made', 'versions')},
{decision_ctes('due', 'repaired')}
SELECT m.request_id, m.ts, m.principal_id, m.record_id, m.level, m.record_decision
FROM made m JOIN due d USING (request_id) WHERE m.record_decision <> d.record_decision
"""

LEAST_PRIVILEGE_FLAGS_SQL = f"""
WITH {grant_sql.GRAPH_CTES},
{request_sql.REQUEST_CTES},
flags AS (
  SELECT DISTINCT relationship_id AS id, contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code FROM active
  UNION
  SELECT relationship_id, contact_id_b, contact_id_a, 'b_a', is_permission_b_a FROM active
),
steps AS (SELECT *, unnest(CASE code WHEN 1 THEN ['VIEW', 'EDIT'] WHEN 2 THEN ['VIEW'] END) AS level FROM flags),
served AS (SELECT request_id, principal_id, level, record_id FROM decisions WHERE record_decision = 'allow'),
chains AS (
  SELECT q.request_id, q.level, o.id AS id1, o.direction AS d1, r.id AS id2, r.direction AS d2
  FROM served q JOIN steps o ON o.src = q.principal_id AND o.level = q.level
  JOIN steps r ON r.src = o.dst AND r.dst = q.record_id AND r.level = q.level
  WHERE r.src IN (SELECT contact_id FROM delegator) AND (r.direction = 'b_a' OR r.dst IN (SELECT contact_id FROM contacts))
),
uses AS (
  SELECT q.request_id, q.level, o.id, o.direction FROM served q
  JOIN steps o ON o.src = q.principal_id AND o.level = q.level AND o.dst = q.record_id
  UNION SELECT request_id, level, id1, d1 FROM chains
  UNION SELECT request_id, level, id2, d2 FROM chains
)
SELECT f.id AS relationship_id, f.direction, f.code AS stored_flag,
  CASE WHEN bool_or(u.level = 'EDIT') THEN 1 WHEN count(u.request_id) > 0 THEN 2 ELSE 0 END AS proposed_flag,
  count(DISTINCT u.request_id) AS n_requests
FROM flags f LEFT JOIN uses u ON u.id = f.id AND u.direction = f.direction
WHERE f.code IN (1, 2) GROUP BY ALL
"""
