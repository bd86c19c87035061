"""Reference SQL for the policy jobs (DuckDB, tables as views under their names).

Used only by the tests.  Policies come from ``POLICY_CTES``: raw attributes
of the access-policy field group, parsed to integers and pivoted per type.
"""

from accessweave.plans.grant_sql import GRAPH_CTES, graph_ctes_over

POLICY_CTES = """
policy_field AS (
  SELECT 'custom_' || CAST(field_id AS VARCHAR) AS field_key, field_name FROM policy_fields
  WHERE field_group = 'relationship_access_policy'
    AND field_name IN ('permission_a_b', 'permission_a_b_mode', 'permission_b_a', 'permission_b_a_mode')
),
policy_value AS (
  SELECT a.relationship_type_id, f.field_name,
    CASE WHEN regexp_full_match(regexp_replace(a.field_value, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(a.field_value, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS value
  FROM type_attributes a JOIN policy_field f ON f.field_key = a.field_key
),
policy AS (
  SELECT relationship_type_id,
    CAST(max(value) FILTER (WHERE field_name = 'permission_a_b') AS INTEGER) AS permission_a_b,
    CAST(max(value) FILTER (WHERE field_name = 'permission_a_b_mode') AS INTEGER) AS permission_a_b_mode,
    CAST(max(value) FILTER (WHERE field_name = 'permission_b_a') AS INTEGER) AS permission_b_a,
    CAST(max(value) FILTER (WHERE field_name = 'permission_b_a_mode') AS INTEGER) AS permission_b_a_mode
  FROM policy_value GROUP BY relationship_type_id
),
enforced AS (
  SELECT * FROM policy WHERE coalesce(permission_a_b_mode, 0) <> 0 OR coalesce(permission_b_a_mode, 0) <> 0
),
applied AS (
  SELECT w.write_id, w.entity, w.op, w.type_key, w.is_permission_a_b AS in_a_b, w.is_permission_b_a AS in_b_a,
    p.relationship_type_id AS policy_type_id,
    CASE WHEN w.entity = 'Relationship' AND w.op <> 'delete' AND p.relationship_type_id IS NOT NULL
              AND p.permission_a_b IS NOT NULL
              AND (coalesce(p.permission_a_b_mode, 0) <> 0 OR (w.op = 'create' AND w.is_permission_a_b IS NULL))
         THEN p.permission_a_b ELSE w.is_permission_a_b END AS is_permission_a_b,
    CASE WHEN w.entity = 'Relationship' AND w.op <> 'delete' AND p.relationship_type_id IS NOT NULL
              AND p.permission_b_a IS NOT NULL
              AND (coalesce(p.permission_b_a_mode, 0) <> 0 OR (w.op = 'create' AND w.is_permission_b_a IS NULL))
         THEN p.permission_b_a ELSE w.is_permission_b_a END AS is_permission_b_a
  FROM relationship_writes w
  LEFT JOIN policy p ON CAST(p.relationship_type_id AS VARCHAR) = split_part(w.type_key, '_', 1)
),
backfilled AS (
  SELECT r.relationship_id, r.contact_id_a, r.contact_id_b, r.relationship_type_id, r.is_active, r.start_date,
    r.end_date,
    CASE WHEN e.relationship_type_id IS NOT NULL THEN e.permission_a_b ELSE r.is_permission_a_b END
      AS is_permission_a_b,
    CASE WHEN e.relationship_type_id IS NOT NULL THEN e.permission_b_a ELSE r.is_permission_b_a END
      AS is_permission_b_a,
    e.relationship_type_id IS NOT NULL
      AND (r.is_permission_a_b IS DISTINCT FROM e.permission_a_b OR r.is_permission_b_a IS DISTINCT FROM e.permission_b_a)
      AS changed
  FROM relationships r LEFT JOIN enforced e ON e.relationship_type_id = r.relationship_type_id
)
"""


def with_policies(body: str) -> str:
    return f"WITH {POLICY_CTES}\n{body}"


REFRESH_TYPE_POLICIES_SQL = with_policies("SELECT * FROM policy")

LOOKUP_POLICIES_SQL = with_policies(
    """
SELECT d.draft_id, d.type_key, p.permission_a_b, p.permission_a_b_mode, p.permission_b_a, p.permission_b_a_mode
FROM form_drafts d
LEFT JOIN policy p ON CAST(p.relationship_type_id AS VARCHAR) = split_part(d.type_key, '_', 1)
"""
)

APPLY_WRITE_POLICIES_SQL = with_policies(
    """
SELECT write_id, entity, op, type_key, is_permission_a_b, is_permission_b_a,
  (is_permission_a_b IS DISTINCT FROM in_a_b OR is_permission_b_a IS DISTINCT FROM in_b_a) AS changed
FROM applied
"""
)

BACKFILL_ENFORCED_PERMISSIONS_SQL = with_policies("SELECT * FROM backfilled")

PREVIEW_DRAFT_POLICIES_SQL = with_policies(
    """
SELECT draft_id, type_key,
  CASE WHEN has_policy AND v_a_b IS NOT NULL AND (coalesce(permission_a_b_mode, 0) <> 0 OR is_new)
       THEN v_a_b ELSE is_permission_a_b END AS is_permission_a_b,
  CASE WHEN has_policy AND v_b_a IS NOT NULL AND (coalesce(permission_b_a_mode, 0) <> 0 OR is_new)
       THEN v_b_a ELSE is_permission_b_a END AS is_permission_b_a,
  has_policy AND coalesce(permission_a_b_mode, 0) <> 0 AS locked_a_b,
  has_policy AND coalesce(permission_b_a_mode, 0) <> 0 AS locked_b_a,
  (CASE WHEN has_policy AND v_a_b IS NOT NULL AND (coalesce(permission_a_b_mode, 0) <> 0 OR is_new)
        THEN v_a_b ELSE is_permission_a_b END) IS DISTINCT FROM is_permission_a_b
  OR (CASE WHEN has_policy AND v_b_a IS NOT NULL AND (coalesce(permission_b_a_mode, 0) <> 0 OR is_new)
           THEN v_b_a ELSE is_permission_b_a END) IS DISTINCT FROM is_permission_b_a AS changed
FROM (
  SELECT d.*, p.relationship_type_id IS NOT NULL AS has_policy, p.permission_a_b_mode, p.permission_b_a_mode,
    CASE WHEN coalesce(ends_with(d.type_key, 'a_b'), false) THEN p.permission_a_b ELSE p.permission_b_a END AS v_a_b,
    CASE WHEN coalesce(ends_with(d.type_key, 'a_b'), false) THEN p.permission_b_a ELSE p.permission_a_b END AS v_b_a
  FROM form_drafts d
  LEFT JOIN policy p ON CAST(p.relationship_type_id AS VARCHAR) = split_part(d.type_key, '_', 1)
)
"""
)

POLICY_CONFORMANCE_SQL = with_policies(
    """
SELECT e.relationship_type_id,
  CAST(count(DISTINCT b.relationship_id) AS BIGINT) AS n_relationships,
  CAST(count(DISTINCT b.relationship_id) FILTER (WHERE b.changed) AS BIGINT) AS n_nonconforming
FROM enforced e LEFT JOIN backfilled b ON b.relationship_type_id = e.relationship_type_id
GROUP BY e.relationship_type_id
"""
)

TYPE_POLICY_REPORT_SQL = with_policies(
    """
SELECT t.relationship_type_id, t.label_a_b, t.is_active,
  p.permission_a_b, p.permission_a_b_mode, p.permission_b_a, p.permission_b_a_mode,
  coalesce(p.permission_a_b_mode, 0) <> 0 OR coalesce(p.permission_b_a_mode, 0) <> 0 AS enforced,
  CAST((SELECT count(DISTINCT r.relationship_id) FROM relationships r
        WHERE r.relationship_type_id = t.relationship_type_id AND r.is_active
          AND (r.start_date IS NULL OR r.start_date <= DATE '2026-06-30')
          AND (r.end_date IS NULL OR r.end_date >= DATE '2026-06-30')) AS BIGINT) AS n_active
FROM relationship_types t LEFT JOIN policy p ON p.relationship_type_id = t.relationship_type_id
"""
)

WRITE_POLICY_CHANGE_SUMMARY_SQL = with_policies(
    """
SELECT policy_type_id AS relationship_type_id, direction, CAST(count(*) AS BIGINT) AS n_changed,
  CAST(count(*) FILTER (WHERE submitted IS NOT NULL) AS BIGINT) AS n_overridden
FROM (
  SELECT policy_type_id, 'a_b' AS direction, in_a_b AS submitted, is_permission_a_b IS DISTINCT FROM in_a_b AS changed
  FROM applied
  UNION ALL
  SELECT policy_type_id, 'b_a', in_b_a, is_permission_b_a IS DISTINCT FROM in_b_a FROM applied
)
WHERE changed AND policy_type_id IS NOT NULL
GROUP BY ALL
"""
)

PERMISSION_FLAG_PROFILE_SQL = """
WITH rel AS (SELECT DISTINCT relationship_id, relationship_type_id, is_permission_a_b, is_permission_b_a
             FROM relationships)
SELECT relationship_type_id, direction, code, CAST(count(DISTINCT relationship_id) AS BIGINT) AS n_relationships
FROM (
  SELECT relationship_id, relationship_type_id, 'a_b' AS direction, is_permission_a_b AS code FROM rel
  UNION ALL
  SELECT relationship_id, relationship_type_id, 'b_a', is_permission_b_a FROM rel
)
GROUP BY ALL
"""

RECOMMEND_TYPE_DEFAULTS_SQL = f"""
WITH {GRAPH_CTES},
rel AS (SELECT DISTINCT relationship_id, relationship_type_id, is_permission_a_b, is_permission_b_a FROM active),
flags AS (
  SELECT relationship_type_id, 'a_b' AS direction, is_permission_a_b AS code FROM rel
  UNION ALL
  SELECT relationship_type_id, 'b_a', is_permission_b_a FROM rel
),
counts AS (
  SELECT relationship_type_id, direction, code, count(*) AS n FROM flags WHERE code IN (0, 1, 2) GROUP BY ALL
)
SELECT relationship_type_id, direction, CAST(code AS INTEGER) AS code, CAST(n_rows AS BIGINT) AS n_rows,
  CAST(n AS DOUBLE) / n_rows AS share
FROM (
  SELECT *, sum(n) OVER (PARTITION BY relationship_type_id, direction) AS n_rows,
    row_number() OVER (PARTITION BY relationship_type_id, direction ORDER BY n DESC, code) AS rk
  FROM counts
)
WHERE rk = 1
"""

BACKFILL_ACCESS_IMPACT_SQL = f"""
WITH {POLICY_CTES},
{graph_ctes_over("relationships", "_before")},
{graph_ctes_over("backfilled", "_after")}
SELECT *, 'added' AS change FROM (SELECT * FROM effective_after EXCEPT SELECT * FROM effective_before)
UNION ALL
SELECT *, 'revoked' AS change FROM (SELECT * FROM effective_before EXCEPT SELECT * FROM effective_after)
"""
