"""Reference SQL for the point-in-time jobs (DuckDB, tables as views under their names).

Used only by the tests.  Unlike the Spark jobs, which use interval-valued
grants, these rebuild the effective grants separately for every date.
"""

from accessweave.plans.request_sql import REQUEST_CTES


def dated_ctes(days_sql: str) -> str:
    """Effective grants per date of ``days_sql`` (a query returning column ``as_of``)."""
    return f"""
days AS ({days_sql}),
active AS (
  SELECT d.as_of, r.* FROM days d JOIN relationships r
    ON r.is_active AND (r.start_date IS NULL OR r.start_date <= d.as_of)
   AND (r.end_date IS NULL OR r.end_date >= d.as_of)
),
halves AS (
  SELECT as_of, contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code FROM active
  UNION ALL
  SELECT as_of, contact_id_b, contact_id_a, 'b_a', is_permission_b_a FROM active
),
edges AS (
  SELECT DISTINCT as_of, src, dst, direction, 'VIEW' AS level FROM halves WHERE code IN (1, 2)
  UNION
  SELECT DISTINCT as_of, src, dst, direction, 'EDIT' FROM halves WHERE code = 1
),
delegator AS (
  SELECT contact_id FROM contacts WHERE contact_type IN ('Organization', 'Household') AND is_deleted = false
),
relay AS (
  SELECT DISTINCT as_of, src, dst, level FROM edges
  WHERE src IN (SELECT contact_id FROM delegator) AND (direction = 'b_a' OR dst IN (SELECT contact_id FROM contacts))
),
eligible AS (SELECT principal_id FROM principals WHERE NOT coalesce(edit_all, false)),
direct AS (
  SELECT DISTINCT e.as_of, e.src AS principal_id, e.level, e.dst AS contact_id
  FROM edges e JOIN eligible p ON p.principal_id = e.src
),
dated AS (
  SELECT as_of, principal_id, level, contact_id FROM direct
  UNION
  SELECT d.as_of, d.principal_id, d.level, r.dst FROM direct d
  JOIN relay r ON r.as_of = d.as_of AND r.src = d.contact_id AND r.level = d.level
)
"""


MONTH_ENDS_2026 = (
    "SELECT CAST(last_day(DATE '2026-01-01' + to_months(i)) AS DATE) AS as_of FROM range(6) t(i)"
)

GRANT_COUNT_HISTORY_SQL = f"""
WITH {dated_ctes(MONTH_ENDS_2026)}
SELECT as_of, principal_id, level, CAST(count(*) AS BIGINT) AS n_contacts FROM dated GROUP BY ALL
"""

GRANT_SNAPSHOT_DIFF_SQL = f"""
WITH {dated_ctes("SELECT DATE '2026-03-31' AS as_of UNION ALL SELECT DATE '2026-06-30'")},
old AS (SELECT principal_id, level, contact_id FROM dated WHERE as_of = DATE '2026-03-31'),
new AS (SELECT principal_id, level, contact_id FROM dated WHERE as_of = DATE '2026-06-30')
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'revoked' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

AUTHORIZE_REQUESTS_POINT_IN_TIME_SQL = f"""
WITH {REQUEST_CTES.split("decisions AS (")[0].rstrip().rstrip(",")},
{dated_ctes("SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS as_of FROM access_requests")}
SELECT s.request_id, s.principal_id, s.status, s.level,
  CASE WHEN s.api_version = 4 AND s.entity = 'Contact' AND s.status IN ('checked', 'unknown') THEN
         CASE WHEN s.status = 'checked' AND EXISTS (
                SELECT 1 FROM dated g
                WHERE g.as_of = CAST(s.ts AT TIME ZONE 'UTC' AS DATE)
                  AND g.principal_id = s.principal_id AND g.level = s.level AND g.contact_id = s.record_id)
              THEN 'allow' ELSE 'deny' END
       ELSE 'abstain' END AS record_decision,
  CASE WHEN s.api_version = 4 AND s.action IN ('getFields', 'getActions') AND s.entity IN ('Contact', 'Email')
            AND s.status = 'checked'
            AND EXISTS (SELECT 1 FROM dated g WHERE g.as_of = CAST(s.ts AT TIME ZONE 'UTC' AS DATE)
                        AND g.principal_id = s.principal_id AND g.level = 'VIEW')
       THEN 'allow' ELSE 'abstain' END AS metadata_decision
FROM req_status s
"""
