"""Reference SQL for the request jobs (DuckDB, tables as views under their names).

Used only by the tests, to compare the Spark jobs with a direct statement of
what they return.  Grants are the effective grants of 2026-06-30.
"""

from accessweave.plans.grant_sql import GRAPH_CTES

REQUEST_CTES = """
req AS (
  SELECT * FROM access_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_ts) = 1
),
req_status AS (
  SELECT r.*,
    CASE WHEN r.principal_id IS NULL OR r.principal_id = 0 THEN 'anonymous'
         WHEN p.edit_all THEN 'bypass'
         WHEN p.principal_id IS NULL OR c.contact_id IS NULL THEN 'unknown'
         ELSE 'checked' END AS status,
    CASE WHEN r.action IN ('create', 'update', 'save') THEN 'EDIT' ELSE 'VIEW' END AS level
  FROM req r
  LEFT JOIN principals p ON p.principal_id = r.principal_id
  LEFT JOIN contacts c ON c.contact_id = r.principal_id
),
decisions AS (
  SELECT s.request_id, s.principal_id, s.status, s.level,
    CASE WHEN s.api_version = 4 AND s.entity = 'Contact' AND s.status IN ('checked', 'unknown') THEN
           CASE WHEN s.status = 'checked' AND EXISTS (
                  SELECT 1 FROM effective g
                  WHERE g.principal_id = s.principal_id AND g.level = s.level AND g.contact_id = s.record_id)
                THEN 'allow' ELSE 'deny' END
         ELSE 'abstain' END AS record_decision,
    CASE WHEN s.api_version = 4 AND s.action IN ('getFields', 'getActions') AND s.entity IN ('Contact', 'Email')
              AND s.status = 'checked'
              AND EXISTS (SELECT 1 FROM effective g WHERE g.principal_id = s.principal_id AND g.level = 'VIEW')
         THEN 'allow' ELSE 'abstain' END AS metadata_decision,
    s.ts, s.received_ts, s.entity, s.action, s.record_id
  FROM req_status s
)
"""


def with_requests(body: str) -> str:
    return f"WITH RECURSIVE {GRAPH_CTES},\n{REQUEST_CTES}\n{body}"


RESOLVE_PRINCIPALS_SQL = """
SELECT p.principal_id, c.contact_type,
  CASE WHEN p.principal_id = 0 THEN 'anonymous'
       WHEN coalesce(p.edit_all, false) THEN 'bypass'
       WHEN c.contact_id IS NULL THEN 'unknown'
       ELSE 'checked' END AS status
FROM principals p LEFT JOIN contacts c ON c.contact_id = p.principal_id
"""

REQUIRED_LEVEL_SQL = with_requests("SELECT request_id, action, level FROM req_status")

AUTHORIZE_REQUESTS_SQL = with_requests(
    "SELECT request_id, principal_id, status, level, record_decision, metadata_decision FROM decisions"
)

REQUEST_DECISION_SUMMARY_SQL = with_requests(
    """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, entity, action, record_decision,
  CAST(count(*) AS BIGINT) AS n_requests
FROM decisions GROUP BY ALL
"""
)

DENIED_REQUEST_PRINCIPALS_SQL = with_requests(
    """
SELECT CAST(row_number() OVER (ORDER BY n_denied DESC, principal_id) AS INTEGER) AS rank, principal_id, n_denied
FROM (SELECT principal_id, CAST(count(*) AS BIGINT) AS n_denied FROM decisions
      WHERE record_decision = 'deny' GROUP BY principal_id)
QUALIFY rank <= 50
"""
)

VIEW_ONLY_DELETES_SQL = with_requests(
    """
SELECT d.request_id, d.principal_id, d.record_id FROM decisions d
WHERE d.record_decision = 'allow' AND d.action = 'delete'
  AND NOT EXISTS (SELECT 1 FROM effective g
                  WHERE g.principal_id = d.principal_id AND g.level = 'EDIT' AND g.contact_id = d.record_id)
"""
)

UNKNOWN_PRINCIPAL_REQUESTS_SQL = with_requests(
    """
SELECT r.principal_id, CAST(count(*) AS BIGINT) AS n_requests, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM req r
WHERE r.principal_id IS NOT NULL AND r.principal_id <> 0
  AND (r.principal_id NOT IN (SELECT principal_id FROM principals)
       OR r.principal_id NOT IN (SELECT contact_id FROM contacts))
GROUP BY r.principal_id
"""
)

LATE_REQUEST_REPORT_SQL = with_requests(
    """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_requests,
  CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 3600000000) AS BIGINT) AS n_late,
  CAST(floor(max(epoch_us(received_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM req GROUP BY 1
"""
)

PRINCIPAL_ACCESS_REPORT_SQL = with_requests(
    """
SELECT p.principal_id,
  CASE WHEN p.principal_id = 0 THEN 'anonymous'
       WHEN coalesce(p.edit_all, false) THEN 'bypass'
       WHEN c.contact_id IS NULL THEN 'unknown'
       ELSE 'checked' END AS status,
  CASE WHEN coalesce(p.edit_all, false) THEN NULL ELSE
    CAST((SELECT count(*) FROM effective g WHERE g.principal_id = p.principal_id AND g.level = 'VIEW') AS BIGINT)
  END AS n_view,
  CASE WHEN coalesce(p.edit_all, false) THEN NULL ELSE
    CAST((SELECT count(*) FROM effective g WHERE g.principal_id = p.principal_id AND g.level = 'EDIT') AS BIGINT)
  END AS n_edit,
  CAST((SELECT count(*) FROM decisions d WHERE d.principal_id = p.principal_id) AS BIGINT) AS n_requests,
  CAST((SELECT count(*) FROM decisions d WHERE d.principal_id = p.principal_id AND d.record_decision = 'deny')
       AS BIGINT) AS n_denied
FROM principals p LEFT JOIN contacts c ON c.contact_id = p.principal_id
"""
)
