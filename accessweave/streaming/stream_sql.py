"""Reference SQL for the streaming jobs (DuckDB, tables as views under their names).

A stream job's final result must equal its batch counterpart on the same
table, so most statements are the batch ones.  Used only by the tests.
"""

from accessweave.plans.audit_sql import LIVE_DECISIONS
from accessweave.plans.policy_sql import APPLY_WRITE_POLICIES_SQL
from accessweave.plans.request_sql import AUTHORIZE_REQUESTS_SQL, with_requests
from accessweave.plans.write_sql import GRANTS_AFTER_WRITES_SQL, MERGE_RELATIONSHIP_WRITES_SQL

STREAM_APPLY_WRITE_POLICIES_SQL = APPLY_WRITE_POLICIES_SQL

# The settings in place at each write, keyed by the write instead of its type.
_SETTINGS_AT_WRITES = """
setting AS (
  SELECT relationship_type_id, field_key, field_value, NULL AS ts, NULL AS change_id FROM type_attributes
  UNION ALL SELECT relationship_type_id, field_key, field_value, ts, change_id FROM type_attribute_changes
),
write_setting AS (
  SELECT w.write_id AS relationship_type_id, s.field_key, s.field_value
  FROM relationship_writes w JOIN setting s
    ON CAST(s.relationship_type_id AS VARCHAR) = split_part(w.type_key, '_', 1) AND (s.ts IS NULL OR s.ts <= w.ts)
  QUALIFY row_number() OVER (PARTITION BY w.write_id, s.field_key ORDER BY s.ts DESC NULLS LAST, s.change_id DESC) = 1
),
"""

STREAM_REFRESH_TYPE_POLICIES_SQL = (
    APPLY_WRITE_POLICIES_SQL.replace("FROM type_attributes a", "FROM write_setting a")
    .replace("CAST(p.relationship_type_id AS VARCHAR) = split_part(w.type_key, '_', 1)", "p.relationship_type_id = w.write_id")
    .replace("WITH ", f"WITH {_SETTINGS_AT_WRITES}", 1)
)

STREAM_AUTHORIZE_REQUESTS_SQL = AUTHORIZE_REQUESTS_SQL

STREAM_AUTHORIZE_LIVE_ACCESS_SQL = LIVE_DECISIONS

STREAM_MERGE_RELATIONSHIP_WRITES_SQL = MERGE_RELATIONSHIP_WRITES_SQL

STREAM_GRANT_REFRESH_SQL = GRANTS_AFTER_WRITES_SQL

STREAM_DEDUP_REQUESTS_SQL = """
SELECT request_id, ts, received_ts, principal_id, api_version, entity, action, record_id FROM access_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_ts) = 1
"""

STREAM_DECISION_COUNTS_HOURLY_SQL = with_requests(
    """
SELECT time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS window_start, record_decision,
  CAST(count(*) AS BIGINT) AS n_requests
FROM decisions GROUP BY ALL
"""
)
