"""Reference SQL for the grant jobs, as plain DuckDB queries over the stored tables.

Each constant states what a job returns in the most direct SQL form, with
tables registered as views under their own names.  The tests run them on
small tables and compare with the Spark jobs; they are never used to compute
results.  The evaluation date is 2026-06-30 throughout.
"""

import re

AS_OF = "DATE '2026-06-30'"

# Shared building blocks: active rows, directed edges per level, delegators,
# relay edges, grant-holding principals, direct and effective grants.
GRAPH_CTES = f"""
active AS (
  SELECT * FROM relationships
  WHERE is_active
    AND (start_date IS NULL OR start_date <= {AS_OF})
    AND (end_date IS NULL OR end_date >= {AS_OF})
),
halves AS (
  SELECT contact_id_a AS src, contact_id_b AS dst, 'a_b' AS direction, is_permission_a_b AS code FROM active
  UNION ALL
  SELECT contact_id_b AS src, contact_id_a AS dst, 'b_a' AS direction, is_permission_b_a AS code FROM active
),
edges AS (
  SELECT DISTINCT src, dst, direction, 'VIEW' AS level FROM halves WHERE code IN (1, 2)
  UNION
  SELECT DISTINCT src, dst, direction, 'EDIT' AS level FROM halves WHERE code = 1
),
delegator AS (
  SELECT contact_id, contact_type FROM contacts
  WHERE contact_type IN ('Organization', 'Household') AND is_deleted = false
),
relay AS (
  SELECT DISTINCT e.src, e.dst, e.level FROM edges e
  WHERE e.src IN (SELECT contact_id FROM delegator)
    AND (e.direction = 'b_a' OR e.dst IN (SELECT contact_id FROM contacts))
),
eligible AS (
  SELECT principal_id FROM principals WHERE NOT coalesce(edit_all, false)
),
direct AS (
  SELECT DISTINCT e.src AS principal_id, e.level, e.dst AS contact_id
  FROM edges e JOIN eligible p ON e.src = p.principal_id
),
inherited AS (
  SELECT DISTINCT d.principal_id, d.level, r.dst AS contact_id
  FROM direct d JOIN relay r ON r.src = d.contact_id AND r.level = d.level
),
effective AS (
  SELECT principal_id, level, contact_id FROM direct
  UNION
  SELECT principal_id, level, contact_id FROM inherited
)
"""

# Breadth-first closure keyed on the grant: each round adds only grants not
# reached before (``recurring.walk`` is everything found so far), so the
# recursion ends on cycles and ``hops`` is the round of first arrival.
TRANSITIVE_CTES = """
walk(principal_id, level, contact_id, hops) USING KEY (principal_id, level, contact_id) AS (
  SELECT principal_id, level, contact_id, 1 FROM direct
  UNION
  SELECT w.principal_id, w.level, r.dst, min(w.hops + 1)
  FROM walk w JOIN relay r ON r.src = w.contact_id AND r.level = w.level
  WHERE NOT EXISTS (
    SELECT 1 FROM recurring.walk k
    WHERE k.principal_id = w.principal_id AND k.level = w.level AND k.contact_id = r.dst
  )
  GROUP BY ALL
),
hops AS (
  SELECT principal_id, level, contact_id, hops FROM walk
)
"""


def with_graph(body: str, transitive: bool = False) -> str:
    ctes = GRAPH_CTES + ("," + TRANSITIVE_CTES if transitive else "")
    return f"WITH RECURSIVE {ctes}\n{body}"


ACTIVE_RELATIONSHIPS_SQL = with_graph(
    "SELECT relationship_id, contact_id_a, contact_id_b, relationship_type_id, is_active, start_date, end_date, "
    "is_permission_a_b, is_permission_b_a FROM active"
)

PERMISSION_EDGES_SQL = with_graph("SELECT src, dst, direction, level FROM edges")

DELEGATORS_SQL = with_graph("SELECT contact_id, contact_type FROM delegator")

DIRECT_GRANTS_SQL = with_graph("SELECT principal_id, level, contact_id FROM direct")

INHERITED_GRANTS_SQL = with_graph("SELECT principal_id, level, contact_id FROM inherited")

GRANT_SNAPSHOT_SQL = with_graph("SELECT principal_id, level, contact_id FROM effective")

GRANT_SOURCES_SQL = with_graph(
    """
SELECT e.principal_id, e.level, e.contact_id,
  CASE WHEN d.contact_id IS NOT NULL AND i.contact_id IS NOT NULL THEN 'both'
       WHEN d.contact_id IS NOT NULL THEN 'direct' ELSE 'inherited' END AS source
FROM effective e
LEFT JOIN direct d ON d.principal_id = e.principal_id AND d.level = e.level AND d.contact_id = e.contact_id
LEFT JOIN inherited i ON i.principal_id = e.principal_id AND i.level = e.level AND i.contact_id = e.contact_id
"""
)

TRANSITIVE_GRANT_SNAPSHOT_SQL = with_graph(
    "SELECT principal_id, level, contact_id FROM hops", transitive=True
)

GRANT_PATH_LENGTHS_SQL = with_graph(
    "SELECT principal_id, level, contact_id, CAST(hops AS INTEGER) AS hops FROM hops", transitive=True
)

GRANT_COUNTS_SQL = with_graph(
    """
SELECT p.principal_id, l.level, CAST(count(g.contact_id) AS BIGINT) AS n_contacts
FROM eligible p CROSS JOIN (VALUES ('VIEW'), ('EDIT')) AS l(level)
LEFT JOIN effective g ON g.principal_id = p.principal_id AND g.level = l.level
GROUP BY p.principal_id, l.level
"""
)

TRANSITIVE_GRANT_COUNTS_SQL = with_graph(
    """
SELECT p.principal_id, l.level, CAST(count(g.contact_id) AS BIGINT) AS n_contacts
FROM eligible p CROSS JOIN (VALUES ('VIEW'), ('EDIT')) AS l(level)
LEFT JOIN hops g ON g.principal_id = p.principal_id AND g.level = l.level
GROUP BY p.principal_id, l.level
""",
    transitive=True,
)

PENDING_DELEGATORS_SQL = with_graph(
    """
SELECT s.principal_id, s.level, CAST(count(DISTINCT r.dst) AS BIGINT) AS n_pending
FROM effective s
JOIN relay r ON r.src = s.contact_id AND r.level = s.level
JOIN contacts c ON c.contact_id = r.dst AND c.contact_type IN ('Organization', 'Household')
WHERE NOT EXISTS (
  SELECT 1 FROM effective e
  WHERE e.principal_id = s.principal_id AND e.level = s.level AND e.contact_id = r.dst
)
GROUP BY s.principal_id, s.level
"""
)

SECOND_DEGREE_GAIN_SQL = with_graph(
    """
SELECT p.principal_id, l.level,
  CAST((SELECT count(*) FROM effective e WHERE e.principal_id = p.principal_id AND e.level = l.level) AS BIGINT)
    AS n_effective,
  CAST((SELECT count(*) FROM hops h WHERE h.principal_id = p.principal_id AND h.level = l.level) AS BIGINT)
    AS n_transitive,
  CAST((SELECT count(*) FROM hops h WHERE h.principal_id = p.principal_id AND h.level = l.level)
     - (SELECT count(*) FROM effective e WHERE e.principal_id = p.principal_id AND e.level = l.level) AS BIGINT)
    AS n_gained
FROM eligible p CROSS JOIN (VALUES ('VIEW'), ('EDIT')) AS l(level)
""",
    transitive=True,
)

CONTACT_EXPOSURE_SQL = with_graph(
    "SELECT contact_id, level, CAST(count(*) AS BIGINT) AS n_principals FROM effective GROUP BY contact_id, level"
)

DELETED_CONTACT_GRANTS_SQL = with_graph(
    """
SELECT g.principal_id, g.level, g.contact_id FROM effective g
WHERE g.contact_id IN (SELECT contact_id FROM contacts WHERE is_deleted)
"""
)

VIEWABLE_CONTACTS_SQL = with_graph(
    """
SELECT g.principal_id, c.contact_id, c.display_name
FROM effective g JOIN contacts c ON c.contact_id = g.contact_id
WHERE g.level = 'VIEW'
"""
)

EDITABLE_CONTACTS_SQL = with_graph(
    """
SELECT g.principal_id, c.contact_id, c.display_name, c.is_deleted
FROM effective g JOIN contacts c ON c.contact_id = g.contact_id
WHERE g.level = 'EDIT'
"""
)

CONTACT_SEARCH_FILTER_SQL = with_graph(
    """
SELECT p.principal_id, c.contact_id, c.display_name, c.contact_type, c.is_deleted
FROM eligible p JOIN contacts c
  ON c.contact_id = p.principal_id
  OR EXISTS (SELECT 1 FROM effective g
             WHERE g.principal_id = p.principal_id AND g.level = 'VIEW' AND g.contact_id = c.contact_id)
"""
)

PERMITTED_EMAILS_SQL = with_graph(
    """
SELECT g.principal_id, m.email_id, m.contact_id, m.email, m.is_primary
FROM effective g JOIN contact_emails m ON m.contact_id = g.contact_id
WHERE g.level = 'VIEW'
"""
)

GRANT_DEPTH_SUMMARY_SQL = with_graph(
    """
SELECT principal_id, level, CAST(count(*) AS BIGINT) AS n_contacts, CAST(max(hops) AS INTEGER) AS max_hops,
  CAST(count(*) FILTER (WHERE hops >= 3) AS BIGINT) AS n_second_degree
FROM hops GROUP BY principal_id, level
""",
    transitive=True,
)

SELF_GRANT_PRINCIPALS_SQL = with_graph(
    "SELECT principal_id, level, CAST(hops AS INTEGER) AS hops FROM hops WHERE contact_id = principal_id",
    transitive=True,
)

DELEGATOR_FANOUT_SQL = with_graph(
    "SELECT src AS contact_id, level, CAST(count(DISTINCT dst) AS BIGINT) AS n_targets FROM relay GROUP BY src, level"
)

TOP_PRINCIPALS_BY_REACH_SQL = with_graph(
    """
SELECT CAST(row_number() OVER (ORDER BY n_contacts DESC, principal_id) AS INTEGER) AS rank, principal_id, n_contacts
FROM (SELECT principal_id, CAST(count(*) AS BIGINT) AS n_contacts FROM hops WHERE level = 'VIEW' GROUP BY principal_id)
QUALIFY rank <= 100
""",
    transitive=True,
)

DELEGATOR_COMPONENTS_SQL = f"""WITH RECURSIVE {GRAPH_CTES},
link AS (
  SELECT src, dst FROM relay
  WHERE level = 'VIEW' AND dst IN (SELECT contact_id FROM delegator) AND src <> dst
),
undirected AS (SELECT src, dst FROM link UNION SELECT dst, src FROM link),
label(id, component) USING KEY (id) AS (
  SELECT contact_id, contact_id FROM delegator
  UNION
  SELECT u.dst, min(l.component) FROM label l JOIN undirected u ON u.src = l.id
  WHERE l.component < (SELECT k.component FROM recurring.label k WHERE k.id = u.dst)
  GROUP BY u.dst
)
SELECT id AS contact_id, component AS component_id,
  CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM label
"""

_GRAPH_CTE_NAMES = ("active", "halves", "edges", "delegator", "relay", "eligible", "direct", "inherited", "effective")


def graph_ctes_over(source: str, suffix: str) -> str:
    """The graph CTEs computed over table ``source``, with every CTE name ending in ``suffix``."""
    text = GRAPH_CTES.replace("SELECT * FROM relationships", f"SELECT * FROM {source}", 1)
    for name in _GRAPH_CTE_NAMES:
        text = re.sub(rf"\b{name}\b", f"{name}{suffix}", text)
    return text
