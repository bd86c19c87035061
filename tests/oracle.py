"""Run reference SQL in DuckDB over a table folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "contacts",
    "relationships",
    "relationship_types",
    "type_attributes",
    "type_attribute_changes",
    "policy_fields",
    "principals",
    "access_requests",
    "relationship_writes",
    "form_drafts",
    "contact_emails",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str) -> None:
    got = normalize(spark_rows(df))
    want = normalize(duck_rows(sql, root))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
