"""Policy rules: write hook, backfill, form preview and lookups."""

import fixtures as fx
import pytest
from pyspark.errors import AnalysisException

from accessweave.operators import policies as P
from accessweave.sources import schemas

STORED = {1: (1, 1), 2: (1, 2), 3: (None, None), 4: (0, None), 5: (2, 1)}


def test_backfill_and_idempotence(spark):
    rows = [(t, 10 + t, 20 + t, t, True, None, None, 1, 1, None, None, None) for t in range(1, 6)]
    rels = spark.createDataFrame(rows, schemas.RELATIONSHIPS)
    once = P.backfill_policies(rels, fx.policies(spark))
    got = {r["relationship_type_id"]: (r["is_permission_a_b"], r["is_permission_b_a"]) for r in once.collect()}
    assert got == STORED
    twice = P.backfill_policies(once.drop("changed"), fx.policies(spark))
    assert twice.filter("changed").count() == 0


# (op, key, flags in, flags out)
WRITE_CASES = [
    ("create", "2", (0, None), (1, 2)),
    ("create", "2_b_a", (0, None), (1, 2)),
    ("create", "2", (None, 0), (1, 0)),
    ("edit", "2", (2, None), (1, None)),
    ("delete", "2", (2, None), (2, None)),
    ("create", "3", (2, None), (2, None)),
    ("edit", "4", (1, 1), (0, 1)),
    ("create", "5", (None, None), (2, 1)),
    ("create", "9", (None, 1), (None, 1)),
    ("create", "05", (None, None), (None, None)),
]


def test_apply_write_policies(spark):
    rows = [
        (i, None, "Relationship", op, i, 1, 2, key, True, None, None, a, b)
        for i, (op, key, (a, b), _) in enumerate(WRITE_CASES)
    ]
    writes = spark.createDataFrame(rows, schemas.RELATIONSHIP_WRITES)
    out = {r["write_id"]: r for r in P.apply_write_policies(writes, fx.policies(spark)).collect()}
    for i, case in enumerate(WRITE_CASES):
        got = (out[i]["is_permission_a_b"], out[i]["is_permission_b_a"])
        assert got == case[3], case
        assert out[i]["changed"] == (case[2] != case[3])


# (new, key, flags out, locked, changed); all drafts start from (0, 0)
PREVIEW_CASES = [
    (True, "2_a_b", (1, 2), (True, False), True),
    (False, "2_a_b", (1, 0), (True, False), True),
    (False, "2_b_a", (2, 0), (True, False), True),
    (True, "2", (2, 1), (True, False), True),
    (True, "3_a_b", (0, 0), (True, False), False),
    (True, "9_a_b", (0, 0), (False, False), False),
]


def test_preview_policies(spark):
    rows = [(i, None, 1, new, key, 0, 0, None) for i, (new, key, *_rest) in enumerate(PREVIEW_CASES)]
    drafts = spark.createDataFrame(rows, schemas.FORM_DRAFTS)
    out = {r["draft_id"]: r for r in P.preview_policies(drafts, fx.policies(spark)).collect()}
    for i, (_, _, flags, locked, changed) in enumerate(PREVIEW_CASES):
        r = out[i]
        assert (r["is_permission_a_b"], r["is_permission_b_a"]) == flags
        assert (r["locked_a_b"], r["locked_b_a"]) == locked
        assert r["changed"] == changed


def test_lookup_and_missing_key(spark):
    zero = spark.createDataFrame([(1, 0, 0, 0, 0)], schemas.TYPE_POLICIES)
    rows = spark.createDataFrame([(1, "1"), (2, "01"), (3, None)], "draft_id long, type_key string")
    got = {r["draft_id"]: tuple(r[s] for s in P.POLICY_SETTINGS) for r in P.lookup_policies(rows, zero).collect()}
    assert got == {1: (0, 0, 0, 0), 2: (None,) * 4, 3: (None,) * 4}
    with pytest.raises(AnalysisException):
        P.lookup_policies(rows.drop("type_key"), zero).collect()


def test_pivot_policies_parses_and_keeps_larger(spark):
    fields = spark.createDataFrame(
        [
            (41, "relationship_access_policy", "permission_a_b", "x", True),
            (42, "relationship_access_policy", "permission_a_b_mode", "x", True),
            (45, "other_group", "permission_b_a", "x", True),
        ],
        schemas.POLICY_FIELDS,
    )
    attrs = spark.createDataFrame(
        [(1, "custom_41", " 2 "), (1, "custom_42", "abc"), (1, "custom_45", "1"), (2, "custom_41", ""),
         (3, "custom_41", "1"), (3, "custom_41", "2"), (4, "name_a_b", "x")],
        schemas.TYPE_ATTRIBUTES,
    )
    got = {r["relationship_type_id"]: tuple(r[s] for s in P.POLICY_SETTINGS) for r in P.pivot_policies(attrs, fields).collect()}
    assert got == {1: (2, None, None, None), 2: (None,) * 4, 3: (2, None, None, None)}
