"""Grants on many dates, compared with a plain search on each date."""

import datetime as dt
import random

from accessweave.operators import date_sets as DS
from test_random_graphs import levels

FIRST = dt.date(2026, 1, 1)
DATES = [FIRST + dt.timedelta(days=i) for i in range(0, 140, 2)]  # more than one column of bits


def on_date(day, kinds, rows):
    """Direct grants and one inherited step of everyone on ``day``."""
    edges, relay = set(), set()
    for _, a, b, _, active, start, end, ab, ba in rows:
        if not active or (start and start > day) or (end and end < day):
            continue
        for src, dst, code, known in ((a, b, ab, b in kinds), (b, a, ba, True)):
            for level in levels(code):
                edges.add((src, level, dst))
                if known and kinds.get(src) == "Organization":
                    relay.add((src, level, dst))
    return edges | {(p, level, c) for p, level, via in edges for src, other, c in relay if (src, other) == (via, level)}


def test_every_date_equals_a_search_on_that_date(spark):
    rng = random.Random(4)
    kinds = {i: rng.choice(["Individual", "Organization"]) for i in range(1, 13)}
    day = lambda: rng.choice([None, FIRST + dt.timedelta(days=rng.randrange(-20, 160))])
    rows = [
        (i, rng.randint(1, 13), rng.randint(1, 13), 1, rng.choice([True, True, True, False, None]), day(), day(), rng.choice([0, 1, 2, None]), rng.choice([0, 1, 2, None]))
        for i in range(60)
    ]
    rows += rows[:5]
    relationships = spark.createDataFrame(
        rows, "relationship_id long, contact_id_a long, contact_id_b long, relationship_type_id long, is_active boolean, "
        "start_date date, end_date date, is_permission_a_b int, is_permission_b_a int",
    )
    contacts = spark.createDataFrame([(i, kind, False) for i, kind in kinds.items()], "contact_id long, contact_type string, is_deleted boolean")
    principals = spark.createDataFrame([(i,) for i in range(1, 14)], "principal_id long")
    grants = DS.grants_by_date(contacts, relationships, principals, DATES)
    marks = grants.select("principal_id", "level", "contact_id", *[DS.holds_on(DATES, d).alias(str(d)) for d in DATES]).collect()
    assert len({r[:3] for r in marks}) == len(marks)
    sizes = {tuple(r[:3]): r.n_contacts for r in DS.counts_by_date(grants, DATES).collect()}
    expected_sizes = {}
    for d in DATES:
        expected = on_date(d, kinds, rows)
        assert {tuple(r[:3]) for r in marks if r[str(d)]} == expected
        for principal, level, _ in expected:
            expected_sizes[d, principal, level] = expected_sizes.get((d, principal, level), 0) + 1
    assert sizes == expected_sizes
