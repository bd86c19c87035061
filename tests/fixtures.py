"""Small hand-worked inputs, made up for the tests: a graph with every access rule in it, requests and policies."""

import datetime as dt

from accessweave.sources import schemas

AS_OF = dt.date(2024, 6, 15)

CONTACT_TYPES = {2: "Organization", 3: "Organization", 7: "Organization", 4: "Household"}

# (id, a, b, a_b, b_a, active, start, end); every row has type 1.
D = dt.date
RELATIONSHIP_ROWS = [
    (1, 1, 2, 1, 0, True, None, None),  # direct A->B
    (2, 3, 2, 0, 1, True, None, None),  # inherited B->A
    (3, 3, 4, 2, 0, True, None, None),  # a view-only hop stops EDIT
    (4, 4, 5, 1, 0, True, None, None),  # a household passes access on at depth
    (5, 5, 6, 1, 0, True, None, None),  # an individual does not
    (6, 1, 7, 1, 0, True, None, None),  # a deleted contact is granted
    (7, 7, 8, 1, 0, True, None, None),  # a deleted contact passes nothing on
    (8, 4, 2, 1, 0, True, None, None),  # cycle 2->3->4->2
    (9, 9, 1, 0, 2, True, D(2024, 6, 15), D(2024, 6, 15)),  # direct B->A; both dates inclusive
    (10, 1, 10, 1, 0, True, None, D(2024, 6, 14)),  # expired
    (11, 1, 10, 1, 0, True, D(2024, 6, 16), None),  # not started
    (12, 1, 10, 1, 0, False, None, None),  # inactive
    (13, 1, 10, None, 1, True, None, None),  # NULL flag; access runs the other way
    (14, 2, 98, 1, 0, True, None, None),  # dangling A->B target is dropped
    (15, 99, 2, 0, 1, True, None, None),  # dangling B->A target is kept
    (16, 1, 2, 2, 2, True, None, None),  # parallel edge, and a path back to 1
]


def contacts(spark):
    rows = [
        (i, CONTACT_TYPES.get(i, "Individual"), f"Contact {i}", i == 7, None, None, None) for i in range(1, 11)
    ]
    return spark.createDataFrame(rows, schemas.CONTACTS)


def relationships(spark, rows=RELATIONSHIP_ROWS):
    full = [(r[0], r[1], r[2], 1, r[5], r[6], r[7], r[3], r[4], None, None, None) for r in rows]
    return spark.createDataFrame(full, schemas.RELATIONSHIPS)


def principals(spark, ids=(1, 5, 6, 10), bypass=(5,)):
    rows = [(i, f"user{i}", i in bypass, [], None) for i in ids]
    return spark.createDataFrame(rows, schemas.PRINCIPALS).select("principal_id", "edit_all")


def policies(spark):
    rows = [
        (1, 0, 0, 0, 0),
        (2, 1, 1, 2, 0),
        (3, None, 1, None, 0),
        (4, 0, 1, None, None),
        (5, 2, None, 1, 1),
    ]
    return spark.createDataFrame(rows, schemas.TYPE_POLICIES)
