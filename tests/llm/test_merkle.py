import hashlib
import random

import pytest
from accessweave.llm import merkle
from pyspark.sql import functions as F


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build(nodes):
    """Root of a list of digests, and each one's siblings from the lowest level up as (left, right) lists."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p // 16 * 16
            paths[i].append((nodes[first:p], nodes[p + 1 : first + 16]))
        at = [p // 16 for p in at]
        nodes = [sha(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    """(source, id, leaf, shown) rows to the manifest, one row at a time."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted([r for r in rows if r[0] == s], key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3])) for s in sources}
    built = {s: build([r[2] for r in trees[s]]) for s in sources}
    root, tops = build([built[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops):
        for r, path in zip(trees[s], built[s][1]):
            node = r[3]
            for left, right in path + top:
                node = sha([*left, node, *right])
            proof = sha([d for left, right in path + top for d in left + right])
            out.append((r[1], r[2], built[s][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("sizes", [[1], [17, 1, 0, 300], [1] * 40, [4097, 3]])
def test_manifest_matches_a_plain_version(spark, levels, sizes):
    rng = random.Random(5)
    rows = []
    for s, size in enumerate(sizes):
        for i in rng.sample(range(10**15), size):
            leaf = sha([str(s), str(i)])
            rows.append((None if s == 1 else f"S{s}é", i, leaf, leaf if i % 5 else sha([leaf])))
    df = spark.createDataFrame(rows, "source string, id long, leaf string, shown string")
    found = sorted((tuple(r) for r in merkle.manifest(df, levels).collect()), key=str)
    assert found == expected(rows)


def test_repeated_and_missing_ids(spark):
    a, b = sha("a"), sha("b")
    rows = [("s", 1, a, a)] * 30 + [("s", None, b, b), ("s", None, a, a), ("", 2**62 + 1, a, b), (None, 2**62 + 1, a, a)]
    df = spark.createDataFrame(rows, "source string, id long, leaf string, shown string")
    assert sorted((tuple(r) for r in merkle.manifest(df, 1).collect()), key=str) == expected(rows)
    assert merkle.manifest(df.limit(0)).count() == 0


def test_leaf_tells_null_from_text(spark):
    rows = [(1, None, "é"), (1, "-", "é"), (1, "", "é")]
    found = [r[0] for r in spark.createDataFrame(rows, "a long, b string, c string").select(merkle.leaf_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert found == [sha(["1:1", "-", "2:é"]), sha(["1:1", "1:-", "2:é"]), sha(["1:1", "0:", "2:é"])]
