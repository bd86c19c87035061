import random

import numpy as np
import xxhash
from accessweave.llm import simhash, substrings


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, distance=3):
    label = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= distance and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gämma", "delta", "x", "YES", "no."]
    base = " ".join(rng.choice(words) for _ in range(300))
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", base, base, base.upper(), base + " tail"]
    texts += [base.replace("x", "y", i) for i in range(1, 8)]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i * 3, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == components(list(prints.items()))
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(components(list(prints.items())).values())


def test_index_finds_every_link_of_large_buckets():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.repeat(centres, 100)
    for _ in range(4):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 48, len(codes), dtype=np.uint64))
    codes = np.unique(codes)
    member, root = simhash.near_links(np.zeros(len(codes), np.int64), codes, 3)
    parent = np.arange(len(codes))
    parent[member] = root
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    label = np.arange(len(codes))
    while True:
        new = np.where(near, label[None, :], len(codes)).min(axis=1)
        if np.array_equal(new, label):
            break
        label = new
    assert len({(a, b) for a, b in zip(parent.tolist(), label.tolist())}) == len(set(label.tolist())) == len(set(parent.tolist()))


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_leave_one_whole_document(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "short text"), (3, "short text"), (4, other)], "doc_id long, text string")
    left = substrings.without_repeated_passages(simhash.drop_near_duplicates(docs))
    assert sorted(map(tuple, left.collect())) == [(1, text), (3, "short text"), (4, other)]


def test_documents_without_ids_stay_unless_repeated(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in ("word", "other"))
    docs = spark.createDataFrame([(None, first), (None, first), (None, second), (7, second)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()} == {(None, first), (7, second)}
    assert simhash.drop_near_duplicates(docs).count() == 2
