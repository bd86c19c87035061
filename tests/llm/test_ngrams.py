import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from accessweave.llm import hash_arrays, ngrams


def tokens(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w.decode() for w in low.encode().split()] + [None]


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    y = n[0] / max(n[0] + 2 * n[1], 1)
    return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]


def plain_model(texts):
    """Probability of a word after the two before it, straight from the definition."""
    single, counts = Counter(), {3: Counter()}
    for t in texts:
        row = tokens(t)
        single.update(row)
        counts[3].update(triples(row))
    for n in (2, 1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    d = {n: discounts(counts[n].values()) for n in counts}
    after = {n: defaultdict(list) for n in counts}
    for n in counts:
        for gram, c in counts[n].items():
            after[n][gram[:-1]].append(c)

    def p(*gram):
        if not gram:
            return 1 / (len(single) + 1)
        n, rest = len(gram), p(*gram[1:])
        following = after[n][gram[:-1]]
        if not following:
            return rest
        c = counts[n][gram]
        return (c - d[n][min(c, 3)] + sum(d[n][min(x, 3)] for x in following) * rest) / sum(following)

    return p, single


def triples(row):
    return zip(["<begin>", "<begin>", *row], ["<begin>", *row], row)


def test_scores_equal_the_definition_and_sum_to_one(spark):
    rng = random.Random(8)
    vocabulary = ["The", "a", "é", "cat", "sat.", "on", "mat", "dog"]
    texts = [" ".join(rng.choices(vocabulary, range(1, 9), k=rng.randrange(12))) for _ in range(60)] + [None]
    texts += ["on the mat " * 300]  # counts too large for one byte
    p, single = plain_model(texts)
    unseen = ["the unknown cat", "", None, "mat mat zzz zzz", "The\n a", "a zzz a dog on the"]
    docs = spark.createDataFrame(list(enumerate([*texts, *unseen])), "doc_id long, text string")
    found = {r.doc_id: r for r in ngrams.score(docs, ngrams.train(docs.filter(docs.doc_id < len(texts)).repartition(3))).collect()}
    total, kinds = sum(single.values()), len(single)
    for i, text in enumerate([*texts, *unseen]):
        row = tokens(text)
        assert found[i].n_tokens == len(row) and found[i].n_known == sum(w in single for w in row)
        assert found[i].base_score == pytest.approx(sum(math.log10((single[w] + 1) / (total + kinds + 1)) for w in row))
        assert found[i].score == pytest.approx(sum(math.log10(p(*gram)) for gram in triples(row)))
    for context in [("<begin>", "<begin>"), ("on", "the"), ("the", "cat"), ("zzz", "a"), ("a", "zzz")]:
        assert sum(p(*context, w) for w in [*single, "unknown"]) == pytest.approx(1)


def test_repeated_documents_leave_room_for_unseen_words(spark):
    texts = [f"word{i} follows word{i + 1} here" for i in range(30)]
    texts = texts * 4 + ["a rare one", "two of these"] + ["two of these"] + ["three of them"] * 3
    docs = spark.createDataFrame(list(enumerate([*texts, "here word1 unseen", "word7 follows word2"])), "doc_id long, text string")
    scores = [r.score for r in ngrams.score(docs, ngrams.train(docs.filter(docs.doc_id < len(texts)))).collect()]
    assert all(math.isfinite(s) and s < 0 for s in scores)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = ngrams.score(docs, ngrams.train(docs.limit(0))).collect()
    assert all(r.n_known == 0 and r.score <= 0 for r in rows)


def test_packed_and_stored_counts_of_any_size_come_back(tmp_path):
    rng = np.random.default_rng(1)
    sequences = rng.integers(0, 2**40, (3, 999)).astype(np.uint64)
    values = rng.integers(0, 9, (999, 4))
    values[5], values[9, 2], values[700, 0] = [255, 254, 256, 2**32 + 5], 2**50, 255
    keys, in_order, sums = hash_arrays.summed(*hash_arrays.unpack(hash_arrays.pack(sequences, values)))
    expected = hash_arrays.summed(sequences, values)
    assert all(np.array_equal(a, b) for a, b in zip((keys, in_order, sums), expected))
    name = hash_arrays.store(f"file://{tmp_path}", keys, sums)
    assert np.array_equal(hash_arrays.HashArrays(f"file://{tmp_path}", 1, {0: (name, 999)}, 4).find(keys)[1], sums)
