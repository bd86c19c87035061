import random
from collections import Counter

import pytest
from accessweave.llm import substrings


def brute_force(texts):
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - 34):
            if counts[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def odd_texts():
    rng = random.Random(6)
    draw = lambda n: [f"w{rng.randrange(5000)}é" for _ in range(n)]
    passage, short = draw(60), draw(35)
    texts = [None, "", " \n", "a b", "same " * 34, "same " * 36, "ab cd " * 60, " ".join(passage), " ".join(draw(3000))]
    texts += [" ".join(draw(rng.randrange(50)) + passage[rng.randrange(20) :] + draw(rng.randrange(50))) for _ in range(30)]
    texts += ["\t".join(draw(rng.randrange(40)) + short + draw(20)) for _ in range(4)] + [" ".join(draw(10) + short[:34])]
    doubled = draw(40)
    texts += [" ".join(doubled + draw(5) + doubled), " ".join(draw(200)), " ".join(draw(200))]
    return texts + texts[-1:]


@pytest.mark.parametrize("largest_bucket", [5000, 3])
def test_matches_brute_force(spark, largest_bucket):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(docs.repartition(3), ["doc_id"], largest_bucket).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_rows_without_ids_and_columns_named_like_the_result(spark):
    texts = odd_texts()
    rows = [(None if i % 2 else 7, t, i, i, str(i)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, n_removed int, kept_text string")
    want = {i: kept if gone else texts[i] for i, (n, gone, kept) in enumerate(brute_force(texts)) if not gone or gone < n}
    left = substrings.without_repeated_passages(docs)
    assert left.columns == docs.columns
    assert {r.n_words: r.text for r in left.collect()} == want


def test_filter_keeps_columns_and_clean_texts(spark):
    docs = spark.createDataFrame([(1, "a  b", 4, "x"), (None, None, None, "x"), (2, "c " * 80, 160, "x")], "doc_id long, text string, n_chars int, packed string")
    left = substrings.without_repeated_passages(docs)
    assert left.schema.simpleString() == docs.schema.simpleString()
    assert {r.text for r in left.collect()} <= {"a  b", None, ""}
    assert substrings.without_repeated_passages(docs.limit(0)).count() == 0
