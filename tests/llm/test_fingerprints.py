import hashlib
import random

import pytest
from accessweave.llm import fingerprints as fp
from pyspark.sql import functions as F


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_estimates_are_close_to_jaccard(spark):
    rng = random.Random(1)
    rows = []
    for size in (3, 8, 40, 150, 900):
        for share in (0.0, 0.3, 0.7, 1.0):
            for _ in range(12):
                words = [str(rng.randrange(10**6)) for _ in range(size)]
                cut = int(size * share)
                other = words[:cut] + [str(rng.randrange(10**6)) for _ in range(size - cut)]
                a, b = " ".join(words), "\n".join(other)
                rows.append((a, b, len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))))
    df = spark.createDataFrame(rows, "a string, b string, jaccard double")
    found = df.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("near"), "jaccard").collect()
    errors = [r.near - r.jaccard for r in found]
    assert max(map(abs, errors)) < 0.25 and abs(sum(errors) / len(errors)) < 0.02
    assert all(r.near == 1.0 for r in found if r.jaccard == 1.0)


def test_blank_texts_agree(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",)], "t string").select(fp.as_hex(fp.fingerprint(F.col("t"))).alias("p"))
    assert len({r.p for r in df.collect()}) == 1


@pytest.mark.parametrize("rows_per_range", [1, 3, 100])
def test_next_row_and_edit(spark, rows_per_range):
    ids = [5, 900, 7, 13, 14, 15, 600, 16, 2]
    texts = {i: ("é" * (i % 11)) + f"{i}" for i in ids}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fp.with_next_row(docs, "doc_id", ["text"], rows_per_range)
             .withColumn("edited", fp.edited_text(F.col("text"), F.col("next_text"))).collect()}
    order = sorted(ids)
    assert len(found) == len(ids)
    for i, following in zip(order, order[1:] + order[:1]):
        a, b = texts[i], texts[following]
        half = len(a) // 2
        assert found[i].next_text == b
        assert found[i].edited == a[: len(a) - half] + b[:half]


def test_query_on_odd_and_empty_tables(spark, tmp_path):
    rows = [(1, None, "x"), (2, "a b c d e f", "x"), (3, "a b c d e f", None)]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fp.edit_likeness(spark, str(tmp_path)).collect()}
    assert found[2].near_next == 1.0 and found[2].fingerprint == found[3].fingerprint and found[1].n_chars == 0
    assert found[1].edited_sha256 == hashlib.sha256(b"").hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fp.edit_likeness(spark, f"{tmp_path}/none").count() == 0
