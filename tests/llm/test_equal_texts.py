import hashlib
import re

from accessweave.llm import equal_texts as eq
from pyspark.sql import functions as F


def test_documents_match_a_plain_version(spark, tmp_path):
    texts = [None, "", " \n", "a b", "ab", "a  b ", "a b", "é a", "éa", "éa", "AB", "\x1cab"] + ["same text"] * 40 + ["x" * 3_000_000, "x" * 3_000_000 + " "]
    rows = [(i * 7 % 101, t, "x", True) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string, kept boolean").write.parquet(f"{tmp_path}/documents.parquet")
    bare = {i: re.sub("[\x20\x09-\x0D]+", "", t or "") for i, t, *_ in rows}
    length = {i: len(t or "") for i, t, *_ in rows}
    want = set()
    for i in bare:
        group = [j for j in bare if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-length[j], j))
        want.add((i, keep, len(group), i == keep, hashlib.sha256(bare[i].encode()).hexdigest()))
    found = eq.equal_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert eq.equal_documents(spark, f"{tmp_path}/none").count() == 0


def test_texts_that_share_a_hash_are_told_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(60)] + [(60, ""), (61, None)], "id long, t string")
    weak = lambda text: F.pmod(F.xxhash64(text), F.lit(2))
    found = {r.id: r for r in eq.equal_groups(docs, F.col("t"), "id", hashed=weak).collect()}
    assert all(found[i].keep_id == i % 7 and found[i].kept == (i < 7) for i in range(60))
    assert found[61].keep_id == 60 and found[60].group_size == 2


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a", 0), (1, "a", 1), (None, "a", 2), (None, "b", 3), (None, "b", 4), (5, None, 5), (4, "", 6), (7, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    left = eq.drop_equal_texts(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "b"), (1, "a"), (4, ""), (7, "c")]
    assert eq.drop_equal_texts(docs.limit(0)).count() == 0
