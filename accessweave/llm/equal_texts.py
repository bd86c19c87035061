"""Exact duplicates: rows whose texts are byte for byte the same.

Rows are grouped by a 128-bit hash of the text.  The bytes of a group's texts are
then compared, and a group in which they differ is split by the texts
themselves, so two texts that merely share a hash are never taken for copies.
Copies are combined before the shuffle, so a group may hold any part of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.workspace import Scratch

# A group is large when it holds more than one row in this many; so there can't be more large groups than this.
LARGE_GROUPS = 1000


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's bytes."""
    return F.unhex(F.md5(text))


def equal_groups(
    docs: DataFrame,
    text: Column,
    id_column: str = "doc_id",
    order: Sequence[Column] = (),
    facts: dict[str, Column] | None = None,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """(id, keep_id, group_size, kept, *facts) of every row of ``docs``.

    Rows with equal ``text`` form a group; NULL counts as an empty text.  The
    row that is first by ``order``, then by the id, stays, and ``keep_id`` is its
    id.  ``kept`` is true for exactly one row of each group, also when rows or
    ids are repeated.  A row without an id stays only when no row of its group
    that is equal by ``order`` has one.  ``facts`` are further columns to return.

    The texts are stored once and shuffled once; both copies are removed
    when the result is stored.
    """
    scratch = Scratch(docs.sparkSession, "equal-texts")
    facts = facts or {}
    rows = scratch.write(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.struct(F.lit(0).alias("o"), *[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("order"),
            F.struct(F.lit(0).alias("f"), *[c.alias(name) for name, c in facts.items()]).alias("facts"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).withColumn("hash", hashed(F.col("text")))
    )
    several = rows.select("hash", "text").distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    clashes = scratch.write(several.select("hash", F.lit(True).alias("clash")))

    keys = ["hash", "differs"]
    # Texts leave the plan here, but for those that share their hash with another text.
    members = rows.join(clashes, on="hash", how="left").select(
        "row", "id", "order", "facts", "hash", F.when(F.col("clash"), F.col("text")).otherwise("").alias("differs")
    )
    first = F.struct("order", F.col("id").isNull().alias("no_id"), "id", "row")
    groups = scratch.write(members.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.min(first).alias("first")))
    large = F.broadcast(groups.filter(F.col("group_size") * LARGE_GROUPS > rows.count()))
    found = members.join(large, on=keys).unionByName(
        members.join(large.select(*keys), on=keys, how="left_anti").join(groups, on=keys)
    )
    result = Scratch(docs.sparkSession, "equal-text-groups").write(
        found.select(
            F.col("id").alias(id_column),
            F.col("first.id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            *[F.col("facts")[name].alias(name) for name in facts],
        )
    )
    scratch.clear()
    return result


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id."""
    # Whole rows sit in one column, so no name of theirs can clash; stored numbers stay as they are.
    rows = Scratch(docs.sparkSession, "numbered-rows").write(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    )
    named = rows.select("row", F.col("doc")[id_column].alias("id"), F.col("doc")[text_column].alias("text"))
    kept = equal_groups(named, F.col("text"), "id", facts={"row": F.col("row")}).filter("kept").select("row")
    return rows.join(kept, on="row", how="left_semi").select("doc.*")


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for it, when white space is ignored; the longest original stays."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.char_length(text).alias("n_chars"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare")
    )
    bare = F.col("bare")
    return equal_groups(docs, bare, order=[-F.col("n_chars")], facts={"text_sha256": F.sha2(bare, 256)})
