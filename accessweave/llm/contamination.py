"""Benchmark passages in documents, also when their numbers, names or units were changed.

Texts are turned into templates word by word: numbers, units and names become
typed placeholders.  A capitalised word that begins a sentence may be a name or
not, so each text is read both ways.  Windows of five template words are joined
by hash to those of the benchmark.  A document that holds at least 0.8 of an
item's windows, in either reading, is a candidate; then every value that fills a placeholder of the item
must correspond to one value in the document, as it does when a question was
rewritten with other numbers.  Everything is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.fingerprints import bind, words_of
from accessweave.workspace import Scratch

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
LEAST_CONSISTENT = 0.8
BROADCAST_WINDOWS = 2_000_000

NUMBER, UNIT, NAME, MEASURE = "<number>", "<unit>", "<name>", "<measure>"
# Units that may follow a number as a word of their own.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l kl s sec min h hr hrs ms hz khz mhz w kw kwh v a j kj n pa bar c f k % "
    "inch inches foot feet yard yards mile miles meter meters metre metres gram grams pound pounds ounce ounces liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros degree degrees percent"
).split()


def readings(text: Column) -> Column:
    """``text`` twice with placeholders, in lower case and without signs after words; both keep its number of words.

    Capitalised words that begin a sentence are names only in the second.
    Patterns begin with the rarest thing they need, as most places in a text need only that look.
    """
    # Letters attached to a number are its unit, as in 40kg, 120km/h or 5pm.
    number = r"(?=[-+$€£\p{N}])(?<![\p{L}\p{N}<])[-+$€£]?\p{N}[\p{N}.,:/]*"
    text = F.regexp_replace(text, number + r"[°µ]?\p{L}+(?:/\p{L}+)?[23²³]?(?![\p{L}\p{N}])", MEASURE)
    text = F.regexp_replace(text, number + r"(?![\p{L}\p{N}])", NUMBER)
    text = F.regexp_replace(text, rf"(?i){NUMBER}([ \t\n\x0B\f\r]+)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{L}\p{N}>,;)][ \t\n\x0B\f\r]{1,9})\p{Lu}[\p{L}'-]*", NAME)
    text = F.regexp_replace(text, r"(?=[^\p{L}\p{N}\s<>])(?<=[\p{L}\p{N}>])[^\p{L}\p{N}\s<>]+(?=\s|$)", "")
    openers = lambda t: F.regexp_replace(t, r"(?=\p{Lu})(?<![\p{L}\p{N}'’-])\p{Lu}[\p{L}'-]*", NAME)
    return bind(text, lambda t: F.array(F.lower(t), F.lower(openers(t))))


def _windows(text: Column, size: int) -> Column:
    """For both readings, the hash of each window of ``size`` template words, in order; a blank text has none."""

    def hashes(w: Column) -> Column:
        window = lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, size)])
        return F.slice(F.transform(w, window), F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0)))

    blank = F.length(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))) == 0
    return F.when(~blank, F.transform(readings(text), lambda t: bind(words_of(t), hashes)))


def _slots(df: DataFrame, side: str, size: int) -> DataFrame:
    """One row for each window and placeholder: where the window is, the place in it and the value that fills it.

    ``_{side}_sure`` is false for a word that is a name only if sentences may begin with one.
    """
    words = F.transform(readings(F.col("_text")), words_of)
    rows = df.withColumns({"_raw": words_of(F.col("_text")), "_words": words, "_windows": _windows(F.col("_text"), size)})
    both = F.arrays_zip(F.get("_windows", F.lit(0)).alias("plain"), F.get("_windows", F.lit(1)).alias("open"))
    rows = rows.select("*", F.posexplode(both).alias(f"_{side}_at", "_both")).drop("_text", "_windows")
    rows = rows.select("*", F.explode(F.array(
        F.struct(F.col("_both.plain").alias("window"), F.lit(False).alias("openers")), F.struct(F.col("_both.open").alias("window"), F.lit(True).alias("openers"))
    )).alias("_reading")).filter(~F.col("_reading.openers") | (F.col("_both.plain") != F.col("_both.open")))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_place"))
    at = F.col(f"_{side}_at") + F.col("_place")
    filled = lambda reading: F.coalesce(F.get(F.get("_words", F.lit(reading)), at).isin(NUMBER, UNIT, NAME, MEASURE), F.lit(False))
    value = F.lower(F.regexp_replace(F.get("_raw", at), r"[^\p{L}\p{N}]+$", ""))
    return rows.filter(filled(0) | (F.col("_reading.openers") & filled(1))).select(
        *[c for c in df.columns if c != "_text"], f"_{side}_at", "_place", F.col("_reading.window").alias("_window"),
        filled(0).alias(f"_{side}_sure"), value.alias(f"_{side}_value"),
    )


def _holding(docs: DataFrame, items: DataFrame, size: int, least_share: float) -> DataFrame:
    """:func:`contaminated` for items cut into windows of ``size`` words."""
    in_both = _windows(F.col("_text"), size)
    pairs = items.select("item_id", in_both.alias("_w")).select("item_id", F.arrays_zip(F.get("_w", F.lit(0)).alias("plain"), F.get("_w", F.lit(1)).alias("open")).alias("_both"))
    both = pairs.select("item_id", F.explode("_both").alias("_both")).select("item_id", F.col("_both.plain").alias("_part"), F.explode(F.array("_both.plain", "_both.open")).alias("_window"))
    windows = both.distinct()
    sizes = windows.groupBy("item_id").agg(F.countDistinct("_part").alias("_size"))
    small = windows.count() <= BROADCAST_WINDOWS  # two numbers a row; a larger benchmark is joined by shuffle
    bounded = F.broadcast if small else lambda df: df

    # The outer form adds no filter that would build all windows again.
    in_docs = docs.select("doc_id", F.explode_outer(F.array_distinct(F.flatten(in_both))).alias("_window"))
    scratch = Scratch(docs.sparkSession, "benchmark-items")
    shares = scratch.write(
        in_docs.join(bounded(windows), on="_window").select("doc_id", "item_id", "_part").distinct()
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("_found"))
        .join(bounded(sizes), on="item_id")
        .select("doc_id", "item_id", (F.col("_found") / F.col("_size")).alias("share"))
        .filter(F.col("share") >= least_share)
    )
    in_items = scratch.write(_slots(items, "item", size))  # they hold texts, so their own size decides how they are joined
    with_slots = shares.join(in_items.select("item_id").distinct(), on="item_id", how="left_semi")
    suspects = docs.join(with_slots.select("doc_id").distinct(), on="doc_id", how="left_semi")
    pairs = (
        _slots(suspects, "doc", size).join(in_items, on=["_window", "_place"])
        .join(with_slots.select("doc_id", "item_id"), on=["doc_id", "item_id"])
        # Windows of one copy of the item lie at one distance from the item's own.
        .groupBy("doc_id", "item_id", (F.col("_doc_at") - F.col("_item_at")).alias("_distance"), "_item_value")
        .agg((F.min("_doc_value") == F.max("_doc_value")).cast("double").alias("_one"), F.max(F.col("_item_sure") | (F.col("_doc_value") != F.col("_item_value"))).alias("_tells"))
        # A sentence that begins with the same word in both texts says nothing about names.
        .filter("_tells")
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n_slots"), F.avg("_one").alias("consistent"))
    )
    return (
        shares.join(pairs, on=["doc_id", "item_id"], how="left")
        .select("doc_id", "item_id", "share", F.coalesce("n_slots", F.lit(0)).alias("n_slots"), F.coalesce("consistent", F.lit(1.0)).alias("consistent"))
        .filter(F.col("consistent") >= LEAST_CONSISTENT)
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, share, n_slots, consistent) of every document that holds a benchmark item.

    ``share`` is the part of the item's different windows found in the document,
    ``consistent`` the part of its placeholder values that correspond to one
    value each (1 without placeholders).  An item of fewer than five words is one
    window of its own length.  NULL and blank texts, and rows with a NULL id,
    match nothing; rows with one id count as one document.
    """
    docs = docs.select("doc_id", F.col("text").alias("_text")).filter(F.col("doc_id").isNotNull())
    items = benchmark.select("item_id", F.col("text").alias("_text")).filter(F.col("item_id").isNotNull() & F.col("_text").isNotNull())
    items = items.withColumn("_size", F.least(F.size(words_of(F.col("_text"))), F.lit(WINDOW_WORDS)))
    sizes = [row[0] for row in items.select("_size").distinct().collect()] or [WINDOW_WORDS]
    found = [_holding(docs, items.filter(F.col("_size") == size).drop("_size"), size, least_share) for size in sorted(sizes)]
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the evidence."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; a row without an id is a document of its own."""
    # Rows without an id go by their text: equal texts hold the same items.
    key = F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, key == F.col("_leak"), "left_anti")
