"""Document fingerprints by one-permutation MinHash, packed to a few bits per bin.

Each five-word shingle is hashed once.  The hash's top bits name a bin and the
smallest hash of each bin is kept.  A bin without shingles borrows from another:
it tries a fixed random sequence of bins, its own at each place, and takes the
first that is filled, so that two texts borrow alike (optimal densification).
Only the low bits of each value are stored; the share of agreeing bins,
corrected for agreement by chance, estimates the Jaccard similarity of the
shingle sets.  Everything is built-in column functions.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
PROBES = 8
ROWS_PER_RANGE = 4096
MAX_BROADCAST_RANGES = 1_000_000
WHITE_SPACE = " \t\n\x0b\x0c\r"

_REST = (1 << 56) - 1  # the bits of a hash below its bin number


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between white space; a NULL or blank text is one empty word."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), "[\\x20\\x09-\\x0D]+")


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """One hash for each run of ``size`` words; a shorter text is one run."""

    def hashes(w: Column) -> Column:
        run = lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, size)])
        return F.slice(F.transform(w, run), F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))

    return bind(words, hashes)


def _filled(value: Column) -> Column:
    """``value``, or NULL when it marks an empty bin."""
    return F.when(value.bitwiseAND(F.lit(_REST)) != F.lit(_REST), value)


def _bin_minima(hashes: Column) -> Column:
    """Smallest hash of each of the 256 bins in order; an empty bin holds its own largest value."""
    markers = F.array(*[F.lit((b << 56) | _REST) for b in range(-BINS // 2, BINS // 2)])

    def firsts(ordered: Column) -> Column:
        new_bin = lambda h, i: (i == 0) | (F.shiftright(h, 56) != F.shiftright(F.get(ordered, i - 1), 56))
        return F.filter(ordered, new_bin)

    return bind(F.sort_array(F.concat(hashes, markers)), firsts)


def _densified(minima: Column) -> Column:
    """Every bin filled: its own minimum or that of the first filled bin in its sequence of places.

    The first places are a table of constants.  In the rare case that all are
    empty, the sequence goes on in the order of a hash of both bin numbers.
    """
    rng = random.Random(20)
    tables = [F.array(*[F.lit(rng.randrange(BINS)) for _ in range(BINS)]) for _ in range(PROBES)]

    def fill(bins: Column) -> Column:
        def rest(i: Column, filled: Column) -> Column:
            ranked = F.transform(filled, lambda h: F.struct(F.xxhash64(i, F.shiftright(h, 56)).alias("rank"), h.alias("value")))
            return F.array_min(ranked)["value"]

        def all_bins(filled: Column) -> Column:
            # Hashed with the bin number, a value that several bins borrow gives each of them its own bits.
            value = lambda h, i: F.coalesce(_filled(h), *[_filled(F.get(bins, F.get(t, i))) for t in tables], rest(i, filled))
            return F.transform(bins, lambda h, i: F.xxhash64(value(h, i), i))

        return bind(F.filter(bins, lambda h: _filled(h).isNotNull()), all_bins)

    return bind(minima, fill)


def fingerprint(text: Column) -> Column:
    """Packed fingerprint: 16 longs that hold 16 bins of 4 bits each; equal texts have equal fingerprints."""
    def pack(bins: Column) -> Column:
        add = lambda packed, h: F.shiftleft(packed, BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << BITS) - 1)))
        return F.transform(
            F.array(*[F.lit(first) for first in range(1, BINS, 64 // BITS)]),
            lambda first: F.aggregate(F.slice(bins, first, F.lit(64 // BITS)), F.lit(0).cast("long"), add),
        )

    return bind(_densified(_bin_minima(shingle_hashes(words_of(text)))), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1."""
    lowest_bits = F.lit(0x1111111111111111)

    def different(x: Column, y: Column) -> Column:
        pairs = x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1))
        return F.bit_count(pairs.bitwiseOR(F.shiftrightunsigned(pairs, 2)).bitwiseAND(lowest_bits))

    unequal = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, n: total + n)
    by_chance = 1.0 / (1 << BITS)
    return F.greatest(F.lit(0.0), (F.lit(1.0) - unequal / F.lit(float(BINS)) - by_chance) / (1.0 - by_chance))


def as_hex(packed: Column) -> Column:
    """A fingerprint as 256 lower-case hex digits, one per bin."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next_row(
    df: DataFrame,
    id_column: str,
    columns: list[str],
    rows_per_range: int = ROWS_PER_RANGE,
    derive: dict[str, Column] | None = None,
) -> DataFrame:
    """``df`` with ``next_<column>`` from the row with the next larger id; the last row gets the first row's.

    Rows are put in id ranges of equal width, about ``rows_per_range`` rows
    each when ids are spread evenly, and the first row of every range is copied
    to the end of the range before.  So no task sees more than a range, and the
    rows are shuffled once.  Rows with a NULL id come first.  ``derive`` adds
    columns before the shuffle; they also get their ``next_<column>``.
    """
    derive = derive or {}
    low, high, rows = df.agg(F.min(id_column), F.max(id_column), F.count(F.lit(1))).first()
    low, high = low or 0, high or 0
    ranges = max(1, rows // rows_per_range)
    width = max(1, -(-(high - low + 1) // ranges))
    ranged = df.withColumn("_range", F.floor((F.coalesce(F.col(id_column), F.lit(low)) - F.lit(low)) / F.lit(width)))
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(F.col(id_column).alias("id"))).alias("_first"))
    in_order = Window.orderBy("_range")
    last = F.max("_range").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select(
        F.col("_range"), F.col("_first.id").alias("_first_id"), F.coalesce(F.lag("_range").over(in_order), last).alias("_before")
    )
    if ranges <= MAX_BROADCAST_RANGES:  # two numbers each; beyond that, an ordinary join
        firsts = F.broadcast(firsts)
    copies = (
        ranged.join(firsts, on="_range")
        .filter(F.col(id_column).eqNullSafe(F.col("_first_id")))
        .withColumn("_range", F.col("_before"))
        .drop("_first_id", "_before")
    )
    own, copies = (rows.withColumns(derive | {"_copy": F.lit(c)}) for rows, c in ((ranged, False), (copies, True)))
    order = Window.partitionBy("_range").orderBy("_copy", id_column, *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in [*columns, *derive]}
    both = own.unionByName(copies)
    return both.withColumns(following).filter(~F.col("_copy")).drop("_copy", "_range")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its second half replaced by as many characters from the start of ``following``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def edit_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how alike these and the next document are."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", text.alias("text"))
    pairs = with_next_row(docs, "doc_id", ["text"], derive={"_print": fingerprint(F.col("text"))})
    prints = pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        edited_text(F.col("text"), F.col("next_text")).alias("_edited"),
        "_print",
        F.col("next__print").alias("_next_print"),
    ).withColumn("_edited_print", fingerprint(F.col("_edited")))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("_edited", 256).alias("edited_sha256"),
        as_hex(F.col("_print")).alias("fingerprint"),
        as_hex(F.col("_edited_print")).alias("edited_fingerprint"),
        likeness(F.col("_print"), F.col("_edited_print")).alias("near_edited"),
        likeness(F.col("_print"), F.col("_next_print")).alias("near_next"),
    )
