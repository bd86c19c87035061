"""SimHash near-duplicate groups: 64-bit fingerprints that differ in few bits are linked.

Fingerprints are compared exactly and completely.  Two fingerprints that differ
in at most ``d`` bits agree in at least one of ``d + 1`` equal blocks of bits,
so every distinct fingerprint travels once per block to the others that share
that block's value.  There they are sorted by Gray rank, which puts similar
patterns side by side, and indexed by nodes: each node keeps the bits all its
fingerprints share.  A search adds up the differences to those shared bits and
drops whole nodes once they exceed the limit.  What is linked travels on as a
star around the smallest document, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.textblocks import ASCII_LOWER, text_blocks, word_bounds
from accessweave.operators.components import component_labels
from accessweave.workspace import Scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
NODE_SIZES = (1024, 32)
PAIRS_AT_ONCE = 1 << 21


def _bit_majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text: a bit is set when over half of the text's hashes set it."""
    prints = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return prints
    firsts = (np.cumsum(counts) - counts)[some]
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), firsts)
        prints[some] |= (2 * ones.astype(np.int64) > counts[some]).astype(np.uint64) << np.uint64(bit)
    return prints


def _block_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    data = ASCII_LOWER[data]
    starts, ends, first_word = word_bounds(data, offsets)
    words = np.diff(first_word)
    # One space between words: each word is followed by one separator byte.
    lengths = ends - starts
    joined_starts = np.cumsum(lengths + 1) - lengths - 1
    joined = b" ".join(
        word for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for word in data[a:b].tobytes().split()
    )
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    text_of = np.repeat(np.arange(len(words)), shingles)
    begin = first_word[text_of] + np.arange(len(text_of)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    end = np.minimum(begin + shingle_words, first_word[text_of + 1]) - 1
    bounds = zip(joined_starts[begin].tolist(), (joined_starts[end] + lengths[end]).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in bounds), np.uint64, len(begin))
    return _bit_majorities(hashes, shingles)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint holds the 64 bits as a signed long.

    Letters A to Z count as lower case.  A text with fewer words than a shingle
    is one shingle; a NULL, empty or blank text has fingerprint zero.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_block_fingerprints(data, offsets, shingle_words) for _, data, offsets in text_blocks(batch.column(1))]
            prints = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return source.mapInArrow(compute, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a`` and ``b``; every entry points at its group's smallest index."""
    while True:
        parent = _roots(parent)
        x, y = parent[a], parent[b]
        open_ = x != y
        if not open_.any():
            return parent
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def _spread(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, member) for every member ``firsts[row] .. firsts[row] + counts[row] - 1``."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[row]


class _Nodes:
    """Runs of up to ``size`` neighbours in Gray order within a bucket, with the bits each run shares."""

    def __init__(self, codes: np.ndarray, bucket_starts: np.ndarray, bucket_ends: np.ndarray, size: int):
        per_bucket = -(-(bucket_ends - bucket_starts) // size)
        bucket, number = _spread(np.zeros(len(per_bucket), np.int64), per_bucket)
        self.starts = bucket_starts[bucket] + number * size
        self.ends = np.minimum(self.starts + size, bucket_ends[bucket])
        self.first_of_bucket = np.cumsum(per_bucket) - per_bucket
        self.per_bucket = per_bucket
        self.pattern = np.bitwise_and.reduceat(codes, self.starts)
        self.shared = ~(np.bitwise_or.reduceat(codes, self.starts) ^ self.pattern)


def near_links(keys: np.ndarray, codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices (member, root) that connect all codes of equal key within ``max_distance`` bits.

    Codes of one key that are linked directly or through others get one root.
    """
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    parent = np.arange(len(codes))
    beside = np.flatnonzero((keys[1:] == keys[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_distance))
    parent = _unite(parent, beside, beside + 1)

    bucket_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    bucket_ends = np.r_[bucket_starts[1:], len(codes)]
    large = bucket_ends - bucket_starts > 1
    bucket_starts, bucket_ends = bucket_starts[large], bucket_ends[large]
    if not len(bucket_starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    upper, lower = (_Nodes(codes, bucket_starts, bucket_ends, size) for size in NODE_SIZES)
    ratio = NODE_SIZES[0] // NODE_SIZES[1]

    def surviving(nodes: _Nodes, query: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Pairs whose node starts at or after the query, may hold a near code and isn't wholly linked already."""
        near = np.bitwise_count((codes[query] ^ nodes.pattern[node]) & nodes.shared[node]) <= max_distance
        return near & (nodes.ends[node] > query + 1)

    bucket_of, members = _spread(bucket_starts, bucket_ends - bucket_starts)
    work = np.cumsum(upper.per_bucket[bucket_of])
    first = 0
    while first < len(members):
        last = max(first + 1, int(np.searchsorted(work, (work[first - 1] if first else 0) + PAIRS_AT_ONCE // ratio, side="right")))
        bucket = bucket_of[first:last]
        row, node = _spread(upper.first_of_bucket[bucket], upper.per_bucket[bucket])
        query = members[first:last][row]
        keep = surviving(upper, query, node)
        query, node, bucket = query[keep], node[keep], bucket[row][keep]
        inside = node - upper.first_of_bucket[bucket]
        child = lower.first_of_bucket[bucket] + inside * ratio
        row, node = _spread(child, np.minimum(ratio, lower.first_of_bucket[bucket] + lower.per_bucket[bucket] - child))
        query = query[row]
        keep = surviving(lower, query, node)
        query, node = query[keep], node[keep]
        for part in range(0, len(query), PAIRS_AT_ONCE // NODE_SIZES[1]):
            q, n = query[part : part + PAIRS_AT_ONCE // NODE_SIZES[1]], node[part : part + PAIRS_AT_ONCE // NODE_SIZES[1]]
            row, other = _spread(lower.starts[n], lower.ends[n] - lower.starts[n])
            q = q[row]
            near = (other > q) & (np.bitwise_count(codes[q] ^ codes[other]) <= max_distance)
            parent = _unite(parent, q[near], other[near])
        first = last
    parent = _roots(parent)
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return order[linked], order[parent[linked]]


def fingerprint_links(distinct_prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) document pairs that connect all fingerprints within ``max_distance`` bits.

    ``distinct_prints`` has one row (fingerprint, doc_id) per fingerprint.
    """
    blocks = max_distance + 1
    width = 64 // blocks
    keyed = distinct_prints.select(
        F.posexplode(F.array(*[
            F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << (width if i < max_distance else 64 - i * width)) - 1))
            for i in range(blocks)
        ])).alias("_block", "_bits"),
        "fingerprint",
        "doc_id",
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        block, bits, codes, ids = (np.concatenate([part.column(i).to_numpy() for part in parts]) for i in range(4))
        member, root = near_links(bits * blocks + block, codes.view(np.uint64), max_distance)
        yield pa.RecordBatch.from_arrays([pa.array(ids[member]), pa.array(ids[root])], ["src", "dst"])

    return keyed.repartition("_block", "_bits").mapInArrow(link, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest document id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits, the row's own id
    included.  Repeated rows stay repeated; rows with a NULL id take part with
    their fingerprint and have a NULL component only when no id is reachable.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).filter(F.col("doc_id").isNotNull())
    labels = component_labels(fingerprint_links(distinct, max_distance))
    groups = distinct.join(labels, distinct.doc_id == labels.id, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups, on="fingerprint", how="left").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the one with the smallest id.

    Repeated rows are duplicates like any others.  A row without an id is kept
    when no row of its group has one.
    """
    # Ids may be missing or repeated, so rows get numbers of their own; storing them keeps the numbers fixed.
    rows = Scratch(docs.sparkSession, "numbered-rows").write(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows, "_row", text_column).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col("_row").alias("row"))
    first = groups.join(rows.select("_row", id_column), on="_row").groupBy("component_id").agg(F.min(order).alias("_first"))
    return rows.join(first.select(F.col("_first.row").alias("_row")), on="_row", how="left_semi").select(*docs.columns)
