"""Removal of passages that occur more than once, by exact counts of 35-word windows.

Every window has a minimiser: the smallest hash among its six-word runs.
Equal windows have equal minimisers, and neighbouring windows mostly share one,
so a stretch of them travels as one packed string to the bucket of their
minimiser, where sorting shows which windows repeat.  Only minimisers that occur
at least twice can hold repeated windows; the rest of the text never travels.
A minimiser with very many occurrences would make a bucket too large for one
task: its packed strings are counted as a whole first, and the windows of the
different ones travel under their own 128-bit digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.textblocks import mix, span_hashes, text_blocks, word_bounds
from accessweave.workspace import Scratch

WINDOW_WORDS = 35
RUN_WORDS = 6
WINDOWS_PER_PACK = 32
LARGEST_BUCKET = 5000

_REACH = WINDOW_WORDS - RUN_WORDS + 1  # six-word runs in a window
_KEYS = ["_id", "_text_hash"]
_PACK = ["_pack_a", "_pack_b"]


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


class _Windows:
    """All windows of a block of texts with their minimisers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.first_word = word_bounds(data, offsets)
        n = len(self.starts)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first_word))
        self.at = np.zeros(0, np.int64)  # first word of each window
        self.minimiser = self.chosen_hash = np.zeros(0, np.uint64)
        self.chosen = np.zeros(0, np.int64)
        if n < WINDOW_WORDS:
            return
        words = span_hashes(data, self.starts, self.ends)
        runs = np.zeros(n - RUN_WORDS + 1, np.uint64)
        for k in range(RUN_WORDS):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
        runs = mix(runs) | np.uint64(1)
        smallest = _sliding(runs, _REACH, np.minimum)
        inside = self.text[: len(smallest)] == self.text[WINDOW_WORDS - 1 :]
        self.at = np.flatnonzero(inside)
        self.minimiser = smallest[inside]
        # A run is some window's minimiser if the largest minimum around it is its own hash.
        padded = np.zeros(len(runs) + _REACH - 1, np.uint64)
        padded[_REACH - 1 + self.at] = self.minimiser
        self.chosen = np.flatnonzero(_sliding(padded, _REACH, np.maximum) == runs)
        self.chosen_hash = runs[self.chosen]

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """First window and number of windows of each stretch with one minimiser, 32 windows at most."""
        if not len(self.at):
            return self.at, self.at
        new = np.ones(len(self.at), bool)
        new[1:] = (self.minimiser[1:] != self.minimiser[:-1]) | (self.at[1:] != self.at[:-1] + 1) | (self.text[self.at[1:]] != self.text[self.at[:-1]])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(self.at)))
        pieces = -(-length // WINDOWS_PER_PACK)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(first, pieces) + number * WINDOWS_PER_PACK
        return begin, np.minimum(WINDOWS_PER_PACK, np.repeat(first + length, pieces) - begin)


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(2)):
            found = _Windows(data, offsets)
            row = pa.array(first + found.text[found.chosen])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(found.chosen_hash.view(np.int64))], [*_KEYS, "minimiser"]
            )


def _listed(column: pa.Array, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    part = column[rows]
    return part.value_parent_indices().to_numpy(), part.flatten().to_numpy()


def _members(text: np.ndarray, value: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each value is in its own text's list."""
    pair = lambda t, v: mix(np.asarray(t).astype(np.uint64) + np.uint64(1)) ^ v
    return np.isin(pair(text, value), pair(listed[0], listed[1].view(np.uint64)))


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows whose minimiser is in the row's list, as one string each."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(2)):
            found = _Windows(data, offsets)
            begin, length = found.stretches()
            text = found.text[found.at[begin]]
            keep = _members(text, found.minimiser[begin], _listed(batch.column(3), slice(first, first + len(offsets) - 1)))
            begin, length, row = begin[keep], length[keep], pa.array(first + text[keep])
            at = found.at[begin]
            raw = data.tobytes()
            spans = zip(found.starts[at].tolist(), found.ends[at + length + WINDOW_WORDS - 2].tolist())
            packed = [b" ".join(raw[a:b].split()) for a, b in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(found.minimiser[begin].view(np.int64)),
                 pa.array((at - found.first_word[text[keep]]).astype(np.int32)), pa.array(packed, pa.binary())],
                [*_KEYS, "minimiser", "start", "packed"],
            )


def _window_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each packed string, with a digest of two 64-bit hashes."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(3)):
            starts, ends, first_word = word_bounds(data, offsets)
            words = span_hashes(data, starts, ends)
            counts = np.diff(first_word) - WINDOW_WORDS + 1
            text = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            at, row = first_word[text] + number, pa.array(first + text)
            digests = []
            for factor in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
                total = np.zeros(len(at), np.uint64)
                for k in range(WINDOW_WORDS):
                    total = mix(total + words[at + k]) * np.uint64(factor)
                digests.append(pa.array(total.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(row) for c in range(3)), pa.array(np.int64(1) << number), *digests],
                [*_PACK, "_copies", "bit", "digest_a", "digest_b"],
            )


def _crowded_masks(packs: DataFrame) -> DataFrame:
    """Masks of repeated windows where a minimiser is too frequent for one task.

    Equal packed strings are counted first, each task combining its own.  All
    windows of a string that occurs twice repeat; each different string then
    sends its windows once, under their own digests.
    """
    named = packs.withColumns({"_pack_a": F.xxhash64("packed"), "_pack_b": F.xxhash64(F.lit(1), "packed")})
    different = named.groupBy(*_PACK, F.col("packed").cast("string").alias("packed")).agg(F.count(F.lit(1)).alias("_copies"))
    windows = different.select(*_PACK, "_copies", "packed").mapInArrow(
        _window_digests, "_pack_a long, _pack_b long, _copies long, bit long, digest_a long, digest_b long"
    )
    digests = ["digest_a", "digest_b"]
    twice = windows.groupBy(*digests).agg(F.sum("_copies").alias("_n")).filter(F.col("_n") > 1)
    single = windows.filter(F.col("_copies") == 1).join(twice, on=digests, how="left_semi").groupBy(*_PACK).agg(F.sum("bit").alias("mask"))
    n_windows = F.size(F.split("packed", " ")) - (WINDOW_WORDS - 1)
    copied = different.filter(F.col("_copies") > 1).withColumn("_windows", n_windows).select(*_PACK, F.expr("shiftleft(1L, _windows) - 1").alias("mask"))
    return named.select(*_KEYS, "start", *_PACK).join(single.unionByName(copied), on=_PACK).select(*_KEYS, "start", "mask")


def repeated_windows(packs: list[bytes]) -> list[int]:
    """For each packed string a bit mask of its windows that occur again in it or in another."""
    windows = []
    for number, packed in enumerate(packs):
        ends = list(accumulate(len(word) + 1 for word in packed.split(b" ")))
        begin = 0
        for k in range(len(ends) - WINDOW_WORDS + 1):
            windows.append((packed[begin : ends[k + WINDOW_WORDS - 1] - 1], number, k))
            begin = ends[k]
    windows.sort()
    masks = [0] * len(packs)
    for one, other in zip(windows, windows[1:]):
        if one[0] == other[0]:
            masks[one[1]] |= 1 << one[2]
            masks[other[1]] |= 1 << other[2]
    return masks


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of repeated windows; rows arrive sorted by minimiser, and a bucket may span batches."""

    def counted(bucket: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(bucket).combine_chunks()
        minimiser, packed = table.column("minimiser").to_numpy(), table.column("packed").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(minimiser)) + 1).tolist(), len(packed)]
        masks = [mask for a, b in zip(cuts, cuts[1:]) for mask in repeated_windows(packed[a:b])]
        return table.select([*_KEYS, "start"]).append_column("mask", pa.array(masks, pa.int64())).to_batches()[0]

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        minimiser = batch.column("minimiser").to_numpy()
        last = int(np.searchsorted(minimiser, minimiser[-1]))  # where the last, perhaps unfinished, bucket begins
        if last or (waiting and waiting[-1].column("minimiser")[-1].as_py() != minimiser[0]):
            yield counted([*waiting, batch.slice(0, last)]) if last else counted(waiting)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield counted(waiting)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and the kept text of each row, from its repeated windows."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            rows = slice(first, first + len(offsets) - 1)
            starts, ends, first_word = word_bounds(data, offsets)
            covered = np.zeros(len(starts) + 1, np.int64)
            text, start = _listed(batch.column(2), rows)
            _, mask = _listed(batch.column(3), rows)
            for k in range(WINDOWS_PER_PACK):
                hit = (mask >> k) & 1 == 1
                begin = first_word[text[hit]] + start[hit] + k
                np.add.at(covered, begin, 1)
                np.add.at(covered, begin + WINDOW_WORDS, -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed = np.concatenate([[0], np.cumsum(gone)])
            kept = []
            raw = data.tobytes()
            for a, b, w, v in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first_word[:-1].tolist(), first_word[1:].tolist()):
                words = raw[a:b].split()
                if removed[v] > removed[w]:
                    words = [word for word, lost in zip(words, gone[w:v].tolist()) if not lost]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(first_word)), pa.array(removed[first_word[1:]] - removed[first_word[:-1]]), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "text", "n_words", "n_removed", "kept_text"],
            )


def remove_repeats(docs: DataFrame, carried: list[str], largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """(row, text, n_words, n_removed, kept_text) of each row; ``row`` holds the columns ``carried``, whatever their names.

    A word goes when it lies in any 35-word window whose words also start
    somewhere else, in another row or the same.  Kept words are joined by one
    space.  A NULL text has no words.  Repeated rows count as separate texts.
    Rows are known by their id and text, those without an id by 128 bits of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carried if c != "text"])
    # Both joins below take the same columns of the texts, so that one shuffle serves them.
    whole = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), text)).alias("_id"), F.xxhash64(text).alias("_text_hash"), F.col("text").alias("_text"), row.alias("row"))
    scratch = Scratch(docs.sparkSession, "minimisers")
    minimisers = scratch.write(whole.select(*_KEYS, "_text").mapInArrow(_minimisers, "_id long, _text_hash long, minimiser long"))
    # Stored, so that the join below reads it by a shuffle of its own and a very frequent minimiser can be split.
    counts = scratch.write(minimisers.groupBy("minimiser").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    crowded = F.col("_n") > largest_bucket
    lists = minimisers.join(counts, on="minimiser").groupBy(*_KEYS).agg(
        F.collect_set(F.when(~crowded, F.col("minimiser"))).alias("shared"),
        F.collect_set(F.when(crowded, F.col("minimiser"))).alias("crowded"),
    )
    marked = whole.join(lists, on=_KEYS)
    packs = {
        name: marked.select(*_KEYS, "_text", name, "row").filter(F.size(name) > 0).mapInArrow(
            _packs, "_id long, _text_hash long, minimiser long, start int, packed binary"
        )
        for name in ("shared", "crowded")
    }
    in_buckets = packs["shared"].repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _count_buckets, "_id long, _text_hash long, start int, mask long"
    )
    found = (
        in_buckets.filter(F.col("mask") != 0).unionByName(_crowded_masks(packs["crowded"]))
        .groupBy(*_KEYS).agg(F.collect_list(F.struct("start", "mask")).alias("_found"))
        .select(*_KEYS, F.col("_found.start").alias("_starts"), F.col("_found.mask").alias("_masks"))
    )
    none = lambda c, kind: F.coalesce(F.col(c), F.array().cast(f"array<{kind}>"))
    joined = whole.join(found, on=_KEYS, how="left").select("row", "_text", none("_starts", "int"), none("_masks", "long"))
    kind = whole.schema["row"].dataType.simpleString()
    kept = joined.mapInArrow(_without_repeats, f"row {kind}, text string, n_words long, n_removed long, kept_text string")
    return kept


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many lie in repeated passages, and a digest of what is kept."""
    cleaned = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"), ["doc_id"])
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; texts without any stay as they are.

    ``n_chars``, where present, is counted anew.  Documents of which nothing is left go.
    """
    cleaned = remove_repeats(docs, docs.columns).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    cut = F.col("n_removed") > 0
    own = {name: F.col("row")[name] for name in docs.columns if name != "text"} | {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.when(cut, F.char_length("kept_text")).otherwise(own["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[own[name].alias(name) for name in docs.columns])
