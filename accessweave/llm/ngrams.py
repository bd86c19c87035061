"""Perplexity scores from an interpolated modified Kneser-Ney trigram model.

Counts are made in Spark and stored as sorted hash arrays below the shared
checkpoint folder; scoring tasks map the arrays into memory.  A text's tokens
are its words in lower case (letters A to Z) and one end mark; two begin marks
come before them as context.

The probability of a word after a context is (c - D + G * p) / C: c is how often
the word follows, C how often any word does, D one of three discounts by the size
of c, G what the discounts took away, and p the probability after the context
without its first word.  The longest sequences count every occurrence, shorter
ones how many different words come before them.  Below single words, every known
word and one unknown word are equally likely.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.hash_arrays import HashArrays, packed_by_shard, sequence_keys, store, summed, unpack
from accessweave.llm.samples import held_out
from accessweave.llm.textblocks import ASCII_LOWER, span_hashes, text_blocks, word_bounds
from accessweave.workspace import checkpoint_root

FOLDS = 7
ORDER = 3
SHARD_BYTES = 8 << 20
SEQUENCES_AT_ONCE = 1 << 20
# Repeated documents can make the estimated discounts 0; then nothing would be left for unseen words.
LEAST_DISCOUNT = 0.1
END, BEGIN = np.uint64(1), np.uint64(2)

# A row holds packed counts for a shard, or says which file holds the counts of a shard's sequences of one length.
_ROWS = "shard int, packed binary, length int, name string, n long, totals array<long>"
_ARROW_ROWS = pa.schema([
    ("shard", pa.int32()), ("packed", pa.binary()), ("length", pa.int32()), ("name", pa.string()), ("n", pa.int64()), ("totals", pa.list_(pa.int64())),
])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the begin marks, words and end mark of all texts in a row, where each text begins, and which are predicted."""
    data = ASCII_LOWER[data]
    starts, ends, first_word = word_bounds(data, offsets)
    begins = first_word + ORDER * np.arange(len(first_word))
    tokens = np.full(begins[-1], END, np.uint64)
    predicted = np.ones(len(tokens), bool)
    for mark in range(ORDER - 1):
        tokens[begins[:-1] + mark] = BEGIN
        predicted[begins[:-1] + mark] = False
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    tokens[np.arange(len(starts)) + ORDER * texts + ORDER - 1] = span_hashes(data, starts, ends)
    return tokens, begins, predicted


def _look_up(words: HashArrays, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of every token; an unknown word has the largest number and count 0."""
    keys, where = np.unique(sequence_keys(tokens[None]), return_inverse=True)
    numbers, counts = words.find(keys)
    return numbers.astype(np.uint64)[where], counts[where, 0]


def _ending_at(numbers: np.ndarray, length: int) -> np.ndarray:
    """The sequence of ``length`` tokens that ends at each token (those of the first tokens have no meaning)."""
    return np.stack([np.roll(numbers, back) for back in range(length - 1, -1, -1)])


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discount of a count of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    base = n[0] / max(n[0] + 2 * n[1], 1)
    return np.array([0.0] + [float(np.clip(k - (k + 1) * base * n[k] / n[k - 1], LEAST_DISCOUNT, k)) if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)])


class KneserNeyModel:
    """Stored counts and the few totals that scoring needs.

    ``words`` holds how often each word occurs.  ``sequences`` holds, by length,
    the count of each sequence; shorter ones also have the sum of the counts that
    follow them and how many of these are 1, 2 and larger.  ``totals`` holds, by
    length, the sum of all counts, how many are 1, 2, 3 and 4, and how many there are.
    """

    def __init__(self, words: HashArrays, tokens: int, sequences: dict[int, HashArrays], totals: dict[int, np.ndarray]):
        self.words, self.tokens, self.sequences = words, tokens, sequences
        self.vocabulary = max(words.rows - 1, 0)  # the begin mark is never predicted
        self.discounts = {length: _discounts(t[1:5]) for length, t in totals.items()}
        t = totals[1]
        self.followers_of_nothing = np.array([t[0], t[1], t[2], t[5] - t[1] - t[2]])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(tokens, known tokens, base score, score) of every text."""
        tokens, begins, predicted = _tokens(data, offsets)
        numbers, counts = _look_up(self.words, tokens)
        at = np.flatnonzero(predicted)
        p = np.full(len(at), 1 / (self.vocabulary + 1))
        followers = np.tile(self.followers_of_nothing, (len(at), 1))
        for length in range(1, ORDER + 1):
            keys, where = np.unique(sequence_keys(_ending_at(numbers, length)), return_inverse=True)
            stats = self.sequences[length].find(keys)[1][where]
            seen, discounts = stats[at, 0], self.discounts[length]
            total = followers[:, 0]
            discounted = seen - discounts[np.minimum(seen, 3)] + followers[:, 1:] @ discounts[1:] * p
            p = np.where(total > 0, discounted / np.maximum(total, 1), p)
            followers = stats[at - 1, 1:]
        counts = counts[at]
        base = (counts + 1) / (self.tokens + self.vocabulary + 1)
        sizes = np.diff(begins) - ORDER + 1
        text = np.repeat(np.arange(len(sizes)), sizes)
        add = lambda values: np.bincount(text, values, len(sizes))
        return sizes, add(counts > 0).astype(np.int64), add(np.log10(base)), add(np.log10(p))


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ARROW_ROWS)


def _count(texts: DataFrame, length: int, shards: int, words: HashArrays | None = None) -> DataFrame:
    """Packed counts of all sequences of ``length`` tokens that end at a predicted one, added up while they fit in little memory.

    Without ``words``, the hashes of all single tokens are counted.
    """

    def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        tokens, _, predicted = _tokens(data, offsets)
        return tokens[None] if words is None else _ending_at(_look_up(words, tokens)[0], length)[:, predicted]

    def added(parts: list) -> tuple:
        return summed(np.hstack([p[1] for p in parts]), np.concatenate([p[2] for p in parts]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                found = sequences(data, offsets)
                waiting.append(summed(found, np.ones((found.shape[1], 1), np.int64)))
                size += len(waiting[-1][0])
                if size >= SEQUENCES_AT_ONCE:
                    yield _rows(packed_by_shard(*added(waiting), shards))
                    waiting, size = [], 0
        if waiting:
            yield _rows(packed_by_shard(*added(waiting), shards))

    return texts.mapInArrow(count, _ROWS)


def _shorter(sequences: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What sequences tell of those one token shorter: each comes after one more word, and is followed by their counts."""
    seen = counts > 0
    sequences, counts = sequences[:, seen], counts[seen]
    none = np.zeros(len(counts), np.int64)
    as_end = np.column_stack([none + 1, none, none, none, none])
    as_context = np.column_stack([none, counts, counts == 1, counts == 2, counts > 2])
    return summed(np.hstack([sequences[1:], sequences[:-1]]), np.vstack([as_end, as_context]))


def _merge(packed: DataFrame, length: int, shards: int, folder: str, pass_on: bool) -> DataFrame:
    """Store each shard's counts and name its file; with ``pass_on``, also return what they tell of shorter sequences."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            files = batch.column(1).is_null()
            yield batch.filter(files)
            for shard, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block.is_valid:
                    parts[shard].append(block.as_py())
        for shard in sorted(parts):
            blocks = [unpack(block) for block in parts.pop(shard)]
            keys, sequences, sums = summed(np.hstack([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks]))
            del blocks
            counts = sums[:, 0]
            totals = [int(counts.sum()), *(int((counts == k).sum()) for k in (1, 2, 3, 4)), int((counts > 0).sum())]
            yield _rows([{"shard": shard, "length": length, "name": store(folder, keys, sums), "n": len(keys), "totals": totals}])
            if pass_on:
                for row in packed_by_shard(*_shorter(sequences, counts), shards):
                    yield _rows([row])

    return packed.repartition(shards, "shard").mapInArrow(merge, _ROWS)


def train(docs: DataFrame) -> KneserNeyModel:
    """Count all ``docs`` and store the model; nothing is sampled or left out.

    Shards grow in number with the bytes of text, so each stays small enough for
    one task.  The driver sees ``ORDER`` + 1 rows for each shard.
    """
    folder = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/ngrams-{uuid.uuid4().hex}"
    texts = docs.select("text")
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(8, -(-size // SHARD_BYTES))

    def arrays(files: list, columns: int) -> tuple[HashArrays, np.ndarray]:
        totals = np.sum([r.totals for r in files], axis=0) if files else np.zeros(6, np.int64)
        return HashArrays(folder, shards, {r.shard: (r.name, r.n) for r in files}, columns), totals

    words, word_totals = arrays(_merge(_count(texts, 1, shards), 1, shards, folder, pass_on=False).collect(), 1)
    counted = _count(texts, ORDER, shards, words)
    for length in range(ORDER, 0, -1):
        counted = _merge(counted, length, shards, folder, pass_on=length > 1)
    files = counted.collect()
    stored = {length: arrays([r for r in files if r.length == length], 1 if length == ORDER else 5) for length in range(1, ORDER + 1)}
    begin_marks = (ORDER - 1) * rows
    return KneserNeyModel(words, int(word_totals[0]) - begin_marks, {k: v[0] for k, v in stored.items()}, {k: v[1] for k, v in stored.items()})


def score(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row; scores are log10 probabilities of the whole text.

    A NULL or blank text is its end mark alone.  ``base_score`` is that of single word counts plus one.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(data, offsets) for _, data, offsets in text_blocks(batch.column(1))]
            if parts:
                columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and single-word log probability of every document, learned outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.filter(~held_out("doc_id", FOLDS)))
    return score(docs, model).select(
        "doc_id", held_out("doc_id", FOLDS).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
