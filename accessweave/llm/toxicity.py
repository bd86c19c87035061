"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip a word, each counted
once per document.  Every feature has its own learning rate, and the L1 penalty
leaves only features that matter with a weight, so the trained model is a short
sorted table that travels to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.samples import bounded_sample, held_out
from accessweave.llm.textblocks import ASCII_LOWER, mix, span_hashes, text_blocks, word_bounds

TRAINING_ROWS_PER_CLASS = 4000
THRESHOLD = 0.3
FOLDS = 4
EPOCHS = 12
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 0.0
LEAST_DOCUMENTS = 3


# Letters A to Z in lower case; ASCII signs separate words like white space.
_WORD_BYTES = np.where(np.array([b > 127 or chr(b).isalnum() for b in range(256)]), ASCII_LOWER, np.uint8(32)).astype(np.uint8)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature hash) of every word, word pair and pair around a skipped word."""
    data = _WORD_BYTES[data]
    starts, ends, first_word = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    texts, features = [text], [words]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + mix(words[gap:] + np.uint64(gap)))
        texts.append(text[gap:][same])
        features.append(pairs[same])
    return np.concatenate(texts), np.concatenate(features)


def ftrl(documents: list[np.ndarray], labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and the intercept, from each document's feature numbers and label."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    weigh = lambda i: np.where(np.abs(z[i]) <= L1, 0.0, (np.sign(z[i]) * L1 - z[i]) / ((SMOOTHING + np.sqrt(n[i])) / RATE + L2))
    for _ in range(EPOCHS):
        for features, label in zip(documents, labels):
            i = np.append(features, size)
            w = weigh(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / RATE * w
            n[i] += gradient**2
    weights = weigh(np.arange(size + 1))
    return weights[:-1], float(weights[-1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, labels = [], []
    for batch in batches:
        labels.extend(batch.column(1).to_pylist())
        for _, data, offsets in text_blocks(batch.column(0)):
            text, features = _features(data, offsets)
            order = np.argsort(text, kind="stable")
            documents += [np.unique(f) for f in np.split(features[order], np.searchsorted(text[order], np.arange(1, len(offsets) - 1)))]
    if not documents:
        return
    known, counts = np.unique(np.concatenate(documents), return_counts=True)
    known = known[counts >= LEAST_DOCUMENTS]
    order = np.random.default_rng(0).permutation(len(documents))
    numbered = [np.flatnonzero(np.isin(known, documents[d], assume_unique=True)) if len(documents[d]) > len(known) else
                _positions(known, documents[d]) for d in order]
    weights, intercept = ftrl(numbered, np.array(labels)[order], len(known))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(known[kept].view(np.int64), 0)), pa.array(np.append(weights[kept], intercept)), pa.array(np.arange(len(kept) + 1) == len(kept))],
        ["feature", "weight", "is_intercept"],
    )


def _positions(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return at[known[at] == features]


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> tuple[np.ndarray, np.ndarray, float]:
    """(feature hashes, weights, intercept) learned from labelled documents outside the held-out fold.

    At most ``rows_per_class`` documents of each label are used, so one task can
    hold them; their texts are read whole.  Without labels every score is 0.5.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("_label")).filter(F.col("_label").isin(0, 1) & ~held_out("doc_id", FOLDS))
    present = docs.select("doc_id").join(known, on="doc_id").distinct()
    sample = F.broadcast(bounded_sample(present, "_label", "doc_id", rows_per_class))
    rows = docs.select("doc_id", "text").join(sample, on="doc_id").select("text", "_label")
    model = rows.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(_fit, "feature long, weight double, is_intercept boolean").toPandas()
    entries = model[~model.is_intercept].sort_values("weight")
    keys = entries.feature.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], entries.weight.to_numpy(float)[order], float(model.weight[model.is_intercept].sum())


def _scores(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    keys, weights, intercept = model
    sums = np.full(len(texts), intercept)
    for first, data, offsets in text_blocks(texts):
        text, features = _features(data, offsets)
        if len(keys) and len(features):
            at = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == features)
            once = np.unique(text[hit] * len(keys) + at[hit])
            sums += np.bincount(first + once // len(keys), weights[once % len(keys)], len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every row: the probability that its text is toxic; NULL and empty texts get the base rate."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the documents set aside from training marked."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = score(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scores.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score reaches the threshold; each row is judged by its own text, with or without an id.

    All rows stay when the labels of ``docs`` are too few to tell toxic words from others.
    """
    model = train(docs, labels)
    if not len(model[0]):
        return docs
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), model) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
