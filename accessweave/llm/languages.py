"""Language of each text by its nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter n-grams.  Every
language has several centroids, found by clustering sample texts, so that
different kinds of text of one language do not blur into one average.  The
centroid with the largest cosine decides; a text farther from it than the
sample texts were is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessweave.llm.samples import bounded_sample, held_out
from accessweave.llm.textblocks import text_blocks

DIMENSIONS = 4096
CENTROIDS_PER_LANGUAGE = 4
TRAINING_ROWS_PER_LANGUAGE = 1000
FOLDS = 4
ROUNDS = 12
UNKNOWN = "und"

# ASCII letters in lower case; digits, signs and white space all count as a gap.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = 32
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed counts of each text's two- and three-byte runs, one row per text."""
    texts = len(offsets) - 1
    letters = _LETTER[data].astype(np.uint32)
    text = np.repeat(np.arange(texts, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    counts = np.zeros(texts * DIMENSIONS, np.int64)
    code = letters
    for length in (2, 3):
        code = (code[:-1] << np.uint32(8)) | letters[length - 1 :]
        inside = text[: len(code)] == text[length - 1 :]
        bucket = ((code * np.uint32(2654435761)) ^ np.uint32(length)) >> np.uint32(20)
        counts += np.bincount(text[: len(code)][inside] + bucket[inside], minlength=len(counts))
    return counts.reshape(texts, DIMENSIONS)


def _vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(term_counts(data, offsets).astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every hashed n-gram over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, data, offsets in text_blocks(batch.column(0)):
                having += (term_counts(data, offsets) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(rows, having))], ["term", "n"])

    totals = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    having = np.zeros(DIMENSIONS + 1)
    having[totals.term.to_numpy() + 1] = totals.n
    return np.log((1 + having[0]) / (1 + having[1:])).astype(np.float32) + 1


def cluster(vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of ``vectors`` and, for each, the least cosine of its members."""
    centres = vectors[:1]
    while len(centres) < min(wanted, len(vectors)):  # next: the vector farthest from all so far
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(ROUNDS):
        member = (vectors @ centres.T).argmax(axis=1)
        sums = np.vstack([vectors[member == c].sum(axis=0) if (member == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centres.T
    member = cosines.argmax(axis=1)
    return centres, np.array([cosines[member == c, c].min(initial=1.0) for c in range(len(centres))])


def train(docs: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> dict:
    """Inverse frequencies of all training texts and the centroids of each language.

    Texts with a language outside the held-out fold are training texts.  Up to
    ``rows_per_language`` of each language are clustered, one language a task.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", FOLDS))
    idf = inverse_frequencies(usable)
    chosen = F.broadcast(bounded_sample(usable.select("doc_id", F.col("lang").alias("_lang")), "_lang", "doc_id", rows_per_language))
    sample = docs.select("doc_id", "text").join(chosen, on="doc_id").select("_lang", "text")

    def centroids(table: pa.Table) -> pa.Table:
        rows = [_vectors(d, o, idf) for chunk in table.column("text").chunks for _, d, o in text_blocks(chunk)]
        centres, least = cluster(np.vstack(rows), CENTROIDS_PER_LANGUAGE)
        return pa.table({"lang": [table.column("_lang")[0].as_py()] * len(centres), "centroid": list(centres.astype(np.float64)), "least_cosine": least.astype(np.float64)})

    found = sample.groupBy("_lang").applyInArrow(centroids, "lang string, centroid array<double>, least_cosine double").toPandas()
    found = found.sort_values(["lang", "least_cosine"])
    return {"idf": idf, "langs": list(found.lang), "centroids": np.array(list(found.centroid), np.float32).reshape(-1, DIMENSIONS), "least": found.least_cosine.to_numpy()}


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` marks texts
    farther from it than all its sample texts.  A NULL text or one without any
    letter is ``und`` with score 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, cosine = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, data, offsets in text_blocks(batch.column(1)):
                if model["langs"]:
                    near = _vectors(data, offsets, model["idf"]) @ model["centroids"].T
                    best[first : first + len(near)], cosine[first : first + len(near)] = near.argmax(axis=1), near.max(axis=1)
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(model["langs"])
            langs = [model["langs"][b] if k else UNKNOWN for b, k in zip(best, known)]
            rejected = ~known | (cosine < model["least"][best] if model["langs"] else True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(np.where(known, np.clip(cosine, 0, 1), 0.0)), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("_letters")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters).mapInArrow(compute, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the documents set aside from training marked."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict(docs, train(docs))
    return found.select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "lang_pred", "score", "rejected")
