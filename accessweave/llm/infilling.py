"""Fill-in-the-middle training texts, cut from seekable compressed documents.

A document is a row of independent zstandard frames with cumulative numbers of
units.  To cut it, only the frames in which a cut falls are
decompressed; all others move to their new place as they are.  Digests read the
frames in order, one at a time, so a text is never held as a whole.  A unit is a
word with the white space before it; white space at the end is a unit of its own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessweave.llm.textblocks import word_bounds

FRAME_BYTES = 1 << 16
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
FRAMES = "array<struct<data: binary, n_chars: long>>"
ARROW_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("n_chars", pa.int64())]))


def _chars(data: bytes) -> int:
    """Characters in UTF-8 bytes: all but continuation bytes."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _unit_ends(data: bytes) -> np.ndarray:
    """Byte position behind each unit."""
    _, ends, _ = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return ends if len(ends) and ends[-1] == len(data) or not data else np.append(ends, len(data))


def _frame(data: bytes) -> dict:
    return {"data": zstandard.compress(data, 3), "n_chars": _chars(data)}


def compress_text(data: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[list[dict], list[int]]:
    """Frames of about ``frame_bytes``, cut between units, and the number of units up to each frame's end.

    A longer unit has a frame of its own.
    """
    ends = _unit_ends(data)
    frames, units_to, start = [], [0], 0
    while units_to[-1] < len(ends):
        last = max(units_to[-1] + 1, int(np.searchsorted(ends, start + frame_bytes, side="right")))
        frames.append(_frame(data[start : ends[last - 1]]))
        units_to.append(last)
        start = int(ends[last - 1])
    return frames, units_to[1:]


def cut(frames: list[dict], units_to: list[int], cuts: list[int]) -> list[list[dict]]:
    """The text's parts between ascending cuts, each given as a number of units; only frames with a cut are unpacked."""
    firsts = [0, *units_to]

    def units(i: int, a: int, b: int) -> dict:
        if (a, b) == (firsts[i], firsts[i + 1]):
            return frames[i]
        data = zstandard.decompress(frames[i]["data"])
        ends = np.append(0, _unit_ends(data))
        return _frame(data[ends[a - firsts[i]] : ends[b - firsts[i]]])

    parts = []
    for a, b in zip([0, *cuts], [*cuts, firsts[-1]]):
        inside = range(bisect_right(units_to, a), bisect_left(units_to, b) + 1) if a < b else ()
        parts.append([units(i, max(a, firsts[i]), min(b, firsts[i + 1])) for i in inside])
    return parts


def arrange(parts: dict[str, list[dict]], form: str) -> list[dict]:
    """Frames of the training text: each part behind its mark, in the order of ``form``."""
    return [frame for name in ORDERS[form] for frame in (_frame(MARKS[name]), *parts[name])]


def read(frames: list[dict]) -> Iterator[bytes]:
    """The text of frames, one frame at a time."""
    return (zstandard.decompress(frame["data"]) for frame in frames)


def between_marks(pieces: Iterator[bytes], marks: list[bytes], part: int) -> Iterator[bytes]:
    """What follows ``marks[part]`` up to the next mark; a mark may lie across pieces."""
    now, rest = -1, b""
    for piece in pieces:
        rest += piece
        while now + 1 < len(marks) and (found := rest.find(marks[now + 1])) >= 0:
            if now == part:
                yield rest[:found]
            rest, now = rest[found + len(marks[now + 1]) :], now + 1
        sure = max(0, len(rest) - 2) if now + 1 < len(marks) else len(rest)
        if now == part:
            yield rest[:sure]
        rest = rest[sure:]
    if now == part:
        yield rest


def restore(frames: list[dict], form: str) -> Iterator[bytes]:
    """The original text of a training text, piece by piece."""
    if form not in ORDERS:
        yield from read(frames)
        return
    marks = [MARKS[name] for name in ORDERS[form]]
    for name in ("prefix", "middle", "suffix"):
        yield from between_marks(read(frames), marks, ORDERS[form].index(name))


def _digest(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _mapped(df: DataFrame, used: list[str], made: str, kinds: list[pa.DataType], function: Callable[..., tuple]) -> DataFrame:
    """``df`` with the columns ``made`` that ``function`` gives for each row's ``used`` columns; those are dropped."""
    new = T.StructType.fromDDL(made)
    gone = {*used, *new.names}
    others = [field for field in df.schema if field.name not in gone]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(*values) for values in zip(*[batch.column(name).to_pylist() for name in used])]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], *columns], [*[f.name for f in others], *new.names])

    return df.mapInArrow(run, T.StructType([*others, *new]))


def compress_documents(docs: DataFrame, text_column: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``docs`` with ``frames`` and ``units_to``, the units up to each frame's end, in place of the text.

    A NULL or empty text has no frames.
    """
    texts = docs.withColumn(text_column, F.coalesce(text_column, F.lit("")).cast("binary"))
    kinds = [ARROW_FRAMES, pa.list_(pa.int64())]
    return _mapped(texts, [text_column], f"frames {FRAMES}, units_to array<long>", kinds, lambda data: compress_text(data, frame_bytes))


def infill(stored: DataFrame, form: str = "form", cuts: tuple[str, str] = ("cut_a", "cut_b")) -> DataFrame:
    """``stored`` documents as training texts: ``frames`` is replaced and prefix_chars and middle_chars are added.

    The columns ``cuts`` hold the number of units before the middle and before
    the suffix, column ``form`` ``psm``, ``spm`` or anything else for a text that
    stays as it is.  Texts that hold a mark must stay as they are, or they can't be restored.
    """

    def rearrange(frames: list[dict], units_to: list[int], how: str | None, a: int, b: int) -> tuple:
        if how not in ORDERS:
            return frames, how, None, None
        parts = dict(zip(("prefix", "middle", "suffix"), cut(frames, units_to, [a, b])))
        chars = [sum(frame["n_chars"] for frame in parts[name]) for name in ("prefix", "middle")]
        return arrange(parts, how), how, *chars

    made = f"frames {FRAMES}, {form} string, prefix_chars long, middle_chars long"
    return _mapped(stored, ["frames", "units_to", form, *cuts], made, [ARROW_FRAMES, pa.string(), pa.int64(), pa.int64()], rearrange)


def text_digests(texts: DataFrame, form: str = "form") -> DataFrame:
    """``texts`` with the SHA-256 of each training text and of the original rebuilt from it, in place of ``frames``."""
    digests = lambda frames, how: (how, _digest(read(frames)), _digest(restore(frames, how)))
    return _mapped(texts, ["frames", form], f"{form} string, output_sha256 string, restored_sha256 string", [pa.string()] * 3, digests)


def document_infilling(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Half of the documents as fill-in-the-middle texts, cut at places drawn from their ids, with digests of both forms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    marked = (text == "") | F.greatest(*[F.contains(text, F.lit(mark.decode())) for mark in MARKS.values()])
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draw = lambda i: F.conv(F.substring("_draws", 8 * i + 1, 8), 16, 10).cast("long")
    stored = compress_documents(docs.select("doc_id", "text", marked.alias("_marked"), draws.alias("_draws")))
    stored = stored.withColumn("n", F.coalesce(F.array_max("units_to"), F.lit(0)))
    ends = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    form = F.when(F.col("_marked") | (draw(2) % 100 >= 50), "plain").when(draw(3) % 100 < 80, "spm").otherwise("psm")
    drawn = stored.select("doc_id", "n", "frames", "units_to", form.alias("form"), F.least(*ends).alias("cut_a"), F.greatest(*ends).alias("cut_b"))
    return text_digests(infill(drawn)).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
