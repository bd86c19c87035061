"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it came from.

The text is first normalised as the model's compiled character map says: at
each place the longest mapped prefix is replaced, and every byte written notes
the source byte it stands for.  The normalised text is cut where a word begins
after something else, since no piece of the vocabulary reaches across such a
place.  Words are segmented by the sentencepiece library and remembered, so a
frequent word is segmented once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"  # how the model writes a space
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64
BATCH_BYTES = 1 << 22


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes and their zero-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._replacements = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""
        found, node = None, self._children(self._units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self._units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                found = end + 1 - at, self._units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._replacements[found[1] : self._replacements.index(b"\0", found[1])]


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that write a space before each word are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type in (1, 4)):
            raise ValueError("a piece of this model spans two words")
        # Normalisation is done here; the library only segments.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._segment = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode
        self._bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode() if p.type != 2 else b" \xe2\x81\x87 "
            for p in proto.pieces
        ]
        self._lengths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces])
        self._words: dict[str, list[int]] = {}
        self._cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text and, for each of its bytes and its end, the byte of the original it stands for."""
        source = text.encode()
        if not self._map and not self._trim:
            written = text.replace(" ", SPACE)
            widths = np.where(np.frombuffer(source, np.uint8) == 32, 3, 1)
            origin = np.append(np.repeat(np.arange(len(source)), widths), len(source))
        else:
            parts, origins, at = [], [], 0
            while at < len(source):
                width = 1 if source[at] < 0x80 else 2 if source[at] < 0xE0 else 3 if source[at] < 0xF0 else 4
                length, new = (self._map and self._map.longest(source, at)) or (width, source[at : at + width])
                for char in new.decode().replace(" ", SPACE):
                    if not (self._trim and char == SPACE and (not parts or parts[-1] == SPACE)):
                        parts.append(char)
                        origins += [at] * len(char.encode())
                at += length
            if self._trim and parts and parts[-1] == SPACE:
                parts.pop()
                del origins[-3:]
            written, origin = "".join(parts), np.array([*origins, len(source)])
        if self._prefix and written:
            written, origin = SPACE + written, np.concatenate([np.repeat(origin[:1], 3), origin])
        return written, origin

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, and the start and end byte of each piece in the original text."""
        written, origin = self.normalise(text)
        words, ids = self._words, []
        for word in self._cut.findall(written):
            known = words.get(word)
            if known is None:
                known = self._segment(word)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(words) >= REMEMBERED_WORDS:
                        words.clear()
                    words[word] = known
            ids += known
        ids = np.array(ids, np.int32)
        ends = np.cumsum(self._lengths[ids]) if len(ids) else np.zeros(0, np.int64)
        return ids, origin[ends - self._lengths[ids]].astype(np.int32), origin[ends].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` without the space that encoding put before the first word."""
        pieces = self._bytes
        text = b"".join([pieces[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if (self._prefix or self._trim) and text.startswith(" ") and pieces[ids[0]].startswith(b" ") else text


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """A model file's content, read from any store that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, starts, ends) of every row; a NULL text is empty and has no pieces.

    ``starts`` and ``ends`` are byte positions in the UTF-8 text.  The first
    piece's added space has no bytes of its own.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)

        def packed(ids, rows):
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(_lists(list(c)) for c in zip(*rows))], ["doc_id", "ids", "starts", "ends"])

        for batch in batches:
            ids, rows, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                rows.append(encoder.encode(text.as_py() or ""))
                size += 12 * len(rows[-1][0]) + 64
                if size > BATCH_BYTES:
                    yield packed(ids, rows)
                    ids, rows, size = [], [], 0
            if rows:
                yield packed(ids, rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text): the text that each row's ``ids`` decode to."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_pylist()) if len(ids) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(compute, "doc_id long, ids array<int>, text string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row, from its pieces and the text they decode to."""
    decoded = decode_documents(encode_documents(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of every document; the model defaults to the one in folder ``TOKENIZER_DIR``."""
    import os

    path = model_path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(spark.read.parquet(f"{root}/documents.parquet"), model_bytes(spark, path))
