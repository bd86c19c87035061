"""Counts of word sequences kept as sorted arrays of 64-bit hashes in shared storage and mapped into memory by tasks.

A sequence is a column of word numbers in an array with one row for each
position.  Counted sequences travel between tasks as packed blocks, one for
each shard: the first numbers as differences, all numbers byte plane by byte
plane, compressed.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

from accessweave.llm.textblocks import MULTIPLIER, mix


def sequence_keys(sequences: np.ndarray) -> np.ndarray:
    """64-bit hash of every sequence."""
    keys = np.zeros(sequences.shape[1], np.uint64)
    for numbers in sequences:
        keys = mix(keys * np.uint64(MULTIPLIER) + numbers + np.uint64(1))
    return keys


def summed(sequences: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, sequences, sums of values) of the distinct sequences, by ascending key."""
    keys = sequence_keys(sequences)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sums = np.add.reduceat(values[order], first, axis=0) if len(first) else values
    return keys[first], sequences[:, order[first]], sums


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def pack(sequences: np.ndarray, values: np.ndarray) -> bytes:
    """Sequences and their rows of values as compressed bytes."""
    order = np.argsort(sequences[0])
    columns = np.vstack([sequences, values.T.astype(np.uint64)])[:, order]
    columns[0] = np.diff(columns[0], prepend=np.uint64(0))
    raw = b"".join(_planes(column) for column in columns)
    return np.array([len(sequences), *columns.shape], np.int64).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    length, columns, rows = np.frombuffer(packed[:24], np.int64)
    raw = pa.decompress(packed[24:], int(8 * columns * rows), "zstd", asbytes=True)
    table = np.frombuffer(raw, np.uint8).reshape(columns, 8, rows).transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    table[0] = np.cumsum(table[0], dtype=np.uint64)
    return table[:length], table[length:].T.astype(np.int64)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each hash: equal ranges of the key space, in ascending order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def packed_by_shard(keys: np.ndarray, sequences: np.ndarray, values: np.ndarray, shards: int) -> list[dict]:
    """Sequences by ascending key and their values as one packed row for each shard."""
    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    parts = ((int(s), slice(cuts[s], cuts[s + 1])) for s in np.flatnonzero(np.diff(cuts)))
    return [{"shard": s, "packed": pack(sequences[:, part], values[part])} for s, part in parts]


def store(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write one shard under a new name and return it; a repeated task leaves at most an unused file.

    Few rows of values differ, so each is stored once and keys refer to it by its place.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    _, first, places = np.unique(sequence_keys(values.T.astype(np.uint64)), return_index=True, return_inverse=True)
    with system.open_output_stream(f"{path}/{name}") as out:
        for part in (np.array([len(first)]), keys.astype(np.uint64), values[first].astype(np.int64), places.astype(_place_type(len(first)))):
            out.write(part.tobytes())
    return name


def _place_type(distinct: int) -> type:
    return np.uint8 if distinct <= 1 << 8 else np.uint16 if distinct <= 1 << 16 else np.uint32


class HashArrays:
    """Lookup of many keys at once in the stored shards; files are mapped when first needed."""

    def __init__(self, folder: str, shards: int, files: dict[int, tuple[str, int]], columns: int):
        self.folder, self.shards, self.files, self.columns = folder, shards, files, columns
        sizes = np.zeros(shards, np.int64)
        for shard, (_, rows) in files.items():
            sizes[shard] = rows
        self.firsts = np.cumsum(sizes) - sizes
        self.rows = int(sizes.sum())
        self._mapped: dict[int, tuple[np.ndarray, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_mapped": {}}

    def shard(self, number: int) -> tuple[np.ndarray, ...]:
        """(keys, place of each key's values, distinct values) of one shard."""
        if number not in self._mapped:
            name, rows = self.files[number]
            system, path = fs.FileSystem.from_uri(f"{self.folder}/{name}")
            if isinstance(system, fs.LocalFileSystem):
                raw = np.memmap(path, np.uint8, "r")
            else:  # other stores can't be mapped: keep this task's copy in an unnamed file
                copy = tempfile.TemporaryFile()
                with system.open_input_stream(path) as source:
                    while block := source.read(1 << 24):
                        copy.write(block)
                copy.flush()
                raw = np.memmap(copy, np.uint8, "r")
            distinct = int(raw[:8].view(np.int64)[0])
            values = 8 + 8 * rows
            places = values + 8 * distinct * self.columns
            self._mapped[number] = (
                raw[8:values].view(np.uint64), raw[places:].view(_place_type(distinct)), raw[values:places].view(np.int64).reshape(distinct, self.columns),
            )
        return self._mapped[number]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, values) of ascending ``keys``; number -1 and zeros where a key is absent."""
        numbers, values = np.full(len(keys), -1), np.zeros((len(keys), self.columns), np.int64)
        cuts = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            if int(s) in self.files:
                known, places, stored = self.shard(int(s))
                part = keys[cuts[s] : cuts[s + 1]]
                at = np.minimum(np.searchsorted(known, part), len(known) - 1)
                hit = known[at] == part
                where = np.flatnonzero(hit) + cuts[s]
                numbers[where], values[where] = self.firsts[s] + at[hit], stored[places[at[hit]]]
        return numbers, values
