"""Telling keys that several owners share from those that occur once, without moving the latter.

Most keys of a corpus, such as hashes of word windows, belong to one document. Joining all of them
to find the few that are shared moves several times the corpus. Here tasks send eight bytes a key: 40
bits of the key and 24 that tell owners apart. What is found goes into a map of bits of fixed size, which
every task can hold. A key that is shared is always marked. A few others are too, more of them as the map
fills, so whoever reads the map compares what it lets through.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import mix, slices, table

# Bits of a map: 16 MB.
MAP_BITS = 27
# Keys that a task holds at a time, and text bytes per range of keys that is merged at a time.
KEYS_AT_ONCE = 1_500_000
BYTES_PER_RANGE = 8_000_000

_OWNER = np.uint64((1 << 24) - 1)


def bitmap(values: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """A map of ``bits`` address bits, marked for each of the 64-bit hashes ``values (value)``.

    Its size does not depend on their number; it is put together in 64 parts."""
    chunk_bits = bits - 6
    at = F.shiftrightunsigned("value", 64 - bits)

    def fill(part: pa.Table) -> pa.Table:
        marks = np.zeros(1 << chunk_bits, bool)
        marks[part.column("at").to_numpy() & ((1 << chunk_bits) - 1)] = True
        return pa.table({"chunk": pa.array([part.column("chunk")[0].as_py()], pa.int64()), "bits": [np.packbits(marks, bitorder="little").tobytes()]})

    chunks = values.select(at.alias("at"), F.shiftrightunsigned(at, chunk_bits).alias("chunk")).groupBy("chunk").applyInArrow(fill, "chunk bigint, bits binary")
    result = np.zeros((64, 1 << chunk_bits - 3), np.uint8)
    for row in chunks.collect():
        result[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit hashes are marked in a map."""
    bits = len(marks).bit_length() + 2
    at = (values >> np.uint64(64 - bits)).astype(np.int64)
    return (marks[at >> 3] >> (at & 7) & 1).astype(bool)


def _one_per_key(entries: np.ndarray) -> np.ndarray:
    """Sorted entries with one per key. Keys of different owners get the owner that stands for several."""
    entries = np.sort(entries)
    keys = entries >> np.uint64(24)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    last = entries[np.r_[starts[1:], len(entries)] - 1]
    return np.where(entries[starts] == last, last, last | _OWNER)


def shared_keys(docs: DataFrame, find: Callable[[], Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]], text: str = "text") -> np.ndarray:
    """A map that marks every key that at least two owners have.

    ``find`` is called once per task and returns a function from a batch of ``docs`` to owners and their
    keys. A group of rows with one owner, however large, shares nothing. Owners are told apart by 24 bits drawn
    anew for each key, so a key of two owners goes unmarked once in 16 million times."""
    amount = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = max(1, math.ceil(amount / BYTES_PER_RANGE))
    out = pa.schema([("range", pa.int32()), ("entries", pa.binary())])

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = _one_per_key(np.concatenate(held))
        place = ((entries >> np.uint64(33)).astype(np.int64) * ranges) >> 31
        borders = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(entries)]
        # Byte by byte, the first bytes of sorted entries are alike and compress to nothing.
        rows = [(int(place[a]), np.ascontiguousarray(entries[a:b].view(np.uint8).reshape(-1, 8).T).tobytes()) for a, b in zip(borders[:-1], borders[1:])]
        return table(out, zip(*rows))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, held, n = find(), [], 0
        for part in slices(parts):
            for owner, keys in keys_of(part):
                if len(keys):
                    # The owner that stands for several is no single owner's.
                    own = np.minimum(mix(keys ^ np.uint64(owner)) & _OWNER, _OWNER - np.uint64(1))
                    held.append(keys & ~_OWNER | own)
                    n += len(keys)
                if n >= KEYS_AT_ONCE:
                    yield send(held)
                    held, n = [], 0
        if held:
            yield send(held)

    def merge(part: pa.Table) -> pa.Table:
        found = [np.ascontiguousarray(np.frombuffer(e, np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for e in part.column("entries").to_pylist()]
        entries = _one_per_key(np.concatenate(found))
        return pa.table({"value": entries[entries & _OWNER == _OWNER].view(np.int64)})

    return bitmap(docs.mapInArrow(read, "range int, entries binary").groupBy("range").applyInArrow(merge, "value bigint"))
