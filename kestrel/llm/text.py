"""Words of raw UTF-8 text and 64-bit hashes of words and word windows.

Texts travel as bytes, so splitting and lower-casing touch ASCII only and no text is
decoded. A hash of a word is XXH3; a window's hash mixes the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Remembers word hashes within a task; forgets all of them when it outgrows ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words (none when there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    with np.errstate(over="ignore"):
        for i in range(1, size):
            total *= _MULTIPLIER
            total += hashes[i:i + n]
    return mix(total)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Mask of the words inside windows of ``size`` words; ``starts`` is a mask or a list of starts."""
    steps = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(starts) if starts.dtype == bool else starts
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n_words), -1)
    return np.cumsum(steps[:-1]) > 0


def raw_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text)`` with the text as UTF-8 bytes, a null text being empty."""
    return docs.select(key, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias(text))


def table(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A record batch of ``schema`` from one sequence or Arrow array per column."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield table(schema, zip(*held))
            held = []
    if held:
        yield table(schema, zip(*held))


def slices(parts: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts exist as Python objects at a time."""
    for part in parts:
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


def filter_by_text(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], np.ndarray]], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns and without a shuffle.

    ``start`` is called once per task and returns the test: texts in, a mask of those to keep out."""
    at = docs.columns.index(text)

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for part in slices(parts):
            texts = [t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()]
            yield part.filter(pa.array(test(texts), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
