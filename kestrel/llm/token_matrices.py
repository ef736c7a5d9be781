"""Token ids as packed binary matrices, ready to be read by a training job.

Documents are encoded without loss, followed by an end-of-text id, and packed best-fit
decreasing: longest first, each into the open row with the least room that still holds it. That
row is found by descending a segment tree over the possible amounts of room. Documents longer
than a row are cut into full rows and a rest, which lose nothing when joined in order.

Every task packs what it reads, ``buffer_tokens`` at a time, so no token is shuffled and memory
stays bounded whatever the size or skew of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.text import batches, raw_texts
from kestrel.llm.tokens import read_definition, token_cache

ROW_LENGTH = 2048
END_OF_TEXT = 50256

_ROWS = pa.schema([
    ("ids", pa.binary()), ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("n_tokens", pa.int32()),
])
SCHEMA = "ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, starts array<bigint>, n_tokens int"


class CapacityTree:
    """Open rows by the room they have left, with the smallest sufficient room found in log time."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(row, room)`` with the least room that is at least ``need``."""
        at = need + self.leaves
        while not self.count[at]:
            # Up until some subtree to the right may hold a row; past the last leaf there is none.
            while at & 1:
                at >>= 1
            if at <= 1:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Items of each row, in the order placed, for items of ``lengths`` of at most ``size``."""
    tree, rows = CapacityTree(size), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[item])
        if found is None:
            rows.append([])
            found = len(rows) - 1, size
        row, room = found
        rows[row].append(item)
        if room > lengths[item]:
            tree.add(row, room - lengths[item])
    return rows


def write_matrices(docs: DataFrame, definition: bytes, row_length: int = ROW_LENGTH, end_id: int = END_OF_TEXT, buffer_tokens: int = 6_000_000) -> DataFrame:
    """Packed rows of ``docs (doc_id, text)``.

    * ``ids``: ``row_length`` unsigned 16-bit little-endian ids (32-bit if the vocabulary needs
      them), filled up with ``end_id``; stacked, the rows are the id matrix.
    * ``position_ids``: each id's position within its segment, restarting at 0, in the same form.
    * ``cu_seqlens``: cumulative segment lengths from 0 to ``n_tokens``, for variable-length attention.
    * ``doc_ids``, ``starts``: each segment's document and its offset in that document's ids.

    A null or empty text is a segment of ``end_id`` alone. Repeated rows are packed each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    positions = np.arange(row_length)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = token_cache(shared.value, True)
        kind = np.dtype("<u2") if max(cache.vocabulary_size - 1, end_id, row_length) < 1 << 16 else np.dtype("<u4")
        end = np.array([end_id], "<u4")

        def packed(segments: list[tuple]) -> Iterator[tuple]:
            for own in best_fit_decreasing([len(s[2]) for s in segments], row_length):
                lengths = [len(segments[i][2]) for i in own]
                ends, total = np.cumsum([0, *lengths]), sum(lengths)
                ids = np.full(row_length, end_id, kind)
                ids[:total] = np.concatenate([segments[i][2] for i in own])
                resets = positions - np.repeat([*ends[:-1], total], [*lengths, row_length - total])
                yield ids.tobytes(), resets.astype(kind).tobytes(), ends.tolist(), [segments[i][0] for i in own], [segments[i][1] for i in own], total

        def rows() -> Iterator[tuple]:
            held, size = [], 0
            for part in parts:
                keys = part.column(0).to_pylist()
                for at in range(0, len(keys), 500):
                    for key, found in zip(keys[at:at + 500], cache.encode(part.column(1)[at:at + 500].to_pylist())):
                        ids = np.concatenate([np.frombuffer(found, "<u4"), end]).astype(kind)
                        held += [(key, start, ids[start:start + row_length]) for start in range(0, len(ids), row_length)]
                        size += len(ids)
                    if size >= buffer_tokens:
                        yield from packed(held)
                        held, size = [], 0
            yield from packed(held)

        yield from batches(rows(), _ROWS, 1_000)

    return raw_texts(docs).mapInArrow(pack, SCHEMA)


def run_write_matrices(spark, base_dir: str) -> DataFrame:
    """Pack the ``documents`` table with the byte-level tokenizer found in ``TOKENIZER_DIR``."""
    return write_matrices(spark.read.parquet(f"{base_dir}/documents.parquet"), read_definition("byte_bpe_50k.json"))
