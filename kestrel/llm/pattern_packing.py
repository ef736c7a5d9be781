"""Packing tokenised documents into fixed-length training sequences by repeated patterns.

Most sequences of a large corpus can be filled by a few combinations of document lengths, used
over and over. The packer lists patterns of one to three lengths that fill a sequence almost
completely, fits how often to use each one to the histogram of lengths by non-negative least
squares, rounds the fit down, and packs what is left over by best fit.

Only lengths and checksums move between tasks; texts are read and tokenised in place. Pieces are
packed in random groups of about ``group_size``, so the work spreads over tasks, and a group
wastes at most about one sequence more than packing everything at once would.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import batches, raw_texts
from kestrel.llm.tokens import read_definition, token_cache
from kestrel.operators.materialize import materialize

SEQUENCE_LENGTH = 2048
END_ID = 0

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def tokenized_pieces(docs: DataFrame, definition: bytes, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's ids with ``end_id`` after
    them, cut into pieces of ``sequence_length`` where it is longer. A null or empty text is its
    end alone. The checksum is over the ids as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * sequence_length

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = token_cache(shared.value, False)

        def rows():
            for part in parts:
                keys = part.column(0).to_pylist()
                for at in range(0, len(keys), 500):
                    for key, ids in zip(keys[at:at + 500], cache.encode(part.column(1)[at:at + 500].to_pylist())):
                        ids += end
                        for piece, start in enumerate(range(0, len(ids), step)):
                            own = ids[start:start + step]
                            yield key, piece, start // 4, len(own) // 4, zlib.crc32(own)

        yield from batches(rows(), _PIECES)

    return raw_texts(docs).mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def length_patterns(lengths: np.ndarray, size: int, per_length: int = 12) -> np.ndarray:
    """Patterns of up to three of the sorted distinct ``lengths`` that fill ``size`` closely, as rows
    of positions in ``lengths`` (-1: unused). Each length leads a pattern with its best partner, and
    patterns with ``per_length`` evenly spread second lengths and the best third."""
    n = len(lengths)

    def best(room: np.ndarray) -> np.ndarray:
        return np.searchsorted(lengths, room, side="right") - 1

    lead = np.arange(n)
    pairs = np.column_stack([lead, best(size - lengths), np.full(n, -1)])
    spread = np.unique(np.linspace(0, n - 1, min(n, per_length)).astype(int))
    first, second = (x.ravel() for x in np.meshgrid(lead, spread, indexing="ij"))
    room = size - lengths[first] - lengths[second]
    first, second, room = first[room >= 0], second[room >= 0], room[room >= 0]
    rows = np.vstack([pairs, np.column_stack([first, second, best(room)])])
    return np.unique(np.sort(rows, axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, lengths: np.ndarray, counts: np.ndarray, size: int, steps: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against ``counts``, by
    accelerated projected gradient. Patterns that leave room pay in proportion to it."""
    used = patterns >= 0
    waste = 1 - np.where(used, lengths[patterns], 0).sum(axis=1) / size
    scale = max(1.0, float(counts.max()))
    target, n = counts / scale, len(counts)
    flat = np.where(used, patterns, n).ravel()
    # The largest eigenvalue of AA' is at most the largest row sum of A times that of A'.
    rate = 1.0 / (3 * max(1.0, np.bincount(flat, minlength=n + 1)[:n].max()))
    repeats = ahead = np.zeros(len(patterns))
    for step in range(steps):
        made = np.bincount(flat, np.repeat(ahead, 3), n + 1)[:n]
        error = np.append(made - target, 0.0)
        slope = error[np.where(used, patterns, n)].sum(axis=1) + 0.01 * waste
        moved = np.maximum(0.0, ahead - rate * slope)
        ahead = moved + step / (step + 3) * (moved - repeats)
        repeats = moved
    return repeats * scale


def pack_lengths(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of every piece length in ``values``, bins numbered from 0."""
    lengths, counts = np.unique(values, return_counts=True)
    waiting = _positions(values)
    bins, offsets, used = np.empty(len(values), np.int64), np.empty(len(values), np.int64), 0

    patterns = length_patterns(lengths, size)
    repeats = fit_repeats(patterns, lengths, counts, size)
    left = counts.copy()
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] < 1:
            break
        members, need = np.unique(patterns[at][patterns[at] >= 0], return_counts=True)
        times = min(int(repeats[at]), int((left[members] // need).min()))
        left[members] -= times * need
        for _ in range(times):
            offset = 0
            for k, many in zip(members, need):
                for _ in range(many):
                    item = waiting[int(lengths[k])].pop()
                    bins[item], offsets[item] = used, offset
                    offset += int(lengths[k])
            used += 1

    # Best fit for the rest, longest first: bit r of ``rooms`` says that some bin has room r.
    rooms, open_bins = 0, defaultdict(list)
    for length in map(int, lengths[::-1]):
        for item in waiting[length]:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                own = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
            else:
                own, room, used = used, size, used + 1
            bins[item], offsets[item] = own, size - room
            if room > length:
                open_bins[room - length].append(own)
                rooms |= 1 << (room - length)
    return bins, offsets


def _positions(values: np.ndarray) -> dict[int, list[int]]:
    order = np.argsort(values, kind="stable")
    lengths, starts = np.unique(values[order], return_index=True)
    return {int(x): list(own) for x, own in zip(lengths, np.split(order, starts[1:]))}


def pack_by_patterns(docs: DataFrame, definition: bytes, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID, group_size: int = 60_000) -> DataFrame:
    """Place every document of ``docs (doc_id, text)`` in sequences of at most ``sequence_length`` ids.

    Returns the pieces of ``tokenized_pieces`` with ``sequence_id`` and ``offset``. Pieces of one
    sequence follow each other without gaps from offset 0. Rows that repeat a doc_id, or lack one,
    are packed as documents of their own.
    """
    pieces, seen = materialize(tokenized_pieces(docs, definition, sequence_length, end_id), "token-pieces", {"n": F.count(F.lit(1))})
    groups = max(1, math.ceil((seen.get("n") or 0) / group_size))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(rows["length"].to_numpy(), sequence_length)
        return rows.assign(sequence_id=bins * groups + rows["_group"], offset=offsets).drop(columns="_group")

    # Dealt at random, not by document, so that repeated keys spread as well.
    dealt = pieces.withColumn("_group", F.floor(F.rand(11) * groups).cast("bigint"))
    return dealt.groupBy("_group").applyInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )


def run_pack_by_patterns(spark, base_dir: str) -> DataFrame:
    """Pack the ``documents`` table with the word tokenizer found in ``TOKENIZER_DIR``."""
    return pack_by_patterns(spark.read.parquet(f"{base_dir}/documents.parquet"), read_definition("word_bpe_49k.json"))
