"""Removing passages of lines that earlier documents already hold.

Every three consecutive lines form a window. A window that occurs more than once in the corpus
stays at its first occurrence, in order of ``doc_id`` and position; everywhere else its lines go,
so longer repeated passages go as a whole through their overlapping windows. Where a document repeats
lines of its own, the later copy never takes lines of the first with it. Blank lines are skipped when
windows are formed. A line repeated on its own, like a common heading, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import batches, raw_texts

WINDOW = 3


def _windows(text: bytes, window: int) -> tuple[list[bytes], list[int], list[bytes]]:
    """The lines, the numbers of those that are not blank, and a hash per window of these."""
    lines = text.split(b"\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    stripped = [lines[i].strip() for i in filled]
    return lines, filled, [xxhash.xxh3_128_digest(b"\n".join(stripped[i:i + window])) for i in range(len(filled) - window + 1)]


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, repeats)``: per document the later occurrences of repeated windows, each as its
    position (four bytes, big-endian) and its hash. Documents without a doc_id take no part."""
    out = pa.schema([("hash", pa.binary()), ("doc_id", pa.int64()), ("at", pa.int32())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches((
            (found, key, at)
            for part in parts
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
            for at, found in enumerate(_windows(text, window)[2])
        ), out)

    windows = raw_texts(docs.where(F.col("doc_id").isNotNull())).mapInArrow(cut, "hash binary, doc_id bigint, at int")
    place = F.struct("doc_id", "at")
    firsts = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash", "first")
    later = windows.join(firsts, "hash").where(place != F.col("first"))
    found = F.concat(F.unhex(F.lpad(F.hex("at"), 8, "0")), F.col("hash"))
    return later.groupBy("doc_id").agg(F.collect_set(found).alias("repeats"))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``.

    All columns stay; ``n_chars``, if there, follows the new text. A document that loses every
    line goes. Texts without repeats come back unchanged, nulls and empty ones included. Rows
    that share a doc_id count as one place: they do not cut each other.
    """
    @F.pandas_udf("string")
    def cut(texts, repeats):
        def kept(text, own):
            if own is None:
                return None
            lines, filled, found = _windows(text.encode(), window)
            own, gone, firsts, kept = {bytes(x) for x in own}, set(), {}, set()
            for at, value in enumerate(found):
                if at.to_bytes(4, "big") + value in own:
                    gone.update(filled[at:at + window])
                    # A passage that this document repeats itself stays whole where it comes first.
                    if value in firsts:
                        kept.update(filled[firsts[value]:firsts[value] + window])
                else:
                    firsts.setdefault(value, at)
            gone -= kept
            rest = [line for i, line in enumerate(lines) if i not in gone]
            return b"\n".join(rest).decode() if any(line.strip() for line in rest) or not gone else None

        return pd.Series([kept(t, r) for t, r in zip(texts, repeats)], dtype=object)

    # Rows travel whole, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = repeated_windows(docs, window)
    joined = rows.join(found, F.col("row.doc_id") == found["doc_id"], "left").select("row", "repeats")
    cut_here = F.col("repeats").isNotNull()
    cleaned = joined.withColumn("_cut", cut(F.when(cut_here, F.col("row.text")), "repeats")).where(~cut_here | F.col("_cut").isNotNull())
    new = {"text": F.col("_cut"), "n_chars": F.length("_cut")}
    return cleaned.select(*[
        F.when(cut_here, new[c].cast(docs.schema[c].dataType)).otherwise(F.col(f"row.`{c}`")).alias(c) if c in new else F.col(f"row.`{c}`").alias(c)
        for c in docs.columns
    ])


def run_drop_repeated_lines(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table without repeated passages of lines."""
    return drop_repeated_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
