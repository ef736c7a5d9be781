"""Removing word spans that an earlier document already holds.

Every 13 consecutive words form a window. A word goes if some window over it also starts in a
document with a smaller id, so that each repeated passage stays in its first document alone.

Most windows of a corpus are unique, and shuffling a hash of each would move several times the
corpus. So the search has two steps:

1. Anchors: the run of five words with the smallest hash inside a window is its anchor. Equal
   windows have equal anchors, and neighbouring windows share one, so a document has one anchor
   for about five words. A map of bits marks the anchors that several documents hold.
2. Windows: windows with a marked anchor are compared by their own hashes, which finds the first
   document of each. They are combined by hash before they are shuffled, so passages that a third of
   the corpus shares cost no more than others.

Texts without repeats are never moved either: only documents that lose words meet their windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shared_keys import bitmap, marked, shared_keys
from kestrel.llm.text import WordHashes, covered, raw_texts, slices, table, window_hashes
from kestrel.operators.materialize import materialize

WINDOW = 13
ANCHOR = 5


def window_anchors(words: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> np.ndarray:
    """For each window of the word hashes ``words`` the smallest hash of a run inside it."""
    runs = window_hashes(words, anchor)
    n = max(len(words) - window + 1, 0)
    smallest = runs[:n].copy()
    for i in range(1, window - anchor + 1):
        np.minimum(smallest, runs[i:i + n], out=smallest)
    return smallest


def _shared(keyed: DataFrame) -> DataFrame:
    """``(doc_id, keys)`` from distinct ``(key, doc_id)``: per document its keys that several
    documents hold, each with the smallest of these documents."""
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key", "first")
    return keyed.join(firsts, "key")


def _keys(docs: DataFrame, find) -> DataFrame:
    """``(doc_id, keys)``, where ``find`` gives a document's keys from its word hashes."""
    out = pa.schema([("doc_id", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(parts):
            keys = [np.unique(find(hashes.of(text.split()))).view(np.int64) for text in part.column(1).to_pylist()]
            yield table(out, [part.column(0), keys])

    return docs.mapInArrow(read, "doc_id bigint, keys array<bigint>")


def _shared_anchors(texts: DataFrame) -> np.ndarray:
    """A map of the anchors that several documents hold."""
    def find():
        hashes = WordHashes()
        return lambda part: (
            (key % (1 << 64), np.unique(window_anchors(hashes.of(text.split())))) for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
        )

    return shared_keys(texts, find)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``(doc_id, windows)``: per document the hashes of its windows that an earlier one holds."""
    anchors = texts.sparkSession.sparkContext.broadcast(_shared_anchors(texts))

    def windows(words: np.ndarray) -> np.ndarray:
        return window_hashes(words, WINDOW)[marked(anchors.value, window_anchors(words))]

    candidates, _ = materialize(_keys(texts, windows), "shared-anchors")
    later = _shared(candidates.select(F.explode("keys").alias("key"), "doc_id")).where(F.col("doc_id") > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("key").alias("windows"))


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, text)`` for every row of ``docs (doc_id, text)``.

    ``text`` is the kept words joined by single spaces and ``kept_sha256`` its SHA-256. A null text
    has no words. Rows without a doc_id are neither cut nor a reason to cut others; rows that share
    one do not cut each other.
    """
    texts = raw_texts(docs)
    found, _ = materialize(repeated_windows(texts.where(F.col("doc_id").isNotNull())), "repeated-windows")
    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(parts):
            rows = []
            for key, text, repeated in zip(*(c.to_pylist() for c in part.columns)):
                words, kept = text.split(), None
                if repeated:
                    starts = np.isin(window_hashes(hashes.of(words), WINDOW), np.array(repeated, np.int64).view(np.uint64))
                    kept = [w for w, gone in zip(words, covered(starts, WINDOW, len(words))) if not gone]
                rest = b" ".join(words if kept is None else kept)
                rows.append((key, len(words), 0 if kept is None else len(words) - len(kept), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "replace")))
            yield table(out, zip(*rows)) if rows else table(out, [[]] * 5)

    place = F.xxhash64("doc_id")
    changed = texts.sparkSession.sparkContext.broadcast(bitmap(found.select(place.alias("value"))))

    def pick(which: bool):
        """The documents that may have repeats, or those that have none, without a shuffle."""
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                own = marked(changed.value, part.column(2).to_numpy().view(np.uint64)) == which
                yield part.filter(pa.array(own)).select([0, 1])

        return texts.withColumn("place", place).mapInArrow(run, "doc_id bigint, text binary")

    joined = pick(True).join(found, "doc_id", "left").select("doc_id", "text", "windows")
    whole = pick(False).withColumn("windows", F.lit(None).cast("array<bigint>"))
    return joined.unionByName(whole).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, text string")


def run_remove_repeated_spans(spark, base_dir: str) -> DataFrame:
    """Digest of the ``documents`` table without repeated spans."""
    return remove_repeated_spans(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("text")
