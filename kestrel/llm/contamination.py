"""Benchmark passages in training documents, found with a broadcast set of benchmark windows.

A benchmark item is a set of windows of ten consecutive normalised words (an item of fewer words
is one window). Tasks slide the same windows over their documents and look them up. A cheap hash
proposes a hit and the words themselves decide it.

The set is broadcast in blocks of at most ``block_size`` windows, so its size in memory is bounded
however large the benchmark. With several blocks the documents are read once per block, carrying
what earlier blocks found; blocks never change the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import batches, covered, filter_by_text, mix, raw_texts, table, window_hashes
from kestrel.operators.materialize import materialize

WINDOW = 10
_SEPARATORS = bytes(b if b in b"0123456789" or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def normalised_words(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.lower().translate(_SEPARATORS).split()


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, words)``: the distinct windows of each item, words joined by a space. Items
    without words, or with a null text, have none."""
    out = pa.schema([("item_id", pa.int64()), ("words", pa.binary())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in parts:
                for item, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = normalised_words(text)
                    for at in range(max(len(words) - window + 1, min(len(words), 1))):
                        yield item, b" ".join(words[at:at + window])

        yield from batches(rows(), out)

    return raw_texts(benchmark, "item_id").mapInArrow(cut, "item_id bigint, words binary").distinct()


class WindowSet:
    """A lookup from windows of words to the items that hold them."""

    def __init__(self, rows: list[tuple[int | None, bytes]]):
        self.word_ids: dict[bytes, int] = {}
        self.items: dict[bytes, set[int | None]] = {}
        lengths: dict[int, list[np.ndarray]] = {}
        for item, words in rows:
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words.split(b" ")], np.int32)
            self.items.setdefault(ids.tobytes(), set()).add(item)
            lengths.setdefault(len(ids), []).append(ids)
        self.hashes = {n: np.unique(np.concatenate([self._hash(ids, n) for ids in own])) for n, own in lengths.items()}

    @staticmethod
    def _hash(ids: np.ndarray, size: int) -> np.ndarray:
        return window_hashes(mix(ids.astype(np.uint64)), size)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int | None]]:
        """Mask of the words inside any occurrence of a window, and the items whose windows occur."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        hit, items = np.zeros(len(words), bool), set()
        for size, hashes in self.hashes.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else ()
            if not len(at):
                continue
            found = self._hash(ids, size)[at]
            places = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            starts = []
            for start in at[hashes[places] == found]:
                own = self.items.get(ids[start:start + size].tobytes())
                if own:
                    items |= own
                    starts.append(start)
            if starts:
                hit |= covered(np.array(starts), size, len(words))
        return hit, items


def _blocks(benchmark: DataFrame, window: int, block_size: int) -> Iterator[WindowSet]:
    windows, seen = materialize(benchmark_windows(benchmark, window), "benchmark-windows", {"n": F.count(F.lit(1))})
    n_blocks = max(1, math.ceil((seen.get("n") or 0) / block_size))
    # Ranges of a hash of item and window: about equal blocks, even if all items share a window.
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks))
    for number in range(n_blocks):
        yield WindowSet([(r["item_id"], bytes(r["words"])) for r in windows.where(block == number).toLocalIterator()])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_size: int = 300_000) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window; ``items_sha256`` hashes
    the ids of the items found, sorted as strings and joined by commas. A null text has no words.
    Items without an id mark words but are not counted as items; rows with one id are one item.
    """
    spark = docs.sparkSession
    state = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("hit", pa.binary()), ("items", pa.list_(pa.int64()))])

    def search(shared):
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                hits, items = [], []
                for text, before, had in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    words = normalised_words(text)
                    hit, own = shared.value.find(words)
                    hits.append(np.packbits(hit | np.unpackbits(np.frombuffer(before, np.uint8), count=len(words)).astype(bool)).tobytes() if before else np.packbits(hit).tobytes())
                    items.append(sorted((own - {None}) | set(had)))
                yield table(state, [part.column(0), part.column(1), hits, items])

        return run

    def report(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_())])
        for part in parts:
            rows = []
            for key, text, hit, items in zip(*(c.to_pylist() for c in part.columns)):
                n_hit = int(np.unpackbits(np.frombuffer(hit, np.uint8)).sum())
                listed = ",".join(sorted(map(str, items)))
                rows.append((key, len(normalised_words(text)), n_hit, len(items), hashlib.sha256(listed.encode()).hexdigest(), n_hit > 0))
            yield table(out, zip(*rows)) if rows else table(out, [[]] * 6)

    found = raw_texts(docs).select("doc_id", "text", F.lit(b"").alias("hit"), F.array().cast("array<bigint>").alias("items"))
    for number, block in enumerate(_blocks(benchmark, window, block_size)):
        if number:
            # Written out between blocks, so that tasks hold one block at a time.
            found, _ = materialize(found, "contamination")
        found = found.mapInArrow(search(spark.sparkContext.broadcast(block)), "doc_id bigint, text binary, hit binary, items array<bigint>")
    return found.mapInArrow(report, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_size: int = 300_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    def clean(shared):
        return lambda: lambda texts: np.array([not shared.value.find(normalised_words(t))[0].any() for t in texts], bool)

    for number, block in enumerate(_blocks(benchmark, window, block_size)):
        if number:
            docs, _ = materialize(docs, "decontaminated")
        docs = filter_by_text(docs, clean(docs.sparkSession.sparkContext.broadcast(block)))
    return docs


def run_find_contamination(spark, base_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_contamination(*(spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark")))
