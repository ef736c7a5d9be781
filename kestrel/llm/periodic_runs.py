"""Passages that repeat themselves word for word, found while the text is read.

A *run* is a stretch of words in which every word equals the one a fixed period before it, which no
neighbouring word extends, and which is at least 24 words and three periods long. Stuck generators
and broken scrapers write such text.

``Catchers`` reads a text in parts of any size. Completed blocks of 8, 16, 32, ... words serve as
catchers: the block of ``b`` words that starts at a multiple of ``b`` is compared with the windows
that end later, up to a distance of ``2 b``. A window equal to its block closes a square, a stretch
followed by its copy, which is extended word by word to both sides. One block size finds all periods
from ``b`` to ``2 b``, so a text costs two comparisons a word for each doubling of its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.text import WordHashes, raw_texts, slices, table

MIN_LENGTH = 24
MIN_PERIODS = 3
# A run with a period below 16 holds 15 words whose copies follow in it, so an aligned block of 8.
SMALLEST_BLOCK = 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Run(NamedTuple):
    """``length`` words from word number ``start`` that repeat after ``period`` words."""

    start: int
    length: int
    period: int


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_BASE, _INVERSE))


_POWERS = _Powers()


class Catchers:
    """Finds the runs of one text whose word hashes arrive part by part."""

    def __init__(self):
        self.words = np.empty(0, np.uint64)
        self._sums = np.zeros(1, np.uint64)
        self._examined: dict[int, int] = {}
        self._squares: dict[tuple[int, int], int] = {}  # (start, period) -> end

    def append(self, words: np.ndarray) -> None:
        """Read more words; squares that reached the end of the text so far may grow."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        n = len(self.words)
        _POWERS.reach(n + 1)
        added = np.cumsum(words * _POWERS.up[before:n], dtype=np.uint64)
        self._sums = np.concatenate([self._sums, self._sums[-1] + added])
        for (start, period), end in self._squares.items():
            if end == before:
                self._squares[start, period] = self._right(end, period)
        block = SMALLEST_BLOCK
        while MIN_PERIODS * block <= n:
            self._catch(block)
            block *= 2

    def runs(self) -> list[Run]:
        """The runs of the text so far, by start and period."""
        smallest: dict[tuple[int, int], int] = {}
        for (start, period), end in self._squares.items():
            if end - start >= max(MIN_LENGTH, MIN_PERIODS * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((Run(start, end - start, period) for (start, end), period in smallest.items()), key=lambda r: (r.start, r.period))

    def _hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that start ``at``."""
        return (self._sums[at + size] - self._sums[at]) * _POWERS.down[at]

    def _catch(self, block: int) -> None:
        """Compare the windows completed since the last time with the blocks before them."""
        n = len(self.words)
        at = np.arange(self._examined.get(block, 0), n - block + 1)
        self._examined[block] = n - block + 1
        found, aligned = self._hashes(at, block), at // block * block
        starts, periods = [], []
        for behind in (aligned, aligned - block) if block == SMALLEST_BLOCK else (aligned - block,):
            hit = (behind >= 0) & (behind < at)
            hit[hit] = self._hashes(behind[hit], block) == found[hit]
            starts.append(behind[hit])
            periods.append((at - behind)[hit])
        starts, periods = np.concatenate(starts), np.concatenate(periods)
        if not len(starts):
            return
        new = ~self._inside(starts, starts + periods + block, block)
        starts, periods = starts[new], periods[new]
        for period in np.unique(periods).tolist():
            own = np.sort(starts[periods == period])
            own = own[~self._inside(own, own + period + block, block)]
            while len(own):
                first = int(own[0])
                end = self._right(first + period, period)
                if end - first - period >= block:
                    self._squares[self._left(first, period), period] = end
                own = own[own + period + block > max(end, first + period + block)]

    def _inside(self, starts: np.ndarray, ends: np.ndarray, period: int) -> np.ndarray:
        """Which stretches lie in a known square of at most this period. Their own period is a
        multiple of its period, so they would only find that square again."""
        known = sorted((start, end) for (start, own), end in self._squares.items() if own <= period)
        if not known:
            return np.zeros(len(starts), bool)
        begins, reach = np.array(known).T
        reach = np.maximum.accumulate(reach)
        before = np.searchsorted(begins, starts, "right") - 1
        return (before >= 0) & (reach[before] >= ends)

    def _right(self, at: int, period: int) -> int:
        """The first word from ``at`` on that differs from the one a period before it."""
        size = 64
        while at < len(self.words):
            ahead = self.words[at:at + size]
            differ = ahead != self.words[at - period:at - period + len(ahead)]
            if differ.any():
                return at + int(differ.argmax())
            at, size = at + len(ahead), 2 * size
        return at

    def _left(self, at: int, period: int) -> int:
        """The first word of the stretch before ``at`` whose words recur a period later."""
        size = 64
        while at > 0:
            low = max(at - size, 0)
            differ = self.words[low:at] != self.words[low + period:at + period]
            if differ.any():
                return at - int(differ[::-1].argmax())
            at, size = low, 2 * size
        return at


def find_runs(hashes: np.ndarray) -> list[Run]:
    """The runs of a whole text, given the hashes of its words."""
    catchers = Catchers()
    catchers.append(hashes)
    return catchers.runs()


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run; a word in several runs needs all of them to keep it."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return words if kept.all() else [word for word, stays in zip(words, kept) if stays]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` with its runs, and with the text that is left when each is cut to one period.

    Returns ``doc_id``, ``n_runs``, the ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times
    length by period, rounded down) of the run with most periods, the digests ``runs_sha256`` (a line
    ``start,length,period`` per run) and ``collapsed_sha256``, ``runs`` and ``text``, the kept words joined
    by spaces. Texts that are null or hold no words have no runs. Rows are read on their own, so repeated rows
    and doc_ids change nothing.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    out = pa.schema([
        ("doc_id", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
        ("exponent_milli", pa.int64()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()), ("runs", pa.list_(run_type)), ("text", pa.string()),
    ])

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(parts):
            rows = []
            for key, text in zip(*(c.to_pylist() for c in part.columns)):
                words = text.split()
                runs = find_runs(hashes.of(words))
                best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
                listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
                kept = b" ".join(without_repeats(words, runs))
                rows.append((
                    key, len(runs), *(best or (None,) * 3), best and 1000 * best.length // best.period,
                    hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(), [r._asdict() for r in runs], kept.decode("utf-8", "replace"),
                ))
            if rows:
                yield table(out, zip(*rows))

    return raw_texts(docs).mapInArrow(
        read,
        "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string, "
        "collapsed_sha256 string, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string",
    )
