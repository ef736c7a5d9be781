"""Phrases of two to four words that occur together more often than their parts suggest.

All phrases are counted exactly, in counting quotient filters. A word is a 64-bit id, and the ids of a
phrase are permuted into one 64-bit value plus the ids after the first; the first id can be computed back,
so nothing is lost. The value's top 16 bits, the *quotient*, place a phrase in the filter and need no
storage of their own. The other bits, the *remainder*, are stored in full, with a counter of one byte
that overflows into a list. Tasks build filters over the texts they read, already combined and sorted,
and filters of the same range of quotients are merged into exact totals.

Texts are read twice: first for words and pairs, then for longer phrases. Only those made of frequent
pairs can be frequent, and a bitmap of fixed size tells most others apart before they are moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.shared_keys import bitmap, marked
from kestrel.llm.text import mix, slices, table
from kestrel.operators.materialize import materialize

MAX_WORDS = 4
# Words held by a task at a time, and text bytes per range of quotients merged at a time: both bound memory.
WORDS_AT_ONCE = 2_000_000
BYTES_PER_RANGE = 16_000_000
# Bits of the map of frequent pairs, 8 MB. A fuller map only lets more rare phrases through to be counted.
MAP_BITS = 26

_ENDS = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

_FILTER = pa.schema([
    ("size", pa.int32()), ("range", pa.int32()), ("first", pa.int32()), ("occupied", pa.binary()), ("run_ends", pa.binary()),
    ("remainders", pa.binary()), ("counts", pa.binary()), ("large", pa.binary()), ("words", pa.list_(pa.binary())),
])
_FILTER_DDL = "size int, range int, first int, occupied binary, run_ends binary, remainders binary, counts binary, large binary, words array<binary>"
_COUNTS = pa.schema([("ids", pa.list_(pa.int64())), ("n", pa.int64()), ("value", pa.int64()), ("word", pa.binary()), ("clash", pa.bool_())])
_COUNTS_DDL = "ids array<bigint>, n bigint, value bigint, word binary, clash boolean"


def _undo_shift(values: np.ndarray, by: int) -> np.ndarray:
    """The numbers ``x`` with ``x ^ (x >> by) = values``."""
    result = values.copy()
    for shift in range(by, 64, by):
        result ^= values >> np.uint64(shift)
    return result


def unmix(values: np.ndarray) -> np.ndarray:
    """The numbers that ``mix`` turns into ``values``."""
    for by, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9)):
        values = _undo_shift(values, by) * np.uint64(pow(factor, -1, 1 << 64))
    return _undo_shift(values, 30)


def _offset(later: Sequence[np.ndarray]) -> np.ndarray | np.uint64:
    total = np.uint64(0)
    for ids in later:
        total = mix(total + ids)
    return total


def permute(ids: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Phrases, one array of ids per place, with their first id replaced by a value that all ids decide."""
    return [mix(ids[0] + _offset(ids[1:])), *ids[1:]]


def restore(phrases: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The ids that ``permute`` was given."""
    return [unmix(phrases[0]) - _offset(phrases[1:]), *phrases[1:]]


def _starts(phrases: Sequence[np.ndarray]) -> np.ndarray:
    """Where each stretch of equal phrases starts."""
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([ids[1:] != ids[:-1] for ids in phrases])])


def combine(phrases: Sequence[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each distinct permuted phrase once, sorted by value, with the sum of its counts."""
    if not len(counts):
        return list(phrases), counts
    order = np.argsort(phrases[0])
    ordered = [ids[order] for ids in phrases]
    starts = _starts(ordered)
    if len(starts) > len(_starts(ordered[:1])):
        # Different phrases share a value and may alternate, so their other ids decide too.
        order = np.lexsort(phrases[::-1])
        ordered = [ids[order] for ids in phrases]
        starts = _starts(ordered)
    return [ids[starts] for ids in ordered], np.add.reduceat(counts[order], starts)


def pack(phrases: Sequence[np.ndarray], counts: np.ndarray) -> tuple:
    """A filter from combined phrases: first quotient, quotients in use, ends of their runs,
    remainders, one-byte counters and the counts that do not fit in them."""
    quotients = (phrases[0] >> np.uint64(48)).astype(np.int64)
    occupied = np.zeros(quotients[-1] - quotients[0] + 1, bool)
    occupied[quotients - quotients[0]] = True
    run_ends = np.r_[quotients[1:] != quotients[:-1], True]
    low = np.ascontiguousarray(phrases[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    remainders = low.tobytes() + b"".join(ids.astype("<u8").tobytes() for ids in phrases[1:])
    return (
        int(quotients[0]), np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(), remainders,
        np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes(),
    )


def unpack(size: int, first: int, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes, large: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """The phrases of ``size`` words and counts that ``pack`` was given."""
    totals = np.frombuffer(counts, np.uint8).astype(np.int64)
    n = len(totals)
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=n).astype(np.int64)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8))) + first
    values = np.zeros((n, 8), np.uint8)
    values[:, :6] = np.frombuffer(remainders, np.uint8, 6 * n).reshape(n, 6)
    values = values.view("<u8").ravel() | quotients[np.cumsum(ends) - ends].astype(np.uint64) << np.uint64(48)
    totals[totals == 255] = np.frombuffer(large, "<i8")
    return [values, *np.frombuffer(remainders, "<u8", (size - 1) * n, 6 * n).reshape(size - 1, n)], totals


class _Ids(dict):
    """Ids of the words of one language, by word. The mark between pieces is 0."""

    def __init__(self, lang: bytes, seed: int):
        super().__init__({b".": 0})
        self.lang, self.seed = lang, seed

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(self.lang + b" " + word, self.seed) or 1
        return value

    def of(self, texts: list[bytes]) -> np.ndarray:
        """The ids of all words in order, with a mark after each piece."""
        words = b"\n".join([*texts, b""]).lower().translate(_ENDS).replace(b"\n", b" . ").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _count_texts(texts: DataFrame, sizes: Sequence[int], ranges: int, seed: int, frequent_pairs=None) -> DataFrame:
    """Filters of the phrases of these sizes in ``texts (lang, text)``. With a map of frequent pairs,
    phrases that hold any other pair are left out."""
    def filters(found: Sequence[np.ndarray], counts: np.ndarray, words: np.ndarray | None = None) -> Iterator[tuple]:
        # The range of a phrase is a stretch of quotients and some more bits, so a sorted filter is cut at its borders.
        own = ((found[0] >> np.uint64(33)).astype(np.int64) * ranges) >> 31
        borders = np.r_[np.flatnonzero(np.diff(own, prepend=-1)), len(own)]
        for a, b in zip(borders[:-1], borders[1:]):
            yield len(found), int(own[a]), *pack([ids[a:b] for ids in found], counts[a:b]), None if words is None else words[a:b].tolist()

    def count(held: dict[bytes, tuple[_Ids, list[np.ndarray]]]) -> Iterator[tuple]:
        for known, parts in held.values():
            ids = np.concatenate(parts)
            parts.clear()
            is_word = ids > 0
            if 1 in sizes:
                # Every known word occurs here. The empty word stands for all words of its language.
                del known[b"."]
                total = {known[b""]: int(is_word.sum())}
                seen, counts = np.unique(ids[is_word], return_counts=True)
                words = np.array([known.lang + b" " + w for w in known], object)
                keys = np.fromiter(known.values(), np.uint64, len(known))
                place = np.minimum(np.searchsorted(seen, keys), max(len(seen) - 1, 0))
                counts = np.array([total.get(k, c) for k, c in zip(keys.tolist(), counts[place].tolist() if len(seen) else [0] * len(keys))], np.int64)
                [values] = permute([keys])
                order = np.argsort(values)
                yield from filters([values[order]], counts[order], words[order])
            pairs = is_word[1:] & is_word[:-1]
            if frequent_pairs is not None:
                pairs &= marked(frequent_pairs.value, permute([ids[:-1], ids[1:]])[0])
            for size in (s for s in sizes if s > 1 and len(ids) >= s):
                at = np.flatnonzero(np.logical_and.reduce([pairs[i:len(pairs) - size + 2 + i] for i in range(size - 1)]))
                if len(at):
                    yield from filters(*combine(permute([ids[at + i] for i in range(size)]), np.ones(len(at), np.int64)))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[_Ids, list[np.ndarray]]] = {}
        n = 0
        for part in slices(parts, 500):
            by_lang: dict[bytes, list[bytes]] = {}
            for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                known, found = held.setdefault(lang, (_Ids(lang, seed), []))
                found.append(known.of(own))
                n += len(found[-1])
            if n >= WORDS_AT_ONCE:
                yield table(_FILTER, zip(*count(held)))
                held, n = {}, 0
        rows = list(count(held))
        if rows:
            yield table(_FILTER, zip(*rows))

    return texts.mapInArrow(read, _FILTER_DDL)


def _merge(filters: DataFrame, least: int) -> DataFrame:
    """Exact totals of the phrases found at least so often: ``ids``, ``n``, the permuted ``value``,
    ``word`` (language and word, for single words) and whether two words share an id (``clash``)."""
    def merge(part: pa.Table) -> pa.Table:
        size = part.column("size")[0].as_py()
        blocks = [unpack(size, *row) for row in zip(*(part.column(i).to_pylist() for i in range(2, 8)))]
        phrases = [np.concatenate(ids) for ids in zip(*(found for found, _ in blocks))]
        counts = np.concatenate([n for _, n in blocks])
        words, clash = None, False
        if size == 1:
            order = np.argsort(phrases[0], kind="stable")
            words = np.array([w for own in part.column("words").to_pylist() for w in own], object)[order]
            same = phrases[0][order][1:] == phrases[0][order][:-1]
            clash = bool((words[1:] != words[:-1])[same].any())
            words = words[_starts([phrases[0][order]])]
        phrases, counts = combine(phrases, counts)
        kept = np.flatnonzero(counts >= least)
        phrases = [ids[kept] for ids in phrases]
        ids = np.column_stack(restore(phrases)).view(np.int64)
        listed = pa.ListArray.from_arrays(np.arange(0, ids.size + 1, size, dtype=np.int32), ids.ravel())
        names = [None] * len(kept) if words is None else words[kept].tolist()
        found = table(_COUNTS, [listed, counts[kept], phrases[0].view(np.int64), names, [False] * len(kept)])
        return pa.Table.from_batches([found, *([table(_COUNTS, [[[]], [0], [0], [None], [True]])] if clash else [])])

    return filters.groupBy("size", "range").applyInArrow(merge, _COUNTS_DDL)


def count_phrases(docs: DataFrame, least: int = 30, max_words: int = MAX_WORDS) -> DataFrame:
    """Exact counts of the words and phrases of ``docs (text, lang)`` that occur at least ``least`` times in
    their language, as ``ids`` (one per word), ``n`` and, for single words, ``word``: language, space, word.
    The count of the empty word is that of all words of its language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    amount = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(amount / BYTES_PER_RANGE))
    seed, clash = 0, True
    while clash:
        # Ids are new for each seed; two words have never been seen to share one, but it is checked.
        short, seen = materialize(_merge(_count_texts(texts, [1, 2], ranges, seed), least), "frequent-pairs", {"clash": F.max("clash")})
        clash, seed = seen.get("clash"), seed + 1
    pairs = docs.sparkSession.sparkContext.broadcast(bitmap(short.where(F.size("ids") == 2), MAP_BITS))
    longer, _ = materialize(_merge(_count_texts(texts, range(3, max_words + 1), ranges, seed - 1, pairs), least), "frequent-phrases")
    return short.unionByName(longer).select("ids", "n", F.col("word").cast("string").alias("word"))


def _wide(column: str):
    """A count as a decimal, whose products cannot overflow."""
    return F.col(column).cast("decimal(20,0)")


def top_phrases(docs: DataFrame, least: int = 30, share: int = 80, k: int = 2000, max_words: int = MAX_WORDS) -> DataFrame:
    """The ``k`` phrases of each language whose words belong together most.

    A phrase cut in two scores 2,000,000 times its count divided by the sum of its parts' counts, rounded
    down; its weakest cut counts. Phrases inside a longer one that holds ``share`` percent of their
    occurrences are left out. Words are parted by spaces and tabs, and ``.,;:!?`` and line ends part the
    pieces that phrases lie in. A null language is ``und``; null texts have no words.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of phrase, parts and all words.
    """
    counts = count_phrases(docs, least, max_words)
    phrases = counts.where(F.size("ids") > 1).select("ids", F.col("n").alias("a"))

    def inner(size: int) -> DataFrame:
        parts = [F.slice("ids", i + 1, n) for n in range(2, size) for i in range(size - n + 1)]
        return phrases.where(F.size("ids") == size).select(F.explode(F.array(*parts)).alias("ids"), "a")

    around = inner(3)
    for size in range(4, max_words + 1):
        around = around.unionByName(inner(size))
    around = around.groupBy("ids").agg(F.max("a").alias("longer"))
    absorbed = F.coalesce(100 * _wide("longer") >= share * _wide("a"), F.lit(False))
    free = phrases.join(around, "ids", "left").where(~absorbed).select("ids", "a")

    cuts = free.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")).alias("right"))
    of_left, of_right = (counts.select(F.col("ids").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    cuts = cuts.join(of_left, "left").join(of_right, "right").withColumn("l_", _wide("l")).withColumn("r_", _wide("r")).withColumn("a_", _wide("a"))
    score = F.expr("cast(2000000 * a_ div (l_ + r_) as bigint)")
    weakest = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = counts.where(F.size("ids") == 1).select(F.col("ids")[0].alias("id"), "word")
    spelt = weakest.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(words, "id")
    spelt = spelt.groupBy("ids", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
    lang = F.regexp_replace(F.col("words")[0], r"(?s) [^ ]*\z", "")
    own = F.expr("transform(words, w -> substring_index(w, ' ', -1))")
    named = spelt.select(lang.alias("lang"), F.array_join(own, " ").alias("phrase"), "a", "cut.*").drop("k")

    # The best of each of 64 parts of a language first, so that no task ranks a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = named.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= k)
    totals = counts.where((F.size("ids") == 1) & F.col("word").endswith(" ")).select(F.expr("left(word, length(word) - 1)").alias("lang"), "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark, base_dir: str) -> DataFrame:
    """The phrases of the ``documents`` table."""
    return top_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
