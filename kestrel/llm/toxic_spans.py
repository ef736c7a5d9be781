"""Toxic passages and documents, found by a linear-chain conditional random field over words.

1. Cues: words, and word beginnings of four to seven letters, that occur in toxic documents far
   more often than in others, from labelled documents. A word's cue weight is the cautious log
   odds of its strongest feature.
2. Tags: the words of labelled documents count as toxic where they carry a cue in a toxic
   document. The random field learns from these tags how far to trust a cue, and how tags follow
   each other.
3. Scores: forward-backward marginals give each cue's probability of being toxic in its
   surroundings. A logistic curve over their sum, set against the document's length, gives the
   document's score; words of probability one half or more are reported with their offsets.

Only text enters a score. The model is fitted on at most ``sample`` labelled documents and is a
few hundred kilobytes in size; every document is scored whole, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import batches, filter_by_text, raw_texts, slices, table

MAX_CUES = 50_000
THRESHOLD = 0.7
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_MARKS = bytes(b for b in range(0x80) if not chr(b).isalpha())


def features(word: bytes) -> list[bytes]:
    """The word itself without outer marks and digits, and its beginnings (with a trailing ``*``)."""
    word = word.strip(_MARKS).lower()
    if not word:
        return []
    letters = word.decode("utf-8", "replace")
    return [word, *[letters[:n].encode() + b"*" for n in range(4, 8) if len(letters) >= n]]


@dataclass
class Model:
    """Cue counts ``(toxic documents, other documents)``, their totals, and the fitted parameters."""

    cues: dict[bytes, tuple[int, int]]
    totals: tuple[int, int]
    chain: np.ndarray | None = None  # trust in cues, bias, entering a toxic run, leaving one
    curve: np.ndarray | None = None  # of the document score

    def weight(self, word: bytes, label: int | None = None) -> float:
        """Cautious log odds of the strongest cue, 0 if none. With ``label`` the word's own
        document, labelled so, is left out of the counts."""
        best, (all_toxic, all_other) = 0.0, self.totals
        for feature in features(word):
            if feature in self.cues:
                toxic, other = self.cues[feature]
                toxic, other = toxic - (label == 1) + 0.5, other - (label == 0) + 0.5
                odds = np.log(toxic / (all_toxic + 1)) - np.log(other / (all_other + 1))
                best = max(best, float(odds - 1.5 * np.sqrt(1 / toxic + 1 / other)))
        return best if best > 1 else 0.0


class _Weights(dict):
    """Remembers the cue weight of each word within a task."""

    def __init__(self, model: Model, label: int | None = None):
        super().__init__()
        self.model, self.label = model, label

    def __missing__(self, word: bytes) -> float:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = self.model.weight(word, self.label)
        return value


@dataclass
class Chains:
    """Cue words of several documents: padded positions and weights, and the lengths in words
    (an empty document counts as one word without a cue)."""

    at: np.ndarray
    weight: np.ndarray
    n_cues: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, found: list[tuple[np.ndarray, np.ndarray, int]]) -> Chains:
        width = max((len(at) for at, _, _ in found), default=0)
        at, weight = np.zeros((len(found), width), np.int64), np.zeros((len(found), width))
        for row, (own, values, _) in enumerate(found):
            at[row, :len(own)], weight[row, :len(own)] = own, values
        return cls(at, weight, np.array([len(a) for a, _, _ in found], np.int64), np.array([max(n, 1) for _, _, n in found], np.int64))


def alike(found: list[tuple[np.ndarray, np.ndarray, int]], cells: int = 250_000) -> Iterator[np.ndarray]:
    """Positions of the documents ``found`` in groups of similar cue counts, each with at most ``cells``
    padded cues or a single document, so that a text full of cues does not pad all others."""
    sizes = np.array([len(at) for at, _, _ in found], np.int64)
    order, start = np.argsort(sizes, kind="stable"), 0
    for end in range(1, len(order) + 1):
        if end == len(order) or (end + 1 - start) * sizes[order[end]] > cells:
            yield order[start:end]
            start = end


class _Pass:
    """The forward pass over ``chains`` and what the backward pass needs from it.

    Words without a cue all look alike, so a run of them is one power of the same two-by-two
    matrix, taken from its eigenvalues. The work grows with the cues, not with the words."""

    def __init__(self, chains: Chains, parameters: np.ndarray):
        trust, bias, enter, leave = parameters
        self.follow = np.exp(np.array([[0.0, enter], [leave, 0.0]]))
        plain = self.follow * np.exp([0.0, bias])
        values, vectors = np.linalg.eig(plain)
        order = np.argsort(-values.real)
        values, vectors = values.real[order], vectors.real[:, order]
        inverse = np.linalg.inv(vectors)
        self.main, self.rest = np.outer(vectors[:, 0], inverse[0]), np.outer(vectors[:, 1], inverse[1])
        self.fade = values[1] / values[0]

        docs, width = chains.at.shape
        self.toxic = np.exp(np.minimum(trust * chains.weight + bias, 500))
        self.gaps = np.diff(chains.at, axis=1, prepend=-1) - 1
        self.live = [np.flatnonzero(chains.n_cues > k) for k in range(width)]
        self.ahead = np.zeros((docs, width, 2))
        self.log_sum, before = np.zeros(docs), np.full(docs, -1)
        state = np.tile(np.linalg.solve(plain.T, [1.0, np.exp(bias)]), (docs, 1))
        for k, live in enumerate(self.live):
            own = np.einsum("di,dij->dj", state[live], self.run(self.gaps[live, k])) @ self.follow
            own[:, 1] *= self.toxic[live, k]
            size = own.sum(axis=1)
            self.log_sum[live] += np.log(size) + self.gaps[live, k] * np.log(values[0])
            state[live] = self.ahead[live, k] = own / size[:, None]
            before[live] = chains.at[live, k]
        tail = chains.n_words - before - 1
        self.back = self.run(tail).sum(axis=2)
        self.log_sum += np.log((state * self.back).sum(axis=1)) + tail * np.log(values[0])

    def run(self, lengths: np.ndarray) -> np.ndarray:
        """The matrix of that many plain words, each scaled by the largest eigenvalue."""
        return self.main + (self.fade ** lengths)[:, None, None] * self.rest


def marginals(chains: Chains, parameters: np.ndarray) -> np.ndarray:
    """The probability of being toxic of each cue word (0 in the padding)."""
    done = _Pass(chains, parameters)
    found, back = np.zeros(chains.at.shape), done.back
    for k in reversed(range(len(done.live))):
        live = done.live[k]
        both = done.ahead[live, k] * back[live]
        found[live, k] = both[:, 1] / both.sum(axis=1)
        through = back[live] * np.column_stack([np.ones(len(live)), done.toxic[live, k]])
        own = np.einsum("dij,dj->di", done.run(np.maximum(done.gaps[live, k], 0)), through @ done.follow.T)
        back[live] = own / own.sum(axis=1, keepdims=True)
    return found


def log_partition(chains: Chains, parameters: np.ndarray) -> np.ndarray:
    """The logarithm of the sum over all taggings of each document."""
    return _Pass(chains, parameters).log_sum


def _tag_counts(chains: Chains, labels: np.ndarray) -> np.ndarray:
    """What the parameters weigh in the true taggings: weight and number of toxic words, spans entered and left."""
    tagged = (np.arange(chains.at.shape[1]) < chains.n_cues[:, None]) & (labels == 1)[:, None]
    joined = tagged[:, 1:] & tagged[:, :-1] & (np.diff(chains.at, axis=1) == 1)
    runs = tagged.sum() - joined.sum()
    entered = runs - (tagged[:, :1] & (chains.at[:, :1] == 0)).sum()
    if not chains.at.shape[1]:
        return np.zeros(4)
    last = np.take_along_axis(chains.at, np.maximum(chains.n_cues - 1, 0)[:, None], axis=1)[:, 0]
    left = runs - ((labels == 1) & (chains.n_cues > 0) & (last == chains.n_words - 1)).sum()
    return np.array([(chains.weight * tagged).sum(), tagged.sum(), entered, left])


def fit_chain(found: list[tuple[np.ndarray, np.ndarray, int]], labels: np.ndarray, steps: int = 40) -> np.ndarray:
    """Maximum likelihood of the tags, where every cue of a toxic document is toxic and all else is not."""
    groups = list(alike(found))
    parts = [Chains.of([found[i] for i in own]) for own in groups]
    gold = sum(_tag_counts(part, labels[own]) for part, own in zip(parts, groups))

    def loss(at: np.ndarray) -> float:
        return (sum(log_partition(part, at).sum() for part in parts) - gold @ at) / len(labels) + 0.001 * (at @ at)

    at, mean, square = np.array([1.0, -4.0, -1.0, 0.0]), np.zeros(4), np.zeros(4)
    for step in range(1, steps + 1):
        here = loss(at)
        slope = np.array([(loss(at + d) - here) / 1e-5 for d in np.eye(4) * 1e-5])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def evidence(found: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What the document score rests on: the expected number of toxic words, alone and against length."""
    expected = found.sum(axis=1)
    return np.column_stack([np.ones(len(expected)), np.log1p(expected), np.log1p(100 * expected / np.maximum(n_words, 20))])


def fit_curve(x: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    at = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ at))
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(at)), x.T @ (p - labels) + 0.05 * at)
    return at


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, most_cues: int = MAX_CUES) -> Model:
    """Fit on ``labels (doc_id, toxic)``, at most ``sample`` of them, chosen by a hash of the id.

    The model keeps the ``most_cues`` most telling words and word parts. This binds only where more of
    them stand in three or more toxic documents and are three times as common there as elsewhere.
    Labels other than 0 and 1 are left out; of several labels for one document the highest counts.
    Without any toxic example nothing is a cue, and all documents score alike."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    labelled = raw_texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    counted = pa.schema([("feature", pa.binary()), ("toxic", pa.int64()), ("other", pa.int64())])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for part in slices(parts):
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seen[toxic][b""] += 1
                seen[toxic].update({f for word in set(text.split()) for f in features(word)})
        yield from batches(((f, seen[1][f], seen[0][f]) for f in seen[0].keys() | seen[1].keys()), counted)

    counts = labelled.mapInArrow(count, "feature binary, toxic bigint, other bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).persist()
    total = counts.where(F.col("feature") == F.lit(b"")).first()
    totals = (total["toxic"], total["other"]) if total else (0, 0)
    telling = counts.where((F.col("feature") != F.lit(b"")) & (F.col("toxic") >= 3) & (F.col("toxic") * (totals[1] + 1) > 3 * F.col("other") * (totals[0] + 1)))
    cues = telling.orderBy(F.desc(F.col("toxic") / (F.col("other") + 1)), "feature").limit(most_cues).collect()
    model = Model({bytes(r["feature"]): (r["toxic"], r["other"]) for r in cues}, totals)
    counts.unpersist()

    tagged = pa.schema([("toxic", pa.int32()), ("at", pa.list_(pa.int64())), ("weight", pa.list_(pa.float64())), ("n_words", pa.int64())])

    def tag(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Weights(model, 0), _Weights(model, 1)
        for part in slices(parts):
            rows = [(toxic, *_cues(text, known[toxic])) for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            yield table(tagged, zip(*rows)) if rows else table(tagged, [[]] * 4)

    rows = labelled.mapInArrow(tag, "toxic int, at array<bigint>, weight array<double>, n_words bigint").collect()
    labelled.unpersist()
    model.chain, model.curve = np.array([1.0, -4.0, -1.0, 0.0]), np.array([-3.0, 0.0, 0.0])
    if totals[0]:
        found, truth = [(np.array(r["at"]), np.array(r["weight"]), r["n_words"]) for r in rows], np.array([r["toxic"] for r in rows])
        # Four parameters need fewer examples than the cues do.
        model.chain = fit_chain(found[:sample // 5], truth[:sample // 5])
        model.curve = fit_curve(_tagged(found, model.chain)[0], truth)
    return model


def _cues(text: bytes, known: _Weights) -> tuple[np.ndarray, np.ndarray, int]:
    words = text.split()
    weights = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    at = np.flatnonzero(weights)
    return at, weights[at], len(words)


def _spans(text: bytes, at: np.ndarray) -> list[dict]:
    """Character offsets of the words numbered ``at``."""
    if not len(at):
        return []
    words, wanted = _WORD.finditer(text), set(at.tolist())
    found, done, chars = [], 0, 0
    for word in (m for i, m in enumerate(words) if i in wanted):
        chars += len(text[done:word.start()].decode("utf-8", "replace"))
        length = len(word.group().decode("utf-8", "replace"))
        found.append({"start": chars, "end": chars + length})
        chars, done = chars + length, word.end()
    return found


def _tagged(found: list[tuple[np.ndarray, np.ndarray, int]], parameters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The evidence for each document, and the positions of its words that are likelier toxic than not."""
    rests, toxic = np.zeros((len(found), 3)), [np.empty(0, np.int64)] * len(found)
    for own in alike(found):
        chains = Chains.of([found[i] for i in own])
        shares = marginals(chains, parameters)
        rests[own] = evidence(shares, chains.n_words)
        for i, share in zip(own, shares):
            at = found[i][0]
            toxic[i] = at[share[:len(at)] >= 0.5]
    return rests, toxic


def _scored(texts: list[bytes], known: _Weights) -> tuple[np.ndarray, list[list[dict]]]:
    rests, toxic = _tagged([_cues(text, known) for text in texts], known.model.chain)
    scores = 1 / (1 + np.exp(-np.clip(rests @ known.model.curve, -50, 50)))
    return scores, [_spans(text, at) for text, at in zip(texts, toxic)]


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score, predicted, spans)`` for every row of ``docs (doc_id, text)``. A null text is
    empty and scores as a document without cues. ``spans`` holds character offsets."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    out = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()), ("spans", span)])

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Weights(shared.value)
        for part in slices(parts):
            scores, spans = _scored(part.column(1).to_pylist(), known)
            yield table(out, [part.column(0), scores, (scores >= THRESHOLD).astype(np.int32), spans])

    return raw_texts(docs).mapInArrow(score, "doc_id bigint, score double, predicted int, spans array<struct<start:int,end:int>>")


def keep_civil(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = _Weights(shared.value)
        return lambda texts: _scored(texts, known)[0] < THRESHOLD

    return filter_by_text(docs, start)


def fold(key: str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def run_score_toxicity(spark, base_dir: str) -> DataFrame:
    """Score the ``documents`` table with a model of two thirds of the ``labels``."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(docs, labels.where(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
