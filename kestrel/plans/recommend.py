"""Learned rating models: score prediction, per-user recommendations and item similarity.

Scores are valid ratings only (text that, trimmed of spaces, is '1' to '5'). Training,
scoring and similarity all run distributed: biases are grouped aggregates, factors come
from Spark ML's alternating least squares, and item-item sums are block-matrix products.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import valid_score
from kestrel.operators.materialize import materialize
from kestrel.operators.ordering import dense_rank_desc
from kestrel.operators.relational import lookup_join, unique_lookup
from kestrel.session import scratch_location
from kestrel.sources.tables import read_table

# Scores from this instant on (UTC) are held out for evaluation.
HOLDOUT_START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
# Shrinkage of user and movie biases toward zero, in pseudo-ratings.
BIAS_SHRINKAGE = 10.0
# Spark ML's ALS stores ids as 32-bit integers, so ids become positions; this one stays free.
UNKNOWN = 2**31 - 1


def id_index(df: DataFrame, col: str) -> DataFrame:
    """``(col, _idx)``: the 64-bit ids of ``col`` as dense 32-bit positions."""
    ranked = dense_rank_desc(df.select(col).distinct(), col, "_rank")
    return ranked.select(col, (F.col("_rank") - 1).cast("int").alias("_idx"))


def with_position(df: DataFrame, col: str, index: DataFrame, out: str) -> DataFrame:
    """``df`` plus column ``out``: the 32-bit position of ``col``. Ids unknown to the index
    get ``UNKNOWN``, a position no model row has, so they are scored as unknown."""
    positioned = df.join(index.withColumnRenamed("_idx", out), col, "left")
    return positioned.withColumn(out, F.coalesce(F.col(out), F.lit(UNKNOWN)))


def scored_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, rated_at, rating int)`` for rows with a valid score."""
    scored = ratings.select("user_id", "item_id", "rated_at", valid_score("rating").alias("rating"))
    return scored.where(F.col("rating").isNotNull())


def latest_scores(ratings: DataFrame) -> DataFrame:
    """One score per (user, movie): the valid row with the latest time (a null time is the
    earliest), ties going to the larger score."""
    best = scored_ratings(ratings).groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("_b"))
    return best.select("user_id", "item_id", F.col("_b.rating").alias("rating"))


def split_by_time(scored: DataFrame, holdout_start: dt.datetime = HOLDOUT_START) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: timed scores before and from ``holdout_start``."""
    timed = scored.where(F.col("rated_at").isNotNull())
    cut = F.lit(holdout_start).cast("timestamp")
    return timed.where(F.col("rated_at") < cut), timed.where(F.col("rated_at") >= cut)


@dataclass
class RatingModel:
    """Baseline plus factors: ``mean + user_bias + item_bias + user_factors . item_factors``.

    Unknown users or movies fall back to zero bias and zero factors, so every prediction
    is finite."""

    mean: float
    user_bias: DataFrame  # (user_id, bu)
    item_bias: DataFrame  # (item_id, bi)
    factors: object  # pyspark.ml.recommendation.ALSModel over bias residuals, on positions _u, _i
    user_index: DataFrame  # (user_id, _idx)
    item_index: DataFrame  # (item_id, _idx)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``prediction`` column."""
        # All that is known of a user comes first, then of the movie, so that rows move once for each.
        of_users = with_position(rows.join(self.user_bias, "user_id", "left"), "user_id", self.user_index, "_u")
        positioned = with_position(of_users.join(self.item_bias, "item_id", "left"), "item_id", self.item_index, "_i")
        base = F.lit(self.mean) + F.coalesce(F.col("bu"), F.lit(0.0)) + F.coalesce(F.col("bi"), F.lit(0.0))
        positioned = positioned.withColumn("_base", base)
        scored = self.factors.setPredictionCol("_f").transform(positioned)
        factor = F.when(F.isnan("_f") | F.col("_f").isNull(), F.lit(0.0)).otherwise(F.col("_f"))
        return scored.withColumn("prediction", F.col("_base") + factor).drop("bu", "bi", "_base", "_f", "_u", "_i")

    def save(self, path: str) -> None:
        spark = self.user_bias.sparkSession
        spark.createDataFrame([(float(self.mean),)], "mean double").write.mode("overwrite").parquet(os.path.join(path, "mean"))
        self.user_bias.write.mode("overwrite").parquet(os.path.join(path, "user_bias"))
        self.item_bias.write.mode("overwrite").parquet(os.path.join(path, "item_bias"))
        self.factors.write().overwrite().save(os.path.join(path, "factors"))
        for name, index in (("user_index", self.user_index), ("item_index", self.item_index)):
            index.write.mode("overwrite").parquet(os.path.join(path, name))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "RatingModel":
        from pyspark.ml.recommendation import ALSModel

        mean = spark.read.parquet(os.path.join(path, "mean")).first()["mean"]

        return RatingModel(
            mean,
            spark.read.parquet(os.path.join(path, "user_bias")),
            spark.read.parquet(os.path.join(path, "item_bias")),
            ALSModel.load(os.path.join(path, "factors")),
            spark.read.parquet(os.path.join(path, "user_index")),
            spark.read.parquet(os.path.join(path, "item_index")),
        )


def fit_rating_model(train: DataFrame, rank: int = 10, reg: float = 0.3, iterations: int = 10, seed: int = 1) -> RatingModel:
    """Fit shrunken user and movie biases, then ALS factors on what the biases leave over."""
    from pyspark.ml.recommendation import ALS

    def described(rows: DataFrame, key: str, bias: str) -> DataFrame:
        """``(key, bias, _idx)``, so that one join gives the ratings all they need of a user or movie."""
        biases = rows.groupBy(key).agg((F.sum("_r") / (F.count(F.lit(1)) + F.lit(BIAS_SHRINKAGE))).alias(bias))
        biases, _ = materialize(biases, "rating-biases")
        return materialize(biases.join(id_index(biases, key), key), "rating-biases")[0]

    mean = train.agg(F.avg("rating")).first()[0]
    centred = train.select("user_id", "item_id", (F.col("rating") - F.lit(mean)).alias("_r"))
    users = described(centred, "user_id", "bu")
    after_user = centred.join(users, "user_id").select("item_id", F.col("_idx").alias("_u"), (F.col("_r") - F.col("bu")).alias("_r")).persist()
    items = described(after_user, "item_id", "bi")
    residual = after_user.join(items, "item_id").select("_u", F.col("_idx").alias("_i"), (F.col("_r") - F.col("bi")).alias("residual"))
    als = ALS(
        rank=rank, regParam=reg, maxIter=iterations, seed=seed,
        userCol="_u", itemCol="_i", ratingCol="residual", coldStartStrategy="nan",
    )
    factors = als.fit(residual)
    after_user.unpersist()
    return RatingModel(float(mean), users.select("user_id", "bu"), items.select("item_id", "bi"), factors, users.select("user_id", "_idx"), items.select("item_id", "_idx"))


def rating_prediction(ratings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predictions for every held-out score (repeats included), from a model trained on
    earlier scores only; the model is saved to ``model_path`` when given."""
    train, test = split_by_time(scored_ratings(ratings))
    model = fit_rating_model(train)
    if model_path:
        model.save(model_path)
    predicted = model.predict(test)
    return predicted.select("user_id", "item_id", "rated_at", F.col("rating").cast("int"), F.col("prediction").cast("double"))


def rmse(predictions: DataFrame) -> float:
    return predictions.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]


# Movies whose factors are held by a task at a time, and the share of them that a user is compared with.
MOVIES_AT_ONCE = 200_000
PROBED_SHARE = 0.35
# Neighbouring scores of which the largest is looked at first.
RUN = 64


class FactorIndex:
    """Finds the movies with the largest products of factors for many users at a time.

    The movies are grouped around centres, about two per root of their number. A user is compared with the
    movies of the most promising centres alone, those with the largest products, until these hold
    ``share`` of all movies and enough for the user to have some left that they have not rated."""

    def __init__(self, ids, factors, share: float = PROBED_SHARE, rounds: int = 10, sample: int = 20_000, seed: int = 1):
        import numpy as np

        rng = np.random.default_rng(seed)
        factors = np.asarray(factors, np.float32)
        fitted = factors[rng.permutation(len(factors))[:sample]]
        centres = fitted[:max(1, int(2 * len(factors) ** 0.5))].copy()
        for _ in range(rounds):
            nearest = self._nearest(fitted, centres)
            totals = np.zeros_like(centres)
            np.add.at(totals, nearest, fitted)
            held = np.bincount(nearest, minlength=len(centres))
            centres[held > 0] = totals[held > 0] / held[held > 0, None]
        nearest = self._nearest(factors, centres)
        # Movies lie group by group, so that a group is one slice.
        order = np.argsort(nearest, kind="stable")
        self.ids, self.factors, self.centres, self.share = np.asarray(ids, np.int64)[order], factors[order], centres, share
        self.sizes = np.bincount(nearest, minlength=len(centres))
        self.ends = np.cumsum(self.sizes)
        self.by_id = np.argsort(self.ids)

    @staticmethod
    def _nearest(rows, centres, at_once: int = 10_000):
        import numpy as np

        half = (centres**2).sum(1) / 2
        return np.concatenate([(rows[i:i + at_once] @ centres.T - half).argmax(1) for i in range(0, len(rows), at_once)])

    def best(self, users, rated: list, k: int):
        """Per user the ids and scores of the ``k`` best movies outside ``rated``, best first, and how
        many movies were compared. Missing movies have a score of minus infinity."""
        import numpy as np

        users = np.asarray(users, np.float32)
        promise = np.argsort(-(users @ self.centres.T), axis=1)
        held = self.sizes[promise]
        needed = np.maximum(self.share * len(self.ids), [k + len(own) for own in rated])
        probed = np.zeros(promise.shape, bool)
        np.put_along_axis(probed, promise, np.cumsum(held, 1) - held < needed[:, None], 1)
        # Scores lie in runs, the last one filled up.
        scores = np.full((len(users), -(-len(self.ids) // RUN) * RUN), -np.inf, np.float32)
        for group in np.flatnonzero(probed.any(0) & (self.sizes > 0)):
            own, part = np.flatnonzero(probed[:, group]), slice(self.ends[group] - self.sizes[group], self.ends[group])
            scores[own, part] = users[own] @ self.factors[part].T
        for row, own in zip(scores, rated):
            places = self.by_id[np.minimum(np.searchsorted(self.ids, own, sorter=self.by_id), len(self.ids) - 1)]
            row[places[self.ids[places] == own]] = -np.inf
        # The k best scores lie in the k runs with the largest maxima, so only these are searched.
        highest = scores.reshape(len(users), -1, RUN).max(2)
        runs = np.argpartition(-highest, min(k, highest.shape[1]) - 1, axis=1)[:, :k]
        places = (runs[:, :, None] * RUN + np.arange(RUN)).reshape(len(users), -1)
        values = np.take_along_axis(scores, places, 1)
        most = min(k, len(self.ids))
        top = np.argpartition(-values, most - 1, axis=1)[:, :most]
        places, values = np.take_along_axis(places, top, 1), np.take_along_axis(values, top, 1)
        # What fills up the last run is no movie; its score of minus infinity says so.
        ids = self.ids[np.minimum(places, len(self.ids) - 1)]
        order = np.lexsort([ids, -values])
        return np.take_along_axis(ids, order, 1), np.take_along_axis(values, order, 1), int((probed * self.sizes).sum())


def item_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = 10, reg: float = 0.1, seed: int = 1) -> DataFrame:
    """``(user_id, rank, item_id, title, score)``: the ``k`` best-scored catalogued movies that each user has
    not rated, from ALS factors of the latest valid scores.

    Users are compared with the movies that a :class:`FactorIndex` proposes, which finds more than nine in ten
    of the best movies with a fraction of the products. The movies' factors are broadcast in blocks of
    ``MOVIES_AT_ONCE``, so they take a bounded share of a task's memory."""
    from pyspark.ml.recommendation import ALS

    titles = unique_lookup(movies.select("item_id", "title"), "item_id", ["title"], "movies")
    seen = latest_scores(ratings).join(titles.select("item_id"), "item_id", "left_semi").persist()
    users, items = id_index(seen, "user_id"), id_index(seen, "item_id")
    # What a user rated is known to them, also where the score cannot be used.
    rated = ratings.select("user_id", "item_id").groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    positioned = with_position(with_position(seen, "user_id", users, "_u"), "item_id", items, "_i")
    model = ALS(rank=rank, regParam=reg, maxIter=10, seed=seed, userCol="_u", itemCol="_i", ratingCol="rating").fit(positioned)
    asked = model.userFactors.join(users, F.col("id") == F.col("_idx")).join(rated, "user_id").select("user_id", "features", "rated")
    asked, _ = materialize(asked, "user-factors")
    factors, found = materialize(model.itemFactors.join(items, F.col("id") == F.col("_idx")).select("item_id", "features"), "movie-factors", {"n": F.count(F.lit(1))})
    seen.unpersist()

    blocks, candidates = math.ceil((found.get("n") or 0) / MOVIES_AT_ONCE), None
    for block in range(blocks):
        part = factors.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if len(part):
            proposed = _propose(asked, FactorIndex(part["item_id"], part["features"].tolist()), k)
            candidates = proposed if candidates is None else candidates.unionByName(proposed)
    if candidates is None:
        candidates = asked.selectExpr("user_id", "user_id item_id", "0D score").limit(0)
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    named = lookup_join(ranked, titles, "item_id").select("user_id", "rank", "item_id", "title", "score")
    return materialize(named, "item-recommendations")[0]


def _propose(asked: DataFrame, index: FactorIndex, k: int) -> DataFrame:
    """``(user_id, item_id, score)``: the ``k`` best movies of ``index`` for each user."""
    shared = asked.sparkSession.sparkContext.broadcast(index)
    # Users compared at a time: about 12 million scores.
    at_once = max(1, 12_000_000 // len(index.ids))

    def run(parts):
        import numpy as np
        import pandas as pd

        for part in parts:
            for at in range(0, len(part), at_once):
                own = part.iloc[at:at + at_once]
                ids, scores, _ = shared.value.best(np.stack(own["features"]), own["rated"].tolist(), k)
                rows = pd.DataFrame({"user_id": np.repeat(own["user_id"], ids.shape[1]), "item_id": ids.ravel(), "score": scores.ravel().astype(float)})
                yield rows[np.isfinite(rows["score"])]

    return asked.mapInPandas(run, "user_id bigint, item_id bigint, score double")


# Block shape for item-item sums: a task holds at most about USERS_PER_BLOCK x ITEMS_PER_BLOCK scores at a
# time, and ITEMS_PER_BLOCK squared sums.
USERS_PER_BLOCK = 8192
ITEMS_PER_BLOCK = 512

_PAIR_SCHEMA = "item_a bigint, item_b bigint, co double, dot double, sq_a double, sq_b double"


def block_pair_sums(least: int, max_pairs: int = 4_000_000):
    """The per-group function of :func:`item_similarity`: the sums of every movie pair of two blocks.

    A row holds one user's movies and scores in block A and in block B. They are paired user by user
    (vectorised with numpy, ``max_pairs`` at a time), and the co-raters, sum(x*y), sum(x*x) and sum(y*y)
    accumulate in a grid with a cell per movie pair. Only cells with co-raters leave the task. If the group
    holds all users of its blocks, so that the sums are final, cells need ``least`` co-raters."""

    def sums(part):
        import numpy as np
        import pyarrow as pa

        def side(name):
            lists = part.column(f"ids_{name}").combine_chunks()
            ids, local = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            users = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            return ids, users, local, part.column(f"scores_{name}").combine_chunks().flatten().to_numpy().astype(float)

        ids_a, ua, la, xa = side("a")
        ids_b, ub, lb, xb = side("b")
        cells = len(ids_a) * len(ids_b)
        acc = {k: np.zeros(cells) for k in ("co", "dot", "sq_a", "sq_b")}
        start = np.searchsorted(ub, ua, side="left")
        count = np.searchsorted(ub, ua, side="right") - start
        ends = np.cumsum(count)
        first = 0
        while first < len(ua):
            # Take A entries until about max_pairs pairs are due (at least one entry).
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + max_pairs, side="right")))
            take = np.arange(first, min(last, len(ua)))
            reps = count[take]
            a_idx = np.repeat(take, reps)
            offsets = np.cumsum(reps) - reps
            b_idx = start[a_idx] + (np.arange(reps.sum()) - np.repeat(offsets, reps))
            keep = ids_a[la[a_idx]] < ids_b[lb[b_idx]]
            a_idx, b_idx = a_idx[keep], b_idx[keep]
            cell = la[a_idx] * len(ids_b) + lb[b_idx]
            va, vb = xa[a_idx], xb[b_idx]
            acc["co"] += np.bincount(cell, minlength=cells)
            acc["dot"] += np.bincount(cell, weights=va * vb, minlength=cells)
            acc["sq_a"] += np.bincount(cell, weights=va * va, minlength=cells)
            acc["sq_b"] += np.bincount(cell, weights=vb * vb, minlength=cells)
            first = take[-1] + 1
        final = part.column("parts")[0].as_py() == 1
        hit = np.flatnonzero(acc["co"] >= (max(least, 1) if final else 1))
        return pa.table({"item_a": ids_a[hit // len(ids_b)], "item_b": ids_b[hit % len(ids_b)], **{k: v[hit] for k, v in acc.items()}})

    return sums


def item_similarity(
    ratings: DataFrame,
    min_co_raters: int = 20,
    users_per_block: int = USERS_PER_BLOCK,
    items_per_block: int = ITEMS_PER_BLOCK,
    max_pairs: int = 4_000_000,
) -> DataFrame:
    """``(item_a, item_b, co_raters, similarity)``: cosine similarity over co-raters for
    every movie pair with at least ``min_co_raters`` users scoring both.

    With X the user-by-movie score matrix, I its 0/1 pattern and S = X squared
    elementwise, the pair sums are matrix products: sum(x*y) = (X^T X)[a,b], co-raters =
    (I^T I)[a,b], sum(x*x) over co-raters = (S^T I)[a,b] and sum(y*y) = (I^T S)[a,b].
    They are computed block by block: movies are cut, in id order, into blocks of
    ``items_per_block``. A user's scores in a block are one list, and their lists in two blocks
    are one row. All rows of two blocks meet in one group, where the sums of a movie pair are
    final, so pairs with too few co-raters never leave it. Only where two blocks share more than
    about ``users_per_block * items_per_block`` scores are their users dealt to several groups,
    whose sums are then added up.
    """
    scores = latest_scores(ratings)
    items = scores.select("item_id").distinct().withColumn("_neg", -F.col("item_id"))
    positions = dense_rank_desc(items, "_neg", "_pos").select("item_id", F.floor((F.col("_pos") - 1) / items_per_block).cast("int").alias("block"))
    by_user = scores.join(positions, "item_id").select("user_id", "block", "item_id", F.col("rating").cast("tinyint").alias("x")).repartition("user_id")
    lists = by_user.groupBy("user_id", "block").agg(F.collect_list(F.struct("item_id", "x")).alias("own"))
    lists = lists.select("user_id", F.struct("block", F.col("own.item_id").alias("ids"), F.col("own.x").alias("scores")).alias("list"))
    users, _ = materialize(lists.groupBy("user_id").agg(F.collect_list("list").alias("lists")), "scores-by-block")
    rows = users.withColumn("a", F.explode("lists")).withColumn("b", F.explode("lists")).where("a.block <= b.block").select(
        "user_id", F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"),
        F.col("a.ids").alias("ids_a"), F.col("a.scores").alias("scores_a"), F.col("b.ids").alias("ids_b"), F.col("b.scores").alias("scores_b"),
    )
    # Few pairs of blocks can be this large, as each takes its share of all scores.
    most = users_per_block * items_per_block
    large = rows.groupBy("block_a", "block_b").agg(F.ceil(F.sum(F.size("ids_a") + F.size("ids_b")) / most).alias("parts")).where("parts > 1")
    dealt = rows.join(F.broadcast(large), ["block_a", "block_b"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("user_id"), F.col("parts"))).drop("user_id")
    sums = dealt.groupBy("block_a", "block_b", "part").applyInArrow(block_pair_sums(min_co_raters, max_pairs), _PAIR_SCHEMA)
    totals = sums.groupBy("item_a", "item_b").agg(
        F.sum("co").alias("co"), F.sum("dot").alias("dot"), F.sum("sq_a").alias("sq_a"), F.sum("sq_b").alias("sq_b")
    )
    kept = totals.where(F.col("co") >= min_co_raters)
    return kept.select(
        "item_a",
        "item_b",
        F.col("co").cast("bigint").alias("co_raters"),
        (F.col("dot") / (F.sqrt("sq_a") * F.sqrt("sq_b"))).alias("similarity"),
    )


def _ratings(spark, base):
    return read_table(spark, base, "ratings")


def run_rating_prediction_mf(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_prediction(_ratings(spark, base_dir), scratch_location(spark, "rating-model"))


def run_item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_recommendations(_ratings(spark, base_dir), read_table(spark, base_dir, "movies", ["item_id", "title"]))


def run_item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_similarity(_ratings(spark, base_dir))


_SCORE = "CASE WHEN trim(rating, ' ') IN ('1','2','3','4','5') THEN CAST(trim(rating, ' ') AS DOUBLE) END"

ITEM_SIMILARITY_SQL = f"""
WITH s AS (
  SELECT user_id, item_id, arg_max({_SCORE}, (COALESCE(rated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), {_SCORE})) AS x
  FROM ratings WHERE {_SCORE} IS NOT NULL GROUP BY user_id, item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*)::BIGINT AS co_raters,
       SUM(a.x * b.x) / (sqrt(SUM(a.x * a.x)) * sqrt(SUM(b.x * b.x))) AS similarity
FROM s a JOIN s b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""
