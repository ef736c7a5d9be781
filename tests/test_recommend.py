"""Rating model quality, recommendation rules and exact item similarity."""

import datetime as dt
import math
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kestrel.plans import recommend


def test_item_similarity_matches_brute_force_across_blocks(spark):
    rnd = random.Random(11)
    rows = []
    for user in range(40):
        for item in rnd.sample(range(1, 30), rnd.randint(1, 25)):
            rows.append((user, item, str(rnd.randint(1, 5)), None))
    # A later re-rating replaces the earlier score; an invalid score is ignored.
    rows.append((0, rows[0][1], "1", dt.datetime(2026, 1, 1)))
    rows.append((1, 3, "x", None))
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating string, rated_at timestamp")
    got = {
        (r.item_a, r.item_b): (r.co_raters, r.similarity)
        for r in recommend.item_similarity(ratings, 3, users_per_block=7, items_per_block=4, max_pairs=5).collect()
    }
    latest = {(r.user_id, r.item_id): r.rating for r in recommend.latest_scores(ratings).collect()}
    by_user = defaultdict(dict)
    for (u, i), x in latest.items():
        by_user[u][i] = x
    expected = {}
    items = sorted({i for (_, i) in latest})
    for a in items:
        for b in items:
            if a < b:
                common = [(d[a], d[b]) for d in by_user.values() if a in d and b in d]
                if len(common) >= 3:
                    num = sum(x * y for x, y in common)
                    den = math.sqrt(sum(x * x for x, _ in common)) * math.sqrt(sum(y * y for _, y in common))
                    expected[(a, b)] = (len(common), num / den)
    assert set(got) == set(expected)
    for k, (n, sim) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - sim) < 1e-12


def test_final_pairs_with_few_co_raters_stay_in_their_group():
    # Two users: movies 1 and 5 share both of them, movies 2 and 5 one.
    rows = {"ids_a": [[1, 2], [1]], "scores_a": [[4, 3], [2]], "ids_b": [[5], [5]], "scores_b": [[1], [5]]}
    for parts, expected in ((1, [(1, 5, 2, 14, 20, 26)]), (2, [(1, 5, 2, 14, 20, 26), (2, 5, 1, 3, 9, 1)])):
        sums = recommend.block_pair_sums(2)(pa.table({**rows, "parts": [parts] * 2}))
        assert [tuple(r.values()) for r in sums.to_pylist()] == expected


def test_prediction_beats_the_mean_by_a_tenth(spark, data_root, scratch):
    ratings = spark.read.parquet(os.path.join(data_root, "sf0.01", "ratings.parquet"))
    predictions = recommend.rating_prediction(ratings, os.path.join(scratch, "model")).cache()
    train, test = recommend.split_by_time(recommend.scored_ratings(ratings))
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert predictions.count() == test.count()
    assert predictions.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert recommend.rmse(predictions) <= 0.9 * baseline
    reloaded = recommend.RatingModel.load(spark, os.path.join(scratch, "model"))
    again = reloaded.predict(test.limit(50)).select("prediction").collect()
    assert len(again) == 50


def test_recommendations_are_unseen_catalogued_and_ten_per_user(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ratings = spark.read.parquet(os.path.join(base, "ratings.parquet"))
    movies = spark.read.parquet(os.path.join(base, "movies.parquet")).select("item_id", "title")
    recs = recommend.item_recommendations(ratings, movies)
    seen = ratings.select("user_id", "item_id").distinct()  # with or without a usable score
    assert recs.join(seen, ["user_id", "item_id"]).count() == 0
    assert recs.join(movies, "item_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_user.where((F.col("n") != 10) | (F.col("top") != 10)).count() == 0


def test_index_finds_nearly_all_of_the_best_movies(spark, data_root):
    from pyspark.ml.recommendation import ALS

    scores = recommend.latest_scores(spark.read.parquet(os.path.join(data_root, "sf0.01", "ratings.parquet")))
    small = scores.selectExpr("int(user_id) u", "int(item_id) i", "rating")
    model = ALS(rank=10, regParam=0.1, seed=1, userCol="u", itemCol="i", ratingCol="rating").fit(small)
    users, items = model.userFactors.toPandas(), model.itemFactors.toPandas()
    rated = small.groupBy("u").agg(F.collect_set("i").alias("rated")).toPandas().set_index("u")["rated"]
    rated = [np.array(rated[u]) for u in users["id"]]
    index = recommend.FactorIndex(items["id"], items["features"].tolist())
    ids, found, compared = index.best(np.stack(users["features"]), rated, 10)
    exact = np.stack(users["features"]) @ np.stack(items["features"]).T
    position = {item: at for at, item in enumerate(items["id"])}
    for row, own in zip(exact, rated):
        row[[position[i] for i in own]] = -np.inf
    best = items["id"].to_numpy()[np.argsort(-exact, 1)[:, :10]]
    recall = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), best.tolist())])
    assert recall >= 0.9 and compared < exact.size / 2
    assert np.isfinite(found).all() and (np.diff(found, axis=1) <= 0).all()


def test_a_user_who_rated_nearly_everything_gets_the_rest(spark):
    rows = [(u, i, str(1 + (u * i) % 5), None) for u in range(6) for i in range(40) if u or i not in (3, 17)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating string, rated_at timestamp")
    movies = spark.createDataFrame([(i, f"m{i}") for i in range(40)], "item_id bigint, title string")
    got = recommend.item_recommendations(ratings, movies).collect()
    assert {(r.user_id, r.item_id, r.title) for r in got} == {(0, 3, "m3"), (0, 17, "m17")}


def test_models_accept_ids_beyond_32_bits(spark, scratch):
    rnd = random.Random(2)
    big = 10**12
    when = dt.datetime(2026, 3, 1)
    late = dt.datetime(2026, 12, 1)
    rows = []
    for user in range(30):
        for item in rnd.sample(range(15), 8):
            rows.append((big + user, big + item, str(rnd.randint(1, 5)), when))
    rows += [(big + 1, big + 14, "4", late), (big + 99, big + 3, "2", late)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating string, rated_at timestamp")
    predicted = recommend.rating_prediction(ratings, os.path.join(scratch, "model")).collect()
    assert sorted(r.user_id for r in predicted) == [big + 1, big + 99]
    assert all(math.isfinite(r.prediction) for r in predicted)
    movies = spark.createDataFrame([(big + i, f"m{i}") for i in range(15)], "item_id bigint, title string")
    recs = recommend.item_recommendations(ratings, movies, k=3)
    got = recs.collect()
    assert {r.user_id for r in got} == {big + u for u in range(30)} | {big + 99}
    seen = {(r[0], r[1]) for r in rows}
    assert all((r.user_id, r.item_id) not in seen and r.item_id >= big for r in got)


def test_model_reloads_from_a_uri_and_takes_oversized_unknown_ids(spark, scratch):
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 12, 1)
    rows = [(u, i, str(1 + (u + i) % 5), early) for u in range(12) for i in range(8) if (u * i) % 3]
    # Ids that training has not seen, one of them beyond 32 bits.
    rows += [(1, 2, "4", late), (10**12, 3, "2", late), (2, 10**12, "3", late)]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating string, rated_at timestamp")
    where = f"file:{scratch}/model"
    first = {(r.user_id, r.item_id): r.prediction for r in recommend.rating_prediction(ratings, where).collect()}
    assert len(first) == 3 and all(math.isfinite(p) for p in first.values())
    _, test = recommend.split_by_time(recommend.scored_ratings(ratings))
    again = recommend.RatingModel.load(spark, where).predict(test).collect()
    assert {(r.user_id, r.item_id): r.prediction for r in again} == first


def test_ratings_meet_their_users_and_movies_once(spark, monkeypatch):
    from pyspark.ml.recommendation import ALS

    plans, fit = [], ALS.fit
    monkeypatch.setattr(ALS, "fit", lambda als, rows: plans.append(rows._jdf.queryExecution().analyzed().toString()) or fit(als, rows))
    train = spark.createDataFrame([(u, i, 1 + u * i % 5) for u in range(6) for i in range(8)], "user_id bigint, item_id bigint, rating int")
    model = recommend.fit_rating_model(train)
    assert plans[0].count("Join ") == 2
    assert (model.user_bias.count(), model.item_index.count()) == (6, 8)


def test_comparing_users_takes_little_more_memory_than_their_scores():
    rng = np.random.default_rng(3)
    movies, users = rng.normal(size=(20_000, 10)), rng.normal(size=(100, 10))
    index, rated = recommend.FactorIndex(np.arange(20_000), movies, share=1), [[7, 11]] * 100
    tracemalloc.start()
    ids, scores, _ = index.best(users, rated, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * 20_000 * 100
    exact = users @ movies.T
    exact[:, [7, 11]] = -np.inf
    assert (ids == np.argsort(-exact, axis=1)[:, :10]).all()
    assert np.allclose(scores, -np.sort(-exact, axis=1)[:, :10], atol=1e-4)


def test_few_movies_are_recommended_once():
    index = recommend.FactorIndex([4, 5, 6], np.eye(3), share=1)
    ids, scores, _ = index.best(np.ones((1, 3)), [[5]], 10)
    assert sorted(ids[np.isfinite(scores)]) == [4, 6]
