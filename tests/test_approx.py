"""Approximate reports stay inside their stated error bounds, checked against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import prose, purchases, ratings, weather


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_raters_within_bounds(spark, base):
    rows = spark.read.parquet(os.path.join(base, "ratings.parquet"))
    exact = {r[0]: r[1] for r in rows.groupBy("item_id").agg(F.countDistinct("user_id")).collect()}
    approx = {r.item_id: r.raters for r in ratings.run_distinct_raters_approx(spark, base).collect()}
    assert set(approx) == set(exact)
    errors = {k: abs(approx[k] - v) / v for k, v in exact.items()}
    assert max(errors.values()) <= 0.15
    assert sum(e <= 0.05 for e in errors.values()) >= 0.95 * len(errors)
    if 50 in errors:
        assert errors[50] <= 0.05


def test_distinct_words_within_five_percent(spark, base):
    exact = prose.run_word_frequency(spark, base).count()
    approx = prose.run_distinct_words_approx(spark, base).first()["words"]
    assert abs(approx - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, base):
    rows = spark.read.parquet(os.path.join(base, "ratings.parquet"))
    total = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("item_id").count().collect()}
    got = {r.item_id: r.n_estimate for r in ratings.run_approx_top_items(spark, base).collect()}
    for item, c in exact.items():
        if c >= 0.01 * total:
            assert item in got
        if c < 0.009 * total:
            assert item not in got
    for item, n in got.items():
        assert abs(n - exact[item]) <= 0.001 * total
    assert len(got) <= 111


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - exact_rank) <= 0.01 * n for r in ranks)


def test_spend_quantiles_within_rank_bounds(spark, base):
    totals = [r.total for r in purchases.run_customer_spend(spark, base).where(F.col("total").isNotNull()).collect()]
    row = purchases.run_spend_quantiles_approx(spark, base).first()
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(totals, row[name], q), name
    assert row["p25"] <= row["p50"] <= row["p75"] <= row["p90"] <= row["p99"]


def test_station_percentiles_within_rank_bounds(spark, base):
    rows = spark.read.parquet(os.path.join(base, "weather.parquet")).where("entry_type = 'TMAX' AND value IS NOT NULL")
    per_station = {}
    for r in rows.select("station_id", "value").collect():
        per_station.setdefault(r.station_id, []).append(r.value)
    got = weather.run_station_temperature_percentiles_approx(spark, base).collect()
    assert {r.station_id for r in got} == set(per_station)
    for r in got:
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(per_station[r.station_id], r[name], q), (r.station_id, name)
