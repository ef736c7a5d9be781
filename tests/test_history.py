"""Retention, forecasts, rating features and temperature anomalies on small hand-worked rows."""

import datetime as dt
import math
import os

from kestrel.plans import history, weather

RATINGS = "user_id long, item_id long, rating string, rated_at timestamp"


def at(year, month, day=1, hour=0):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def test_retention_has_a_row_for_months_without_anyone(spark):
    rows = [(1, 1, "5", at(2025, 11)), (1, 1, "x", at(2026, 2)), (2, 1, None, at(2025, 11, 30)), (3, 1, "1", at(2026, 1)), (3, 1, "1", at(2026, 1)), (4, 1, "1", None)]
    got = sorted(tuple(r) for r in history.user_retention(spark.createDataFrame(rows, RATINGS)).collect())
    november, january = dt.date(2025, 11, 1), dt.date(2026, 1, 1)
    assert got == [(november, 0, 2, 2, 1.0), (november, 1, 2, 0, 0.0), (november, 2, 2, 0, 0.0), (november, 3, 2, 1, 0.5), (january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0)]


def test_forecast_weighs_recent_months_and_ignores_the_month_itself(spark):
    rows = [(1, 1, "5", at(2026, 10))] * 2 + [(1, 1, "5", at(2026, 11))] * 5 + [(1, 2, "5", at(2026, 12)), (1, 3, "5", at(2026, 11)), (1, 3, "5", at(2027, 1))]
    later = rows + [(1, 1, "5", at(2026, 12))] * 9
    for table, actual in ((rows, 0), (later, 9)):
        got = {r.item_id: (round(r.forecast, 9), r.actual) for r in history.item_popularity_forecast(spark.createDataFrame(table, RATINGS), decay=0.5).collect()}
        usual = (6 * 6 + 0.5 * 2 * 2) / (6 + 0.5 * 2)  # six ratings in November, two in October
        assert got == {1: (round((5 + 0.5 * 2) / (6 + 0.5 * 2) * usual, 9), actual), 3: (round(1 / 6 * usual, 9), 0)}


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    ratings = spark.read.parquet(os.path.join(data_root, "sf0.1", "ratings.parquet"))
    ratings.createOrReplaceTempView("rated")
    history.item_popularity_forecast(ratings).createOrReplaceTempView("forecasts")
    ours, naive = spark.sql("""
        select sum(abs(forecast - actual)), sum(abs(coalesce(n, 0) - actual)) from forecasts left join (
          select item_id, count(*) n from rated where rated_at >= '2026-11-01' and rated_at < '2026-12-01' group by item_id) using (item_id)""").first()
    assert ours <= 0.85 * naive


def test_features_know_only_what_came_strictly_before(spark):
    rows = [
        (1, 7, "4", at(2026, 1, 1, 5)), (1, 7, "4", at(2026, 1, 1, 5)), (2, 7, " 1 ", at(2026, 1, 1, 6)), (1, 8, "2", at(2026, 1, 3)),
        (1, 7, "9", at(2026, 1, 1, 1)), (1, 7, "3", None),
    ]
    found = history.rating_history_features(spark.createDataFrame(rows, RATINGS)).orderBy("rated_at").collect()
    assert [tuple(r)[3:] for r in found] == [(4, 0, None, 0, None), (4, 0, None, 0, None), (1, 0, None, 2, 4.0), (2, 2, 4.0, 0, None)]


def test_more_ratings_make_more_tasks_for_features(spark, monkeypatch):
    monkeypatch.setattr(history, "RATINGS_PER_TASK", 20, raising=False)
    rows = [(i % 7, i % 5, "3", at(2026, 1, 1 + i % 28, i % 24)) for i in range(400)]
    found = history.rating_history_features(spark.createDataFrame(rows, RATINGS))
    assert found.count() == 400 and found.rdd.getNumPartitions() == 20


def test_anomalies_stand_out_from_the_yearly_wave(spark):
    start = dt.date(1800, 1, 1)
    days = [start + dt.timedelta(i) for i in range(300)]
    rows = [("A", "TMAX", d, round(100 - 80 * math.cos(2 * math.pi * d.timetuple().tm_yday / 365)) + (400 if i == 40 else 0), None) for i, d in enumerate(days)]
    rows += rows[40:41]  # repeated readings change nothing
    rows += [("B", "TMIN", d, 900 if i == 5 else 0, None) for i, d in enumerate(days[:29])]  # too few days
    rows += [("C", "TMIN", dt.date(1800 + i, 1, 1 + i % 2), 500 if i == 5 else 10 * (i % 2), None) for i in range(40)]  # two days of the year only
    rows += [("D", "TMIN", d, 7, None) for d in days]  # never changes
    got = weather.temperature_anomalies(spark.createDataFrame(rows, "station_id string, entry_type string, obs_date date, value int, q_flag string")).collect()
    found = {r.station_id: r for r in got}
    assert len(got) == 2 and set(found) == {"A", "C"}
    assert found["A"].obs_date == days[40] and abs(found["A"].expected - 40) < 10 and found["A"].deviation > 3
    assert abs(found["C"].expected - (19 * 10 + 500) / 20) < 1e-9
