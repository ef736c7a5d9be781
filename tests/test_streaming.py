"""Streaming reports: several batches, a stop and a restart from saved progress, late rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kestrel.plans import purchases, ratings
from kestrel.session import STREAMING_CONF
from kestrel.streaming import reports, sinks

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def land_ratings(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "user_id": pa.array([r[0] for r in rows], pa.int64()),
            "item_id": pa.array([r[1] for r in rows], pa.int64()),
            "rating": pa.array([r[2] for r in rows], pa.string()),
            "rated_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


FIRST = [(1, 10, "4", minutes(0)), (1, 10, "4", minutes(0)), (2, 11, " 4", minutes(5)), (3, 10, None, None)]
SECOND = [(1, 12, "5", minutes(29)), (2, 11, "x", minutes(200)), (1, 10, "4", minutes(0))]
LATE = [(1, 13, "3", minutes(-600)), (1, 14, "2", minutes(59)), (2, 10, "", minutes(35))]


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_histogram_resumes_without_loss_or_double_counting(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    land_ratings(src, "a.parquet", FIRST)
    land_ratings(src, "b.parquet", SECOND)
    reports.wait(reports.start_rating_histogram(spark, src, ck, out, max_files=1))
    land_ratings(src, "c.parquet", LATE)
    reports.wait(reports.start_rating_histogram(spark, src, ck, out, max_files=1))
    reports.wait(reports.start_rating_histogram(spark, src, ck, out))
    everything = spark.read.parquet(src)
    assert as_set(reports.rating_histogram_table(spark, out)) == as_set(ratings.rating_histogram(everything))


def test_hourly_counts_place_late_rows_in_their_hour(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    land_ratings(src, "a.parquet", FIRST + SECOND)
    reports.wait(reports.start_hourly_item_counts(spark, src, ck, out))
    land_ratings(src, "b.parquet", LATE)
    reports.wait(reports.start_hourly_item_counts(spark, src, ck, out))
    rows = spark.read.parquet(src).where(F.col("rated_at").isNotNull())
    expected = rows.groupBy(F.date_trunc("hour", "rated_at").alias("window_start"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    assert as_set(reports.hourly_item_counts_table(spark, out)) == as_set(expected)


def test_sessions_merge_when_a_late_row_bridges_them(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    land_ratings(src, "a.parquet", [(1, 1, "1", minutes(0)), (1, 2, "1", minutes(40)), (1, 3, "1", minutes(70))])
    reports.wait(reports.start_user_sessions(spark, src, ck, out))
    first = as_set(reports.user_sessions_table(spark, out))
    # 0 and 40 are 40 minutes apart; 40 and 70 exactly 30 minutes apart: three sessions.
    assert [r[3] for r in first] == [1, 1, 1]
    land_ratings(src, "b.parquet", [(1, 4, "1", minutes(20)), (1, 4, "1", minutes(20))])
    reports.wait(reports.start_user_sessions(spark, src, ck, out))
    got = as_set(reports.user_sessions_table(spark, out))
    assert got == sorted(
        [
            (1, minutes(0).replace(tzinfo=None), minutes(70).replace(tzinfo=None), 4),
            (1, minutes(70).replace(tzinfo=None), minutes(100).replace(tzinfo=None), 1),
        ],
        key=repr,
    )


def test_dedup_emits_each_distinct_row_once_across_restarts(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    land_ratings(src, "a.parquet", FIRST)
    reports.wait(reports.start_ratings_dedup(spark, src, ck, out))
    land_ratings(src, "b.parquet", SECOND + FIRST)
    reports.wait(reports.start_ratings_dedup(spark, src, ck, out))
    got = reports.ratings_dedup_table(spark, out)
    assert got.count() == spark.read.parquet(src).distinct().count()
    assert as_set(got) == as_set(spark.read.parquet(src).distinct())


def test_customer_spend_stream_equals_batch(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(src)
    batches = [[(1, 7, 0.10), (2, 7, None)], [(1, 8, 0.20), (3, 9, -2.25), (3, 9, 12.5)], [(4, 1, 1.004), (2, 1, None)]]
    for i, rows in enumerate(batches):
        table = pa.table(
            {
                "customer_id": pa.array([r[0] for r in rows], pa.int64()),
                "item_id": pa.array([r[1] for r in rows], pa.int64()),
                "amount": pa.array([r[2] for r in rows], pa.float64()),
            }
        )
        pq.write_table(table, os.path.join(src, f"p{i}.parquet"))
        reports.wait(reports.start_customer_spend(spark, src, ck, out))
    expected = purchases.customer_totals(spark.read.parquet(src))
    assert as_set(reports.customer_spend_table(spark, out)) == as_set(expected)


def test_state_on_rocksdb_resumes_without_loss_or_copies(spark, scratch):
    # The streaming jobs keep their state in RocksDB; de-duplication and sessions must
    # resume from it as they do from the default store.
    previous = {k: spark.conf.get(k, None) for k in STREAMING_CONF}
    for key, value in STREAMING_CONF.items():
        spark.conf.set(key, value)
    try:
        src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
        land_ratings(src, "a.parquet", FIRST)
        reports.wait(reports.start_ratings_dedup(spark, src, ck, out))
        land_ratings(src, "b.parquet", SECOND + FIRST)
        reports.wait(reports.start_ratings_dedup(spark, src, ck, out))
        assert as_set(reports.ratings_dedup_table(spark, out)) == as_set(spark.read.parquet(src).distinct())
        state_files = [f for _, _, files in os.walk(f"{ck}/state") for f in files]
        assert any(f.endswith(".changelog") for f in state_files)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def changed_users(spark, out):
    """The users that the latest batch wrote."""
    log = spark.read.parquet(f"{out}/log/after=0")
    return {r.user_id for r in log.where(F.col("epoch") == log.agg(F.max("epoch")).first()[0]).collect()}


def test_a_batch_rewrites_only_the_sessions_of_its_users(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    land_ratings(src, "a.parquet", [(u, 1, "1", minutes(m)) for u in range(20) for m in (0, 50)])
    reports.wait(reports.start_user_sessions(spark, src, ck, out))
    land_ratings(src, "b.parquet", [(7, 1, "1", minutes(25))])
    reports.wait(reports.start_user_sessions(spark, src, ck, out))
    assert changed_users(spark, out) == {7}
    table = reports.user_sessions_table(spark, out)
    assert [r.n for r in table.where("user_id = 7").collect()] == [3]
    assert table.count() == 39 and table.agg(F.sum("n")).first()[0] == 41


def test_many_batches_leave_few_files_to_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 3)
    src = f"{scratch}/src"
    for i in range(8):
        land_ratings(src, f"{i}.parquet", [(i % 3, i, str(i % 2), minutes(20 * i)), (9, i, "5", minutes(-31 * i))])
    everything = spark.read.parquet(src)
    reports.wait(reports.start_rating_histogram(spark, src, f"{scratch}/ck1", f"{scratch}/counts", max_files=1))
    reports.wait(reports.start_user_sessions(spark, src, f"{scratch}/ck2", f"{scratch}/sessions", max_files=1))
    assert as_set(reports.rating_histogram_table(spark, f"{scratch}/counts")) == as_set(ratings.rating_histogram(everything))
    assert as_set(reports.user_sessions_table(spark, f"{scratch}/sessions")) == as_set(reports._sessions(everything))
    for table in ("counts", "sessions"):
        versions = [name for name in os.listdir(f"{scratch}/{table}") if name.startswith("v=")]
        newest = f"{scratch}/{table}/log/after={len(versions)}/run=1"
        assert len(versions) == 2 and len(os.listdir(newest)) <= 3


def test_a_new_checkpoint_wins_over_the_old_table(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    for i in range(3):
        land_ratings(src, f"{i}.parquet", FIRST)
    reports.wait(reports.start_rating_histogram(spark, src, f"{scratch}/one", out, max_files=1))
    reports.wait(reports.start_user_sessions(spark, src, f"{scratch}/two", f"{out}-sessions", max_files=1))
    os.rename(f"{src}/2.parquet", f"{scratch}/withdrawn.parquet")
    reports.wait(reports.start_rating_histogram(spark, src, f"{scratch}/three", out))
    reports.wait(reports.start_user_sessions(spark, src, f"{scratch}/four", f"{out}-sessions"))
    left = spark.read.parquet(src)
    assert as_set(reports.rating_histogram_table(spark, out)) == as_set(ratings.rating_histogram(left))
    assert as_set(reports.user_sessions_table(spark, f"{out}-sessions")) == as_set(reports._sessions(left.where("rated_at is not null")))


def test_a_repeated_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    for epoch, n in ((0, 1), (1, 2), (1, 2)):
        sinks.write_upserts(rows.withColumn("n", F.lit(n)), epoch, scratch, ["k"], "q")
        assert [tuple(r) for r in sinks.current_rows(spark, scratch, ["k"]).collect()] == [("a", n)]
        before = sinks.rows_before(spark, 1, scratch, ["k"], "q")
        assert [tuple(r) for r in before.collect()] == [("a", 1)]
