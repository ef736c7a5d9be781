"""Reports on how ratings build up over time: returning users, coming demand, and what was known
before each rating.

Months are UTC calendar months of ``rated_at`` and numbered in a row, so that differences are months.
A late row counts at the time it carries. Rows without a time are left out everywhere.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import valid_score
from kestrel.plans.ratings import utc_day
from kestrel.sources.tables import read_table

FORECAST_MONTH = dt.date(2026, 12, 1)
# What a month weighs in a forecast, against the month after it.
MONTHLY_DECAY = 0.9
# Ratings that a task puts in order, about; more ratings make more tasks, not larger ones.
RATINGS_PER_TASK = 500_000


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def user_retention(ratings: DataFrame) -> DataFrame:
    """Per month in which users gave their first rating and per number of months since: how many of
    them rated again in that month, also where nobody did, up to the latest month of the input.

    Users are reduced to the months they rated in before anything else, so no user is a large group.
    """
    timed = ratings.where("rated_at is not null").select("user_id", _month_number(utc_day(F.col("rated_at"))).alias("month"))
    latest = timed.select(F.max("month")).scalar()
    months = timed.groupBy("user_id").agg(F.min("month").alias("start"), F.collect_set("month").alias("months"))
    active = months.select("start", F.explode("months").alias("month")).groupBy("start", "month").agg(F.count(F.lit(1)).alias("n"))
    # One row per starting month, with the counts of its later months by month.
    cohorts = active.groupBy("start").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("counts"), F.max(F.when(F.col("month") == F.col("start"), F.col("n"))).alias("users")
    )
    spread = cohorts.withColumn("latest", latest).select("start", "users", "counts", F.explode(F.sequence("start", "latest")).alias("month"))
    found = F.coalesce(F.try_element_at("counts", F.col("month")), F.lit(0).cast("bigint"))
    return spread.select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("start")).alias("months_since"), "users", found.alias("active"), (found / F.col("users")).alias("share"),
    )


def item_popularity_forecast(ratings: DataFrame, month: dt.date = FORECAST_MONTH, decay: float = MONTHLY_DECAY) -> DataFrame:
    """Per movie rated before ``month`` the number of ratings expected in it, and the number it got.

    The forecast is the movie's share of all ratings since its first one, times the usual number of
    ratings in a month. A month weighs ``decay`` times the one after it in both, and by the ratings it
    has, so quiet months before a service took off do not drag forecasts down.
    """
    ahead = F.lit(month.year * 12 + month.month - 1) - _month_number(utc_day(F.col("rated_at")))
    timed = ratings.where("rated_at is not null").select("item_id", ahead.alias("ahead")).where("ahead >= 0")
    weight = F.pow(F.lit(decay), F.col("ahead") - 1)
    # One row per calendar month.
    months = timed.where("ahead > 0").groupBy("ahead").agg(F.count(F.lit(1)).alias("n")).select("ahead", "n", (F.col("n") * weight).alias("weighted"))
    usual = F.sum(F.col("n") * F.col("weighted")).over(Window.partitionBy()) / F.sum("weighted").over(Window.partitionBy())
    since = months.select(F.col("ahead").alias("first"), F.sum("weighted").over(Window.orderBy("ahead")).alias("all"), usual.alias("usual"))
    per_item = timed.groupBy("item_id", "ahead").agg(F.count(F.lit(1)).alias("n")).groupBy("item_id").agg(
        F.sum(F.when(F.col("ahead") > 0, F.col("n") * weight)).alias("own"),
        F.max("ahead").alias("first"),
        F.coalesce(F.sum(F.when(F.col("ahead") == 0, F.col("n"))), F.lit(0).cast("bigint")).alias("actual"),
    )
    return per_item.join(since, "first").select("item_id", (F.col("own") / F.col("all") * F.col("usual")).alias("forecast"), "actual")


def _with_earlier(rows: DataFrame, scores: DataFrame, key: str, name: str, tasks: int) -> DataFrame:
    """``rows`` with the number and mean of the ``scores`` that the same ``key`` had strictly before. Both
    hold the same ratings.

    Earlier days are summed up first and only the rows of one day are put in order together, so a
    movie with a third of all ratings is spread over as many groups as it has days.
    """
    by_day = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = scores.repartition(tasks, key, "day").groupBy(key, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).repartition(tasks, key).select(
        key, "day", F.sum("n").over(by_day).alias("_n"), F.sum("total").over(by_day).alias("_total")
    )
    same_day = Window.partitionBy(key, "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce("_n", F.lit(0)) + F.count("rating").over(same_day)
    total = F.coalesce("_total", F.lit(0)) + F.coalesce(F.sum("rating").over(same_day), F.lit(0))
    counted = rows.repartition(tasks, key, "day").join(days, [key, "day"]).withColumns({f"{name}_n": n, "_sum": total})
    mean = F.when(F.col(f"{name}_n") > 0, F.col("_sum") / F.col(f"{name}_n"))
    return counted.withColumn(f"{name}_mean", mean).drop("_n", "_total", "_sum")


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Per valid rating with a time: how many ratings its user and its movie had strictly before it,
    and their means (null where there were none). Rows of the same moment do not know each other."""
    rows = ratings.select(
        "user_id", "item_id", "rated_at", valid_score("rating").cast("int").alias("rating"),
        utc_day(F.col("rated_at")).alias("day"), F.unix_micros("rated_at").alias("moment"),
    ).where("rating is not null and rated_at is not null and user_id is not null")
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(ratings.count() / RATINGS_PER_TASK))
    of_users = _with_earlier(rows, rows, "user_id", "user", tasks)
    return _with_earlier(of_users, rows, "item_id", "item", tasks).select(
        "user_id", "item_id", "rated_at", "rating", "user_n", "user_mean", "item_n", "item_mean"
    )


def run_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(read_table(spark, base_dir, "ratings", ["user_id", "rated_at"]))


def run_item_popularity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_popularity_forecast(read_table(spark, base_dir, "ratings", ["item_id", "rated_at"]))


def run_rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_history_features(read_table(spark, base_dir, "ratings"))


USER_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS m FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT user_id, MIN(m) AS cohort_month FROM t GROUP BY user_id),
c AS (SELECT cohort_month, COUNT(*) AS users FROM s GROUP BY cohort_month),
g AS (SELECT cohort_month, users, UNNEST(range(0, 1 + date_diff('month', cohort_month, (SELECT MAX(m) FROM t)))) AS months_since FROM c),
a AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, COUNT(*) AS active FROM s JOIN t USING (user_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since::INTEGER AS months_since, users, COALESCE(a.active, 0) AS active, COALESCE(a.active, 0) / users AS share
FROM g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.months_since = a.months_since
"""

RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT user_id, item_id, rated_at, TRY_CAST(trim(rating, ' ') AS INTEGER) AS rating
           FROM ratings WHERE rated_at IS NOT NULL AND trim(rating, ' ') IN ('1', '2', '3', '4', '5'))
SELECT user_id, item_id, rated_at, rating, COUNT(*) OVER u AS user_n, AVG(rating) OVER u AS user_mean,
       COUNT(*) OVER i AS item_n, AVG(rating) OVER i AS item_mean
FROM r WINDOW
  u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  i AS (PARTITION BY item_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
