"""Social-network member reports: mean friends per age, name summaries, age bands, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import int_mean_by_key, ordered, split_quarantine
from kestrel.sources.tables import read_table

# Plausible member ages, inclusive.
MIN_AGE = 13
MAX_AGE = 120


def avg_friends_by_age(friends: DataFrame) -> DataFrame:
    """Mean friend count per age, truncated toward zero, by ascending age (null first)."""
    return ordered(int_mean_by_key(friends, "age", "num_friends", "avg_friends"), "age")


def friends_rules():
    return [
        (F.col("age").isNull(), "null_age"),
        ((F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE), "bad_age"),
        (F.col("num_friends").isNull(), "null_friends"),
        (F.col("num_friends") < 0, "negative_friends"),
    ]


def friends_validation_split(friends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean members with exact repeats removed, and every
    rejected row (repeats kept) with the first failing reason."""
    cols = ["person_id", "name", "age", "num_friends"]
    clean, bad = split_quarantine(friends.select(*cols), friends_rules())
    return clean.dropDuplicates(), bad


def friends_validation(friends: DataFrame) -> DataFrame:
    return friends_validation_split(friends)[1]


def name_key(name) -> F.Column:
    """A first name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(name, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", ""))


def name_summary(friends: DataFrame) -> DataFrame:
    """Per normalised first name over distinct rows: distinct members and mean friend count."""
    distinct = friends.select("person_id", "name", "age", "num_friends").dropDuplicates()
    keyed = distinct.select(name_key(F.col("name")).alias("name_key"), "person_id", "num_friends")
    return keyed.groupBy("name_key").agg(
        F.countDistinct("person_id").alias("members"), F.avg("num_friends").alias("mean_friends")
    )


def age_band_rollup(friends: DataFrame) -> DataFrame:
    """Members and friend totals per ten-year age band plus a grand-total row (``rollup``)."""
    banded = friends.select((F.floor(F.col("age") / 10) * 10).cast("int").alias("band"), "num_friends")
    rolled = banded.rollup("band").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("num_friends").alias("friends_sum"),
        F.grouping("band").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, "total").otherwise("band").alias("level"), "band", "members", "friends_sum"
    )


def _friends(spark, base):
    return read_table(spark, base, "friends")


def run_avg_friends_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_friends_by_age(read_table(spark, base_dir, "friends", ["age", "num_friends"]))


def run_friends_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return friends_validation(_friends(spark, base_dir))


def run_name_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_summary(_friends(spark, base_dir))


def run_age_band_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_band_rollup(read_table(spark, base_dir, "friends", ["age", "num_friends"]))


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(TRUNC(SUM(num_friends)::HUGEINT / COUNT(num_friends)) AS BIGINT) AS avg_friends
FROM friends GROUP BY age ORDER BY age NULLS FIRST
"""

FRIENDS_VALIDATION_SQL = """
SELECT person_id, name, age, num_friends,
       CASE WHEN age IS NULL THEN 'null_age'
            WHEN age < 13 OR age > 120 THEN 'bad_age'
            WHEN num_friends IS NULL THEN 'null_friends'
            ELSE 'negative_friends' END AS reason
FROM friends
WHERE age IS NULL OR age < 13 OR age > 120 OR num_friends IS NULL OR num_friends < 0
"""

NAME_SUMMARY_SQL = """
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key,
       COUNT(DISTINCT person_id)::BIGINT AS members, AVG(num_friends) AS mean_friends
FROM (SELECT DISTINCT * FROM friends) GROUP BY 1
"""

AGE_BAND_ROLLUP_SQL = """
SELECT 'band' AS level, CAST(FLOOR(age / 10) * 10 AS INTEGER) AS band, COUNT(*)::BIGINT AS members,
       SUM(num_friends)::BIGINT AS friends_sum
FROM friends GROUP BY 2
UNION ALL
SELECT 'total', NULL, COUNT(*)::BIGINT, SUM(num_friends)::BIGINT FROM friends
"""
