"""Run each streaming report over a folder of table files until it has caught up.

Each run keeps its progress and output in a fresh folder under the session's checkpoint
folder and returns the output table as it stands after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.relational import ordered
from kestrel.plans.prose import WORD_FREQUENCY_SQL
from kestrel.session import scratch_location
from kestrel.streaming import reports


def _locations(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_location(spark, label)
    return f"{root}/checkpoint", f"{root}/table"


def _files(base_dir: str, table: str) -> str:
    """The files of a table that is one file or a folder of them. A stream takes a single file only
    through a pattern, and this pattern matches just the table's own name."""
    return f"{base_dir}/{table}.parque[t]"


def run_rating_histogram_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "rating-histogram-stream")
    reports.wait(reports.start_rating_histogram(spark, _files(base_dir, "ratings"), ck, out))
    return ordered(reports.rating_histogram_table(spark, out), "rating")


def run_word_frequency_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "word-frequency-stream")
    reports.wait(reports.start_word_frequency(spark, _files(base_dir, "book_lines"), ck, out))
    return reports.word_frequency_table(spark, out)


def run_customer_spend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "customer-spend-stream")
    reports.wait(reports.start_customer_spend(spark, _files(base_dir, "purchases"), ck, out))
    return reports.customer_spend_table(spark, out)


def run_hourly_item_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "hourly-item-counts-stream")
    reports.wait(reports.start_hourly_item_counts(spark, _files(base_dir, "ratings"), ck, out))
    return reports.hourly_item_counts_table(spark, out)


def run_monthly_min_temperature_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "monthly-min-temperature-stream")
    reports.wait(reports.start_monthly_min_temperature(spark, _files(base_dir, "weather"), ck, out))
    return reports.monthly_min_temperature_table(spark, out)


def run_user_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "user-sessions-stream")
    reports.wait(reports.start_user_sessions(spark, _files(base_dir, "ratings"), ck, out))
    return reports.user_sessions_table(spark, out)


def run_ratings_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    ck, out = _locations(spark, "ratings-dedup-stream")
    reports.wait(reports.start_ratings_dedup(spark, _files(base_dir, "ratings"), ck, out))
    return reports.ratings_dedup_table(spark, out)


RATING_HISTOGRAM_STREAM_SQL = """
SELECT rating, COUNT(*)::BIGINT AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

CUSTOMER_SPEND_STREAM_SQL = """
SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total FROM purchases GROUP BY customer_id
"""

HOURLY_ITEM_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start, item_id, COUNT(*)::BIGINT AS n
FROM ratings WHERE rated_at IS NOT NULL GROUP BY ALL
"""

MONTHLY_MIN_TEMPERATURE_SQL = """
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month_start, MIN(value) AS min_tmin
FROM weather WHERE entry_type = 'TMIN' AND value IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_SQL = """
WITH t AS (SELECT user_id, rated_at,
                  CASE WHEN LAG(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) IS NULL
                         OR rated_at - LAG(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) >= INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS starts
           FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, MIN(rated_at) AS session_start, MAX(rated_at) + INTERVAL 30 MINUTE AS session_end, COUNT(*)::BIGINT AS n
FROM s GROUP BY user_id, sid
"""

# Once every line has arrived, the running counts equal the batch word counts.
WORD_FREQUENCY_STREAM_SQL = WORD_FREQUENCY_SQL

RATINGS_DEDUP_SQL = """
SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
"""
