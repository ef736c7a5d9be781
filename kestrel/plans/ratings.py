"""Movie-rating reports: histograms, popularity, validation and per-user/per-movie statistics.

Ratings are kept as delivered text. A *valid* score is a rating whose text, trimmed of
spaces, is exactly '1' to '5'. Per-movie work is always aggregated before it meets the
movie catalogue, so the catalogue join sees one row per movie and a hot movie is reduced
by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import valid_score
from kestrel.operators.relational import (
    count_by_key,
    exact_duplicates,
    lookup_join,
    one_row_per_measure,
    ordered,
    split_quarantine,
    top_k,
    unique_lookup,
)
from kestrel.sources.tables import read_table


def movie_titles(movies: DataFrame) -> DataFrame:
    """``(item_id, title)`` from the catalogue, failing the query if an item_id repeats."""
    return unique_lookup(movies.select("item_id", "title"), "item_id", ["title"], "movies")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating text exactly as stored, in text order with null first."""
    return ordered(count_by_key(ratings.select("rating"), "rating"), "rating")


def item_counts(ratings: DataFrame) -> DataFrame:
    """``(item_id, n)``: ratings rows per movie, whatever the rating."""
    return count_by_key(ratings.select("item_id"), "item_id")


def item_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows per rated movie with its title, least rated first, ties by item_id."""
    counts = item_counts(ratings)
    named = lookup_join(counts, movie_titles(movies), "item_id")
    return ordered(named.select("item_id", "title", "n"), "n", "item_id")


def collapsed_popularity(ratings: DataFrame) -> DataFrame:
    """One movie per distinct popularity count (the smallest item_id), by ascending count."""
    return ordered(one_row_per_measure(item_counts(ratings), "n", "item_id"), "n")


def top_popular_items(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies, ties by smaller item_id, ranked, with titles."""
    best = top_k(item_counts(ratings), k, [F.col("n").desc(), F.col("item_id").asc()])
    named = lookup_join(best, movie_titles(movies), "item_id")
    return named.select("rank", "item_id", "title", "n").orderBy("rank")


def _score_stats(ratings: DataFrame, key: str) -> DataFrame:
    scored = ratings.select(key, valid_score("rating").alias("_score"))
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_score").alias("n_valid"),
        F.avg("_score").alias("mean_rating"),
    )


def item_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: title, all rows, valid rows and mean valid score."""
    stats = _score_stats(ratings.select("item_id", "rating"), "item_id")
    named = lookup_join(stats, movie_titles(movies), "item_id")
    return named.select("item_id", "title", "n_rows", "n_valid", "mean_rating")


def top_rated_items(ratings: DataFrame, movies: DataFrame, k: int = 10, min_valid: int = 50) -> DataFrame:
    """The ``k`` best mean valid scores among movies with at least ``min_valid`` valid rows;
    ties by more valid rows, then smaller item_id."""
    stats = _score_stats(ratings.select("item_id", "rating"), "item_id").where(F.col("n_valid") >= min_valid)
    best = top_k(
        stats.select("item_id", "n_valid", "mean_rating"),
        k,
        [F.col("mean_rating").desc(), F.col("n_valid").desc(), F.col("item_id").asc()],
    )
    named = lookup_join(best, movie_titles(movies), "item_id")
    return named.select("rank", "item_id", "title", "n_valid", "mean_rating").orderBy("rank")


def item_score_distribution(ratings: DataFrame) -> DataFrame:
    """Per rated movie: how many valid rows carry each score 1 to 5 (0 when none).

    The pivot values are fixed, so Spark needs no extra job to discover them and the
    five counts come from one partially aggregated pass."""
    scored = ratings.select("item_id", valid_score("rating").alias("_score"))
    counts = scored.groupBy("item_id").pivot("_score", [1, 2, 3, 4, 5]).agg(F.count(F.lit(1)))
    return counts.select(
        "item_id", *[F.coalesce(F.col(str(s)), F.lit(0)).cast("bigint").alias(f"n_{s}") for s in range(1, 6)]
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, valid rows, mean valid score, first and last rating time."""
    scored = ratings.select("user_id", "rated_at", valid_score("rating").alias("_score"))
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("_score").alias("n_valid"),
        F.avg("_score").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user_id, item_id): the row with the latest ``rated_at``; on
    a tie the larger rating text wins and a null rating loses. Rows without a time are
    ignored. The reduction is a max, so it is order-independent and idempotent."""
    timed = ratings.where(F.col("rated_at").isNotNull())
    best = timed.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    return best.select("user_id", "item_id", F.col("_best.rating").alias("rating"), F.col("_best.rated_at").alias("rated_at"))


def merge_latest_ratings(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new rating rows into a table keyed by (user_id, item_id), a key being replaced
    only by a later ``rated_at``. Merging the same rows again changes nothing."""
    cols = ["user_id", "item_id", "rating", "rated_at"]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_ratings(rows)


def rating_rules():
    score = valid_score("rating")
    return [
        (F.col("rating").isNull(), "null_rating"),
        (score.isNull(), "bad_rating"),
        (F.col("rated_at").isNull(), "null_time"),
    ]


def rating_quarantine_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows with the rating trimmed, and rejected rows with
    the first failing reason among null_rating, bad_rating and null_time."""
    clean, bad = split_quarantine(ratings.select("user_id", "item_id", "rating", "rated_at"), rating_rules())
    return clean.withColumn("rating", F.trim("rating")), bad


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Quarantined rating rows with their reason."""
    return rating_quarantine_split(ratings)[1]


def unknown_item_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalogue: its rows and distinct users.

    The anti join runs on per-(item, user) partial counts, so a hot unknown movie never
    sends its raw rows through the join."""
    per_user = ratings.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = per_user.join(movies.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("users"))


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows delivered more than once (all four columns equal), with their copies."""
    return exact_duplicates(ratings.select("user_id", "item_id", "rating", "rated_at"), "copies")


def ratings_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre of a rated catalogued movie: rows, valid rows and mean valid score.

    Ratings are reduced to one row per movie before meeting the genres, so the fan-out to
    genres multiplies movies, not rating rows."""
    per_item = ratings.select("item_id", valid_score("rating").alias("_score")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_score").alias("_valid"), F.sum("_score").alias("_sum")
    )
    genres = movies.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    joined = per_item.join(genres, "item_id", "inner")
    return joined.groupBy("genre").agg(
        F.sum("_rows").alias("n_ratings"),
        F.sum("_valid").alias("n_valid"),
        (F.sum("_sum") / F.sum("_valid")).alias("mean_rating"),
    )


def genre_monthly_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre of a catalogued movie and UTC calendar month of ``rated_at``: rating rows,
    valid rows and mean valid score, to follow each genre's popularity over time.

    Rows without a time belong to no month and are left out. Ratings are first reduced to
    one row per (movie, month) with partial sums, so the fan-out to genres multiplies
    movie-months, not rating rows, and the hot movie costs one row per task and month."""
    timed = ratings.where(F.col("rated_at").isNotNull()).select(
        "item_id", F.trunc(utc_day(F.col("rated_at")), "month").alias("month_start"), valid_score("rating").alias("_score")
    )
    per_item_month = timed.groupBy("item_id", "month_start").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_score").alias("_valid"), F.sum("_score").alias("_sum")
    )
    genres = movies.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    joined = per_item_month.join(genres, "item_id", "inner")
    return joined.groupBy("genre", "month_start").agg(
        F.sum("_rows").alias("n_ratings"),
        F.sum("_valid").alias("n_valid"),
        (F.sum("_sum") / F.sum("_valid")).alias("mean_rating"),
    )


def item_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar quarter of ``rated_at``: valid ratings, mean valid score
    and its change from the movie's last earlier quarter with a mean, to spot movies whose
    reception shifts.

    Rows without a time are left out; a quarter with no valid score has a null mean and
    change. Ratings are reduced to one row per movie-quarter (combined map-side) before
    the per-movie window, so the hot movie's window holds one row per quarter."""
    timed = ratings.where(F.col("rated_at").isNotNull()).select(
        "item_id", F.trunc(utc_day(F.col("rated_at")), "quarter").alias("quarter_start"), valid_score("rating").alias("_score")
    )
    per_quarter = timed.groupBy("item_id", "quarter_start").agg(
        F.count("_score").alias("n_valid"), F.avg("_score").alias("mean_rating")
    )
    earlier = Window.partitionBy("item_id").orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("mean_rating", ignorenulls=True).over(earlier)
    return per_quarter.select("item_id", "quarter_start", "n_valid", "mean_rating", (F.col("mean_rating") - previous).alias("change"))


def release_year(release_date) -> F.Column:
    """The four-digit year of a ``dd-Mon-yyyy`` date text; null for null."""
    return F.element_at(F.split(release_date, "-"), -1).cast("int")


def ratings_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release year of rated catalogued movies: distinct movies and ratings rows."""
    per_item = item_counts(ratings)
    years = movies.select("item_id", release_year(F.col("release_date")).alias("release_year"))
    joined = per_item.join(years, "item_id", "inner")
    return joined.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"))


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day with ratings: rows, distinct users and distinct movies."""
    timed = ratings.where(F.col("rated_at").isNotNull()).select(utc_day(F.col("rated_at")).alias("day"), "user_id", "item_id")
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
    )


def distinct_raters_approx(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per movie (HyperLogLog++, relative standard deviation ``rsd``).

    Each task keeps one small sketch per movie and only sketches are shuffled, so the hot
    movie costs no more than any other."""
    return ratings.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters"))


def heavy_hitter_items(ratings: DataFrame, total_rows: int, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ``total_rows`` ratings rows, with their counts.

    Per-movie counts come from a partially aggregated ``groupBy`` (one row per movie and
    task before the shuffle), so the counts reported are exact."""
    threshold = share * total_rows
    counts = item_counts(ratings)
    return counts.where(F.col("n") >= F.lit(threshold)).select("item_id", F.col("n").alias("n_estimate"))


# ---------------------------------------------------------------------------------------
# Loaders: read the needed columns of each table from ``base_dir`` and run the query.


def _ratings(spark, base, cols=("user_id", "item_id", "rating", "rated_at")):
    return read_table(spark, base, "ratings", list(cols))


def _movies(spark, base, cols=("item_id", "title")):
    return read_table(spark, base, "movies", list(cols))


def run_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_histogram(_ratings(spark, base_dir, ["rating"]))


def run_item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_popularity(_ratings(spark, base_dir, ["item_id"]), _movies(spark, base_dir))


def run_one_row_per_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return collapsed_popularity(_ratings(spark, base_dir, ["item_id"]))


def run_top_popular_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_popular_items(_ratings(spark, base_dir, ["item_id"]), _movies(spark, base_dir))


def run_item_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_rating_summary(_ratings(spark, base_dir, ["item_id", "rating"]), _movies(spark, base_dir))


def run_top_rated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated_items(_ratings(spark, base_dir, ["item_id", "rating"]), _movies(spark, base_dir))


def run_item_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_score_distribution(_ratings(spark, base_dir, ["item_id", "rating"]))


def run_user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_rating_stats(_ratings(spark, base_dir, ["user_id", "rating", "rated_at"]))


def run_latest_rating_per_user_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_latest_ratings(None, _ratings(spark, base_dir))


def run_rating_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_quarantine(_ratings(spark, base_dir))


def run_unknown_item_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_item_ratings(_ratings(spark, base_dir, ["user_id", "item_id"]), _movies(spark, base_dir, ["item_id"]))


def run_duplicate_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rating_rows(_ratings(spark, base_dir))


def run_ratings_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_per_genre(_ratings(spark, base_dir, ["item_id", "rating"]), _movies(spark, base_dir, ["item_id", "genres"]))


def run_genre_monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_monthly_trends(
        _ratings(spark, base_dir, ["item_id", "rating", "rated_at"]), _movies(spark, base_dir, ["item_id", "genres"])
    )


def run_item_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_rating_drift(_ratings(spark, base_dir, ["item_id", "rating", "rated_at"]))


def run_ratings_by_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_by_release_year(_ratings(spark, base_dir, ["item_id"]), _movies(spark, base_dir, ["item_id", "release_date"]))


def run_daily_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_rating_counts(_ratings(spark, base_dir, ["user_id", "item_id", "rated_at"]))


def run_distinct_raters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_raters_approx(_ratings(spark, base_dir, ["user_id", "item_id"]))


def run_approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = _ratings(spark, base_dir, ["item_id"])
    return heavy_hitter_items(ratings, ratings.count())


# ---------------------------------------------------------------------------------------
# The same reports in plain SQL over tables registered under their own names.

_VALID_SCORE_SQL = "CASE WHEN trim(rating, ' ') IN ('1','2','3','4','5') THEN CAST(trim(rating, ' ') AS INTEGER) END"

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*)::BIGINT AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

ITEM_POPULARITY_SQL = """
SELECT c.item_id, m.title, c.n
FROM (SELECT item_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY item_id) c
LEFT JOIN movies m USING (item_id)
ORDER BY c.n, c.item_id
"""

COLLAPSED_POPULARITY_SQL = """
SELECT n, MIN(item_id) AS item_id
FROM (SELECT item_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY item_id)
GROUP BY n ORDER BY n
"""

TOP_POPULAR_ITEMS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.n DESC, c.item_id) AS INTEGER) AS rank, c.item_id, m.title, c.n
FROM (SELECT item_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY item_id) c
LEFT JOIN movies m USING (item_id)
ORDER BY c.n DESC, c.item_id LIMIT 10
"""

ITEM_RATING_SUMMARY_SQL = f"""
SELECT s.item_id, m.title, s.n_rows, s.n_valid, s.mean_rating
FROM (SELECT item_id, COUNT(*)::BIGINT AS n_rows, COUNT({_VALID_SCORE_SQL})::BIGINT AS n_valid,
             AVG({_VALID_SCORE_SQL}) AS mean_rating
      FROM ratings GROUP BY item_id) s
LEFT JOIN movies m USING (item_id)
"""

TOP_RATED_ITEMS_SQL = f"""
WITH s AS (
  SELECT item_id, COUNT({_VALID_SCORE_SQL})::BIGINT AS n_valid, AVG({_VALID_SCORE_SQL}) AS mean_rating
  FROM ratings GROUP BY item_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.mean_rating DESC, s.n_valid DESC, s.item_id) AS INTEGER) AS rank,
       s.item_id, m.title, s.n_valid, s.mean_rating
FROM s LEFT JOIN movies m USING (item_id)
WHERE s.n_valid >= 50
ORDER BY s.mean_rating DESC, s.n_valid DESC, s.item_id LIMIT 10
"""

ITEM_SCORE_DISTRIBUTION_SQL = f"""
SELECT item_id,
       COUNT(*) FILTER (WHERE {_VALID_SCORE_SQL} = 1)::BIGINT AS n_1,
       COUNT(*) FILTER (WHERE {_VALID_SCORE_SQL} = 2)::BIGINT AS n_2,
       COUNT(*) FILTER (WHERE {_VALID_SCORE_SQL} = 3)::BIGINT AS n_3,
       COUNT(*) FILTER (WHERE {_VALID_SCORE_SQL} = 4)::BIGINT AS n_4,
       COUNT(*) FILTER (WHERE {_VALID_SCORE_SQL} = 5)::BIGINT AS n_5
FROM ratings GROUP BY item_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, COUNT(*)::BIGINT AS n_rows, COUNT({_VALID_SCORE_SQL})::BIGINT AS n_valid,
       AVG({_VALID_SCORE_SQL}) AS mean_rating, MIN(rated_at) AS first_at, MAX(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""

LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE rated_at IS NOT NULL)
WHERE rn = 1
"""

RATING_QUARANTINE_SQL = f"""
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN {_VALID_SCORE_SQL} IS NULL THEN 'bad_rating'
            ELSE 'null_time' END AS reason
FROM ratings
WHERE rating IS NULL OR {_VALID_SCORE_SQL} IS NULL OR rated_at IS NULL
"""

UNKNOWN_ITEM_RATINGS_SQL = """
SELECT item_id, COUNT(*)::BIGINT AS n, COUNT(DISTINCT user_id)::BIGINT AS users
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies)
GROUP BY item_id
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, item_id, rating, rated_at, COUNT(*)::BIGINT AS copies
FROM ratings GROUP BY ALL HAVING COUNT(*) > 1
"""

RATINGS_PER_GENRE_SQL = f"""
WITH g AS (SELECT DISTINCT item_id, UNNEST(genres) AS genre FROM movies)
SELECT g.genre, COUNT(*)::BIGINT AS n_ratings, COUNT({_VALID_SCORE_SQL})::BIGINT AS n_valid,
       AVG({_VALID_SCORE_SQL}) AS mean_rating
FROM ratings r JOIN g USING (item_id)
GROUP BY g.genre
"""

GENRE_MONTHLY_TRENDS_SQL = f"""
WITH g AS (SELECT DISTINCT item_id, UNNEST(genres) AS genre FROM movies)
SELECT g.genre, CAST(date_trunc('month', timezone('UTC', r.rated_at)) AS DATE) AS month_start,
       COUNT(*)::BIGINT AS n_ratings, COUNT({_VALID_SCORE_SQL})::BIGINT AS n_valid,
       AVG({_VALID_SCORE_SQL}) AS mean_rating
FROM ratings r JOIN g USING (item_id)
WHERE r.rated_at IS NOT NULL
GROUP BY 1, 2
"""

ITEM_RATING_DRIFT_SQL = f"""
WITH t AS (
  SELECT item_id, CAST(date_trunc('quarter', timezone('UTC', rated_at)) AS DATE) AS quarter_start,
         {_VALID_SCORE_SQL} AS s
  FROM ratings WHERE rated_at IS NOT NULL
), p AS (
  SELECT item_id, quarter_start, COUNT(s)::BIGINT AS n_valid, AVG(s) AS mean_rating FROM t GROUP BY 1, 2
)
SELECT item_id, quarter_start, n_valid, mean_rating,
       mean_rating - LAG(mean_rating IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY quarter_start) AS change
FROM p
"""

RATINGS_BY_RELEASE_YEAR_SQL = """
SELECT CAST(right(m.release_date, 4) AS INTEGER) AS release_year,
       COUNT(DISTINCT r.item_id)::BIGINT AS n_movies, COUNT(*)::BIGINT AS n_ratings
FROM ratings r JOIN movies m USING (item_id)
GROUP BY 1
"""

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, COUNT(*)::BIGINT AS n,
       COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(DISTINCT item_id)::BIGINT AS items
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""
