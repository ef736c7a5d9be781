"""Each building block of the reports applied on its own to the tables.

The reports in the other plan modules compose these operators; here every operator runs
alone on a natural input, so it can be run, timed and checked in isolation:

- projections, filters and generators: ``filter_equals``, ``explode_tokens``, ``explode_edges``;
- joins and keyed aggregates: ``broadcast_lookup_join``, ``count_by_key``,
  ``int_mean_by_key``, ``money_sum_by_key``, ``min_by_key``;
- orderings: ``sort_by_key``, ``sort_by_measure``, ``top_one_by_measure``;
- column transforms: ``split_text_column``, ``normalize_words``, ``extract_quoted_name``,
  ``convert_temperature``, ``round_to_hundredths``;
- search steps: ``bfs_seed``, ``bfs_expand``, ``bfs_merge``, ``bfs_target_hits``;
- report rendering: ``write_text_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import round_half_up_hundredths, tenths_celsius_to_fahrenheit
from kestrel.functions.text import line_tokens, quoted_name, word_tokens
from kestrel.operators import graph
from kestrel.operators.relational import count_by_key, int_mean_by_key, lookup_join, money_sum_by_key, ordered, top_k
from kestrel.plans.heroes import DEFAULT_BOUND, DEFAULT_START, DEFAULT_TARGET
from kestrel.plans.ratings import movie_titles, rating_histogram
from kestrel.session import scratch_location
from kestrel.sources.report import write_text_report
from kestrel.sources.tables import read_table


def run_filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose entry type is exactly 'TMIN' (case and spaces matter)."""
    weather = read_table(spark, base_dir, "weather")
    return weather.where(F.col("entry_type") == F.lit("TMIN"))


def run_explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, token)``: one row per raw token of each prose line."""
    lines = read_table(spark, base_dir, "book_lines")
    return lines.select("line_id", F.explode(line_tokens(F.col("line"))).alias("token"))


def run_explode_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(src, dst)``: one row per listed link, repeats and self-links kept."""
    return graph.edges(read_table(spark, base_dir, "hero_links"))


def run_broadcast_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, item_id, title)``: every rating row with its movie title (null when the
    movie is unknown or untitled), a many-to-one lookup join."""
    rows = read_table(spark, base_dir, "ratings", ["user_id", "item_id"])
    titles = movie_titles(read_table(spark, base_dir, "movies", ["item_id", "title"]))
    return lookup_join(rows, titles, "item_id").select("user_id", "item_id", "title")


def run_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, n)``: rating rows per user."""
    return count_by_key(read_table(spark, base_dir, "ratings", ["user_id"]), "user_id")


def run_int_mean_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(name, avg_friends)``: truncated mean friend count per first name as stored."""
    return int_mean_by_key(read_table(spark, base_dir, "friends", ["name", "num_friends"]), "name", "num_friends", "avg_friends")


def run_money_sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(item_id, total)``: exact cent revenue per product."""
    rows = read_table(spark, base_dir, "purchases", ["item_id", "amount"])
    return money_sum_by_key(rows, "item_id", "amount", "total")


def run_min_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(station_id, entry_type, min_value)``: smallest reading per station and type."""
    rows = read_table(spark, base_dir, "weather", ["station_id", "entry_type", "value"])
    return rows.groupBy("station_id", "entry_type").agg(F.min("value").alias("min_value"))


def run_sort_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(age, n)``: members per age, in ascending age order (null first)."""
    return ordered(count_by_key(read_table(spark, base_dir, "friends", ["age"]), "age"), "age")


def run_sort_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, n)``: rating rows per user, least active first, ties by user_id."""
    return ordered(count_by_key(read_table(spark, base_dir, "ratings", ["user_id"]), "user_id"), "n", "user_id")


def run_top_one_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, n)``: the most active rater, the smallest id winning a tie."""
    counts = count_by_key(read_table(spark, base_dir, "ratings", ["user_id"]), "user_id")
    return top_k(counts, 1, [F.col("n").desc(), F.col("user_id").asc()]).select("user_id", "n")


def run_split_text_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, tokens)``: each prose line split at runs of white space."""
    lines = read_table(spark, base_dir, "book_lines")
    return lines.select("line_id", line_tokens(F.col("line")).alias("tokens"))


def run_normalize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, words)``: each line's tokens lower-cased and stripped to ASCII word characters."""
    lines = read_table(spark, base_dir, "book_lines")
    return lines.select("line_id", word_tokens(F.col("line")).alias("words"))


def run_extract_quoted_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(hero_id, name)``: the display name inside each raw character label."""
    names = read_table(spark, base_dir, "hero_names")
    return names.select("hero_id", quoted_name(F.col("label")).alias("name"))


def _temperatures(spark, base_dir):
    rows = read_table(spark, base_dir, "weather", ["station_id", "obs_date", "entry_type", "value"])
    return rows.where(F.col("entry_type").isin("TMAX", "TMIN") & F.col("value").isNotNull())


def run_convert_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature readings with their value in degrees Fahrenheit, unrounded."""
    rows = _temperatures(spark, base_dir)
    return rows.withColumn("temp_f", tenths_celsius_to_fahrenheit(F.col("value")))


def run_round_to_hundredths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature readings in Fahrenheit rounded half-up to hundredths."""
    rows = _temperatures(spark, base_dir)
    return rows.withColumn("temp_f", round_half_up_hundredths(tenths_celsius_to_fahrenheit(F.col("value"))))


def run_bfs_seed(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(node, distance)``: the search start at 0 and every other character unreached."""
    return graph.search_seed(graph.nodes(read_table(spark, base_dir, "hero_links")), DEFAULT_START)


def run_bfs_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(node, w)``: the first expansion of the search, one row per distinct link leaving
    the start with its multiplicity."""
    links = read_table(spark, base_dir, "hero_links")
    start = spark.createDataFrame([(DEFAULT_START,)], "node bigint")
    return graph.expand_frontier(start, graph.weighted_edges(links))


def run_bfs_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(node, distance)``: the search state after its first round, seed and expansion
    merged to one smallest distance per node (null when not reached)."""
    links = read_table(spark, base_dir, "hero_links")
    seed = graph.search_seed(graph.nodes(links), DEFAULT_START)
    start = spark.createDataFrame([(DEFAULT_START,)], "node bigint")
    reached = graph.expand_frontier(start, graph.weighted_edges(links)).select("node", F.lit(1).alias("distance"))
    return graph.merge_distances(seed, reached)


def run_bfs_target_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(target_id, hits)``: links into the target from the level before it, repeats counted."""
    links = read_table(spark, base_dir, "hero_links")
    found = graph.breadth_first_search(graph.weighted_edges(links), DEFAULT_START, DEFAULT_BOUND, DEFAULT_TARGET)
    return spark.createDataFrame([(DEFAULT_TARGET, int(found.hits))], "target_id bigint, hits bigint")


def run_write_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(value)``: the rating histogram written as a text report of '<rating>=<n>' lines, and read back."""
    path = scratch_location(spark, "text-report")
    write_text_report(rating_histogram(read_table(spark, base_dir, "ratings", ["rating"])), path, "%s=%d", "rating", "n")
    return spark.read.text(path)


_WS = r"[ \t\n\x0B\f\r]"
_TOKENS_SQL = (
    f"CASE WHEN line = '' THEN [''] WHEN regexp_full_match(line, '{_WS}+') THEN []::VARCHAR[] "
    f"ELSE string_split_regex(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') END"
)
_F_SQL = "(value::DOUBLE * 0.1::DOUBLE * (9.0::DOUBLE / 5.0::DOUBLE) + 32.0::DOUBLE)"

FILTER_EQUALS_SQL = "SELECT * FROM weather WHERE entry_type = 'TMIN'"

EXPLODE_TOKENS_SQL = f"SELECT line_id, UNNEST({_TOKENS_SQL}) AS token FROM book_lines"

EXPLODE_EDGES_SQL = """
SELECT src, dst FROM (SELECT hero_id AS src, UNNEST(linked) AS dst FROM hero_links)
WHERE src IS NOT NULL AND dst IS NOT NULL
"""

BROADCAST_LOOKUP_JOIN_SQL = "SELECT r.user_id, r.item_id, m.title FROM ratings r LEFT JOIN movies m USING (item_id)"

COUNT_BY_KEY_SQL = "SELECT user_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY user_id"

INT_MEAN_BY_KEY_SQL = """
SELECT name, CAST(TRUNC(SUM(num_friends)::HUGEINT / COUNT(num_friends)) AS BIGINT) AS avg_friends
FROM friends GROUP BY name
"""

MONEY_SUM_BY_KEY_SQL = """
SELECT item_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total FROM purchases GROUP BY item_id
"""

MIN_BY_KEY_SQL = "SELECT station_id, entry_type, MIN(value) AS min_value FROM weather GROUP BY ALL"

SORT_BY_KEY_SQL = "SELECT age, COUNT(*)::BIGINT AS n FROM friends GROUP BY age ORDER BY age NULLS FIRST"

SORT_BY_MEASURE_SQL = "SELECT user_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY user_id ORDER BY n, user_id"

TOP_ONE_BY_MEASURE_SQL = "SELECT user_id, COUNT(*)::BIGINT AS n FROM ratings GROUP BY user_id ORDER BY n DESC, user_id LIMIT 1"

SPLIT_TEXT_COLUMN_SQL = f"SELECT line_id, {_TOKENS_SQL} AS tokens FROM book_lines"

NORMALIZE_WORDS_SQL = f"""
SELECT line_id, list_transform({_TOKENS_SQL}, lambda t:
       regexp_replace(lower(t), '[^a-zA-Z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g')) AS words
FROM book_lines
"""

EXTRACT_QUOTED_NAME_SQL = "SELECT hero_id, regexp_extract(label, '\"[^\\n]+?\"', 0) AS name FROM hero_names"

CONVERT_TEMPERATURE_SQL = f"""
SELECT station_id, obs_date, entry_type, value, {_F_SQL} AS temp_f
FROM weather WHERE entry_type IN ('TMAX', 'TMIN') AND value IS NOT NULL
"""

ROUND_TO_HUNDREDTHS_SQL = f"""
SELECT station_id, obs_date, entry_type, value, FLOOR({_F_SQL} * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS temp_f
FROM weather WHERE entry_type IN ('TMAX', 'TMIN') AND value IS NOT NULL
"""

_NODES_SQL = f"""
SELECT hero_id AS node FROM hero_links WHERE hero_id IS NOT NULL
UNION SELECT dst FROM (SELECT UNNEST(linked) AS dst FROM hero_links) WHERE dst IS NOT NULL
UNION SELECT {DEFAULT_START}
"""

BFS_SEED_SQL = f"""
SELECT node, CASE WHEN node = {DEFAULT_START} THEN 0 END::INTEGER AS distance FROM ({_NODES_SQL})
"""

BFS_EXPAND_SQL = f"""
SELECT dst AS node, COUNT(*)::BIGINT AS w
FROM (SELECT hero_id AS src, UNNEST(linked) AS dst FROM hero_links)
WHERE src = {DEFAULT_START} AND dst IS NOT NULL GROUP BY dst
"""

BFS_MERGE_SQL = f"""
WITH reached AS (
  SELECT DISTINCT dst AS node FROM (SELECT hero_id AS src, UNNEST(linked) AS dst FROM hero_links)
  WHERE src = {DEFAULT_START} AND dst IS NOT NULL)
SELECT n.node, CAST(CASE WHEN n.node = {DEFAULT_START} THEN 0 WHEN r.node IS NOT NULL THEN 1 END AS INTEGER) AS distance
FROM ({_NODES_SQL}) n LEFT JOIN reached r USING (node)
"""

WRITE_TEXT_REPORT_SQL = """
SELECT COALESCE(rating, 'null') || '=' || COUNT(*) AS value FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

BFS_TARGET_HITS_SQL = f"""
WITH RECURSIVE edges AS (SELECT hero_id AS src, UNNEST(linked) AS dst FROM hero_links),
walk(node, depth) AS (
  SELECT {DEFAULT_START}::BIGINT, 0
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.depth < {DEFAULT_BOUND} AND e.dst IS NOT NULL),
dist AS (SELECT node, MIN(depth) AS distance FROM walk GROUP BY node),
t AS (SELECT distance FROM dist WHERE node = {DEFAULT_TARGET})
SELECT {DEFAULT_TARGET}::BIGINT AS target_id,
       COALESCE((SELECT COUNT(*) FROM edges e JOIN dist d ON d.node = e.src
                 WHERE e.dst = {DEFAULT_TARGET} AND d.distance = (SELECT distance FROM t) - 1), 0)::BIGINT AS hits
"""
