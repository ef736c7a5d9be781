"""Small hand-made inputs with expected results worked out by hand."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.functions.numeric import fahrenheit_hundredths, round_half_up_hundredths
from kestrel.functions.text import quoted_name
from kestrel.operators import graph
from kestrel.plans import friends, heroes, lookups, prose, purchases, ratings, weather
from kestrel.sources import text
from kestrel.streaming import runs


def write_lines(folder, lines, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.txt"), "wb") as fh:
        fh.write("".join(line + "\n" for line in lines).encode(encoding))
    return folder


RATING_LINES = ["1\t10\t5\t0", "2 10  2 0", "3\t20\t10\t0", "4\t30\t5\t0"]
NAME_LINES = ["10|Café (1999)|x", "20|Two|x", "40|Unrated|x"]


@pytest.fixture
def rating_tables(spark, scratch):
    rows = text.scan_whitespace_delimited(spark, write_lines(f"{scratch}/r", RATING_LINES))
    names = text.scan_pipe_lookup(spark, write_lines(f"{scratch}/n", NAME_LINES, "iso-8859-1"))
    movies = names.select(F.col("id").alias("item_id"), F.col("name").alias("title"))
    return rows, movies


def test_rating_histogram_keeps_text_order(rating_tables):
    rows, _ = rating_tables
    assert [tuple(r) for r in ratings.rating_histogram(rows).collect()] == [("10", 1), ("2", 1), ("5", 2)]


def test_item_popularity_keeps_unknown_titles_and_latin1(rating_tables):
    rows, movies = rating_tables
    got = [tuple(r) for r in ratings.item_popularity(rows, movies).collect()]
    assert got == [(20, "Two", 1), (30, None, 1), (10, "Café (1999)", 2)]


def test_one_row_per_measure_keeps_smallest_id(rating_tables):
    rows, _ = rating_tables
    assert [tuple(r) for r in ratings.collapsed_popularity(rows).collect()] == [(1, 20), (2, 10)]


def test_repeated_lookup_id_is_found_and_stops_the_join(spark, scratch, rating_tables):
    rows, _ = rating_tables
    folder = write_lines(f"{scratch}/n2", NAME_LINES + ["10|Again|x"], "iso-8859-1")
    lines = text.latin1_lines(spark, folder)
    pairs = lines.select(F.split("line", r"\|")[0].cast("bigint").alias("item_id"), F.split("line", r"\|")[1].alias("title"))
    dupes = lookups.duplicate_lookup_keys(pairs.select("item_id", "title"), spark.createDataFrame([], "hero_id bigint"))
    assert [tuple(r) for r in dupes.collect()] == [("movies", 10, 2)]
    with pytest.raises(Exception, match="more than once"):
        ratings.item_popularity(rows, pairs).collect()
    with pytest.raises(Exception, match="more than once"):
        text.scan_pipe_lookup(spark, folder).collect()


def test_mean_friends_truncates_toward_zero(spark, scratch):
    folder = write_lines(f"{scratch}/f", ["0,A,30,3", "1,B,30,4", "2,C,9,10", "3,D,40,-3", "4,E,40,-4"])
    got = [tuple(r) for r in friends.avg_friends_by_age(text.scan_comma_delimited(spark, folder)).collect()]
    assert got == [(9, 10), (30, 3), (40, -3)]


@pytest.mark.parametrize("bad", ["5,F,30", "5,F,30,x", "x,F,30,1"])
def test_malformed_member_records_fail(spark, scratch, bad):
    folder = write_lines(f"{scratch}/bad", ["0,A,30,3", bad])
    with pytest.raises(Exception):
        text.scan_comma_delimited(spark, folder).collect()


def test_member_records_read_empty_fields_as_null(spark, scratch):
    folder = write_lines(f"{scratch}/f", ["7,Zeze ,,", "8,B,41,2,extra"])
    got = sorted(tuple(r) for r in text.scan_comma_delimited(spark, folder).collect())
    assert got == [(7, "Zeze ", None, None), (8, "B", 41, 2)]


def test_minimum_temperature_filters_exact_tag(spark):
    rows = [("A", "TMIN", -148), ("A", "TMIN", -75), ("A", "TMAX", -400), ("B", "TMIN", 0), ("C", "tmin", 25)]
    df = spark.createDataFrame(rows, "station_id string, entry_type string, value int")
    got = sorted(tuple(r) for r in weather.min_temperature_by_station(df).collect())
    assert got == [("A", 5.36), ("B", 32.0)]


def test_half_up_rounding_differs_from_round(spark):
    df = spark.createDataFrame([(-0.125,), (1.005,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_up_hundredths("x")).collect()]
    assert got == [-0.12, 1.0, 0.13]
    assert spark.range(1).select(fahrenheit_hundredths(F.lit(-148))).first()[0] == 5.36


def test_customer_spend_is_exact_and_keeps_ties(spark):
    rows = [(1, 0.10), (1, 0.20), (2, 0.30), (3, 12.50), (3, -2.25), (4, 1.004), (5, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, amount double")
    got = [tuple(r) for r in purchases.customer_spend(df).collect()]
    assert got == [(5, None), (1, Decimal("0.30")), (2, Decimal("0.30")), (4, Decimal("1.00")), (3, Decimal("10.25"))]
    assert purchases.customer_spend(df).schema["total"].dataType.simpleString() == "decimal(18,2)"


PROSE = ["The cat, the HAT. ", "", "   ", " don't -- Café a_1"]


def test_word_frequency_follows_split_rules(spark):
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(PROSE)], "line_id bigint, line string")
    got = [tuple(r) for r in prose.word_frequency(lines).collect()]
    assert got == [("a_1", 1), ("caf", 1), ("cat", 1), ("dont", 1), ("hat", 1), ("the", 2), ("", 3)]
    assert prose.total_word_count(lines).first()[0] == 10


def test_word_tokens_edge_cases(spark):
    cases = ["\t\x0b\f", "a\r", "K", "x\t\ty  "]
    lines = spark.createDataFrame([(s,) for s in cases], "line string")
    from kestrel.functions.text import word_tokens

    got = [r[0] for r in lines.select(word_tokens(F.col("line"))).collect()]
    assert got == [[], ["a"], ["k"], ["x", "y"]]


def test_words_match_token_by_token_normalising(spark):
    from kestrel.functions.text import line_tokens, nonempty_word_tokens, normalize_word, word_tokens

    cases = [
        "a -- b", "-- a --", "  lead and trail  ", "\t\x0b\f", "", "x\t\ty\r", "Caf\u00e9 d\u00e9j\u00e0",
        "a\u00a0b", "\u0130stanbul \u212a", "don't -- 'quoted' word_3 42", "* * *", "\u03a3\u039f\u03a3 ab",
        " --", "-- ", "\u00a0", None,
    ]
    lines = spark.createDataFrame([(s,) for s in cases], "line string")
    per_token = F.transform(line_tokens(F.col("line")), normalize_word)
    got = lines.select(
        nonempty_word_tokens(F.col("line")).alias("nonempty"),
        word_tokens(F.col("line")).alias("words"),
        per_token.alias("plain"),
    ).collect()
    for row in got:
        assert row.words == row.plain
        assert row.nonempty == (None if row.plain is None else [w for w in row.plain if w != ""])


def test_bigrams_skip_empty_words_and_stay_in_line(spark):
    lines = spark.createDataFrame([(1, "a -- b a"), (2, "b"), (3, "a b")], "line_id bigint, line string")
    got = sorted(tuple(r) for r in prose.bigram_frequency(lines).collect())
    assert got == [("a", "b", 2), ("b", "a", 1)]


def test_chapters_count_heading_lines_in_order(spark):
    rows = [(1, "intro words"), (5, " CHAPTER 1 "), (6, "a b"), (9, "CHAPTER 2"), (12, "CHAPTER 1"), (13, "")]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    got = sorted(tuple(r) for r in prose.chapter_word_counts(lines).collect())
    assert got == [(0, None, 1, 2), (1, "CHAPTER 1", 1, 2), (2, "CHAPTER 2", 0, 0), (3, "CHAPTER 1", 1, 1)]


GRAPH = ["1 2 3 4", "2 4", "3 4", "1 4", "5"]
NODES = ['1 "HUB"', '4 "SINK, THE"', '5 ""']


@pytest.fixture
def small_graph(spark, scratch):
    links = text.scan_adjacency(spark, write_lines(f"{scratch}/g", GRAPH))
    names = text.scan_quoted_lookup(spark, write_lines(f"{scratch}/h", NODES, "iso-8859-1"))
    return links, names.select("hero_id", F.col("name").alias("label"))


def test_most_connected_counts_incoming_links(small_graph):
    links, names = small_graph
    assert [tuple(r) for r in heroes.most_connected_node(links, names).collect()] == [(4, '"SINK, THE"', 4)]


def test_merge_adjacency_keeps_repeats(small_graph):
    links, _ = small_graph
    got = sorted((r[0], r[1]) for r in graph.merge_adjacency(links).collect())
    assert got == [(1, [2, 3, 4, 4]), (2, [4]), (3, [4]), (5, [])]


def test_quoted_name_rules(spark):
    labels = ['"A/B C"', '"A" "B"', '""', "plain", '"" x"', None]
    df = spark.createDataFrame([(s,) for s in labels], "label string")
    assert [r[0] for r in df.select(quoted_name("label")).collect()] == ['"A/B C"', '"A"', "", "", '"" x"', None]


DIAMOND = [(1, [2, 3]), (2, [1, 4]), (3, [1, 4]), (4, [2, 3, 5]), (5, [4]), (6, [])]
CHAIN = [(i, [i + 1]) for i in range(11)]


def links_df(spark, rows):
    return spark.createDataFrame(rows, "hero_id bigint, linked array<bigint>")


def test_search_distances_and_rounds(spark):
    links = links_df(spark, DIAMOND)
    got = sorted(tuple(r) for r in heroes.bfs_distances(links, 1, 10).collect())
    assert got == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]
    stats = sorted(tuple(r) for r in heroes.bfs_round_stats(links, 1, 10).collect())
    assert stats == [(1, 1, 2), (2, 2, 4), (3, 1, 3), (4, 1, 1)]


@pytest.mark.parametrize(
    "rows,start,target,expected",
    [
        (DIAMOND, 1, 4, (2, 2)),
        (DIAMOND, 1, 5, (3, 1)),
        (DIAMOND, 1, 6, (None, 0)),
        (DIAMOND, 1, 1, (0, 0)),
        ([(1, [2, 3, 4]), (2, [4]), (3, [4]), (1, [4]), (5, [])], 1, 4, (1, 2)),
        (CHAIN, 0, 10, (10, 1)),
        (CHAIN, 0, 11, (None, 0)),
    ],
)
def test_degrees_of_separation(spark, rows, start, target, expected):
    verdict, _ = heroes.degrees_of_separation(links_df(spark, rows), start, target, 10)
    row = verdict.first()
    assert (row["start_id"], row["target_id"]) == (start, target)
    assert (row["distance"], row["hits"]) == expected


def test_drift_compares_with_the_last_quarter_that_has_a_mean(spark):
    when = [f"2026-{month:02d}-05 00:00:00" for month in (1, 4, 7)]
    rows = spark.createDataFrame(list(zip([1, 1, 1], ["2", "x", "5"], when)), "item_id bigint, rating string, rated_at string")
    found = ratings.item_rating_drift(rows.withColumn("rated_at", F.col("rated_at").cast("timestamp"))).orderBy("quarter_start").collect()
    assert [(r.mean_rating, r.change) for r in found] == [(2.0, None), (None, None), (5.0, 3.0)]


def test_streams_read_tables_of_several_files(spark, scratch):
    rows = spark.createDataFrame([(i, 1, str(i % 3), None) for i in range(30)], "user_id bigint, item_id bigint, rating string, rated_at timestamp")
    rows.repartition(4).write.parquet(f"{scratch}/ratings.parquet")
    found = runs.run_rating_histogram_stream(spark, scratch).collect()
    assert {r.rating: r.n for r in found} == {"0": 10, "1": 10, "2": 10}


def test_days_between_readings_are_filled_in(spark):
    rows = [
        ("S", "1800-05-04", "TMAX", 40, None), ("S", "1800-05-01", "TMAX", 10, None), ("S", "1800-05-01", "TMAX", 5, None),
        ("S", "1800-05-02", "TMAX", 99, "X"), ("S", "1800-05-02", "tmax", 99, None), ("S", "1800-05-03", "TMAX", None, None),
        ("S", "1800-05-01", "TMIN", 3, None), ("S", "1800-05-01", "TMIN", -3, None),
        ("T", "1800-01-01", "TMIN", 0, None), ("T", "1804-01-01", "TMIN", 1460, None),
    ]
    weather_rows = spark.createDataFrame(rows, "station_id string, day string, entry_type string, value int, q_flag string")
    series = weather.daily_temperature_series(weather_rows.withColumn("obs_date", F.to_date("day"))).orderBy("obs_date").collect()
    by_key = {}
    for r in series:
        by_key.setdefault((r.station_id, r.entry_type), []).append((str(r.obs_date), r.value, r.filled))
    assert by_key["S", "TMAX"] == [("1800-05-01", 10.0, False), ("1800-05-02", 20.0, True), ("1800-05-03", 30.0, True), ("1800-05-04", 40.0, False)]
    assert by_key["S", "TMIN"] == [("1800-05-01", -3.0, False)]
    # 1800 was no leap year, so the gap has 1,460 days.
    assert [v for _, v, _ in by_key["T", "TMIN"]] == pytest.approx(range(1461)) and len(by_key) == 3


def test_keywords_set_chapters_apart(spark):
    lines = ["the sea", " CHAPTER 1 ", "The cat, the cat -- a dog", "CHAPTER 2", "", "CHAPTER 3", "the hat a"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = [tuple(r) for r in prose.chapter_keywords(table, 2).orderBy("chapter", "rank").collect()]
    # Three chapters have words: ln 3 = 1.098612 for a word of one, ln 1.5 = 0.405465 for a word of two.
    assert got == [
        (0, 1, "sea", 1, 1.098612), (1, 1, "cat", 2, 2.197225), (1, 2, "dog", 1, 1.098612), (3, 1, "hat", 1, 1.098612), (3, 2, "a", 1, 0.405465),
    ]
