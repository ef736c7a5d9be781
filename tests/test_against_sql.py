"""Every query that plain SQL can state is compared with DuckDB over the same tables, on
the regular tables and on the small set with nulls, repeats and repeated keys."""

import os

import pytest
from oracle import assert_same

from kestrel.plans import friends, heroes, history, lookups, primitives, prose, purchases, ratings, recommend, weather
from kestrel.streaming import runs as streams

# (query function, SQL stating its result, whether row order is part of the result)
CASES = {
    "rating_histogram": (ratings.run_rating_histogram, ratings.RATING_HISTOGRAM_SQL, True),
    "item_popularity": (ratings.run_item_popularity, ratings.ITEM_POPULARITY_SQL, True),
    "one_row_per_measure": (ratings.run_one_row_per_measure, ratings.COLLAPSED_POPULARITY_SQL, True),
    "top_popular_items": (ratings.run_top_popular_items, ratings.TOP_POPULAR_ITEMS_SQL, True),
    "item_rating_summary": (ratings.run_item_rating_summary, ratings.ITEM_RATING_SUMMARY_SQL, False),
    "top_rated_items": (ratings.run_top_rated_items, ratings.TOP_RATED_ITEMS_SQL, True),
    "item_score_distribution": (ratings.run_item_score_distribution, ratings.ITEM_SCORE_DISTRIBUTION_SQL, False),
    "genre_monthly_trends": (ratings.run_genre_monthly_trends, ratings.GENRE_MONTHLY_TRENDS_SQL, False),
    "item_rating_drift": (ratings.run_item_rating_drift, ratings.ITEM_RATING_DRIFT_SQL, False),
    "word_line_postings": (prose.run_word_line_postings, prose.WORD_LINE_POSTINGS_SQL, False),
    "node_degrees": (heroes.run_node_degrees, heroes.NODE_DEGREES_SQL, False),
    "filter_equals": (primitives.run_filter_equals, primitives.FILTER_EQUALS_SQL, False),
    "explode_tokens": (primitives.run_explode_tokens, primitives.EXPLODE_TOKENS_SQL, False),
    "explode_edges": (primitives.run_explode_edges, primitives.EXPLODE_EDGES_SQL, False),
    "broadcast_lookup_join": (primitives.run_broadcast_lookup_join, primitives.BROADCAST_LOOKUP_JOIN_SQL, False),
    "count_by_key": (primitives.run_count_by_key, primitives.COUNT_BY_KEY_SQL, False),
    "int_mean_by_key": (primitives.run_int_mean_by_key, primitives.INT_MEAN_BY_KEY_SQL, False),
    "money_sum_by_key": (primitives.run_money_sum_by_key, primitives.MONEY_SUM_BY_KEY_SQL, False),
    "min_by_key": (primitives.run_min_by_key, primitives.MIN_BY_KEY_SQL, False),
    "sort_by_key": (primitives.run_sort_by_key, primitives.SORT_BY_KEY_SQL, True),
    "sort_by_measure": (primitives.run_sort_by_measure, primitives.SORT_BY_MEASURE_SQL, True),
    "top_one_by_measure": (primitives.run_top_one_by_measure, primitives.TOP_ONE_BY_MEASURE_SQL, False),
    "split_text_column": (primitives.run_split_text_column, primitives.SPLIT_TEXT_COLUMN_SQL, False),
    "normalize_words": (primitives.run_normalize_words, primitives.NORMALIZE_WORDS_SQL, False),
    "extract_quoted_name": (primitives.run_extract_quoted_name, primitives.EXTRACT_QUOTED_NAME_SQL, False),
    "convert_temperature": (primitives.run_convert_temperature, primitives.CONVERT_TEMPERATURE_SQL, False),
    "round_to_hundredths": (primitives.run_round_to_hundredths, primitives.ROUND_TO_HUNDREDTHS_SQL, False),
    "bfs_seed": (primitives.run_bfs_seed, primitives.BFS_SEED_SQL, False),
    "bfs_expand": (primitives.run_bfs_expand, primitives.BFS_EXPAND_SQL, False),
    "bfs_merge": (primitives.run_bfs_merge, primitives.BFS_MERGE_SQL, False),
    "write_text_report": (primitives.run_write_text_report, primitives.WRITE_TEXT_REPORT_SQL, True),
    "bfs_target_hits": (primitives.run_bfs_target_hits, primitives.BFS_TARGET_HITS_SQL, False),
    "user_rating_stats": (ratings.run_user_rating_stats, ratings.USER_RATING_STATS_SQL, False),
    "latest_rating_per_user_item": (ratings.run_latest_rating_per_user_item, ratings.LATEST_RATINGS_SQL, False),
    "rating_quarantine": (ratings.run_rating_quarantine, ratings.RATING_QUARANTINE_SQL, False),
    "unknown_item_ratings": (ratings.run_unknown_item_ratings, ratings.UNKNOWN_ITEM_RATINGS_SQL, False),
    "duplicate_rating_rows": (ratings.run_duplicate_rating_rows, ratings.DUPLICATE_RATING_ROWS_SQL, False),
    "ratings_per_genre": (ratings.run_ratings_per_genre, ratings.RATINGS_PER_GENRE_SQL, False),
    "ratings_by_release_year": (ratings.run_ratings_by_release_year, ratings.RATINGS_BY_RELEASE_YEAR_SQL, False),
    "daily_rating_counts": (ratings.run_daily_rating_counts, ratings.DAILY_RATING_COUNTS_SQL, False),
    "avg_friends_by_age": (friends.run_avg_friends_by_age, friends.AVG_FRIENDS_BY_AGE_SQL, True),
    "friends_validation": (friends.run_friends_validation, friends.FRIENDS_VALIDATION_SQL, False),
    "name_summary": (friends.run_name_summary, friends.NAME_SUMMARY_SQL, False),
    "age_band_rollup": (friends.run_age_band_rollup, friends.AGE_BAND_ROLLUP_SQL, False),
    "min_temperature_by_station": (weather.run_min_temperature_by_station, weather.MIN_TEMPERATURE_SQL, False),
    "max_temperature_by_station": (weather.run_max_temperature_by_station, weather.MAX_TEMPERATURE_SQL, False),
    "daily_temperature_range": (weather.run_daily_temperature_range, weather.DAILY_TEMPERATURE_RANGE_SQL, False),
    "monthly_precipitation": (weather.run_monthly_precipitation, weather.MONTHLY_PRECIPITATION_SQL, False),
    "weather_quality_quarantine": (weather.run_weather_quality_quarantine, weather.WEATHER_QUALITY_SQL, False),
    "weather_corrections": (weather.run_weather_corrections, weather.WEATHER_CORRECTIONS_SQL, False),
    "rolling_7day_mean_tmax": (weather.run_rolling_7day_mean_tmax, weather.ROLLING_7DAY_MEAN_TMAX_SQL, False),
    "coldest_day_per_station": (weather.run_coldest_day_per_station, weather.COLDEST_DAY_SQL, False),
    "temperature_anomalies": (weather.run_temperature_anomalies, weather.TEMPERATURE_ANOMALIES_SQL, False),
    "user_retention": (history.run_user_retention, history.USER_RETENTION_SQL, False),
    "rating_history_features": (history.run_rating_history_features, history.RATING_HISTORY_FEATURES_SQL, False),
    "station_coverage": (weather.run_station_coverage, weather.STATION_COVERAGE_SQL, False),
    "customer_spend": (purchases.run_customer_spend, purchases.CUSTOMER_SPEND_SQL, True),
    "top_customers": (purchases.run_top_customers, purchases.TOP_CUSTOMERS_SQL, True),
    "customer_spend_rank": (purchases.run_customer_spend_rank, purchases.CUSTOMER_SPEND_RANK_SQL, False),
    "product_revenue": (purchases.run_product_revenue, purchases.PRODUCT_REVENUE_SQL, False),
    "customer_order_stats": (purchases.run_customer_order_stats, purchases.CUSTOMER_ORDER_STATS_SQL, False),
    "refunds_by_customer": (purchases.run_refunds_by_customer, purchases.REFUNDS_BY_CUSTOMER_SQL, False),
    "purchase_validation": (purchases.run_purchase_validation, purchases.PURCHASE_VALIDATION_SQL, False),
    "word_frequency": (prose.run_word_frequency, prose.WORD_FREQUENCY_SQL, True),
    "total_word_count": (prose.run_total_word_count, prose.TOTAL_WORD_COUNT_SQL, False),
    "top_words": (prose.run_top_words, prose.TOP_WORDS_SQL, True),
    "bigram_frequency": (prose.run_bigram_frequency, prose.BIGRAM_FREQUENCY_SQL, False),
    "word_line_index": (prose.run_word_line_index, prose.WORD_LINE_INDEX_SQL, False),
    "chapter_word_counts": (prose.run_chapter_word_counts, prose.CHAPTER_WORD_COUNTS_SQL, False),
    "chapter_keywords": (prose.run_chapter_keywords, prose.CHAPTER_KEYWORDS_SQL, False),
    "daily_temperature_series": (weather.run_daily_temperature_series, weather.DAILY_TEMPERATURE_SERIES_SQL, False),
    "most_connected_node": (heroes.run_most_connected_node, heroes.MOST_CONNECTED_NODE_SQL, False),
    "top_connected_nodes": (heroes.run_top_connected_nodes, heroes.TOP_CONNECTED_NODES_SQL, True),
    "node_popularity": (heroes.run_node_popularity, heroes.NODE_POPULARITY_SQL, True),
    "obscure_nodes": (heroes.run_obscure_nodes, heroes.OBSCURE_NODES_SQL, False),
    "out_degree_distribution": (heroes.run_out_degree_distribution, heroes.OUT_DEGREE_DISTRIBUTION_SQL, True),
    "dangling_links": (heroes.run_dangling_links, heroes.DANGLING_LINKS_SQL, False),
    "mutual_links": (heroes.run_mutual_links, heroes.MUTUAL_LINKS_SQL, False),
    "merge_adjacency": (heroes.run_merge_adjacency, heroes.MERGE_ADJACENCY_SQL, False),
    "hero_label_issues": (heroes.run_hero_label_issues, heroes.HERO_LABEL_ISSUES_SQL, False),
    "bfs_distances": (heroes.run_bfs_distances, heroes.BFS_DISTANCES_SQL, False),
    "bfs_round_stats": (heroes.run_bfs_round_stats, heroes.BFS_ROUND_STATS_SQL, False),
    "degrees_of_separation": (heroes.run_degrees_of_separation, heroes.DEGREES_OF_SEPARATION_SQL, False),
    "duplicate_lookup_keys": (lookups.run_duplicate_lookup_keys, lookups.DUPLICATE_LOOKUP_KEYS_SQL, False),
    "item_similarity": (recommend.run_item_similarity, recommend.ITEM_SIMILARITY_SQL, False),
    "rating_histogram_stream": (streams.run_rating_histogram_stream, streams.RATING_HISTOGRAM_STREAM_SQL, True),
    "word_frequency_stream": (streams.run_word_frequency_stream, streams.WORD_FREQUENCY_STREAM_SQL, False),
    "customer_spend_stream": (streams.run_customer_spend_stream, streams.CUSTOMER_SPEND_STREAM_SQL, False),
    "hourly_item_counts_stream": (streams.run_hourly_item_counts_stream, streams.HOURLY_ITEM_COUNTS_SQL, False),
    "monthly_min_temperature_stream": (streams.run_monthly_min_temperature_stream, streams.MONTHLY_MIN_TEMPERATURE_SQL, False),
    "user_sessions_stream": (streams.run_user_sessions_stream, streams.USER_SESSIONS_SQL, False),
    "ratings_dedup_stream": (streams.run_ratings_dedup_stream, streams.RATINGS_DEDUP_SQL, False),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, table_set):
    fn, sql, in_order = CASES[name]
    base = os.path.join(data_root, table_set)
    assert_same(fn(spark, base), sql, base, ordered=in_order)
