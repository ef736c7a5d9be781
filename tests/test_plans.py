"""Physical plan shapes: pushed filters, pruned scans, partial aggregation, no Python UDFs."""

import os

import pytest

from kestrel.plans import friends, heroes, prose, purchases, ratings, weather


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_station_filter_reaches_the_scan(spark, base, capsys):
    plan = plan_of(weather.run_min_temperature_by_station(spark, base), capsys)
    assert "PushedFilters: [IsNotNull(entry_type), EqualTo(entry_type,TMIN)]" in plan
    assert "ReadSchema: struct<station_id:string,entry_type:string,value:int>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, base, capsys):
    plan = plan_of(ratings.run_item_popularity(spark, base), capsys)
    assert "partial_count" in plan
    assert "ReadSchema: struct<item_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_top_k_does_not_sort_globally(spark, base, capsys):
    plan = plan_of(purchases.run_top_customers(spark, base), capsys)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "run",
    [
        ratings.run_rating_histogram,
        friends.run_avg_friends_by_age,
        weather.run_rolling_7day_mean_tmax,
        purchases.run_customer_spend,
        prose.run_word_frequency,
        prose.run_bigram_frequency,
        heroes.run_node_popularity,
    ],
)
def test_no_python_in_the_hot_path(spark, base, capsys, run):
    df = run(spark, base)
    df.collect()
    plan = plan_of(df, capsys)
    assert "isFinalPlan=true" in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "[codegen id : " in plan


@pytest.mark.parametrize(
    "run",
    [
        prose.run_word_frequency,
        prose.run_bigram_frequency,
        prose.run_word_line_postings,
        prose.run_word_line_index,
    ],
)
def test_word_reports_use_no_lambda_functions(spark, base, capsys, run):
    # Lambda functions (transform, filter, zip_with, forall) run outside generated code.
    plan = plan_of(run(spark, base), capsys)
    assert "lambdafunction" not in plan.lower()
