"""Global ranks agree with a single sorted pass, also across thousands of ranges."""

import random

import pytest

from kestrel.operators import ordering
from pyspark.sql import functions as F


@pytest.mark.parametrize("partitions", [None, 40, 3000])
def test_dense_rank_desc_across_ranges(spark, partitions):
    rnd = random.Random(3)
    values = [rnd.choice([None] + list(range(-20, 40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint")
    got = {r.id: r.rank for r in ordering.dense_rank_desc(df, "v", "rank", partitions).collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    expected = {i: distinct.index(v) + 1 for i, v in enumerate(values) if v is not None}
    assert got == expected


def test_running_count_across_ranges(spark):
    rnd = random.Random(5)
    ids = rnd.sample(range(10_000), 250)
    flags = {i: rnd.random() < 0.2 for i in ids}
    df = spark.createDataFrame([(i, flags[i]) for i in ids], "id bigint, h boolean")
    got = {r.id: r.c for r in ordering.running_count(df, "id", F.col("h"), "c", 40).collect()}
    running, expected = 0, {}
    for i in sorted(ids):
        running += flags[i]
        expected[i] = running
    assert got == expected
