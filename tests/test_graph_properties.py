"""Graph operators against straightforward plain-Python computations on random small graphs."""

from collections import defaultdict, deque
from contextlib import contextmanager

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import graph
from kestrel.plans import heroes

# Random adjacency rows: a head id and its listed ids (repeats and self-links allowed).
ROWS = st.lists(
    st.tuples(st.integers(0, 12), st.lists(st.integers(0, 14), max_size=5)), min_size=1, max_size=14
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def links_df(spark, rows):
    return spark.createDataFrame(rows, "hero_id bigint, linked array<bigint>")


def edge_list(rows):
    return [(h, d) for h, ds in rows for d in ds]


def python_bfs(rows, start, bound):
    adj = defaultdict(list)
    for a, b in edge_list(rows):
        adj[a].append(b)
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        if dist[u] == bound:
            continue
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


@SETTINGS
@given(rows=ROWS, bound=st.integers(1, 4))
def test_search_matches_queue_search(spark, rows, bound):
    start = rows[0][0]
    got = {r.node: r.distance for r in heroes.bfs_distances(links_df(spark, rows), start, bound).collect()}
    assert got == python_bfs(rows, start, bound)


def test_search_without_broadcasts(spark):
    # A chain with a shortcut and a branch; "-1" turns broadcasting off.
    rows = [(i, [i + 1]) for i in range(1, 12)] + [(1, [5, 5]), (5, [20]), (20, [21, 1])]
    with broadcast_threshold(spark, "-1"):
        found = graph.breadth_first_search(graph.weighted_edges(links_df(spark, rows)), 1, 10, 21)
        got = {r.node: r.distance for r in found.distances.collect()}
    assert (found.distance, found.hits) == (3, 1)
    assert got == {v: d for v, d in python_bfs(rows, 1, 10).items() if d <= 3}


def union_find_components(rows):
    nodes = {h for h, _ in rows} | {d for _, d in edge_list(rows)}
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edge_list(rows):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    smallest = {}
    for v in nodes:
        smallest[find(v)] = min(smallest.get(find(v), v), v)
    return {v: smallest[find(v)] for v in nodes}


@contextmanager
def broadcast_threshold(spark, value):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@SETTINGS
@given(rows=ROWS)
def test_components_match_union_find(spark, rows):
    got = {r.node: r.component for r in graph.connected_components(links_df(spark, rows)).collect()}
    assert got == union_find_components(rows)


def test_components_without_broadcasts(spark):
    # A long chain needs several rounds; "-1" turns broadcasting off.
    rows = [(i, [i - 1]) for i in range(30, 0, -1)] + [(40, [41, 41]), (42, [])]
    with broadcast_threshold(spark, "-1"):
        got = {r.node: r.component for r in graph.connected_components(links_df(spark, rows)).collect()}
    assert got == union_find_components(rows)


@SETTINGS
@given(rows=ROWS)
def test_triangles_match_brute_force(spark, rows):
    nb = defaultdict(set)
    for a, b in edge_list(rows):
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    expected = defaultdict(int)
    ids = sorted(nb)
    for i, x in enumerate(ids):
        for y in ids[i + 1:]:
            for z in ids:
                if z > y and y in nb[x] and z in nb[x] and z in nb[y]:
                    for n in (x, y, z):
                        expected[n] += 1
    got = {r.node: r.triangles for r in graph.triangle_counts(links_df(spark, rows)).collect()}
    assert got == dict(expected)


@SETTINGS
@given(rows=ROWS)
def test_mutual_pairs_match_counts(spark, rows):
    count = defaultdict(int)
    for a, b in edge_list(rows):
        count[(a, b)] += 1
    expected = {(a, b): (c, count[(b, a)]) for (a, b), c in count.items() if a < b and count.get((b, a))}
    got = {(r.node_a, r.node_b): (r.links_ab, r.links_ba) for r in graph.mutual_pairs(links_df(spark, rows)).collect()}
    assert got == expected


@pytest.mark.parametrize("threshold", ["10485760b", "-1"])
def test_pagerank_matches_linear_solve(spark, threshold):
    # "-1" turns broadcasting off, so the links and ranks are written as bucketed tables.
    rows = [(1, [2, 3, 3]), (2, [3]), (3, [1]), (4, [4, 1]), (5, []), (1, [6])]
    nodes = sorted({h for h, _ in rows} | {d for _, d in edge_list(rows)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edge_list(rows):
        w[idx[a], idx[b]] += 1
    m = np.array([0.85 * w[i] / w[i].sum() if w[i].sum() else np.full(n, 0.85 / n) for i in range(n)])
    exact = np.linalg.solve(np.eye(n) - m.T, np.full(n, 0.15 / n))
    with broadcast_threshold(spark, threshold):
        got = {r.node: r.rank for r in graph.pagerank(links_df(spark, rows)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - exact[idx[v]]) / exact[idx[v]] < 1e-7


def test_pagerank_of_a_slow_graph_needs_few_jobs(spark, monkeypatch):
    # Ranks swing between the centre of a star and its tips, and lose only 15% of the swing in a step.
    rows = [(0, list(range(1, 8)))] + [(i, [0]) for i in range(1, 8)] + [(8, [0, 9]), (9, [8])]
    jobs, run = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, label, *metrics: jobs.append(label) or run(df, label, *metrics))
    ranks = {r.node: r.rank for r in graph.pagerank(links_df(spark, rows)).collect()}
    assert abs(ranks[1] - (0.15 / 10 + 0.85 * ranks[0] / 7)) < 1e-10
    assert jobs.count("pagerank") <= 5


def test_links_stay_in_place_and_hubs_are_spread(spark):
    # One node holds nearly all links.
    edges = spark.range(0, 4000).select(F.when(F.col("id") < 3900, 1).otherwise(F.col("id")).alias("src"), F.col("id").alias("dst"))
    links = graph.Links(edges)
    with broadcast_threshold(spark, "-1"):
        joined = links.follow(spark.range(0, 5000).select(F.col("id").alias("node")))
        assert joined.count() == 4000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ENSURE_REQUIREMENTS") == 1  # the state's exchange
    filled = links.table.where("src = 1").groupBy(F.spark_partition_id()).count().count()
    assert filled >= 3
    links.close()


def test_a_long_chain_is_one_component(spark):
    rows = [(i, [i + 1]) for i in range(100)]
    assert {r.component for r in graph.connected_components(links_df(spark, rows)).collect()} == {0}


def test_pagerank_refuses_full_damping(spark):
    with pytest.raises(ValueError):
        graph.pagerank(links_df(spark, [(1, [2])]), damping=1.0)
