"""Pair counts by distance and link suggestions, against plain-Python computations."""

from collections import defaultdict

import numpy as np
import pytest

from kestrel.operators.graph import Links, undirected_edges
from kestrel.plans import heroes
from test_graph_properties import links_df, python_bfs


def made_up_links(seed, n, links, hubs=()):
    """Random adjacency rows, with hubs that list everyone."""
    rng = np.random.default_rng(seed)
    rows = [(int(a), [int(x) for x in rng.integers(0, n, rng.integers(0, 2 * links))]) for a in range(n)]
    return rows + [(h, list(range(n))) for h in hubs] + [(3, []), (5, [5, 5])]


def brute_force_suggestions(rows, k):
    near = defaultdict(set)
    for a, listed in rows:
        for b in listed:
            if a != b:
                near[a].add(b)
                near[b].add(a)
    out = set()
    for a in near:
        common = defaultdict(int)
        for x in near[a]:
            for b in near[x] - near[a] - {a}:
                common[b] += 1
        best = sorted(common.items(), key=lambda c: (-c[1], c[0]))[:k]
        out |= {(a, i + 1, b, n) for i, (b, n) in enumerate(best)}
    return out


@pytest.mark.parametrize(("n", "links", "hubs"), [(60, 2, [7]), (150, 1, []), (80, 4, [0, 1, 79]), (40, 0, [9])])
def test_suggestions_equal_brute_force(spark, n, links, hubs):
    rows = made_up_links(n, n, max(links, 1), hubs) if links else [(9, list(range(n)))]
    for k in (10, 2):
        got = [tuple(r) for r in heroes.link_suggestions(links_df(spark, rows), k).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force_suggestions(rows, k)


def test_no_links_give_no_suggestions(spark):
    assert heroes.link_suggestions(links_df(spark, [(1, []), (2, [2])])).count() == 0


def test_pairs_by_distance_are_close_to_exact(spark):
    rows = made_up_links(4, 400, 2)
    got = heroes.separation_distribution(links_df(spark, rows)).collect()
    nodes = {a for a, _ in rows} | {b for _, listed in rows for b in listed}
    exact = np.zeros(11)
    for node in nodes:
        for distance in python_bfs(rows, node, 10).values():
            exact[distance] += 1
    exact = np.cumsum(exact[1:])
    assert [r.hops for r in got] == list(range(1, 11))
    assert [r.pairs for r in got] == pytest.approx(exact, rel=0.05)
    assert [r.share for r in got] == pytest.approx(exact / len(nodes) / (len(nodes) - 1), rel=0.05)


def test_pairs_of_tiny_graphs(spark):
    chain = heroes.separation_distribution(links_df(spark, [(1, [2]), (2, [3, 3]), (3, [4])]), 5).collect()
    assert [(r.pairs, r.share) for r in chain] == [(3, 0.25), (5, 5 / 12), (6, 0.5), (6, 0.5), (6, 0.5)]
    assert [(r.pairs, r.share) for r in heroes.separation_distribution(links_df(spark, [(1, [1])]), 2).collect()] == [(0, None)] * 2
    assert [r.pairs for r in heroes.separation_distribution(links_df(spark, []), 2).collect()] == [0, 0]


def test_only_sketches_that_grew_travel(spark, monkeypatch):
    sent, follow = [], Links.follow
    monkeypatch.setattr(Links, "follow", lambda links, state: sent.append(state.count()) or follow(links, state))
    chain = heroes.separation_distribution(links_df(spark, [(i, [i + 1]) for i in range(1, 6)])).collect()
    assert [r.pairs for r in chain] == [5, 9, 12, 14, 15, 15, 15, 15, 15, 15]
    assert sent == [6, 5, 4, 3, 2, 1]
