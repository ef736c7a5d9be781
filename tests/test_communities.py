"""Community search: quality, and what holds for any graph."""

from collections import Counter

import numpy as np
import pytest

from kestrel.operators.graph import Links
from kestrel.plans import heroes
from test_graph_properties import links_df, union_find_components


def modularity(rows, community):
    pairs = {(min(a, b), max(a, b)) for a, listed in rows for b in listed if a != b}
    degree, inside = Counter(), Counter()
    for a, b in pairs:
        degree[community[a]] += 1
        degree[community[b]] += 1
        inside[community[a]] += community[a] == community[b]
    return sum(inside[c] / len(pairs) - (degree[c] / 2 / len(pairs)) ** 2 for c in degree)


def found(spark, rows):
    got = {r.node: r.community for r in heroes.character_communities(links_df(spark, rows)).collect()}
    components = union_find_components(rows)
    assert set(got) == set(components)
    smallest = {}
    for node, name in got.items():
        smallest[name] = min(smallest.get(name, node), node)
        assert components[node] == components[name]
    assert all(name == node for name, node in smallest.items())
    return got


def test_cliques_in_a_ring_are_found(spark):
    cliques = [(10 * c + i, [10 * c + j for j in range(5)]) for c in range(12) for i in range(5)]
    ring = [(10 * c, [10 * ((c + 1) % 12) + 1]) for c in range(12)]
    got = found(spark, cliques + ring + [(500, []), (501, [501])])
    for c in range(12):
        assert len({got[10 * c + i] for i in range(5)}) == 1
    assert (got[500], got[501]) == (500, 501)
    assert modularity(cliques, got) > 0.75


@pytest.mark.parametrize("rows", [
    [(1, [2, 3]), (2, [3]), (3, [4]), (4, [1, 2])],
    [(0, list(range(1, 30)))],
    [(1, [2]), (3, [4]), (5, [])],
])
def test_small_graphs_never_end_below_zero(spark, rows):
    assert modularity(rows, found(spark, rows)) >= 0


def test_random_links_with_planted_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(a, [int(b) for b in np.r_[rng.integers(0, 40, 6) + a // 40 * 40, rng.integers(0, 400, 2)]]) for a in range(400)]
    planted = {a: a // 40 for a in range(400)}
    assert modularity(rows, found(spark, rows)) > 0.9 * modularity(rows, planted)


def test_no_links_give_no_groups(spark):
    assert heroes.character_communities(links_df(spark, [])).count() == 0
    assert found(spark, [(1, []), (2, [2])]) == {1: 1, 2: 2}


def test_groups_travel_and_links_stay(spark, monkeypatch):
    sent, follow = [], Links.follow
    monkeypatch.setattr(Links, "follow", lambda links, state: sent.append(state.count()) or follow(links, state))
    got = found(spark, [(8 * c + i, [8 * c + j for j in range(8)]) for c in range(3) for i in range(8)])
    assert len(set(got.values())) == 3
    # 84 links, but only a row per node is sent along them.
    assert sent and max(sent) == 24
