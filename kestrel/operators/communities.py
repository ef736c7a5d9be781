"""Communities: groups of nodes that are linked more densely among themselves than with the rest.

Their quality is *modularity*: the share of links inside communities, less the share that random links
between nodes of the same degrees would have there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import Links, component_labels
from kestrel.operators.materialize import materialize


def _weights(links: DataFrame) -> DataFrame:
    """``(src, degree)``: the sum of the weights of each node's links, loops included."""
    return links.groupBy("src").agg(F.sum("w").alias("degree"))


def _move(links: Links, groups: DataFrame, total: float, turn: int) -> tuple[DataFrame, float]:
    """Let half of the nodes choose the neighbouring group that raises modularity most.

    ``groups`` is ``(node, degree, community)``. Returns it after the moves, with the modularity before them.
    ``links`` stay where they are and hold the degree of the node they lead to; groups travel along them with
    their size, so that links from a node to a group need nothing more once they are added up.
    Which half may move changes with the ``turn``: neighbours that all moved at once could swap groups forever."""
    sizes = groups.groupBy("community").agg(F.sum("degree").alias("size"))
    state = groups.join(sizes, "community")
    loop = F.col("src") == F.col("dst")
    reached = links.follow(state.select("node", "community", "size")).select(
        F.col("dst").alias("node"), "community", "size", "degree",
        F.when(~loop, F.col("w")).otherwise(0.0).alias("shared"), F.when(loop, F.col("w")).otherwise(0.0).alias("loops"), F.lit(False).alias("home"),
    )
    # A node may always stay, also when no neighbour is left in its group.
    stay = state.select("node", "community", "size", "degree", F.lit(0.0).alias("shared"), F.lit(0.0).alias("loops"), F.lit(True).alias("home"))
    # Links from each node to each group, combined before any node's links meet.
    options = reached.unionByName(stay).groupBy("node", "community").agg(
        F.sum("shared").alias("shared"), F.sum("loops").alias("loops"), F.max("size").alias("size"), F.max("degree").alias("degree"), F.max("home").alias("home")
    )
    others = F.col("size") - F.when(F.col("home"), F.col("degree")).otherwise(0.0)
    gain = F.col("shared") - F.col("degree") * others / total
    best = options.groupBy("node").agg(
        F.max("degree").alias("degree"),
        F.max(F.when(F.col("home"), F.col("community"))).alias("home"),
        F.max(F.struct(gain.alias("gain"), (-F.col("community")).alias("name"))).alias("best"),
        F.max(F.when(F.col("home"), gain)).alias("now"),
        # This node's part of the modularity: its links inside its group, less those expected there.
        F.sum(F.when(F.col("home"), F.col("shared") + F.col("loops") - F.col("degree") * F.col("size") / total).otherwise(0.0)).alias("part"),
    )
    moves = (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0) & (F.col("best.gain") > F.col("now") + 1e-9)
    moved = best.select("node", "degree", F.when(moves, -F.col("best.name")).otherwise(F.col("home")).alias("community"), "part")
    after, seen = materialize(moved, "community-moves", {"quality": F.sum("part") / total})
    return after.drop("part"), seen.get("quality") or 0.0


def communities(pairs: DataFrame, least_gain: float = 5e-3) -> DataFrame:
    """``(node, community)`` for every node of ``pairs (a, b)``, which lists each pair of neighbours once.
    A community is named after its smallest node and lies within one connected component.

    Every node starts on its own. In turns, half of the nodes move to the neighbouring group that raises
    modularity most. When two turns raise it by less than ``least_gain``, each group becomes one node, with the links
    between groups added up, and the moves go on among these. The search ends when that no longer helps.
    If it ends below zero, as it can on graphs without structure, the connected components are returned.
    """
    ways = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    links, seen = materialize(ways.withColumn("w", F.lit(1.0)), "community-links", {"total": F.sum("w")})
    total = seen.get("total")
    if not total:
        return links.select(F.col("src").alias("node"), F.col("src").alias("community"))
    members = links.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    reached, turn = -1.0, 0
    while True:
        groups, _ = materialize(_weights(links).select(F.col("src").alias("node"), "degree", F.col("src").alias("community")), "community-nodes")
        dealt = Links(links.join(groups.select(F.col("node").alias("dst"), "degree"), "dst"))
        best, quality = groups, [-2.0]
        while True:
            turn += 1
            after, now = _move(dealt, groups, total, turn)
            if now > max(quality):
                best = groups
            quality.append(now)
            if len(quality) > 3 and max(quality[-2:]) < max(quality[:-2]) + least_gain:
                break
            groups = after
        dealt.close()
        if max(quality) < reached + least_gain:
            break
        reached = max(quality)
        named = best.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members, _ = materialize(members.join(named, "community").select("node", F.col("next").alias("community")), "community-members")
        ends = links.join(named.select(F.col("community").alias("src"), F.col("next").alias("a")), "src").join(named.select(F.col("community").alias("dst"), F.col("next").alias("b")), "dst")
        links, _ = materialize(ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), "community-links")
    if reached < 0:
        return component_labels(pairs).withColumnRenamed("component", "community")
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))
