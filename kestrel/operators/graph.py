"""Directed multigraph operators over adjacency-list tables ``(head, array<neighbour>)``.

A graph arrives as rows of a head id and its listed neighbours; rows sharing a head add
up and every listed element is one directed edge (repeats and self-links included).
Computation happens on edge tables ``(src, dst, w)`` where ``w`` is the multiplicity, so
repeated edges cost one row each after a partially aggregated ``groupBy``.

Iterative algorithms (breadth-first search, connected components, PageRank) run a short
driver loop of DataFrame rounds. Only per-round scalars (frontier sizes, change counts,
dangling mass) reach the driver. Each round's state is checkpointed reliably into the
shared ``spark.checkpoint.dir`` so plans stay small and a lost executor costs at most
one round of recomputation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize


def edges(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """``(src, dst)``: one row per listed element; edges with a null end are dropped."""
    exploded = links.select(F.col(head).alias("src"), F.explode(listed).alias("dst"))
    return exploded.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def weighted_edges(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """``(src, dst, w)``: distinct directed edges with their multiplicity."""
    return edges(links, head, listed).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def in_degree(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """``(node, n)``: listed occurrences per id (heads are not counted)."""
    listed_ids = links.select(F.explode(listed).alias("node")).where(F.col("node").isNotNull())
    return listed_ids.groupBy("node").agg(F.count(F.lit(1)).alias("n"))


def out_degree(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """``(node, out_degree)`` for every head: elements over all its rows (0 for empty lists)."""
    sizes = links.select(F.col(head).alias("node"), F.coalesce(F.size(listed), F.lit(0)).alias("_k"))
    return sizes.groupBy("node").agg(F.sum("_k").cast("bigint").alias("out_degree"))


def nodes(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """``(node)``: every id that heads a row or is listed, once."""
    heads = links.select(F.col(head).alias("node"))
    listed_ids = links.select(F.explode(listed).alias("node"))
    return heads.unionByName(listed_ids).where(F.col("node").isNotNull()).distinct()


def merge_adjacency(links: DataFrame, head: str = "hero_id", listed: str = "linked") -> DataFrame:
    """One row per head with the sorted concatenation of all its lists (repeats kept)."""
    return links.groupBy(head).agg(F.sort_array(F.flatten(F.collect_list(listed))).alias(listed))


def mutual_pairs(links: DataFrame) -> DataFrame:
    """Unordered pairs ``node_a < node_b`` with edges both ways, and the edge counts each way."""
    w = weighted_edges(links)
    fwd = w.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("node_a"), F.col("dst").alias("node_b"), F.col("w").alias("links_ab")
    )
    back = w.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("node_a"), F.col("src").alias("node_b"), F.col("w").alias("links_ba")
    )
    return fwd.join(back, ["node_a", "node_b"], "inner")


def undirected_edges(links: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: the simple undirected graph (no direction, repeats or loops)."""
    e = edges(links).where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def triangle_counts(links: DataFrame) -> DataFrame:
    """``(node, triangles)`` for every id in at least one triangle of the undirected graph.

    Edges are oriented from the endpoint of lower (degree, id) to the higher one. Each
    triangle x < y < z in that order is then found exactly once as the oriented path
    x -> y -> z closed by x -> z. Orienting toward higher degree bounds every node's
    out-list by sqrt(2m), so the path join stays near-linear even around hub nodes.
    """
    und = undirected_edges(links)
    ends = und.select(F.col("a").alias("node")).unionByName(und.select(F.col("b").alias("node")))
    deg = ends.groupBy("node").agg(F.count(F.lit(1)).alias("d"))
    with_deg = (
        und.join(deg.withColumnRenamed("node", "a").withColumnRenamed("d", "da"), "a")
        .join(deg.withColumnRenamed("node", "b").withColumnRenamed("d", "db"), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    first = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    second = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"))
    tri = first.join(second, "y").join(closing, ["x", "z"], "left_semi")
    members = tri.select(F.explode(F.array("x", "y", "z")).alias("node"))
    return members.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


# The links of a hub are spread over this many sub-keys, so that they fill several tasks.
SUB_KEYS = 8


class Links:
    """The link table of an iterative job: dealt once by source, and kept that way.

    Each round joins its state to it. The state is the only side that moves; the links stay where they
    are, whatever the size of either. Hubs, sources with more links than an average task, are also
    dealt by sub-key, and their state is copied to each. There are fewer hubs than tasks."""

    def __init__(self, links: DataFrame):
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        links = links.persist(StorageLevel.MEMORY_AND_DISK)
        per_source = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        self.hubs = [row["src"] for row in per_source.where(F.col("n") > links.count() / parts).collect()]
        self.keys = ["src", "_sub"] if self.hubs else ["src"]
        sub = F.when(F.col("src").isin(self.hubs), F.pmod(F.xxhash64("dst"), F.lit(SUB_KEYS))).otherwise(F.lit(0)).cast("int")
        dealt = links.withColumn("_sub", sub) if self.hubs else links
        self.table = dealt.repartition(parts, *self.keys).persist(StorageLevel.MEMORY_AND_DISK)
        self.table.count()
        links.unpersist()

    def follow(self, state: DataFrame) -> DataFrame:
        """``state (node, ...)`` joined to the links that leave each node."""
        state = state.withColumnRenamed("node", "src")
        if self.hubs:
            everywhere, once = F.array(*map(F.lit, range(SUB_KEYS))), F.array(F.lit(0))
            state = state.withColumn("_sub", F.explode(F.when(F.col("src").isin(self.hubs), everywhere).otherwise(once)))
        return state.join(self.table, self.keys).drop("_sub")

    def close(self) -> None:
        self.table.unpersist()


def search_seed(all_nodes: DataFrame, start: int) -> DataFrame:
    """``(node, distance)``: the start at distance 0 and every other node unreached (null)."""
    start_row = all_nodes.sparkSession.createDataFrame([(int(start),)], "node bigint")
    everyone = all_nodes.select("node").unionByName(start_row).distinct()
    return everyone.select("node", F.when(F.col("node") == F.lit(int(start)), F.lit(0)).cast("int").alias("distance"))


def expand_frontier(frontier: DataFrame, wedges: DataFrame) -> DataFrame:
    """``(node, w)``: one row per distinct edge leaving a frontier node, keyed by its
    destination, with the edge multiplicity ``w``."""
    return frontier.select(F.col("node").alias("src")).join(wedges, "src").select(F.col("dst").alias("node"), "w")


def unvisited(expanded: DataFrame, visited: DataFrame) -> DataFrame:
    """``(node)``: destinations of an expansion not visited before, once each."""
    return expanded.select("node").distinct().join(visited.select("node"), "node", "left_anti")


def merge_distances(state: DataFrame, reached: DataFrame) -> DataFrame:
    """``(node, distance)``: per node the smallest known distance; a node already at a
    distance keeps it, an unreached node (null) takes the smallest newly offered one."""
    return state.unionByName(reached.select("node", F.col("distance").cast("int"))).groupBy("node").agg(
        F.min("distance").alias("distance")
    )


@dataclass
class SearchResult:
    """Outcome of a breadth-first search."""

    distances: DataFrame  # (node, distance) for every node reached
    distance: int | None = None  # distance of the target, when one was given and reached
    hits: int = 0  # edges into the target from the level before it
    rounds: int = 0  # expansion rounds run


def breadth_first_search(wedges: DataFrame, start: int, bound: int, target: int | None = None) -> SearchResult:
    """Shortest directed hop counts from ``start`` over ``wedges (src, dst, w)``, at most ``bound``.

    Each round joins the frontier (nodes first reached in the previous round) to the edge
    table, keeps the destinations not visited yet and writes them to the checkpoint
    folder. The search stops when the frontier empties, after ``bound`` rounds or, with a
    ``target``, on reaching it; the hit count is then the multiplicity of edges from the
    frontier into the target.
    """
    spark: SparkSession = wedges.sparkSession
    links = Links(wedges.select("src", "dst", "w"))
    frontier = spark.createDataFrame([(int(start),)], "node bigint")
    levels = [frontier.select("node", F.lit(0).alias("distance"))]
    visited = frontier
    result = SearchResult(distances=levels[0])
    reached_target = target is not None and int(target) == int(start)
    if reached_target:
        result.distance = 0
    r = 0
    while not reached_target and r < bound:
        r += 1
        expanded = links.follow(frontier).select(F.col("dst").alias("node"), "w")
        hit = (F.col("node") == F.lit(target)) if target is not None else F.lit(False)
        # Edges into the target are summed on the expansion, before destinations are made
        # distinct, in the same job that writes the round.
        into = Observation(f"search-into-{r}")
        expanded = expanded.observe(into, F.sum(F.when(hit, F.col("w"))).alias("w"))
        fresh, stats = materialize(unvisited(expanded, visited), "search", {"n": F.count(F.lit(1)), "hit": F.max(hit)})
        result.rounds = r
        if not stats.get("n"):
            break
        levels.append(fresh.select("node", F.lit(r).alias("distance")))
        if stats.get("hit"):
            reached_target = True
            result.distance = r
            result.hits = int(into.get.get("w") or 0)
            break
        visited = visited.unionByName(fresh)
        frontier = fresh
    links.close()
    distances = levels[0]
    for level in levels[1:]:
        distances = distances.unionByName(level)
    result.distances = distances.select(F.col("node").cast("bigint"), F.col("distance").cast("int"))
    return result


def round_stats(distances: DataFrame, out_degrees: DataFrame, rounds: int) -> DataFrame:
    """``(iteration, frontier_nodes, edges_followed)`` for rounds 1..``rounds`` of a search.

    Round r expands the nodes at distance r - 1; the edges it follows are their
    out-degrees with multiplicity (0 for nodes heading no row)."""
    expanded = distances.where(F.col("distance") < rounds).join(out_degrees, "node", "left")
    return expanded.groupBy((F.col("distance") + 1).cast("int").alias("iteration")).agg(
        F.count(F.lit(1)).alias("frontier_nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges_followed"),
    )


def component_labels(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``pairs (a, b)``: the smallest node it is linked
    to, in any number of steps and either direction.

    Every round each node takes the smallest label among its own and its neighbours', then the
    label that this label had in the round before. Labels only fall and always name a node of
    the same component, so they settle on its smallest node; following labels shortens long
    chains to logarithmically many rounds. The loop ends when no label changes.

    The links are dealt once (see ``Links``); each round moves only the labels, and offers to a
    node are combined before they are shuffled.
    """
    ways = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    links = Links(ways.distinct())
    first = links.table.groupBy("src").agg(F.min("dst").alias("label"))
    labels, _ = materialize(first.select(F.col("src").alias("node"), F.least("src", "label").alias("label")), "component-labels")
    while True:
        offers = links.follow(labels).select(F.col("dst").alias("node"), "label")
        own = labels.select("node", "label", F.col("label").alias("before"))
        lowest = own.unionByName(offers, allowMissingColumns=True).groupBy("node").agg(
            F.min("label").alias("label"), F.max("before").alias("before")
        )
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = lowest.join(ahead, "label").select("node", F.least("label", "next").alias("label"), "before")
        updated, stats = materialize(moved, "component-labels", {"changed": F.count(F.when(F.col("label") != F.col("before"), 1))})
        labels = updated.select("node", "label")
        if not stats.get("changed"):
            links.close()
            return labels.withColumnRenamed("label", "component")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest id of each node's undirected component, itself for a
    node without links."""
    linked = component_labels(undirected_edges(links))
    return nodes(links).join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


# Links of one node that travel together as a row, about.
BUNDLE = 500


def _bundled(shares: DataFrame) -> DataFrame:
    """``(src, dst)``: the links ``(src, n, dst, p)`` with those of a source gathered in arrays of about
    ``BUNDLE``, ``n`` being their number. Joins then sort and match a row per array, not per link."""
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("n") / BUNDLE))
    return shares.groupBy("src", part.alias("_part")).agg(F.collect_list(F.struct("dst", "p")).alias("dst")).select("src", "dst")


def _extrapolation(seen: dict, steps: int) -> list[float]:
    """The weights, summing to 1, with which the last iterates come closest to the fixed point: those that
    make the weighted sum of their changes smallest (reduced rank extrapolation)."""
    import numpy as np

    products = np.array([[seen[f"p{min(i, j)}_{max(i, j)}"] for j in range(steps)] for i in range(steps)])
    # A little more on the diagonal keeps the system solvable when changes depend on each other.
    weights = np.linalg.solve(products / products.trace() + 1e-14 * np.eye(steps), np.ones(steps))
    return (weights / weights.sum()).tolist()


def pagerank(links: DataFrame, damping: float = 0.85, tol: float = 1e-9, steps: int = 6) -> DataFrame:
    """``(node, rank)``: PageRank with multiplicity-weighted links; the rank of nodes without
    out-links is spread evenly over all nodes. Ranks are positive and sum to 1.

    Every node receives the same amount from random jumps and from nodes without out-links, so
    ranks are proportional to the solution of ``y = 1 + damping * (what in-links carry of y)``. That
    equation needs no totals while it is iterated; ranks are scaled to sum to 1 at the end. The
    iteration stops once no value changed by more than ``tol``, relatively, in one step.

    ``steps`` steps run as one job, and the next job starts from the combination of their results that is
    closest to the solution, which saves more than half of the steps. A job's result is written to the
    shared checkpoint folder, which cuts the plan and survives lost executors.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    w = weighted_edges(links)
    outs = w.groupBy("src").agg(F.sum("w").alias("_out"), F.count(F.lit(1)).alias("n"))
    shares = _bundled(w.join(outs, "src").select("src", "n", "dst", (F.lit(damping) * F.col("w") / F.col("_out")).alias("p")))
    everyone, _ = materialize(nodes(links), "pagerank-nodes")
    # Each node also has a link without a share to itself, which brings the constant and its earlier values.
    itself = F.array(F.struct(F.col("node").alias("dst"), F.lit(None).cast("double").alias("p")))
    shares = Links(shares.unionByName(everyone.select(F.col("node").alias("src"), itself.alias("dst"))))
    # The values average about this much, so the iteration starts close to its end.
    state = everyone.withColumn("y", F.lit(1 / (1 - damping)))
    values = [f"y{i}" for i in range(steps)] + ["y"]
    changes = [F.col(b) - F.col(a) for a, b in zip(values, values[1:])]
    metrics = {f"p{i}_{j}": F.sum(changes[i] * changes[j] / (F.col("y") * F.col("y"))) for i in range(steps) for j in range(i, steps)}
    metrics |= {"change": F.max(F.abs(changes[-1]) / F.col("y")), "total": F.sum("y")}
    while True:
        for step in range(steps):
            known = values[:step + 1]
            sent = shares.follow(state.withColumn(values[step], F.col("y"))).select(F.explode("dst").alias("to"), "y", *known)
            own = F.col("to.p").isNull()
            carried = sent.select(F.col("to.dst").alias("node"), F.when(own, 1.0).otherwise(F.col("y") * F.col("to.p")).alias("y"), *[F.when(own, F.col(v)).alias(v) for v in known])
            state = carried.groupBy("node").agg(F.sum("y").alias("y"), *[F.max(v).alias(v) for v in known])
        state, seen = materialize(state, "pagerank", metrics)
        if (seen.get("change") or 0.0) <= tol:
            break
        # No value of the solution is below 1.
        combined = sum((F.lit(weight) * F.col(v) for weight, v in zip(_extrapolation(seen, steps), values[1:])), F.lit(0.0))
        state = state.select("node", F.greatest(F.lit(1.0), combined).alias("y"))
    shares.close()
    return state.select("node", (F.col("y") / F.lit(float(seen.get("total") or 1.0))).alias("rank"))
