"""Character-graph reports over ``hero_links`` (adjacency lists) and ``hero_names`` (labels).

Every listed element is one directed link from the row's head; rows sharing a head add
up and repeats count. A character's display name is the first double-quoted span of its
raw label (see :func:`kestrel.functions.text.quoted_name`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import quoted_name
from kestrel.operators import communities, graph, neighbourhoods
from kestrel.operators.relational import lookup_join, ordered, top_k, unique_lookup
from kestrel.sources.tables import read_table

# Search parameters of the separation reports: start character, target character, hop bound.
DEFAULT_START = 5306
DEFAULT_TARGET = 14
DEFAULT_BOUND = 10


def hero_display_names(hero_names: DataFrame) -> DataFrame:
    """``(node, name)``, failing the query if a hero_id has two label rows."""
    labels = unique_lookup(hero_names.select("hero_id", "label"), "hero_id", ["label"], "hero_names")
    return labels.select(F.col("hero_id").alias("node"), quoted_name(F.col("label")).alias("name"))


def node_popularity(links: DataFrame, hero_names: DataFrame) -> DataFrame:
    """In-degree of every listed character with its name, least linked first, ties by id."""
    named = lookup_join(graph.in_degree(links), hero_display_names(hero_names), "node")
    return ordered(named.select("node", "name", "n"), "n", "node")


def top_connected_nodes(links: DataFrame, hero_names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` characters with the most incoming links (ties by smaller id), ranked, named."""
    best = top_k(graph.in_degree(links), k, [F.col("n").desc(), F.col("node").asc()])
    named = lookup_join(best, hero_display_names(hero_names), "node")
    return named.select("rank", "node", "name", "n").orderBy("rank")


def most_connected_node(links: DataFrame, hero_names: DataFrame) -> DataFrame:
    """The character with the most incoming links (smallest id on a tie), with its name."""
    return top_connected_nodes(links, hero_names, 1).select("node", "name", "n")


def obscure_nodes(links: DataFrame, hero_names: DataFrame) -> DataFrame:
    """Every character whose in-degree equals the smallest in-degree over all characters
    (heads never listed have 0). The minimum is joined back as a one-row equi-join key."""
    indeg = graph.nodes(links).join(graph.in_degree(links), "node", "left").select(
        "node", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    lowest = indeg.agg(F.min("n").alias("n"))
    picked = indeg.join(F.broadcast(lowest), "n", "inner")
    named = lookup_join(picked, hero_display_names(hero_names), "node")
    return named.select("node", "name", "n")


def out_degree_distribution(links: DataFrame) -> DataFrame:
    """Number of heads per out-degree (lists merged over rows), by ascending out-degree."""
    dist = graph.out_degree(links).groupBy("out_degree").agg(F.count(F.lit(1)).alias("nodes"))
    return ordered(dist, "out_degree")


def node_degrees(links: DataFrame) -> DataFrame:
    """Per character of the graph (heads and listed ids): incoming and outgoing links,
    with multiplicity, 0 where there are none."""
    both = graph.nodes(links).join(graph.in_degree(links), "node", "left").join(graph.out_degree(links), "node", "left")
    return both.select(
        "node",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree"),
    )


def dangling_links(links: DataFrame) -> DataFrame:
    """Listed characters that head no row, with how often they are listed."""
    heads = links.select(F.col("hero_id").alias("node"))
    return graph.in_degree(links).join(heads, "node", "left_anti")


def hero_label_issues(links: DataFrame, hero_names: DataFrame) -> DataFrame:
    """Characters of the graph without a label row ('missing') and labels with no quoted
    name ('empty')."""
    labelled = hero_names.select(F.col("hero_id").alias("node"))
    missing = graph.nodes(links).join(labelled, "node", "left_anti").select(
        F.col("node").alias("hero_id"), F.lit("missing").alias("issue")
    )
    empty = hero_names.where(quoted_name(F.col("label")) == "").select("hero_id", F.lit("empty").alias("issue"))
    return missing.unionByName(empty)


def bfs_distances(links: DataFrame, start: int = DEFAULT_START, bound: int = DEFAULT_BOUND) -> DataFrame:
    """``(node, distance)`` for every character reachable from ``start`` within ``bound`` hops."""
    return graph.breadth_first_search(graph.weighted_edges(links), start, bound).distances


def bfs_round_stats(links: DataFrame, start: int = DEFAULT_START, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Per search round: nodes expanded and links followed (with multiplicity)."""
    distances = bfs_distances(links, start, bound)
    return graph.round_stats(distances, graph.out_degree(links), bound)


def degrees_of_separation(
    links: DataFrame, start: int = DEFAULT_START, target: int = DEFAULT_TARGET, bound: int = DEFAULT_BOUND
) -> tuple[DataFrame, DataFrame]:
    """``(verdict, rounds)``: the one-row verdict ``(start_id, target_id, distance, hits)``
    and the per-round work of the search that produced it."""
    spark = links.sparkSession
    found = graph.breadth_first_search(graph.weighted_edges(links), start, bound, target)
    verdict = spark.createDataFrame(
        [(int(start), int(target), found.distance, int(found.hits))],
        "start_id bigint, target_id bigint, distance int, hits bigint",
    )
    expanded_rounds = found.distance if found.distance is not None else bound
    rounds = graph.round_stats(found.distances, graph.out_degree(links), expanded_rounds)
    return verdict, rounds


def character_communities(links: DataFrame) -> DataFrame:
    """``(node, community)``: groups of characters linked more densely among themselves than with the
    rest, each named after its smallest id. Characters without links to others are on their own."""
    found = communities.communities(graph.undirected_edges(links))
    return graph.nodes(links).join(found, "node", "left").select("node", F.coalesce("community", "node").alias("community"))


def separation_distribution(links: DataFrame, bound: int = DEFAULT_BOUND) -> DataFrame:
    """How many pairs of characters are within 1, 2, ... ``bound`` hops of each other, estimated
    from every character at once."""
    return neighbourhoods.reach_by_hops(links, bound)


def link_suggestions(links: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` characters per character that it is not linked to, in either direction, but that
    share most neighbours with it."""
    return neighbourhoods.common_neighbours(graph.undirected_edges(links), k)


def _links(spark, base):
    return read_table(spark, base, "hero_links")


def _names(spark, base):
    return read_table(spark, base, "hero_names")


def run_node_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_popularity(_links(spark, base_dir), _names(spark, base_dir))


def run_top_connected_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_connected_nodes(_links(spark, base_dir), _names(spark, base_dir))


def run_most_connected_node(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_connected_node(_links(spark, base_dir), _names(spark, base_dir))


def run_obscure_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return obscure_nodes(_links(spark, base_dir), _names(spark, base_dir))


def run_out_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return out_degree_distribution(_links(spark, base_dir))


def run_node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_degrees(_links(spark, base_dir))


def run_dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return dangling_links(_links(spark, base_dir))


def run_mutual_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.mutual_pairs(_links(spark, base_dir))


def run_merge_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.merge_adjacency(_links(spark, base_dir))


def run_hero_label_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return hero_label_issues(_links(spark, base_dir), _names(spark, base_dir))


def run_bfs_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return bfs_distances(_links(spark, base_dir))


def run_bfs_round_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return bfs_round_stats(_links(spark, base_dir))


def run_degrees_of_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    return degrees_of_separation(_links(spark, base_dir))[0]


def run_character_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return character_communities(_links(spark, base_dir))


def run_separation_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return separation_distribution(_links(spark, base_dir))


def run_link_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_suggestions(_links(spark, base_dir))


def run_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.connected_components(_links(spark, base_dir))


def run_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.pagerank(_links(spark, base_dir))


def run_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.triangle_counts(_links(spark, base_dir))


_EDGES_CTE = "edges AS (SELECT hero_id AS src, UNNEST(linked) AS dst FROM hero_links)"
_NAME_SQL = "regexp_extract(label, '\"[^\\n]+?\"', 0)"
_NAMES_CTE = f"names AS (SELECT hero_id AS node, {_NAME_SQL} AS name FROM hero_names)"
_INDEG_CTE = f"{_EDGES_CTE}, indeg AS (SELECT dst AS node, COUNT(*)::BIGINT AS n FROM edges WHERE dst IS NOT NULL GROUP BY dst)"
_NODES_CTE = "nodes AS (SELECT hero_id AS node FROM hero_links UNION SELECT dst FROM edges WHERE dst IS NOT NULL)"

NODE_POPULARITY_SQL = f"""
WITH {_INDEG_CTE}, {_NAMES_CTE}
SELECT i.node, m.name, i.n FROM indeg i LEFT JOIN names m USING (node) ORDER BY i.n, i.node
"""

TOP_CONNECTED_NODES_SQL = f"""
WITH {_INDEG_CTE}, {_NAMES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY i.n DESC, i.node) AS INTEGER) AS rank, i.node, m.name, i.n
FROM indeg i LEFT JOIN names m USING (node) ORDER BY i.n DESC, i.node LIMIT 10
"""

MOST_CONNECTED_NODE_SQL = f"""
WITH {_INDEG_CTE}, {_NAMES_CTE}
SELECT i.node, m.name, i.n FROM indeg i LEFT JOIN names m USING (node) ORDER BY i.n DESC, i.node LIMIT 1
"""

OBSCURE_NODES_SQL = f"""
WITH {_INDEG_CTE}, {_NAMES_CTE}, {_NODES_CTE},
d AS (SELECT node, COALESCE(i.n, 0)::BIGINT AS n FROM nodes LEFT JOIN indeg i USING (node))
SELECT d.node, m.name, d.n FROM d LEFT JOIN names m USING (node) WHERE d.n = (SELECT MIN(n) FROM d)
"""

OUT_DEGREE_DISTRIBUTION_SQL = """
SELECT out_degree, COUNT(*)::BIGINT AS nodes FROM (
  SELECT hero_id, SUM(len(linked))::BIGINT AS out_degree FROM hero_links GROUP BY hero_id)
GROUP BY out_degree ORDER BY out_degree
"""

NODE_DEGREES_SQL = f"""
WITH {_INDEG_CTE}, {_NODES_CTE},
outd AS (SELECT hero_id AS node, SUM(len(linked))::BIGINT AS k FROM hero_links GROUP BY hero_id)
SELECT node, COALESCE(i.n, 0)::BIGINT AS in_degree, COALESCE(o.k, 0)::BIGINT AS out_degree
FROM nodes LEFT JOIN indeg i USING (node) LEFT JOIN outd o USING (node)
"""

DANGLING_LINKS_SQL = f"""
WITH {_INDEG_CTE}
SELECT node, n FROM indeg WHERE node NOT IN (SELECT hero_id FROM hero_links)
"""

MUTUAL_LINKS_SQL = f"""
WITH {_EDGES_CTE}, w AS (SELECT src, dst, COUNT(*)::BIGINT AS c FROM edges WHERE dst IS NOT NULL GROUP BY ALL)
SELECT a.src AS node_a, a.dst AS node_b, a.c AS links_ab, b.c AS links_ba
FROM w a JOIN w b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

MERGE_ADJACENCY_SQL = """
SELECT hero_id, list_sort(flatten(list(linked))) AS linked FROM hero_links GROUP BY hero_id
"""

HERO_LABEL_ISSUES_SQL = f"""
WITH {_EDGES_CTE}, {_NODES_CTE}
SELECT node AS hero_id, 'missing' AS issue FROM nodes WHERE node NOT IN (SELECT hero_id FROM hero_names)
UNION ALL
SELECT hero_id, 'empty' FROM hero_names WHERE {_NAME_SQL} = ''
"""

_BFS_CTE = f"""{_EDGES_CTE},
walk(node, depth) AS (
  SELECT {{start}}::BIGINT, 0
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.depth < {{bound}} AND e.dst IS NOT NULL),
dist AS (SELECT node, MIN(depth) AS distance FROM walk GROUP BY node)"""

BFS_DISTANCES_SQL = f"""
WITH RECURSIVE {_BFS_CTE.format(start=DEFAULT_START, bound=DEFAULT_BOUND)}
SELECT node, CAST(distance AS INTEGER) AS distance FROM dist
"""

BFS_ROUND_STATS_SQL = f"""
WITH RECURSIVE {_BFS_CTE.format(start=DEFAULT_START, bound=DEFAULT_BOUND)},
outd AS (SELECT hero_id AS node, SUM(len(linked)) AS k FROM hero_links GROUP BY hero_id)
SELECT CAST(d.distance + 1 AS INTEGER) AS iteration, COUNT(*)::BIGINT AS frontier_nodes,
       COALESCE(SUM(o.k), 0)::BIGINT AS edges_followed
FROM dist d LEFT JOIN outd o USING (node) WHERE d.distance < {DEFAULT_BOUND} GROUP BY 1
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_BFS_CTE.format(start=DEFAULT_START, bound=DEFAULT_BOUND)},
t AS (SELECT distance FROM dist WHERE node = {DEFAULT_TARGET})
SELECT {DEFAULT_START}::BIGINT AS start_id, {DEFAULT_TARGET}::BIGINT AS target_id,
       (SELECT CAST(distance AS INTEGER) FROM t) AS distance,
       COALESCE((SELECT COUNT(*) FROM edges e JOIN dist d ON d.node = e.src
                 WHERE e.dst = {DEFAULT_TARGET} AND d.distance = (SELECT distance FROM t) - 1), 0)::BIGINT AS hits
"""
