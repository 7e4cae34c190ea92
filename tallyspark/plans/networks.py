"""Networks: cast members linked by shared current titles, and athletes linked as teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import split_list
from tallyspark.operators.graph import connected_components, hops_from, pagerank, star_edges, with_component_size
from tallyspark.operators.ranking import top_k
from tallyspark.plans.catalog import actor_credits, current_titles, ordered_pairs
from tallyspark.plans.sqlparts import CURRENT_TITLES, split_list_sql
from tallyspark.sources.tables import ENTRY_TABLE, read_table


# Check SQL: components by smallest-label propagation over star edges (each member to its group's
# smallest member), with a recursive CTE that keeps one row per node.
_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src, dst FROM star UNION SELECT dst, src FROM star),
cc(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst AS node, min(cc.comp) AS comp
  FROM cc JOIN e ON cc.node = e.src JOIN recurring.cc AS cur ON cur.node = e.dst
  GROUP BY e.dst, cur.comp HAVING min(cc.comp) < cur.comp
)
SELECT node, comp, count(*) OVER (PARTITION BY comp) AS size FROM cc
"""

_CAST_LIST_SQL = split_list_sql('"cast"')
_CAST_SETS = f"SELECT show_id, list_distinct({_CAST_LIST_SQL}) AS c FROM {CURRENT_TITLES}"

COSTAR_COMPONENTS_SQL = (
    f"WITH RECURSIVE casts AS ({_CAST_SETS}), "
    "star AS (SELECT unnest(c) AS src, list_min(c) AS dst FROM casts), "
    "nodes AS (SELECT DISTINCT unnest(c) AS node FROM casts), "
    + _COMPONENTS_SQL.replace("WITH RECURSIVE ", "").replace(
        "SELECT node, comp, count(*) OVER (PARTITION BY comp) AS size FROM cc",
        "SELECT node AS actor, comp AS component, CAST(count(*) OVER (PARTITION BY comp) AS BIGINT) AS size FROM cc",
    )
)

TEAMMATE_COMPONENTS_SQL = (
    "WITH RECURSIVE g AS (SELECT games, team, event, min(athlete_id) AS root FROM athlete_events GROUP BY ALL), "
    "star AS (SELECT a.athlete_id AS src, g.root AS dst FROM athlete_events a JOIN g USING (games, team, event)), "
    "nodes AS (SELECT DISTINCT athlete_id AS node FROM athlete_events), "
    + _COMPONENTS_SQL.replace("WITH RECURSIVE ", "").replace(
        "SELECT node, comp, count(*) OVER (PARTITION BY comp) AS size FROM cc",
        "SELECT node AS athlete_id, comp AS component, CAST(count(*) OVER (PARTITION BY comp) AS BIGINT) AS size FROM cc",
    )
)

ACTOR_DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE credits AS (SELECT DISTINCT show_id, unnest(c) AS actor FROM ({_CAST_SETS})),
source AS (
  SELECT a FROM (SELECT unnest({split_list_sql('"cast"')}) AS a FROM {CURRENT_TITLES})
  GROUP BY a ORDER BY count(*) DESC, a LIMIT 1
),
bfs(actor, hops) USING KEY (actor) AS (
  SELECT a, 0 FROM source
  UNION
  SELECT c2.actor, min(bfs.hops + 1)
  FROM bfs JOIN credits c1 ON c1.actor = bfs.actor JOIN credits c2 ON c2.show_id = c1.show_id
  LEFT JOIN recurring.bfs AS cur ON cur.actor = c2.actor
  GROUP BY c2.actor, cur.hops HAVING cur.hops IS NULL OR min(bfs.hops + 1) < cur.hops
)
SELECT actor, CAST(hops AS INTEGER) AS hops FROM bfs
"""


# Check SQL: 200 rounds of the PageRank update from uniform scores (far past convergence), each round
# using the previous round's scores of neighbours and of nodes without links.
ACTOR_PAGERANK_SQL = f"""
WITH RECURSIVE credits AS (SELECT DISTINCT show_id, unnest(c) AS actor FROM ({_CAST_SETS})),
nodes AS (SELECT DISTINCT actor AS node FROM credits),
adj AS (SELECT DISTINCT a.actor AS src, b.actor AS dst FROM credits a JOIN credits b ON a.show_id = b.show_id AND a.actor <> b.actor),
deg AS (SELECT src, count(*) AS d FROM adj GROUP BY src),
nn AS (SELECT count(*) AS n FROM nodes),
w AS (SELECT adj.src, adj.dst, 1.0 / deg.d AS w FROM adj JOIN deg USING (src)),
pr(node, score, linked, it) USING KEY (node) AS (
  SELECT node, 1.0 / (SELECT n FROM nn), node IN (SELECT src FROM deg), 0 FROM nodes
  UNION
  SELECT p.node,
         (1 - 0.85) / (SELECT n FROM nn)
         + 0.85 * coalesce((SELECT sum(q.score * w.w) FROM w JOIN pr AS q ON q.node = w.src WHERE w.dst = p.node), 0)
         + 0.85 * (SELECT sum(q.score) FROM pr AS q WHERE NOT q.linked) / (SELECT n FROM nn),
         p.linked, p.it + 1
  FROM pr AS p WHERE p.it < 200
)
SELECT node AS actor, CAST(score AS DOUBLE) AS score FROM pr
"""


def cast_lists(spark: SparkSession, source: str) -> DataFrame:
    """(show_id, c): the distinct cast names of each current title."""
    cur = current_titles(spark, source, ["cast"])
    return cur.select("show_id", F.array_distinct(split_list("cast")).alias("c"))


def costar_star_edges(casts: DataFrame) -> DataFrame:
    """Every cast member linked to the smallest name of the same title, computed inside each title row."""
    return casts.select(F.explode("c").alias("src"), F.array_min("c").alias("dst")).filter(F.col("src") != F.col("dst"))


def costar_components(spark: SparkSession, source: str) -> DataFrame:
    """Connected communities of cast members linked by shared current titles: (actor, component, size),
    component being the smallest name in it; a name only ever credited alone is its own component."""
    casts = cast_lists(spark, source)
    nodes = casts.select(F.explode("c").alias("node")).distinct()
    comps = connected_components(costar_star_edges(casts), nodes)
    return with_component_size(comps).select(F.col("node").alias("actor"), "component", "size")


def most_credited_actor(spark: SparkSession, source: str) -> str | None:
    """The most credited cast member, ties to the smallest name."""
    top = top_k(actor_credits(spark, source), [F.col("count").desc(), F.col("actor")], 1).first()
    return top["actor"] if top else None


def actor_degrees_of_separation(spark: SparkSession, source: str, actor: str | None = None) -> DataFrame:
    """Co-credit steps from ``actor`` (default: the most credited one) to every reachable cast member."""
    actor = actor if actor is not None else most_credited_actor(spark, source)
    credits = cast_lists(spark, source).select("show_id", F.explode("c").alias("actor"))
    return hops_from(credits, "actor", "show_id", actor)


def actor_pagerank(spark: SparkSession, source: str, damping: float = 0.85) -> DataFrame:
    """PageRank of cast members in the co-credit graph (each linked pair once, damping 0.85).

    A pagerank step needs each node's distinct neighbours, so pairs are formed within each title's own
    cast list (bounded by that row) and de-duplicated across titles.
    """
    casts = cast_lists(spark, source).select(F.array_sort("c").alias("c"))
    nodes = casts.select(F.explode("c").alias("node")).distinct()
    pairs = casts.select(F.explode(ordered_pairs(F.col("c"))).alias("p")).select(
        F.col("p.a").alias("src"), F.col("p.b").alias("dst")
    )
    return pagerank(nodes, pairs, damping).select(F.col("node").alias("actor"), "score")


def teammate_components(spark: SparkSession, source: str) -> DataFrame:
    """Networks of athletes linked by entering the same event for the same team at the same Games:
    (athlete_id, component, size), component being the smallest athlete_id in it."""
    rows = read_table(spark, source, ENTRY_TABLE).select("athlete_id", "games", "team", "event")
    edges = star_edges(rows, "athlete_id", ["games", "team", "event"])
    nodes = rows.select(F.col("athlete_id").alias("node")).distinct()
    comps = connected_components(edges, nodes)
    return with_component_size(comps).select(F.col("node").alias("athlete_id"), "component", "size")
