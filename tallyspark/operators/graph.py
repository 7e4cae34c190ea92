"""Graph algorithms as iterated DataFrame joins and aggregates.

Group links ("everyone in this title is linked") are turned into star edges, each member to the group's
smallest member, instead of all pairs within the group: the components are the same and the edge count
grows linearly with group size.

Iterations cut their lineage with ``DataFrame.transform(cut_lineage)``, which writes to the shared folder named by
``spark.checkpoint.dir``, so a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage, ensure_checkpoint_dir

NEIGHBOURS = 1000  # of one node in one row


def star_edges(membership: DataFrame, member: str, group) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member.

    The smallest member per group is a partial aggregate, so a group holding a large share of the rows
    reaches the shuffle as one row per input partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    smallest = membership.groupBy(*groups).agg(F.min(member).alias("_root"))
    return (
        membership.join(smallest, groups)
        .select(F.col(member).alias("src"), F.col("_root").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _with_smallest(e: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the smallest v of their u.

    The join also asks for a second key computed from u. Without it Spark would join the aggregate where it
    lies, and adaptive execution cannot split a hot u there (the root of a giant component has an edge to
    every member); with it both sides get an exchange of their own, which it can split.
    """
    spread = F.pmod(F.xxhash64("u"), F.lit(1 << 20))
    smallest = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("spread", spread)
    return e.withColumn("spread", spread).join(smallest, ["u", "spread"]).select("u", "v", "m")


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_smallest(sym)
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    to_smallest = lambda c: F.struct(F.col(c).alias("u"), F.col("m").alias("v"))
    moved = _with_smallest(e).select(F.explode(F.array(to_smallest("u"), to_smallest("v"))).alias("e"))
    return moved.select("e.*").filter(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every node has at most one parent and no parent has a parent of its own (one small action)."""
    parents = e.select(F.col("v").alias("u")).distinct().withColumn("is_parent", F.lit(True))
    per_child = e.groupBy("u").agg(F.count(F.lit(1)).alias("parents")).join(parents, "u", "left")
    return per_child.filter((F.col("parents") > 1) | F.col("is_parent").isNotNull()).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of the node's connected component.

    ``edges`` has columns src and dst of one orderable type; ``nodes`` (column ``node``) adds nodes that
    have no edge. Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge
    in O(log^2 n) rounds, until the edges form stars around each component's smallest node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
        .transform(cut_lineage)
    )
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).transform(cut_lineage)
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    found = labels.unionByName(roots)
    if nodes is None:
        return found
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add the number of nodes in each node's component.

    As in ``_with_smallest``, a second key lets adaptive execution split a giant component.
    """
    spread = F.pmod(F.xxhash64("component"), F.lit(1 << 20))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumn("spread", spread)
    return components.withColumn("spread", spread).join(sizes, ["component", "spread"]).select("node", "component", "size")


def hops_from(membership: DataFrame, member: str, group: str, source) -> DataFrame:
    """Breadth-first search over a membership graph: (member, hops) for every member reachable from
    ``source``, where one hop links two members of a common group.

    Each round expands only the groups not expanded before, so every group's members are read once.
    """
    spark = membership.sparkSession
    ensure_checkpoint_dir(spark)
    links = membership.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct().transform(cut_lineage)
    frontier = links.filter(F.col("m") == F.lit(source)).select("m").distinct().withColumn("hops", F.lit(0))
    visited = frontier.transform(cut_lineage)
    if visited.isEmpty():
        return visited.select(F.col("m").alias(member), F.col("hops").cast("int").alias("hops"))
    expanded = links.filter(F.lit(False)).select("g")
    for hop in itertools.count(1):
        groups = links.join(frontier.select("m"), "m", "left_semi").select("g").distinct()
        groups = groups.join(expanded, "g", "left_anti").transform(cut_lineage)
        if groups.isEmpty():
            break
        reached = links.join(groups, "g", "left_semi").select("m").distinct()
        frontier = reached.join(visited.select("m"), "m", "left_anti").withColumn("hops", F.lit(hop)).transform(cut_lineage)
        if frontier.isEmpty():
            break
        # Stored rounds are only listed here; what was visited before is not written again, but for long searches now and then.
        visited, expanded = visited.unionByName(frontier), expanded.unionByName(groups)
        if hop % 20 == 0:
            visited, expanded = visited.transform(cut_lineage), expanded.transform(cut_lineage)
    return visited.select(F.col("m").alias(member), F.col("hops").cast("int").alias("hops"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank on an undirected graph: (node, score), scores positive and summing to 1.

    ``edges`` (src, dst) lists the linked pairs; ``nodes`` (node) lists every node, linked or not.
    Nodes without links spread their score evenly over all nodes. Iterates until no score changes by more
    than ``tol`` relative to its previous value.

    Nodes are numbered first, and the neighbours of each are kept as lists of up to ``NEIGHBOURS`` numbers, so a
    round shuffles a few bytes per link. It joins the lists with the scores, adds up what each node receives (first
    within each task) and keeps the previous score beside the new one, from which one small aggregate tells the change
    and the mass of unlinked nodes. The lineage is cut in every round.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().transform(cut_lineage)
    both = pairs.unionByName(pairs.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    numbered = (
        nodes.select("node").distinct().join(degree, "node", "left")
        .select(F.monotonically_increasing_id().alias("id"), "node", F.coalesce("links", F.lit(0)).alias("links"))
        .transform(cut_lineage)
    )
    n = numbered.count()
    if n == 0:
        return numbered.select("node", F.lit(0.0).alias("score"))
    number = lambda end: numbered.select(F.col("node").alias(end), F.col("id").alias(f"id_{end}"), F.col("links").alias(f"links_{end}"))
    ends = pairs.join(number("a"), "a").join(number("b"), "b")
    towards = lambda x, y: F.struct(F.col(f"id_{x}").alias("id"), F.col(f"links_{x}").alias("links"), F.col(f"id_{y}").alias("to"))
    ways = F.when(F.col("a") == F.col("b"), F.array(towards("a", "b"))).otherwise(F.array(towards("a", "b"), towards("b", "a")))
    part = F.pmod(F.xxhash64("to"), F.ceil(F.col("links") / NEIGHBOURS))
    neighbours = (
        ends.select(F.explode(ways).alias("way")).select("way.*")
        .groupBy("id", part.alias("part")).agg(F.collect_list("to").alias("to"))
        .select("id", "to")
        .transform(cut_lineage)
    )
    ranks = numbered.select("id", "links", F.lit(1.0 / n).alias("score"))
    dangling = numbered.filter("links = 0").count() / n
    while True:
        received = (
            neighbours.join(ranks.filter("links > 0").select("id", (F.col("score") / F.col("links")).alias("share")), "id")
            .select(F.explode("to").alias("id"), "share")
            .groupBy("id")
            .agg(F.sum("share").alias("received"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        ranks = (
            ranks.select("id", "links", F.col("score").alias("previous")).join(received, "id", "left")
            .select("id", "links", "previous", score.alias("score"))
            .transform(cut_lineage)
        )
        stats = ranks.agg(
            F.max(F.abs(F.col("score") - F.col("previous")) / F.col("previous")).alias("change"),
            F.sum(F.when(F.col("links") == 0, F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        dangling = stats["dangling"]
        if stats["change"] < tol:
            return numbered.join(ranks, "id").select("node", "score")
