"""Graph jobs against brute-force union-find, breadth-first search and power iteration in Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from conftest import duckdb_rows
from pyspark.sql import functions as F

from tallyspark.operators import graph
from tallyspark.operators.graph import connected_components, hops_from, pagerank
from tallyspark.plans import networks
from tallyspark.plans.sqlparts import CURRENT_TITLES, split_list_sql

CAST_LIST = split_list_sql('"cast"')
CASTS_SQL = f"SELECT show_id, list_distinct({CAST_LIST}) FROM {CURRENT_TITLES}"


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _groups(source, sql):
    _, rows = duckdb_rows(source, sql)
    return [[m for m in members if m is not None] for _, members in rows if members is not None]


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        for m in members:
            find(m)
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for x in parent:
        comps[find(x)].append(x)
    return {x: (min(members), len(members)) for members in comps.values() for x in members}


def test_costar_components_match_union_find(spark, source):
    expected = _union_find(_groups(source, CASTS_SQL))
    got = {r.actor: (r.component, r.size) for r in networks.costar_components(spark, source).collect()}
    assert got == expected


def test_teammate_components_match_union_find(spark, source):
    sql = "SELECT games || chr(0) || team || chr(0) || event, list(DISTINCT athlete_id) FROM athlete_events GROUP BY 1"
    expected = _union_find(_groups(source, sql))
    got = {r.athlete_id: (r.component, r.size) for r in networks.teammate_components(spark, source).collect()}
    assert got == expected


def test_degrees_of_separation_match_bfs(spark, source):
    groups = _groups(source, CASTS_SQL)
    neighbours = defaultdict(set)
    for members in groups:
        for m in members:
            neighbours[m].update(members)
    _, top = duckdb_rows(
        source,
        f"SELECT a, count(*) c FROM (SELECT unnest({CAST_LIST}) a FROM {CURRENT_TITLES}) GROUP BY a ORDER BY c DESC, a LIMIT 1",
    )
    start = top[0][0]
    dist = {start: 0}
    queue = deque([start])
    while queue:
        x = queue.popleft()
        for y in neighbours[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r.actor: r.hops for r in networks.actor_degrees_of_separation(spark, source).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, source):
    groups = _groups(source, CASTS_SQL)
    names = sorted({m for g in groups for m in g})
    index = {n: i for i, n in enumerate(names)}
    adj = [set() for _ in names]
    for g in groups:
        for a in g:
            for b in g:
                if a != b:
                    adj[index[a]].add(index[b])
    n = len(names)
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(score[i] for i in range(n) if not adj[i])
        new = np.full(n, (1 - 0.85) / n + 0.85 * dangling / n)
        for i in range(n):
            if adj[i]:
                share = 0.85 * score[i] / len(adj[i])
                for j in adj[i]:
                    new[j] += share
        if np.abs(new - score).sum() < 1e-13:
            score = new
            break
        score = new
    got = {r.actor: r.score for r in networks.actor_pagerank(spark, source).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for name, i in index.items():
        assert abs(got[name] - score[i]) <= 0.01 * score[i]


def test_components_on_small_invented_graph(spark):
    # Two chains and an isolated node; the long chain needs several rounds.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [100, 101, 102, 500]], "node long")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100, 500: 500}


def test_hops_on_small_invented_membership(spark):
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3)], "m string, g long")
    got = {r.m: r.hops for r in hops_from(links, "m", "g", "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_pagerank_scores_sum_to_one_with_isolated_node(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    got = {r.node: r.score for r in pagerank(nodes, edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert got["b"] > got["a"] == pytest.approx(got["c"])
    assert got["z"] < got["a"]


def test_pagerank_adds_up_neighbours_kept_in_several_rows(spark, monkeypatch):
    monkeypatch.setattr(graph, "NEIGHBOURS", 2)
    nodes = spark.range(5).select(F.col("id").alias("node"))
    edges = nodes.select(F.col("node").alias("src")).crossJoin(nodes.select(F.col("node").alias("dst"))).filter("src < dst")
    assert {r.node: r.score for r in graph.pagerank(nodes, edges).collect()} == pytest.approx({i: 0.2 for i in range(5)})
