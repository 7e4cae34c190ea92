"""Edge cases of single operators and column functions on small invented rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import coerce_to_array, split_date, split_list, unquote
from tallyspark.operators.aggregates import count_copies, keep_first, keep_last, reaggregate, tally
from tallyspark.operators.filters import drop_incomplete, filter_contains, filter_equals, filter_excludes, filter_nonempty
from tallyspark.operators.ranking import ranked_top_k, running_leaders, sort_multi, top_n_per_group
from tallyspark.operators.reshape import indicators, row_total, unwind, unwind_pairs
from tallyspark.operators.versions import latest_per_key, merge_latest
from tallyspark.plans.careers import athlete_register
from tallyspark.plans.entries import repeated_entries
from tallyspark.plans.loading import merge_landed_entries


def test_filter_excludes_drops_whole_row_and_keeps_null(spark):
    df = spark.createDataFrame([(1, ["A", ""]), (2, ["A"]), (3, None)], "id int, c array<string>")
    assert [r.id for r in filter_excludes(df, "c").orderBy("id").collect()] == [2, 3]


def test_unwind_then_nonempty_drops_only_empty_elements(spark):
    df = spark.createDataFrame([(1, ["A", "", "A"]), (2, []), (3, None)], "id int, c array<string>")
    rows = filter_nonempty(unwind(df, "c"), "c").collect()
    assert [(r.id, r.c) for r in rows] == [(1, "A"), (1, "A")]


def test_split_list_keeps_colons_brackets_and_repeats(spark):
    df = spark.createDataFrame([("A: x, B [y], A",), ("",), (None,), (" , ,",)], "t string")
    got = [r.a for r in df.select(split_list("t").alias("a")).collect()]
    assert got == [["A: x", "B [y]", "A"], [], None, []]


def test_split_date_at_last_comma(spark):
    df = spark.createDataFrame([(" July 9, 1999",), ("",), (None,), ("1999",)], "t string")
    got = [r.a for r in df.select(split_date("t").alias("a")).collect()]
    assert got == [["July 9", "1999"], [], None, ["1999"]]


def test_coerce_to_array_from_mixed_json(spark):
    docs = ['{"c": ["A", "B"]}', '{"c": "C"}', '{"c": ""}', "{}", '{"c": null}', '{"c": "[not, an array]"}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    v = F.try_variant_get(F.parse_json("d"), "$.c", "variant")
    got = [r.a for r in df.select(coerce_to_array(v).alias("a")).collect()]
    assert got == [["A", "B"], ["C"], [], None, None, ["[not, an array]"]]


def test_unquote_removes_one_pair_only(spark):
    df = spark.createDataFrame([('"F"',), ('""Gold""',), ('"',), ("NA",), (None,)], "t string")
    assert [r.u for r in df.select(unquote("t").alias("u")).collect()] == ["F", '"Gold"', '"', "NA", None]


def test_drop_incomplete_keeps_na(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "NA"), (4, "Gold")], "id int, medal string")
    assert [r.id for r in drop_incomplete(df).orderBy("id").collect()] == [3, 4]


def test_filters_and_indicators(spark):
    df = spark.createDataFrame([(1, "F", ["x", "y"], "Gold"), (2, "M", ["y"], None)], "id int, sex string, c array<string>, m string")
    assert [r.id for r in filter_equals(df, sex="F").collect()] == [1]
    assert [r.id for r in filter_contains(df, "c", "x").collect()] == [1]
    flags = indicators(df, "m", ["Gold", "Silver"]).orderBy("id").collect()
    assert [(r.is_gold, r.is_silver) for r in flags] == [(1, 0), (0, 0)]


def test_tally_keeps_zero_groups_and_reaggregate_sums(spark):
    df = spark.createDataFrame([("a", 1, "Gold"), ("a", 2, "Silver"), ("b", 1, None)], "k string, g int, m string")
    t = tally(df, ["k", "g"], "m", ["Gold", "Silver", "Bronze"])
    assert {(r.k, r.g, r.gold, r.silver, r.bronze) for r in t.collect()} == {("a", 1, 1, 0, 0), ("a", 2, 0, 1, 0), ("b", 1, 0, 0, 0)}
    r = reaggregate(row_total(t), ["k"], ["gold", "silver", "bronze", "total"], {"g": "g"})
    assert {(x.k, x.total, x.g) for x in r.collect()} == {("a", 2, 2), ("b", 0, 1)}


def test_keep_last_and_first_use_explicit_order(spark):
    df = spark.createDataFrame([(1, 20, "x"), (1, 24, "y"), (2, None, "z")], "id int, age int, v string")
    assert {(r.id, r.v) for r in keep_last(df, ["id"], ["age"]).collect()} == {(1, "y"), (2, "z")}
    assert {(r.id, r.v) for r in keep_first(df, ["id"], ["age"]).collect()} == {(1, "x"), (2, "z")}


def test_sort_keeps_equal_rows_and_text_order(spark):
    df = spark.createDataFrame([("a", 12), ("b", 2), ("c", 1), ("c", 1)], "k string, n int")
    assert [r.k for r in sort_multi(df, [F.col("n").cast("string").desc()]).collect()] == ["b", "a", "c", "c"]
    assert [r.n for r in sort_multi(df, [F.col("n").desc()]).collect()] == [12, 2, 1, 1]


def test_ranked_top_k_cuts_ties_and_dense_ranks(spark):
    df = spark.createDataFrame([(i, g) for i, g in enumerate([5, 3, 3, 3, 2, 1])], "id int, g int")
    rows = ranked_top_k(df, [F.col("g").desc(), F.col("id")], [F.col("g").desc()], 4).orderBy("id").collect()
    assert [(r.id, r["rank"]) for r in rows] == [(0, 1), (1, 2), (2, 2), (3, 2)]


def test_top_n_per_group_keeps_all_ties(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 5), ("g", "c", 3), ("g", "d", 2), ("g", "e", 1)], "k string, t string, n int")
    assert sorted(r.t for r in top_n_per_group(df, ["k"], "n", 3).collect()) == ["a", "b", "c", "d"]


def test_running_leaders_match_a_plain_walk(spark):
    import random

    rng = random.Random(3)
    rows = [(f"{2000 + s:04d}", f"t{i:02d}", rng.randint(1, 9)) for s in range(5) for i in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "seg string, team string, p int")
    got = {(r.seg, r.team) for r in running_leaders(df, "p", "seg", [F.col("p").desc(), F.col("team")]).collect()}
    m1 = m2 = m3 = 0
    want = set()
    for seg, team, p in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        m1 = max(m1, p)
        if p != m1:
            m2 = max(m2, p)
            if p != m2:
                m3 = max(m3, p)
        if p in (m1, m2, m3):
            want.add((seg, team))
    assert got == want


def test_unwind_pairs_is_a_product_within_each_row(spark):
    df = spark.createDataFrame([(1, ["a", "b"], ["x", "y"]), (2, ["c"], [])], "id int, l array<string>, r array<string>")
    assert sorted((r.l, r.r) for r in unwind_pairs(df, "l", "r").collect()) == [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")]


def test_merge_latest_is_order_free_and_idempotent(spark):
    v1 = spark.createDataFrame([("s1", 1, "old"), ("s2", 1, "only")], "k string, t int, v string")
    v2 = spark.createDataFrame([("s1", 2, "new")], "k string, t int, v string")
    a = merge_latest(merge_latest(None, v1, "k", "t"), v2, "k", "t")
    b = merge_latest(merge_latest(None, v2, "k", "t"), v1, "k", "t")
    c = merge_latest(a, v2, "k", "t")
    for df in (a, b, c):
        assert {(r.k, r.v) for r in df.collect()} == {("s1", "new"), ("s2", "only")}
    assert {(r.k, r.v) for r in latest_per_key(v1.unionByName(v2), "k", "t").collect()} == {("s1", "new"), ("s2", "only")}


def test_projection_strip_cast_and_split(spark):
    from tallyspark.operators.reshape import cast_columns, project, split_multivalue, strip_chars

    df = spark.createDataFrame([('"7"', '"Ann"', "a, b,,c", "NA")], "id string, name string, tags string, age string")
    out = cast_columns(strip_chars(df, ["id", "name"]), {"id": "bigint", "age": "int"})
    out = split_multivalue(out, ["tags"])
    row = project(out, {"athlete": "name", "key": "id", "tags": "tags", "age": "age"}).first()
    assert (row.athlete, row.key, row.tags, row.age) == ("Ann", 7, ["a", "b", "c"], None)


def test_counts_and_orders(spark):
    from tallyspark.operators.aggregates import conditional_count, count_by
    from tallyspark.operators.ranking import sort_by_count, sort_by_id

    df = spark.createDataFrame([("10", "x", True), ("9", "x", False), ("100", "y", False)], "id string, k string, f boolean")
    assert {(r.k, r["count"]) for r in count_by(df, ["k"]).collect()} == {("x", 2), ("y", 1)}
    assert {(r.k, r.n) for r in conditional_count(df, ["k"], F.col("f"), "n").collect()} == {("x", 1), ("y", 0)}
    assert [r.id for r in sort_by_id(df, "id").collect()] == ["9", "10", "100"]
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, count bigint")
    assert [r.k for r in sort_by_count(counts, "k").collect()] == ["c", "a", "b"]


def test_previous_version_across_range_partitions(spark):
    from pyspark.sql import Window

    from tallyspark.operators.versions import with_previous_version

    # One hot key with many versions and a few small keys, split over several range partitions.
    rows = [("hot", t, f"v{t % 7}") for t in range(400)] + [(f"k{i}", t, "x") for i in range(5) for t in range(3)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {(r.k, r.t): (r._prev.t if r._prev else None, r._prev.v if r._prev else None) for r in with_previous_version(df, "k", "t", 6).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {
        (r.k, r.t): (r.pt, r.pv)
        for r in df.select("k", "t", F.lag("t").over(w).alias("pt"), F.lag("v").over(w).alias("pv")).collect()
    }
    assert got == want


def test_previous_version_with_missing_keys_and_orders(spark):
    from tallyspark.operators.versions import with_previous_version

    rows = [(None, 1, "a"), (None, 2, "b"), ("k", None, "c"), ("k", 5, None), ("k", 7, "d")]
    found = with_previous_version(spark.createDataFrame(rows, "k string, t int, v string"), "k", "t", 1).collect()
    assert {(r.k, r.t): r._prev and (r._prev.t, r._prev.v) for r in found} == {
        (None, 1): None, (None, 2): (1, "a"), ("k", None): None, ("k", 5): (None, "c"), ("k", 7): (5, None)
    }


def test_previous_versions_take_one_pass_over_whole_rows(spark):
    from tallyspark.operators.versions import with_previous_version

    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], "k string, t int, v string")
    plan = with_previous_version(df, "k", "t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1 and "SortMergeJoin" not in plan


def test_copies_are_counted_over_batches(spark):
    rows = spark.range(30000).select(
        F.when(F.col("id") >= 100, F.lit("often")).alias("a"), (F.col("id") % 2).alias("b"), F.lit(None).cast("timestamp").alias("c")
    )
    counted = {(r.a, r.b, r.c): r.copies for r in count_copies(rows).collect()}
    assert counted == {(None, 0, None): 50, (None, 1, None): 50, ("often", 0, None): 14950, ("often", 1, None): 14950}


def test_counted_rows_stay_with_those_they_are_dealt_with(spark):
    rows = [("x", 1, "a"), ("x", 1, "a"), ("x", 2, None), (None, 3, "b"), (None, 3, "b"), (None, 4, "c")] + [(f"k{i % 50}", i, "d") for i in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, v string").repartition(5)
    found = count_copies(df, deal_by=["k"]).withColumn("task", F.spark_partition_id()).collect()
    assert Counter({(r.k, r.n, r.v): r.copies for r in found}) == Counter(rows)
    assert len({(r.k, r.task) for r in found}) == 52


def test_an_athletes_entries_are_combined_before_the_last_shuffle(spark, sf0001):
    plan = athlete_register(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(athlete_id#\d+L, name#\d+, noc#\d+, sport#\d+, \d+\)", plan)


@pytest.mark.parametrize("query", [repeated_entries, athlete_register, merge_landed_entries])
def test_entries_are_compared_after_the_shuffle(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange")[-1]
