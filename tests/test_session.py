"""Session helpers: the shared checkpoint folder, per-job working folders and lineage cuts."""

from __future__ import annotations

from tallyspark.session import checkpoint_root, cut_lineage, work_path


def test_work_paths_live_under_the_checkpoint_root_and_are_fresh(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_cut_lineage_returns_the_same_rows_with_a_short_plan(spark):
    df = spark.range(100).withColumnRenamed("id", "x")
    for _ in range(5):
        df = df.withColumn("x", df.x + 1)
    cut = cut_lineage(df)
    assert sorted(r.x for r in cut.collect()) == list(range(5, 105))
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
