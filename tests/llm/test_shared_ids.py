"""Different documents under one id, with made-up texts."""

from __future__ import annotations

from corpus_pipeline import keep_good_texts, keep_one_of_near_copies


def test_different_texts_under_one_id_are_judged_apart(spark, scratch):
    first, second = (" ".join(f"{name}{i}" for i in range(30)) for name in ("first", "second"))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, first, "en"), (1, second, "en"), (1, first, "en"), (1, "short", "en")], "doc_id long, text string, lang string")
    good = keep_good_texts(spark, docs, str(scratch))
    assert sorted(map(tuple, good.collect())) == [(1, first, "en"), (1, first, "en"), (1, second, "en")]
    assert sorted(map(tuple, keep_one_of_near_copies(spark, good, "").collect())) == [(1, first, "en"), (1, second, "en")]
