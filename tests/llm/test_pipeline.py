"""The whole pipeline on documents made up for the test, each of which one stage treats in a known way."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from tallyspark.llm.pieces import PieceMemo, kept_memo


def made_up_documents():
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice("aeiou") + "".join(rng.choice("bdklmnrst") for _ in range(4)) for _ in range(60))
    docs = {i: text() for i in range(100)}
    docs |= {200: "far too short", 201: "the same eight words come again and again " * 9, 202: None, 203: ""}
    docs |= {300: docs[5], 301: docs[5], 302: docs[6] + " more"}
    docs[400] = text() + " password = madeUpValue1234 " + text()
    return [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in docs.items()]


def test_each_stage_drops_what_it_should(spark, scratch):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, seen, dropped = spark.read.parquet(f"{scratch}/documents.parquet"), None, {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage-{n}")
        docs = spark.read.parquet(f"{scratch}/stage-{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            texts = {r.doc_id: r.text for r in docs.collect()}
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        dropped[name], seen = (seen or {r[0] for r in rows}) - ids, ids

    assert dropped["quality rules"] == {200, 201, 202, 203}
    assert dropped["near copies"] == {300, 301, 302}
    assert dropped["secret scans"] == dropped["byte pair encoding"] == set()
    assert len(dropped["source mix"]) < 10  # what is over the target of a source
    if 400 in texts:
        assert "madeUpValue1234" not in texts[400] and " [secret] " in texts[400]
    for row in docs.collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_remembered_pieces_stay_within_their_memory():
    memo = PieceMemo(len, [("known", 5)], limit=100_000)
    for i in range(5000):
        assert memo[f"piece {i}"] == len(f"piece {i}")
        assert memo["x" * 5000] == 5000
    assert len(memo) < 1000 and "known" in memo and "x" * 5000 not in memo


def test_one_memo_is_kept_at_a_time():
    made = []
    first = kept_memo(lambda n: made.append(n) or PieceMemo(len))
    assert first(1) is first(1) and made == [1]
    first(2), first(1)
    assert made == [1, 2, 1]
