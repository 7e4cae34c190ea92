"""Readers and writers: landed lines, documents, keyed text, sinks and the keyed snapshot table."""

from __future__ import annotations

import os
import re

import pytest
from fixtures import write_tables
from pyspark.errors import AnalysisException

from tallyspark.plans import loading
from pyspark.sql import functions as F

from tallyspark.plans.loading import link_archive_athletes, load_catalog_files, merge_landed_entries
from tallyspark.sources.catalog_docs import read_catalog
from tallyspark.sources.entry_files import parse_entry_lines, quarantined_lines, read_participations, typed_entries
from tallyspark.sources.keyed_table import merge_into, read_snapshot, snapshots
from tallyspark.sources.keyed_text import read_keyed_text, write_keyed_text
from tallyspark.sources.sinks import export_csv


def _lines(spark, texts, name="f.csv"):
    rows = [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"
# Made-up entry lines for the test, one per case.
GOOD = '7,"Lee ""Ace"" Fox, Jr.",F,21,170,NA,Team,AAA,2000 Summer,2000,Summer,Town,Judo,Judo Open,"Gold"'


def test_entry_lines_parse_validate_and_type(spark):
    texts = [HEADER, GOOD, GOOD + "\r", "", "#junk", GOOD.rsplit(",", 1)[0], GOOD.rsplit(",", 1)[0] + ",", GOOD + ",x",
             "x" + GOOD[1:], " 8,NA,F,NA,NA,NA,T,AAA,2000 Summer,2000,Summer,Town,Judo,Judo Open,NA"]
    parsed = parse_entry_lines(_lines(spark, texts))
    typed = {r.line_no: r for r in typed_entries(parsed).collect()}
    reasons = {r.line_no: r.reason for r in quarantined_lines(parsed).collect()}
    assert sorted(typed) == [2, 3]
    assert typed[2].name == 'Lee "Ace" Fox, Jr.' and typed[2].medal == "Gold" and typed[2].weight is None
    assert typed[3].medal == "Gold"
    assert reasons == {4: "blank", 5: "field_count", 6: "field_count", 7: "missing_medal", 8: "field_count", 9: "bad_id", 10: "bad_id"}
    assert len(typed) + len(reasons) + 1 == len(texts)


def test_read_participations_from_csv_files(spark, scratch):
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("\n".join([HEADER, GOOD, "#junk"]) + "\n")
    rows = read_participations(spark, folder).collect()
    assert [(r.line_no, r.athlete_id, r.name) for r in rows] == [(2, 7, 'Lee "Ace" Fox, Jr.')]


def test_keyed_text_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    # Made-up names for the test.
    rows = [(1, ' Lead Space', "F", None, 3), (2, 'Bea "Bee" Orr, Jr.', "M", 22, 0), (3, "NA", "F", 30, 1)]
    df = spark.createDataFrame(rows, "athlete_id bigint, name string, sex string, age int, gold bigint")
    path = os.path.join(scratch, "keyed")
    write_keyed_text(df.orderBy("athlete_id"), path, ["athlete_id", "name", "sex", "age"], ["gold"])
    back = read_keyed_text(spark, path, loading.KEYED_GOLD_KEY, loading.KEYED_GOLD_VALUE)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert "1, Lead Space,F,NA\t3" in lines
    with pytest.raises(AnalysisException):
        write_keyed_text(df, path, ["athlete_id"], ["gold"])


def test_keyed_text_key_with_tab_and_trailing_comma(spark, scratch):
    path = os.path.join(scratch, "layouts")
    spark.createDataFrame([("5,Ann,F,\t2",), ("6\tName,F,20,\t0",)], "value string").write.text(path)
    back = read_keyed_text(spark, path, [("id", "string"), ("name", "string"), ("sex", "string"), ("age", "int")], [("gold", "bigint")])
    assert sorted((r.id, r.gold) for r in back.collect()) == [("5", 2), ("6\tName", 0)]


def test_read_keyed_result_files_equals_source(spark, scratch):
    source = write_tables(spark, os.path.join(scratch, "tables"))
    back = loading.read_keyed_result_files(spark, source, os.path.join(scratch, "out"))
    from tallyspark.plans.athletes import gold_medals_per_athlete_age

    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, gold_medals_per_athlete_age(spark, source).collect()), key=str)


def test_export_then_load_documents_round_trip(spark, scratch):
    source = write_tables(spark, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "docs")
    exported = {r.show_id: r for r in loading.export_catalog_documents(spark, source, out).collect()}
    assert exported["1"].cast == '["Ann Oak","Bo Elm"]' and exported["2"].cast == "Ann Oak" and exported["3"].cast == ""
    back = {r.show_id: r for r in read_catalog(spark, out).collect()}
    assert back["1"].cast == ["Ann Oak", "Bo Elm"] and back["2"].cast == ["Ann Oak"] and back["3"].cast == []
    assert back["2"].date_added == ["July 9", "1999"]
    again = loading.export_catalog_documents(spark, source, out)
    assert again.count() == 4


def test_csv_export_has_header_and_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" lead", 2), ("b,c", 1)], "genre string, count bigint")
    path = os.path.join(scratch, "csv")
    export_csv(df, path, ["count"])
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "genre,count" in text and " lead,2" in text and '"b,c",1' in text


def test_keyed_snapshot_merge_is_idempotent_and_order_free(spark, scratch):
    path = os.path.join(scratch, "table")
    new = spark.createDataFrame([("s1", 2, "new")], "k string, t int, v string")
    old = spark.createDataFrame([("s1", 1, "old"), ("s2", 1, "x")], "k string, t int, v string")
    merge_into(spark, new, path, "k", "t", snapshot=0)
    merge_into(spark, old, path, "k", "t", snapshot=1)
    merge_into(spark, old, path, "k", "t", snapshot=1)
    assert snapshots(spark, path) == [0, 1]
    assert {(r.k, r.v) for r in read_snapshot(spark, path).collect()} == {("s1", "new"), ("s2", "x")}


def test_read_catalog_pretty_printed_files(spark, scratch):
    folder = os.path.join(scratch, "pretty")
    os.makedirs(folder)
    # Made-up documents for the test, one pretty-printed document per file.
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{\n    "show_id": "s1",\n    "cast": [\n        "A",\n        "B"\n    ],\n    "listed_in": "Dramas"\n}\n')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{\n    "show_id": "s2",\n    "cast": ""\n')
    rows = read_catalog(spark, folder, multi_line=True).collect()
    assert [(r.show_id, r.cast, r.listed_in) for r in rows] == [("s1", ["A", "B"], ["Dramas"])]


def test_read_lines_numbers_lines_per_file(spark, scratch):
    from tallyspark.sources.entry_files import read_lines

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("h\nx\n\ny")
    got = sorted((r.line_no, r.line) for r in read_lines(spark, folder).collect())
    assert got == [(1, "h"), (2, "x"), (3, ""), (4, "y")]


def test_interrupted_snapshot_is_ignored(spark, scratch):
    path = os.path.join(scratch, "table")
    merge_into(spark, spark.createDataFrame([("s1", 1, "a")], "k string, t int, v string"), path, "k", "t", snapshot=0)
    # A later snapshot folder whose write never finished (no _SUCCESS marker).
    spark.createDataFrame([("s1", 9, "broken")], "k string, t int, v string").write.parquet(os.path.join(path, "snapshot=1"))
    os.remove(os.path.join(path, "snapshot=1", "_SUCCESS"))
    assert snapshots(spark, path) == [0]
    assert [r.v for r in read_snapshot(spark, path).collect()] == ["a"]


def test_empty_batches_write_no_snapshot(spark, scratch):
    path = os.path.join(scratch, "table")
    schema = "k string, t int, v string"
    assert merge_into(spark, spark.createDataFrame([], schema), path, "k", "t", snapshot=0) == -1
    merge_into(spark, spark.createDataFrame([("s1", 1, "a")], schema), path, "k", "t", snapshot=1)
    assert merge_into(spark, spark.createDataFrame([], schema), path, "k", "t", snapshot=2) == 1
    assert snapshots(spark, path) == [1]


def test_a_small_merge_leaves_other_buckets_alone(spark, scratch):
    path, schema = os.path.join(scratch, "keyed"), "k int, t int, v string"
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    merge_into(spark, spark.createDataFrame([(k, 0, "old") for k in range(200)], schema), path, "k", "t", buckets=8)
    first = files()
    assert len(first) == 8
    merge_into(spark, spark.createDataFrame([(7, 1, "new")], schema), path, "k", "t")
    second = files() - first
    assert len(second) == 1 and first < files()
    rows = {r.k: r.v for r in read_snapshot(spark, path).collect()}
    assert rows == {k: "new" if k == 7 else "old" for k in range(200)}
    # The last versions stay for their readers; older ones go.
    still_read = read_snapshot(spark, path)
    for n in (2, 3):
        merge_into(spark, spark.createDataFrame([(7, n, f"new {n}")], schema), path, "k", "t")
    assert still_read.filter("k = 7").first().v == "new"
    assert len(files() & first) == 7 and second < files()
    assert {r.v for r in read_snapshot(spark, path, before=3).filter("k = 7").collect()} == {"new 2"}


def test_json_files_with_one_document_or_many(spark, scratch):
    folder, out = os.path.join(scratch, "exports"), os.path.join(scratch, "out")
    os.makedirs(folder)
    files = {
        "many.json": '[\n {"show_id": "s1", "cast": ["A", "B"]},\n 7,\n {"show_id": "s1", "cast": "[A]", "title": "Again"}\n]\n',
        "one.json": '{\n  "show_id": "s2",\n  "cast": ""\n}\n',
        "none.json": "[]",
        "cut.json": '[{"show_id": "s3"}, {"show_id":',
        "text.json": '"not a document"',
        "empty.json": "",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = load_catalog_files(spark, folder, out).collect()
    seen = sorted((os.path.basename(r.file_name), r.position, r.show_id, r.cast, r.title) for r in rows)
    assert seen == [("many.json", 1, "s1", ["A", "B"], None), ("many.json", 3, "s1", ["[A]"], "Again"), ("one.json", 1, "s2", [], None)]
    unreadable = {os.path.basename(r.file_name) for r in spark.read.parquet(f"{out}/unreadable").collect()}
    assert unreadable - {"empty.json"} == {"cut.json", "text.json"}
    assert read_catalog(spark, folder, multi_line=True).count() == 3


def test_merging_landed_entries_again_adds_nothing(spark, sf0001, scratch):
    first = merge_landed_entries(spark, sf0001, os.path.join(scratch, "first"))
    again = os.path.join(scratch, "again")
    first.withColumn("loaded_at", F.lit(None).cast("timestamp")).write.parquet(f"{again}/athlete_events.parquet")
    spark.read.parquet(f"{sf0001}/entry_files.parquet").write.parquet(f"{again}/entry_files.parquet")
    assert merge_landed_entries(spark, again).count() == first.count() == first.distinct().count()
    assert spark.read.parquet(os.path.join(scratch, "first", "quarantine")).columns == ["file_name", "line_no", "reason", "line"]


def test_archive_athletes_are_linked_by_distinct_meetings(spark):
    entered = lambda *rows: spark.createDataFrame([(i, name, games, event, "GRE") for i, name, games, event in rows], "athlete_id bigint, name string, games string, event string, noc string")
    table = entered(
        (1, "Ann  Lee", "G1", "run"), (1, "Ann Lee", "G1", "run"), (1, "Ann Lee", "G1", "run"), (2, "Lee, Ann", "G1", "run"), (2, "Lee Ann", "G2", "run"),
        (3, None, "G1", "run"), (4, " ", "G3", "run"), (5, "Bo Bo", "G3", "run"), (6, "AnnLee", "G2", "run"),
    )
    archive = entered((11, "LEE ANN", "G1", "run"), (11, "LEE ANN", "G2", "run"), (12, "ann lee", "G1", "run"), (13, None, "G1", "run"), (14, ",", "G3", "run"), (15, "Bo", "G3", "run"))
    links = link_archive_athletes(archive, table)
    assert {(r.archive_id, r.athlete_id) for r in links.collect()} == {(11, 2), (12, 1), (14, 4)}
    dealt = re.findall(r"hashpartitioning\((.*?)\)", links._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("words" in keys and "athlete_id" in keys for keys in dealt)  # the table is shuffled for the join alone
