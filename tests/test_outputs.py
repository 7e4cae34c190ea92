"""The write steps of the jobs: keyed text in order, folders that must not exist, replaced tables, CSV
exports with headers, and a validation report that fails on missing required values."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from fixtures import ENTRY_SCHEMA, write_tables
from pyspark.errors import AnalysisException

from tallyspark.plans import athletes, catalog, entries, loading


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("outputs-tables")))


def _text_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            lines += f.read().splitlines()
    return lines


def test_gold_per_athlete_writes_ordered_keyed_text_once(spark, source, scratch):
    out = os.path.join(scratch, "gold")
    athletes.gold_medals_per_athlete(spark, source, output=out)
    lines = _text_lines(out)
    assert lines[0] == "1,Ada Quill,F\t12"
    assert lines[1] == '2,"Bea ""Bee"" Orr, Jr.",F\t2'
    ids = [int(line.split(",")[0]) for line in lines]
    assert ids == sorted(ids)
    with pytest.raises(AnalysisException):
        athletes.gold_medals_per_athlete(spark, source, output=out)


def test_top_performances_writes_ranked_lines(spark, source, scratch):
    out = os.path.join(scratch, "top")
    athletes.top_performances(spark, source, output=out)
    lines = _text_lines(out)
    assert len(lines) == 10 and lines[0].startswith("1,Ada Quill,F,20,Arcadia,Swimming,2000 Summer,10,0,0,10")
    with pytest.raises(AnalysisException):
        athletes.top_performances(spark, source, output=out)


def test_leaders_written_in_games_then_count_order(spark, source, scratch):
    out = os.path.join(scratch, "leaders")
    athletes.female_participation_leaders(spark, source, output=out)
    assert _text_lines(out)[:3] == ["2000 Summer,Arcadia,ARC,10,Swimming", "2000 Summer,Borealia,BOR,3,Rowing", "2000 Summer,Dorado,DOR,3,Fencing"]


def test_catalog_results_replace_tables_and_export_csv(spark, source, scratch):
    table = os.path.join(scratch, "genres_table")
    export = os.path.join(scratch, "genres_csv")
    catalog.titles_per_genre(spark, source, output=table, export=export)
    catalog.titles_per_genre(spark, source, output=table, export=export)
    assert spark.read.parquet(table).count() == 4
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(export, "part-*.csv"))))
    body = [line for line in text.splitlines() if line != "genre,count"]
    assert text.startswith("genre,count")
    assert body == ["Comedies,2", "Dramas,2", "Docuseries,1", "Thrillers,1"]
    normalized = os.path.join(scratch, "normalized")
    catalog.normalize_catalog(spark, source, output=normalized)
    catalog.normalize_catalog(spark, source, output=normalized)
    assert spark.read.parquet(normalized).count() == 5
    year_table = os.path.join(scratch, "added_1999")
    catalog.titles_added_in_year(spark, source, 1999, output=year_table)
    assert spark.read.parquet(year_table).count() == 2


def test_documents_and_quarantine_are_written(spark, scratch):
    # Made-up documents for the test; the last one is truncated on purpose.
    docs = [(1, "a.json", '{"show_id": "s1", "cast": ["A", "B"], "country": "X"}'), (2, "a.json", '{"show_id": "s2", "cast": ""}'),
            (3, "b.json", '{"show_id": "s3", "cast": ["A"')]
    src = os.path.join(scratch, "src")
    spark.createDataFrame(docs, "doc_id bigint, file_name string, doc string").write.parquet(os.path.join(src, "title_docs.parquet"))
    out = os.path.join(scratch, "docs")
    rows = {r.doc_id: r for r in loading.load_catalog_documents(spark, src, output=out).collect()}
    assert rows[1].cast == ["A", "B"] and rows[1].country == ["X"] and rows[2].cast == [] and rows[2].country is None
    assert [(r.doc_id, r.file_name) for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == [(3, "b.json")]


def test_quality_profile_fails_when_required_values_are_missing(spark, source, scratch):
    ok = {r.column: r for r in entries.entries_quality_profile(spark, source).collect()}
    assert ok["medal"].na == 6 and ok["athlete_id"].nulls == 0 and ok["name"].distinct_values == 9
    bad_src = os.path.join(scratch, "bad")
    row = (99, None, "F", "20", "NA", "NA", "T", "AAA", "2000 Summer", 2000, "Summer", "Town", "Judo", "Judo Open", "NA", dt.datetime(2024, 1, 1))
    spark.createDataFrame([row], ENTRY_SCHEMA).write.parquet(os.path.join(bad_src, "athlete_events.parquet"))
    with pytest.raises(Exception, match="required column holds nulls: name"):
        entries.entries_quality_profile(spark, bad_src).collect()
