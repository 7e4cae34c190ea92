"""The command line lists the jobs and runs one over a source folder."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.errors import AnalysisException

from tallyspark.__main__ import _streams, main


def test_list_names_every_job(capsys):
    from tallyspark.jobs import JOBS

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_prints_or_writes(spark, sf0001, scratch, capsys):
    assert main(["run", "medal_table_all_time", "--source", sf0001, "--show", "2"]) == 0
    assert "rank" in capsys.readouterr().out
    out = os.path.join(scratch, "table")
    assert main(["run", "titles_per_genre", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", "--source", sf0001]) == 2


def test_results_are_written_in_the_format_asked_for(spark, sf0001, scratch):
    run = lambda *more: main(["run", "gold_medals_per_athlete", "--source", sf0001, "--output", *more])
    text, csv = os.path.join(scratch, "text"), os.path.join(scratch, "csv")
    assert run(text, "--format", "text", "--keys", "athlete_id,name,sex") == run(csv, "--format", "csv") == run(csv, "--format", "csv") == 0
    line = spark.read.text(text).first().value
    key, gold = line.split("\t")
    assert key.split(",")[0].isdigit() and gold.isdigit()
    assert spark.read.option("header", True).csv(csv).count() == spark.read.text(text).count()
    with pytest.raises(AnalysisException):  # a stored stage is not replaced
        run(text, "--format", "text")


def test_every_stream_takes_the_options_of_the_command_line():
    for job in _streams().values():
        names = inspect.signature(job).parameters
        assert {"available_now", "processing_time"} <= names.keys() or any(p.kind is p.VAR_KEYWORD for p in names.values())
