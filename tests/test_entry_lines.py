"""Splitting landed CSV lines: expected fields are written by hand, all lines are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.sources.entry_files import csv_fields, line_text, reject_reason

LONG = "x" * 100_000


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('1,"Ann ""Bee"" Cole",F', ["1", 'Ann "Bee" Cole', "F"]),
        (",b,c", ["", "b", "c"]),
        ('"A"b,c', ['"A"b', "c"]),
        (f'1,"{LONG},",F', ["1", f"{LONG},", "F"]),
        ("a,,", ["a", "", ""]),
    ],
)
def test_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0] == fields


def test_one_carriage_return_is_removed(spark):
    assert spark.createDataFrame([("a\r\r",)], "line string").select(line_text(F.col("line"))).first()[0] == "a\r"


@pytest.mark.parametrize(("fields", "reason"), [(15, "bad_id"), (16, "field_count")])
def test_lines_with_an_empty_first_field(spark, fields, reason):
    df = spark.createDataFrame([("," * (fields - 1),)], "line string")
    assert df.select(reject_reason(F.col("line"), csv_fields(F.col("line")))).first()[0] == reason
