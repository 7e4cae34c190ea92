"""Debuts and medal forecasts: what they promise beyond their SQL."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.medals import is_medal
from tallyspark.plans.careers import athlete_debuts, medal_forecast
from tallyspark.sources.tables import read_table


def _stored(df, scratch, name="changed"):
    df.write.parquet(os.path.join(scratch, name, "athlete_events.parquet"))
    return os.path.join(scratch, name)


def test_debuts_ignore_repeated_rows(spark, odd, scratch):
    rows = read_table(spark, odd, "athlete_events")
    doubled = _stored(rows.union(rows), scratch)
    assert sorted(athlete_debuts(spark, doubled).collect()) == sorted(athlete_debuts(spark, odd).collect())


def test_later_medals_change_no_forecast(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "athlete_events")
    changed = _stored(rows.withColumn("medal", F.when(F.col("year") >= 2016, "Gold").otherwise(F.col("medal"))), scratch)
    upto = lambda source: sorted(map(tuple, medal_forecast(spark, source).filter("games < '2017'").collect()))
    assert upto(changed) == upto(sf0001) != []


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_the_forecast_is_no_worse_than_the_last_result(spark, name):
    source = os.path.join(os.environ["TEST_DATA_DIR"], name)
    counts = read_table(spark, source, "athlete_events").groupBy("season", "year", "noc").agg(F.count_if(is_medal("medal")).alias("n")).collect()
    won, years = {(r.season, r.year, r.noc): r.n for r in counts}, defaultdict(set)
    for r in counts:
        years[r.season].add(r.year)
    error = naive = 0
    for r in medal_forecast(spark, source).collect():
        year, season = r.games.split()
        last = max((y for y in years[season] if y < int(year)), default=None)
        actual = won[season, int(year), r.noc]
        assert r.forecast >= 0
        error += abs(r.forecast - actual)
        naive += abs(won.get((season, last, r.noc), 0) - actual)
    assert 0 < error <= naive
