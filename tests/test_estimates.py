"""Approximate jobs stay within their stated error bounds of the exact answers computed by DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import duckdb_rows, normalise_rows

from tallyspark.plans import estimates
from tallyspark.plans.sqlparts import CURRENT_TITLES, split_list_sql


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_distinct_athletes_per_games_within_bounds(spark, source):
    _, exact = duckdb_rows(source, "SELECT games, count(DISTINCT athlete_id) FROM athlete_events GROUP BY games")
    exact = dict(exact)
    got = {r.games: r.athletes_estimate for r in estimates.approx_distinct_athletes_per_games(spark, source).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[g] - exact[g]) / exact[g] for g in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_distinct_cast_per_country_within_bounds(spark, source):
    sql = f"""
    WITH t AS (SELECT {split_list_sql('country')} AS co, {split_list_sql('"cast"')} AS ca FROM {CURRENT_TITLES}),
    p AS (SELECT unnest(co) AS country, ca FROM t)
    SELECT country, count(DISTINCT a)
    FROM (SELECT country, unnest(CASE WHEN len(ca) > 0 THEN ca ELSE [NULL] END) AS a FROM p) GROUP BY country
    """
    _, exact = duckdb_rows(source, sql)
    exact = dict(exact)
    got = {r.country: r.cast_estimate for r in estimates.approx_distinct_cast_per_country(spark, source).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= (2 if n < 20 else 0.10 * n), (country, n, got[country])


def test_age_quantiles_rank_error(spark, source):
    _, rows = duckdb_rows(
        source,
        "SELECT sport, TRY_CAST(age AS INTEGER) FROM athlete_events WHERE regexp_full_match(age, '[0-9]+')",
    )
    per_sport = {}
    for sport, age in rows:
        per_sport.setdefault(sport, []).append(age)
    got = {r.sport: r for r in estimates.approx_age_quantiles_per_sport(spark, source).collect()}
    assert set(got) == set(per_sport)
    for sport, ages in per_sport.items():
        n = len(ages)
        assert got[sport].n == n
        for q, a in ((0.5, got[sport].median), (0.9, got[sport].p90)):
            assert a in ages
            lo = sum(1 for x in ages if x < a) + 1
            hi = sum(1 for x in ages if x <= a)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (sport, q, a, lo, hi, n)


def test_top_actors_heavy_hitter_guarantees(spark, source):
    cast_list = split_list_sql('"cast"')
    sql = f"SELECT unnest({cast_list}) AS actor FROM {CURRENT_TITLES}"
    _, rows = duckdb_rows(source, sql)
    exact = Counter(r[0] for r in rows)
    m = sum(exact.values())
    e = 0.001
    got = {r.actor: r.count_estimate for r in estimates.approx_top_actors(spark, source, e).collect()}
    for actor, c in exact.items():
        if c >= 2 * e * m:
            assert actor in got
        if c < e * m:
            assert actor not in got
    for actor, est in got.items():
        assert abs(est - exact[actor]) <= e * m


def test_sample_is_reproducible_stratified_sub_multiset(spark, source):
    first = estimates.sample_entries_per_sport(spark, source).collect()
    second = estimates.sample_entries_per_sport(spark, source).collect()
    assert normalise_rows(first) == normalise_rows(second)
    cols, all_rows = duckdb_rows(source, "SELECT * FROM athlete_events")
    population = normalise_rows(all_rows)
    sample = normalise_rows(first)
    sport_at = cols.index("sport")
    per_sport = Counter(r[sport_at] for r in all_rows)
    drawn = Counter(r[sport_at] for r in first)
    for row, k in sample.items():
        assert population[row] >= k
    for sport, n in per_sport.items():
        assert 0.5 * 0.01 * n - 10 <= drawn[sport] <= 1.5 * 0.01 * n + 10
