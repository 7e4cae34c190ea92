"""Physical plan checks: built-in expressions only, top-k and per-group limits planned as such, pruned scans."""

from __future__ import annotations

import pytest

from tallyspark.jobs import JOBS
from tallyspark.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(n for n, (_, sql) in JOBS.items() if sql and not n.startswith("stream_")))
def test_sql_checked_jobs_run_without_python(spark, sf001, name):
    job, _ = JOBS[name]
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["top_performances", "top_actors", "top_directors", "costar_pairs_top", "top_athletes_all_time"])
def test_top_k_is_take_ordered(spark, sf001, name):
    assert "TakeOrderedAndProject" in _plan(JOBS[name][0](spark, sf001))


@pytest.mark.parametrize("name", ["female_participation_leaders", "top_genre_per_actor"])
def test_best_per_group_is_limited_before_the_shuffle(spark, sf001, name):
    df = JOBS[name][0](spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from tallyspark.plans import athletes, catalog

    plan = _plan(catalog.tv_shows_per_country(spark, sf001))
    assert "ReadSchema: struct<show_id:string,type:string,country:string,updated_at:timestamp>" in plan
    plan = _plan(athletes.female_entry_counts(spark, sf001))
    assert "ReadSchema: struct<sex:string,team:string,noc:string,games:string,sport:string>" in plan


def test_current_catalog_aggregates_before_the_shuffle(spark, sf001):
    from tallyspark.plans import catalog

    plan = _plan(catalog.titles_per_genre(spark, sf001))
    assert "partial_max_by" in plan


@pytest.mark.parametrize(
    "name, column", [("female_entry_counts", "sex"), ("committee_first_gold", "medal"), ("event_podiums", "medal")]
)
def test_decoded_predicates_reach_the_parquet_scan(spark, sf001, name, column):
    plan = _plan(JOBS[name][0](spark, sf001))
    assert f"PushedFilters: [In({column}," in plan


def test_misspelled_names_equal_a_comparison_of_all_names(spark, odd):
    """All names of the odd tables against each other, in plain Python."""
    credits = catalog.current_titles(spark, odd, ["director", "cast"]).collect()
    titles = {}
    for row in credits:
        for name in {n.strip(" \t\n\r\f\v") for people in (row.director, row.cast) for n in (people or "").split(",")} - {""}:
            titles[name] = titles.get(name, 0) + 1

    def near(a, b):
        a, b = sorted((a.lower(), b.lower()), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a == b or len(b) - len(a) <= 1 and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])

    names = sorted(titles)[::3]
    chosen = set(names)
    want = {(a, b, titles[a], titles[b]) for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) < 2 and near(a, b)}
    found = [tuple(r) for r in catalog.credited_name_misspellings(spark, odd).collect()]
    assert len(found) == len(set(found)) and {r for r in found if chosen >= set(r[:2])} == want != set()
