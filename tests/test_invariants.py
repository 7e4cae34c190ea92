"""Laws that hold between jobs and their inputs, and results that do not depend on partitioning."""

from __future__ import annotations

from conftest import duckdb_rows, normalise_rows
from pyspark.sql import functions as F

from tallyspark.plans import athletes, catalog, loading, medals
from tallyspark.plans.sqlparts import CURRENT_TITLES, MEDAL, SEX, split_list_sql


def _scalar(source, sql):
    return duckdb_rows(source, sql)[1][0][0]


def test_gold_counts_add_up(spark, odd):
    gold_rows = _scalar(odd, f"SELECT count(*) FROM athlete_events WHERE {MEDAL} = 'Gold'")
    per_athlete = athletes.gold_medals_per_athlete(spark, odd)
    assert per_athlete.agg(F.sum("gold")).first()[0] == gold_rows
    assert per_athlete.select("athlete_id").distinct().count() == _scalar(odd, "SELECT count(DISTINCT athlete_id) FROM athlete_events")
    by_age = athletes.gold_medals_per_athlete_age(spark, odd).groupBy("athlete_id", "name", "sex").agg(F.sum("gold").alias("gold"))
    assert normalise_rows(by_age.collect()) == normalise_rows(per_athlete.collect())


def test_female_counts_cover_every_female_row_and_games(spark, odd):
    female_rows = _scalar(odd, f"SELECT count(*) FROM athlete_events WHERE {SEX} = 'F'")
    assert athletes.female_entry_counts(spark, odd).agg(F.sum("participations")).first()[0] == female_rows
    games = {r[0] for r in duckdb_rows(odd, f"SELECT DISTINCT games FROM athlete_events WHERE {SEX} = 'F'")[1]}
    assert {r.games for r in athletes.female_participation_leaders(spark, odd).select("games").distinct().collect()} == games


def test_tallies_without_games_keep_every_medal(spark, odd):
    sums = athletes.medal_tallies_without_games(spark, odd).agg(F.sum("gold"), F.sum("silver"), F.sum("bronze")).first()
    for kind, value in zip(("Gold", "Silver", "Bronze"), sums):
        assert value == _scalar(odd, f"SELECT count(*) FROM athlete_events WHERE {MEDAL} = '{kind}'")


def test_genre_counts_sum_to_elements(spark, odd):
    elements = _scalar(odd, f"SELECT sum(len({split_list_sql('listed_in')})) FROM {CURRENT_TITLES}")
    assert catalog.titles_per_genre(spark, odd).agg(F.sum("count")).first()[0] == elements


def test_loaded_plus_quarantined_plus_headers_equal_lines(spark, odd):
    loaded = loading.load_athlete_event_files(spark, odd).count()
    rejected = loading.entry_files_quarantine(spark, odd).count()
    files, lines = duckdb_rows(odd, "SELECT count(DISTINCT file_name), count(*) FROM entry_files")[1][0]
    assert loaded + rejected + files == lines


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    jobs = [athletes.top_performances, athletes.female_participation_running_leaders, medals.medal_table_per_games, catalog.top_genre_per_actor]
    before = [normalise_rows(j(spark, sf001).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = [normalise_rows(j(spark, sf001).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_upserting_the_same_versions_twice_changes_nothing(spark, sf001, scratch):
    table = f"{scratch}/titles"
    first = normalise_rows(loading.upsert_titles(spark, sf001, table).collect())
    second = normalise_rows(loading.upsert_titles(spark, sf001, table).collect())
    assert first == second


def test_questions_over_a_materialized_current_catalog_are_unchanged(spark, sf001, scratch):
    folder = catalog.materialize_current_catalog(spark, sf001, f"{scratch}/current")
    for job in (catalog.titles_per_genre, catalog.top_genre_per_actor, catalog.release_to_added_lag):
        assert normalise_rows(job(spark, folder).collect()) == normalise_rows(job(spark, sf001).collect())
