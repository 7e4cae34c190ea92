"""The chains and catalog questions on small invented tables with hand-checked answers."""

from __future__ import annotations

import pytest
from fixtures import write_tables

from tallyspark.plans import athletes, catalog


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture-tables")))


def test_gold_per_athlete_counts_every_gold_row(spark, source):
    got = {r.athlete_id: r.gold for r in athletes.gold_medals_per_athlete(spark, source).collect()}
    assert got == {1: 12, 2: 2, 3: 1, 4: 0, 5: 2, 6: 0, 7: 0, 8: 0, 10: 0}


def test_gold_per_athlete_and_age(spark, source):
    rows = athletes.gold_medals_per_athlete_age(spark, source).collect()
    assert len(rows) == 10
    assert sorted(r.gold for r in rows if r.athlete_id == 1) == [2, 10]
    latest = {r.athlete_id: (r.age, r.gold) for r in athletes.athlete_latest_age_gold(spark, source).collect()}
    assert latest[1] == (24, 2)
    assert latest[3] == (None, 1)


def test_top_performances_ranks_and_cut(spark, source):
    rows = athletes.top_performances(spark, source).orderBy("rank", "name", "games").collect()
    got = [(r.rank, r.name, r.games, r.gold, r.total) for r in rows]
    assert got == [
        (1, "Ada Quill", "2000 Summer", 10, 10),
        (2, 'Bea "Bee" Orr, Jr.', "2000 Summer", 2, 3),
        (2, "Eve Lark", "2000 Summer", 2, 3),
        (3, "Ada Quill", "2004 Summer", 2, 2),
        (4, "Cy Vale", "2004 Summer", 1, 1),
        (5, "Cy Vale", "2000 Summer", 0, 1),
        (5, "Ida Pike", "2000 Summer", 0, 1),
        (6, "Dee Moss", "2000 Summer", 0, 0),
        (6, "Fay Nook", "2000 Summer", 0, 0),
        (6, "Gil Roe", "2000 Summer", 0, 0),
    ]


def test_tallies_without_games_merge_games(spark, source):
    rows = athletes.medal_tallies_without_games(spark, source).collect()
    assert len(rows) == 10
    cy = [r for r in rows if r.athlete_id == 3][0]
    assert (cy.games, cy.gold, cy.total) == ("2004 Summer", 1, 2)


def test_female_participation_leaders(spark, source):
    got = {(r.games, r.team): (r.participations, r.sport) for r in athletes.female_participation_leaders(spark, source).collect()}
    assert got == {
        ("2000 Summer", "Arcadia"): (10, "Swimming"),
        ("2000 Summer", "Borealia"): (3, "Rowing"),
        ("2000 Summer", "Dorado"): (3, "Fencing"),
        ("2000 Summer", "Elysia"): (2, "Diving"),
        ("2004 Summer", "Arcadia"): (2, "Swimming"),
        ("2004 Summer", "Dorado"): (1, "Fencing"),
    }


def test_running_leaders_drop_low_later_rows(spark, source):
    got = {(r.games, r.team) for r in athletes.female_participation_running_leaders(spark, source).collect()}
    assert got == {
        ("2000 Summer", "Arcadia"),
        ("2000 Summer", "Borealia"),
        ("2000 Summer", "Dorado"),
        ("2000 Summer", "Elysia"),
        ("2004 Summer", "Arcadia"),
    }


def test_catalog_questions(spark, source):
    added = {(r.show_id, r.type, r.title) for r in catalog.titles_added_in_year(spark, source, 1999).collect()}
    assert added == {("1", "TV Show", "Alpha"), ("2", "Movie", "Beta: Two")}
    assert {(r.country, r["count"]) for r in catalog.tv_shows_per_country(spark, source).collect()} == {("Arcadia", 2), ("Borealia", 1)}
    assert {(r.genre, r["count"]) for r in catalog.titles_per_genre(spark, source).collect()} == {
        ("Comedies", 2), ("Dramas", 2), ("Docuseries", 1), ("Thrillers", 1),
    }
    top = [(r.actor, r["count"]) for r in catalog.top_actors(spark, source).collect()]
    assert top == [("Ann Oak", 2), ("Bo Elm", 2), ("Cal Fir", 1)]
    best = {(r.actor, r.genre, r["count"]) for r in catalog.top_genre_per_actor(spark, source).collect()}
    assert best == {("Ann Oak", "Dramas", 2), ("Bo Elm", "Comedies", 2), ("Cal Fir", "Comedies", 1)}


def test_keyword_search_is_whole_word_and_case_blind(spark, source):
    got = {(r.show_id, r.in_title, r.in_description) for r in catalog.title_keyword_search(spark, source).collect()}
    assert got == {("1", False, True)}


def test_change_log_names_changed_fields(spark, source):
    rows = catalog.title_change_log(spark, source).collect()
    assert len(rows) == 1
    assert rows[0].show_id == "2"
    assert rows[0].changed == ["cast", "country", "date_added", "description", "duration", "listed_in", "title"]
