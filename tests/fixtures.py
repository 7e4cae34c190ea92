"""Small invented tables in the shape of the entry table and the titles table.

All names, teams and titles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

ENTRY_SCHEMA = (
    "athlete_id bigint, name string, sex string, age string, height string, weight string, team string, noc string, "
    "games string, year int, season string, city string, sport string, event string, medal string, loaded_at timestamp"
)

# athlete_id, name, sex, age, team, noc, games, sport, medal, copies
ENTRY_ROWS = [
    (1, "Ada Quill", "F", "20", "Arcadia", "ARC", "2000 Summer", "Swimming", "Gold", 10),
    (1, "Ada Quill", "F", "24", "Arcadia", "ARC", "2004 Summer", "Swimming", "Gold", 2),
    (2, 'Bea "Bee" Orr, Jr.', "F", "22", "Borealia", "BOR", "2000 Summer", "Rowing", "Gold", 2),
    (2, 'Bea "Bee" Orr, Jr.', "F", "22", "Borealia", "BOR", "2000 Summer", "Rowing", "Silver", 1),
    (3, "Cy Vale", "M", "NA", "Cascadia", "CAS", "2000 Summer", "Judo", "Bronze", 1),
    (3, "Cy Vale", "M", "NA", "Cascadia", "CAS", "2004 Summer", "Judo", "Gold", 1),
    (4, "Dee Moss", "F", "30", "Arcadia", "ARC", "2000 Summer", "Archery", "NA", 1),
    (5, "Eve Lark", "F", "19", "Dorado", "DOR", "2000 Summer", "Fencing", "Gold", 2),
    (5, "Eve Lark", "F", "19", "Dorado", "DOR", "2000 Summer", "Fencing", "Bronze", 1),
    (6, "Fay Nook", "F", "25", "Elysia", "ELY", "2000 Summer", "Diving", "NA", 2),
    (7, "Gil Roe", "F", "27", "Elysia", "ELY", "2000 Summer", "Tennis", "NA", 2),
    (8, "Hope Tarn", "F", "23", "Dorado", "DOR", "2004 Summer", "Fencing", "NA", 1),
    (10, "Ida Pike", "F", "21", "Arcadia-1", "ARC", "2000 Summer", "Tennis", "Silver", 1),
]


def entry_rows():
    out = []
    n = 0
    for athlete_id, name, sex, age, team, noc, games, sport, medal, copies in ENTRY_ROWS:
        year, season = games.split()
        for _ in range(copies):
            n += 1
            loaded = dt.datetime(int(year), 10, 1, 12, 0, 0)
            out.append(
                (athlete_id, name, sex, age, "170", "60", team, noc, games, int(year), season, "Host City", sport,
                 f"{sport} Women's Open", medal, loaded)
            )
    return out


TITLE_SCHEMA = (
    "show_id string, type string, title string, director string, cast string, country string, date_added string, "
    "release_year int, rating string, duration string, listed_in string, description string, updated_at timestamp"
)


def title_rows():
    t0 = dt.datetime(2024, 1, 1)
    t1 = dt.datetime(2024, 2, 1)
    return [
        ("1", "TV Show", "Alpha", "", "Ann Oak, Bo Elm", "Arcadia, Borealia", "March 4, 1999", 1998, "TV-14", "1 Season",
         "Dramas, Comedies", "a harbor story", t0),
        ("2", "Movie", "Beta: Two (recut)", "", "", "", "July 9, 1999", 1998, "R", "90 min", "", "old cut", t0),
        ("2", "Movie", "Beta: Two", "", "Ann Oak", "Arcadia", " July 9, 1999", 1998, "R", "95 min", "Dramas", "new cut", t1),
        ("3", "TV Show", "Gamma", "", "", "", "", 1998, "TV-G", "2 Seasons", "Docuseries", "facts", t0),
        ("4", "TV Show", "Delta", "", "Bo Elm, Cal Fir", "Arcadia", "May 1, 2000", 1998, "TV-MA", "3 Seasons",
         "Comedies, Thrillers", "Harbors", t0),
    ]


def write_tables(spark, folder: str) -> str:
    spark.createDataFrame(entry_rows(), ENTRY_SCHEMA).write.parquet(f"{folder}/athlete_events.parquet")
    spark.createDataFrame(title_rows(), TITLE_SCHEMA).write.parquet(f"{folder}/titles.parquet")
    return folder
