"""The entry-table chains: gold medals per athlete, best single-Games hauls, and female participation leaders.

Each chain is one lazy plan. Counting happens in a partial and a final aggregate around a single shuffle,
the way a combiner and reducer would, and orderings are total so that every first, last and top-k is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.medals import MEDALS, medal_counts, medal_flag, medal_of, raw_value_is
from tallyspark.functions.text import digits_to_int, unquote
from tallyspark.operators.aggregates import argmax_by, keep_last
from tallyspark.operators.ranking import ranked_top_k, running_leaders, top_n_per_group
from tallyspark.plans.sqlparts import AGE, MEDAL, SEX, medal_counts_sql
from tallyspark.sources.keyed_text import write_keyed_text
from tallyspark.sources.tables import ENTRY_TABLE, read_table


def entries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, ENTRY_TABLE)


# --- gold medals per athlete ---------------------------------------------------------------------------

GOLD_MEDALS_PER_ATHLETE_SQL = f"""
SELECT athlete_id, name, {SEX} AS sex,
       CAST(count(CASE WHEN {MEDAL} = 'Gold' THEN 1 END) AS BIGINT) AS gold
FROM athlete_events
GROUP BY ALL
"""

GOLD_MEDALS_PER_ATHLETE_AGE_SQL = f"""
SELECT athlete_id, name, {SEX} AS sex, {AGE} AS age,
       CAST(count(CASE WHEN {MEDAL} = 'Gold' THEN 1 END) AS BIGINT) AS gold
FROM athlete_events
GROUP BY ALL
"""

ATHLETE_LATEST_AGE_GOLD_SQL = f"""
SELECT athlete_id, name, sex, age, gold
FROM ({GOLD_MEDALS_PER_ATHLETE_AGE_SQL})
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY age DESC NULLS LAST, name DESC, sex DESC) = 1
"""


def count_golds(rows: DataFrame, by_age: bool = False) -> DataFrame:
    """Gold rows per (athlete_id, name, decoded sex[, age]); groups without gold keep 0."""
    keys = [F.col("athlete_id"), F.col("name"), unquote("sex").alias("sex")]
    if by_age:
        keys.append(digits_to_int("age").alias("age"))
    return rows.groupBy(*keys).agg(F.count_if(medal_of("medal") == "Gold").alias("gold"))


def gold_medals_per_athlete(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Career gold count per athlete, listing athletes without gold too.

    Name spellings stay as given, so variants of one athlete form separate rows. With ``output`` the result
    is also written as keyed text ordered by athlete id (``id,name,sex<TAB>gold``); an existing folder
    makes the write fail rather than mix two results.
    """
    result = count_golds(entries(spark, source).select("athlete_id", "name", "sex", "medal"))
    if output:
        write_keyed_text(result.orderBy("athlete_id", "name", "sex"), output, ["athlete_id", "name", "sex"], ["gold"])
    return result


def gold_medals_per_athlete_age(spark: SparkSession, source: str) -> DataFrame:
    """Gold count per athlete and age at the Games, a null age forming its own group."""
    return count_golds(entries(spark, source).select("athlete_id", "name", "sex", "age", "medal"), by_age=True)


def athlete_latest_age_gold(spark: SparkSession, source: str) -> DataFrame:
    """One age group per athlete: the highest age (null lowest), then greatest name and sex.

    The gold value is that group's own count, not a career total: one row per athlete, chosen rather than
    summed, for reports that show each athlete at their latest recorded age.
    """
    per_age = gold_medals_per_athlete_age(spark, source)
    return keep_last(per_age, ["athlete_id"], ["age", "name", "sex"]).select("athlete_id", "name", "sex", "age", "gold")


# --- best single-Games hauls ---------------------------------------------------------------------------

PERFORMANCE_KEYS = ["athlete_id", "name", "sex", "age", "team", "sport", "games"]

TOP_PERFORMANCES_SQL = f"""
WITH g AS (
  SELECT athlete_id, name, {SEX} AS sex, {AGE} AS age, team, sport, games, {medal_counts_sql()}
  FROM athlete_events GROUP BY ALL
), t AS (
  SELECT *, gold + silver + bronze AS total FROM g
  ORDER BY gold DESC, total DESC, name, athlete_id, games, sport, team, age NULLS LAST
  LIMIT 10
)
SELECT CAST(dense_rank() OVER (ORDER BY gold DESC, total DESC) AS BIGINT) AS rank,
       name, sex, age, team, sport, games, gold, silver, bronze, total
FROM t
"""

MEDAL_TALLIES_WITHOUT_GAMES_SQL = f"""
SELECT athlete_id, name, {SEX} AS sex, {AGE} AS age, team, sport, max(games) AS games, {medal_counts_sql()},
       CAST(count(CASE WHEN {MEDAL} IN ('Gold', 'Silver', 'Bronze') THEN 1 END) AS BIGINT) AS total
FROM athlete_events GROUP BY athlete_id, name, {SEX}, {AGE}, team, sport
"""


def performance_tallies(rows: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total per (athlete_id, name, sex, age, team, sport, games)."""
    medal = medal_of("medal")
    keys = [
        F.col("athlete_id"),
        F.col("name"),
        unquote("sex").alias("sex"),
        digits_to_int("age").alias("age"),
        F.col("team"),
        F.col("sport"),
        F.col("games"),
    ]
    return rows.groupBy(*keys).agg(*medal_counts(medal)).withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def performance_order():
    """Gold desc, total desc, then name, id, games, sport, team and age (nulls last) ascending."""
    return [
        F.col("gold").desc(),
        F.col("total").desc(),
        F.col("name").asc(),
        F.col("athlete_id").asc(),
        F.col("games").asc(),
        F.col("sport").asc(),
        F.col("team").asc(),
        F.col("age").asc_nulls_last(),
    ]


def top_performances(spark: SparkSession, source: str, k: int = 10, output: str | None = None) -> DataFrame:
    """The first k single-Games medal tallies by gold then total, with dense ranks of (gold, total).

    Silver does not outrank bronze; ties are cut by name, id, games, sport, team and age. With ``output``
    the ranked rows are written as comma-joined text lines, failing if the folder exists.
    """
    tallies = performance_tallies(entries(spark, source).select(*PERFORMANCE_KEYS, "medal"))
    ranked = ranked_top_k(tallies, performance_order(), [F.col("gold").desc(), F.col("total").desc()], k)
    result = ranked.select("rank", "name", "sex", "age", "team", "sport", "games", "gold", "silver", "bronze", "total")
    if output:
        write_keyed_text(
            ranked.orderBy(F.col("rank"), *performance_order()),
            output,
            ["rank", "name", "sex", "age", "team", "sport", "games", "gold", "silver", "bronze", "total"],
        )
    return result


def medal_tallies_without_games(spark: SparkSession, source: str) -> DataFrame:
    """Medal tallies summed across Games per (athlete_id, name, sex, age, team, sport).

    The Games are not part of the key; ``games`` carries the greatest Games text of the group.
    """
    medal = medal_of("medal")
    keys = [
        F.col("athlete_id"),
        F.col("name"),
        unquote("sex").alias("sex"),
        digits_to_int("age").alias("age"),
        F.col("team"),
        F.col("sport"),
    ]
    return (
        entries(spark, source)
        .select(*PERFORMANCE_KEYS, "medal")
        .groupBy(*keys)
        .agg(F.max("games").alias("games"), *medal_counts(medal))
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


# --- female participation leaders ----------------------------------------------------------------------

FEMALE_ENTRY_COUNTS_SQL = f"""
SELECT games, team, noc, sport, CAST(count(*) AS BIGINT) AS participations
FROM athlete_events WHERE {SEX} = 'F' GROUP BY ALL
"""

_BEST_SPORT_SQL = f"""
SELECT games, team, noc, participations, sport FROM ({FEMALE_ENTRY_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY games, team, noc ORDER BY participations DESC, sport) = 1
"""

FEMALE_PARTICIPATION_LEADERS_SQL = f"""
SELECT games, team, noc, participations, sport FROM ({_BEST_SPORT_SQL})
QUALIFY dense_rank() OVER (PARTITION BY games ORDER BY participations DESC) <= 3
"""

FEMALE_PARTICIPATION_RUNNING_LEADERS_SQL = f"""
WITH b AS ({_BEST_SPORT_SQL}),
w1 AS (SELECT *, max(participations) OVER o AS m1 FROM b
       WINDOW o AS (ORDER BY games, participations DESC, team, noc ROWS UNBOUNDED PRECEDING)),
w2 AS (SELECT *, max(CASE WHEN participations < m1 THEN participations ELSE 0 END) OVER o AS m2 FROM w1
       WINDOW o AS (ORDER BY games, participations DESC, team, noc ROWS UNBOUNDED PRECEDING)),
w3 AS (SELECT *, max(CASE WHEN participations < m1 AND participations < m2 THEN participations ELSE 0 END) OVER o AS m3
       FROM w2 WINDOW o AS (ORDER BY games, participations DESC, team, noc ROWS UNBOUNDED PRECEDING))
SELECT games, team, noc, participations, sport FROM w3 WHERE participations IN (m1, m2, m3)
"""


def female_entry_counts(spark: SparkSession, source: str) -> DataFrame:
    """Female entries per (games, team, noc, sport); entries, not distinct people, repeats included."""
    rows = entries(spark, source).select("games", "team", "noc", "sport", "sex")
    return (
        rows.filter(raw_value_is("sex", "F"))
        .groupBy("games", "team", "noc", "sport")
        .agg(F.count(F.lit(1)).alias("participations"))
    )


def best_sport_per_team(counts: DataFrame) -> DataFrame:
    """Per (games, team, noc) the sport with most female entries, ties to the smallest sport name."""
    best = argmax_by(counts, ["games", "team", "noc"], [F.col("participations").desc(), F.col("sport").asc()])
    return best.select("games", "team", "noc", "participations", "sport")


def leader_order():
    """Games, participations desc, team, noc."""
    return [F.col("games").asc(), F.col("participations").desc(), F.col("team").asc(), F.col("noc").asc()]


def female_participation_leaders(spark: SparkSession, source: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Per Games, the teams whose best-sport female entries reach one of the n highest distinct counts.

    Nothing is summed across sports; all tied teams stay. With ``output`` the rows are written as text
    lines ``games,team,noc,participations,sport`` ordered by games, participations desc, team, noc.
    """
    best = best_sport_per_team(female_entry_counts(spark, source))
    result = top_n_per_group(best, ["games"], "participations", n)
    if output:
        write_keyed_text(result.orderBy(*leader_order()), output, ["games", "team", "noc", "participations", "sport"])
    return result


def female_participation_running_leaders(spark: SparkSession, source: str, levels: int = 3) -> DataFrame:
    """Best-sport rows matching one of three running thresholds over a single order of all Games.

    The thresholds never reset between Games, so later Games only keep rows that reach the thresholds set
    by earlier ones.
    """
    best = best_sport_per_team(female_entry_counts(spark, source))
    within = [F.col("participations").desc(), F.col("team").asc(), F.col("noc").asc()]
    return running_leaders(best, "participations", "games", within, levels).select(
        "games", "team", "noc", "participations", "sport"
    )


# --- medal indicator flags -----------------------------------------------------------------------------

MEDAL_INDICATOR_FLAGS_SQL = f"""
SELECT athlete_id, games, sport, event,
       CASE WHEN {MEDAL} = 'Gold' THEN 1 ELSE 0 END AS is_gold,
       CASE WHEN {MEDAL} = 'Silver' THEN 1 ELSE 0 END AS is_silver,
       CASE WHEN {MEDAL} = 'Bronze' THEN 1 ELSE 0 END AS is_bronze
FROM athlete_events
"""


def medal_indicator_flags(spark: SparkSession, source: str) -> DataFrame:
    """Each entry with three 0/1 flags for gold, silver and bronze; at most one is 1. No shuffle."""
    medal = medal_of("medal")
    return entries(spark, source).select(
        "athlete_id", "games", "sport", "event", *[medal_flag(medal, m).alias(f"is_{m.lower()}") for m in MEDALS]
    )
