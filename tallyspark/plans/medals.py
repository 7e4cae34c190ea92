"""Medal tables and athlete careers from the entry table.

Medals are decoded with ``functions.medal_of``: one pair of CSV quotes removed, then exactly ``Gold``,
``Silver`` or ``Bronze``. Every row counts, exact repeats included, unless a job counts awards.

Sets that are collected per group (Games, sports, committees, cities) come from fixed domains, so their
size does not grow with the data; unbounded distinct counts (athletes) use ``count(DISTINCT ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.medals import is_medal, medal_counts, medal_of, raw_value_is
from tallyspark.functions.text import digits_to_int
from tallyspark.operators.ranking import competition_rank, ranked_top_k
from tallyspark.plans.sqlparts import MEDAL, medal_counts_sql
from tallyspark.sources.tables import ENTRY_TABLE, read_table


def entries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, ENTRY_TABLE)


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def _is_medal():
    return is_medal("medal")


# --- medal tables ---------------------------------------------------------------------------------------

MEDAL_TABLE_PER_GAMES_SQL = f"""
WITH g AS (SELECT games, noc, {medal_counts_sql()} FROM athlete_events GROUP BY ALL)
SELECT games, noc, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(rank() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC) AS BIGINT) AS rank
FROM g
"""


def medal_table_per_games(spark: SparkSession, source: str) -> DataFrame:
    """Medals per committee at every Games with its standing (equal tallies share a rank, ranks skip).

    The standing is a window over one row per (games, committee), partitioned by Games.
    """
    rows = entries(spark, source).select("games", "noc", "medal")
    table = _with_total(rows.groupBy("games", "noc").agg(*medal_counts(medal_of("medal"))))
    return competition_rank(table, ["games"], [F.col("gold").desc(), F.col("silver").desc(), F.col("bronze").desc()])


MEDAL_TABLE_ALL_TIME_SQL = f"""
WITH g AS (SELECT noc, CAST(count(DISTINCT games) AS BIGINT) AS games, {medal_counts_sql()} FROM athlete_events GROUP BY noc)
SELECT noc, games, gold, silver, bronze, gold + silver + bronze AS total,
       CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS BIGINT) AS rank
FROM g
"""


def medal_table_all_time(spark: SparkSession, source: str) -> DataFrame:
    """All medals ever won per committee, ranked by (gold, silver, bronze).

    The rank window has one row per committee, a fixed set, so its single partition stays small.
    """
    rows = entries(spark, source).select("games", "noc", "medal")
    table = _with_total(
        rows.groupBy("noc").agg(F.size(F.collect_set("games")).cast("bigint").alias("games"), *medal_counts(medal_of("medal")))
    )
    return competition_rank(table, [], [F.col("gold").desc(), F.col("silver").desc(), F.col("bronze").desc()])


MEDAL_TABLE_TEAM_EVENTS_ONCE_SQL = f"""
WITH a AS (SELECT DISTINCT games, event, noc, {MEDAL} AS medal FROM athlete_events WHERE {MEDAL} IN ('Gold', 'Silver', 'Bronze'))
SELECT games, noc, {medal_counts_sql('medal')},
       CAST(count(*) AS BIGINT) AS total
FROM a GROUP BY games, noc
"""


def medal_table_team_events_once(spark: SparkSession, source: str) -> DataFrame:
    """Medal awards per (games, committee): a team event's medal counts once, not once per member."""
    rows = entries(spark, source).filter(_is_medal()).select("games", "event", "noc", medal_of("medal").alias("medal"))
    awards = rows.distinct()
    return _with_total(awards.groupBy("games", "noc").agg(*medal_counts(F.col("medal"))))


# --- athletes -------------------------------------------------------------------------------------------

ATHLETE_CAREER_SUMMARY_SQL = f"""
SELECT athlete_id, min(name) AS name, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT games) AS BIGINT) AS games, CAST(count(DISTINCT sport) AS BIGINT) AS sports,
       CAST(count(*) AS BIGINT) AS entries, {medal_counts_sql()},
       CAST(count(CASE WHEN {MEDAL} IN ('Gold', 'Silver', 'Bronze') THEN 1 END) AS BIGINT) AS medals
FROM athlete_events GROUP BY athlete_id
"""


def athlete_career_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per athlete: span of years, Games, sports, entries and medals; name is the smallest spelling."""
    rows = entries(spark, source).select("athlete_id", "name", "year", "games", "sport", "medal")
    medal = medal_of("medal")
    return (
        rows.groupBy("athlete_id")
        .agg(
            F.min("name").alias("name"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.size(F.collect_set("games")).cast("bigint").alias("games"),
            F.size(F.collect_set("sport")).cast("bigint").alias("sports"),
            F.count(F.lit(1)).alias("entries"),
            *medal_counts(medal),
        )
        .withColumn("medals", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


MULTI_SPORT_ATHLETES_SQL = """
SELECT athlete_id, list_sort(list(DISTINCT sport)) AS sports, CAST(count(DISTINCT sport) AS INTEGER) AS sport_count
FROM athlete_events GROUP BY athlete_id HAVING count(DISTINCT sport) >= 2
"""


def multi_sport_athletes(spark: SparkSession, source: str) -> DataFrame:
    """Athletes who entered two or more sports, with the sorted list of those sports."""
    rows = entries(spark, source).select("athlete_id", "sport")
    grouped = rows.groupBy("athlete_id").agg(F.array_sort(F.collect_set("sport")).alias("sports"))
    return grouped.withColumn("sport_count", F.size("sports")).filter(F.col("sport_count") >= 2)


MEDALIST_AGE_EXTREMES_SQL = f"""
WITH m AS (SELECT sport, TRY_CAST(age AS INTEGER) AS age FROM athlete_events
           WHERE {MEDAL} IN ('Gold', 'Silver', 'Bronze') AND regexp_full_match(age, '[0-9]+'))
SELECT sport, min(age) AS youngest, max(age) AS oldest, CAST(count(age) AS BIGINT) AS medal_entries
FROM m WHERE age IS NOT NULL GROUP BY sport
"""


def medalist_age_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Youngest and oldest medal-winning ages per sport, over medal rows with an all-digit age."""
    rows = entries(spark, source).select("sport", "age", "medal")
    medal_rows = rows.filter(_is_medal()).select("sport", digits_to_int("age").alias("age")).filter(F.col("age").isNotNull())
    return medal_rows.groupBy("sport").agg(
        F.min("age").alias("youngest"), F.max("age").alias("oldest"), F.count(F.lit(1)).alias("medal_entries")
    )


TOP_ATHLETES_ALL_TIME_SQL = f"""
WITH g AS (SELECT athlete_id, min(name) AS name, {medal_counts_sql()} FROM athlete_events GROUP BY athlete_id),
t AS (SELECT *, gold + silver + bronze AS total FROM g ORDER BY gold DESC, total DESC, athlete_id LIMIT 10)
SELECT CAST(dense_rank() OVER (ORDER BY gold DESC, total DESC) AS BIGINT) AS rank,
       athlete_id, name, gold, silver, bronze, total
FROM t
"""


def top_athletes_all_time(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k athletes with most career golds, then most medals, with dense ranks of (gold, total)."""
    rows = entries(spark, source).select("athlete_id", "name", "medal")
    per_athlete = _with_total(rows.groupBy("athlete_id").agg(F.min("name").alias("name"), *medal_counts(medal_of("medal"))))
    order = [F.col("gold").desc(), F.col("total").desc(), F.col("athlete_id").asc()]
    ranked = ranked_top_k(per_athlete, order, [F.col("gold").desc(), F.col("total").desc()], k)
    return ranked.select("rank", "athlete_id", "name", "gold", "silver", "bronze", "total")


MEDAL_STREAKS_SQL = f"""
WITH sg AS (SELECT season, year, row_number() OVER (PARTITION BY season ORDER BY year) AS idx
            FROM (SELECT DISTINCT season, year FROM athlete_events)),
mg AS (SELECT DISTINCT athlete_id, season, year FROM athlete_events WHERE {MEDAL} IN ('Gold', 'Silver', 'Bronze')),
x AS (SELECT mg.athlete_id, mg.season, mg.year, sg.idx,
             sg.idx - row_number() OVER (PARTITION BY mg.athlete_id, mg.season ORDER BY sg.idx) AS grp
      FROM mg JOIN sg USING (season, year)),
runs AS (SELECT athlete_id, season, count(*) AS len, min(year) AS start FROM x GROUP BY athlete_id, season, grp)
SELECT athlete_id, season, CAST(len AS INTEGER) AS longest_streak, start AS streak_start
FROM runs WHERE len >= 2
QUALIFY row_number() OVER (PARTITION BY athlete_id, season ORDER BY len DESC, start) = 1
"""


def medal_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Athletes with medals at two or more consecutive Games of one season, with their longest run.

    Games of a season are numbered in year order (a table with one row per Games); runs are found with
    the difference between that number and the athlete's own medal-Games row number (gaps and islands).
    """
    rows = entries(spark, source).select("athlete_id", "season", "year", "medal")
    season_games = (
        rows.select("season", "year")
        .distinct()
        .withColumn("idx", F.row_number().over(Window.partitionBy("season").orderBy("year")))
    )
    medal_games = rows.filter(_is_medal()).select("athlete_id", "season", "year").distinct()
    numbered = medal_games.join(season_games, ["season", "year"])
    w = Window.partitionBy("athlete_id", "season").orderBy("idx")
    runs = (
        numbered.withColumn("grp", F.col("idx") - F.row_number().over(w))
        .groupBy("athlete_id", "season", "grp")
        .agg(F.count(F.lit(1)).cast("int").alias("len"), F.min("year").alias("start"))
    )
    best = runs.groupBy("athlete_id", "season").agg(
        F.max_by(F.struct("len", "start"), F.struct(F.col("len"), -F.col("start"))).alias("b")
    )
    return best.select(
        "athlete_id", "season", F.col("b.len").alias("longest_streak"), F.col("b.start").alias("streak_start")
    ).filter(F.col("longest_streak") >= 2)


COMMITTEE_FIRST_GOLD_SQL = f"""
WITH g AS (SELECT noc, year, count(*) AS n FROM athlete_events WHERE {MEDAL} = 'Gold' GROUP BY noc, year)
SELECT noc, year AS first_gold_year, CAST(n AS BIGINT) AS golds_that_year FROM g
QUALIFY row_number() OVER (PARTITION BY noc ORDER BY year) = 1
"""


def committee_first_gold(spark: SparkSession, source: str) -> DataFrame:
    """Each committee's first gold year and its gold rows in that year (both seasons)."""
    rows = entries(spark, source).select("noc", "year", "medal").filter(raw_value_is("medal", "Gold"))
    per_year = rows.groupBy("noc", "year").agg(F.count(F.lit(1)).alias("n"))
    first = per_year.groupBy("noc").agg(F.min_by(F.struct("year", "n"), F.col("year")).alias("f"))
    return first.select("noc", F.col("f.year").alias("first_gold_year"), F.col("f.n").alias("golds_that_year"))


EVENT_PODIUMS_SQL = f"""
SELECT games, event, {MEDAL} AS medal, list_sort(list(DISTINCT noc)) AS committees,
       CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
FROM athlete_events WHERE {MEDAL} IN ('Gold', 'Silver', 'Bronze')
GROUP BY ALL
"""


def event_podiums(spark: SparkSession, source: str) -> DataFrame:
    """For every event at every Games and medal, the sorted committees and the number of athletes."""
    rows = entries(spark, source).filter(_is_medal())
    medal_rows = rows.select("games", "event", "noc", "athlete_id", medal_of("medal").alias("medal"))
    return medal_rows.groupBy("games", "event", "medal").agg(
        F.array_sort(F.collect_set("noc")).alias("committees"), F.countDistinct("athlete_id").alias("athletes")
    )


COMMITTEE_SWITCHERS_SQL = """
WITH n AS (SELECT athlete_id, noc, min(year) AS first_year_noc FROM athlete_events GROUP BY athlete_id, noc),
y AS (SELECT athlete_id, min(year) AS first_year, max(year) AS last_year FROM athlete_events GROUP BY athlete_id)
SELECT athlete_id, list(noc ORDER BY first_year_noc, noc) AS committees, first_year, last_year
FROM n JOIN y USING (athlete_id)
GROUP BY athlete_id, first_year, last_year HAVING count(*) >= 2
"""


def committee_switchers(spark: SparkSession, source: str) -> DataFrame:
    """Athletes with rows for two or more committees, committees in order of first appearance."""
    rows = entries(spark, source).select("athlete_id", "noc", "year")
    per_noc = rows.groupBy("athlete_id", "noc").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    per_athlete = per_noc.groupBy("athlete_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "noc"))).alias("s"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )
    return per_athlete.filter(F.size("s") >= 2).select(
        "athlete_id", F.transform("s", lambda x: x["noc"]).alias("committees"), "first_year", "last_year"
    )


COMMITTEE_MEDAL_TREND_SQL = f"""
WITH d AS (SELECT noc, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, {medal_counts_sql()} FROM athlete_events GROUP BY ALL)
SELECT noc, decade, gold, silver, bronze, gold + silver + bronze AS total,
       gold + silver + bronze - lag(gold + silver + bronze) OVER (PARTITION BY noc ORDER BY decade) AS total_change
FROM d
"""


def committee_medal_trend(spark: SparkSession, source: str) -> DataFrame:
    """Medals per committee and decade, with the change in total from the committee's previous decade
    with entries (null for its first decade).

    The lag runs over one row per (committee, decade), partitioned by committee.
    """
    rows = entries(spark, source).select("noc", "year", "medal")
    per_decade = _with_total(
        rows.groupBy("noc", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(*medal_counts(medal_of("medal")))
    )
    w = Window.partitionBy("noc").orderBy("decade")
    return per_decade.withColumn("total_change", F.col("total") - F.lag("total").over(w))
