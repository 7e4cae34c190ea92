"""Careers of athletes and committees over the Games: where they begin, and what to expect next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.medals import MEDALS, is_medal, medal_of
from tallyspark.functions.text import decimal_or_null, digits_to_int, single_spaces
from tallyspark.operators.aggregates import count_copies, keep_first, keep_last
from tallyspark.plans.entries import entries
from tallyspark.plans.sqlparts import AGE, MEDAL, decimal_sql, single_spaces_sql
from tallyspark.sources.sinks import replace_table

ATHLETE_DEBUTS_SQL = f"""
WITH d AS (SELECT *, {MEDAL} AS m, {AGE} AS a FROM athlete_events
           QUALIFY dense_rank() OVER (PARTITION BY athlete_id ORDER BY year, games DESC) = 1)
SELECT athlete_id, min(games) AS games, min(a) AS age, CAST(count(DISTINCT event) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN m IN {MEDALS} THEN event || '/' || m END) AS BIGINT) AS medals
FROM d GROUP BY athlete_id
"""


def athlete_debuts(spark: SparkSession, source: str) -> DataFrame:
    """Each athlete's first Games with the age, the events entered and the medals won there.

    Two Games in one year count as winter before summer. Repeated rows change nothing: events and medals are reduced
    to one row per event first, which also happens before the shuffle.
    """
    medal = medal_of("medal")
    per_event = (
        entries(spark, source)
        .groupBy("athlete_id", "year", "games", "event")
        .agg(F.min(digits_to_int("age")).alias("age"), *(F.max((medal == kind).cast("int")).alias(kind) for kind in MEDALS))
    )
    won = sum((F.coalesce(F.col(kind), F.lit(0)) for kind in MEDALS), F.lit(0))
    per_games = per_event.groupBy("athlete_id", "year", "games").agg(
        F.min("age").alias("age"), F.count(F.lit(1)).alias("events"), F.sum(won).alias("medals")
    )
    per_year = keep_last(per_games, ["athlete_id", "year"], ["games"])
    return keep_first(per_year, ["athlete_id"], ["year"]).select("athlete_id", "games", "age", "events", "medals")


FIRST_FORECAST_YEAR = 2008
MEMORY = 0.7  # weight of each Games relative to the next one

MEDAL_FORECAST_SQL = f"""
WITH c AS (SELECT games, noc, min(season) AS season, min(year) AS year,
                  count(CASE WHEN {MEDAL} IN {MEDALS} THEN 1 END) AS medals FROM athlete_events GROUP BY games, noc),
g AS (SELECT season, year, row_number() OVER (PARTITION BY season ORDER BY year) AS n FROM (SELECT DISTINCT season, year FROM c)),
r AS (SELECT * FROM c JOIN g USING (season, year))
SELECT r.games, r.noc,
       CASE WHEN r.n = 1 THEN 0 ELSE coalesce((SELECT sum(e.medals * power({MEMORY}, r.n - 1 - e.n)) FROM r e WHERE e.noc = r.noc AND e.season = r.season AND e.n < r.n), 0)
            / (SELECT sum(power({MEMORY}, r.n - 1 - g.n)) FROM g WHERE g.season = r.season AND g.n < r.n) END AS forecast
FROM r WHERE r.year >= {FIRST_FORECAST_YEAR}
"""


def medal_forecast(spark: SparkSession, source: str, first_year: int = FIRST_FORECAST_YEAR, memory: float = MEMORY) -> DataFrame:
    """The medals that each committee can expect at a Games, for the Games from ``first_year`` on.

    The forecast is a mean of the committee's medals at all earlier Games of the season, none where it was absent, in
    which every Games weighs ``memory`` times as much as the one after it. Only earlier Games enter it. The entries are
    reduced to one row per committee and Games in one pass; what follows works on those few rows.
    """
    counts = (
        entries(spark, source)
        .groupBy("games", "noc")
        .agg(F.min("season").alias("season"), F.min("year").alias("year"), F.count_if(is_medal("medal")).alias("medals"))
    )
    numbered = counts.select("season", "year").distinct().withColumn("n", F.row_number().over(Window.partitionBy("season").orderBy("year")))
    # Weights relative to the first Games let one running sum serve all later ones.
    weight = lambda n: F.pow(F.lit(memory), n)
    earlier = Window.partitionBy("season", "noc").orderBy("n").rangeBetween(Window.unboundedPreceding, -1)
    gathered = F.coalesce(F.sum(F.col("medals") * weight(-F.col("n"))).over(earlier), F.lit(0.0)) * weight(F.col("n") - 1)
    weights = (1 - weight(F.col("n") - 1)) / (1 - memory)
    forecast = F.when(F.col("n") == 1, 0.0).otherwise(gathered / weights)
    return counts.join(numbered, ["season", "year"]).withColumn("forecast", forecast).filter(F.col("year") >= first_year).select("games", "noc", "forecast")


ATHLETE_REGISTER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM athlete_events),
c AS (SELECT athlete_id, nullif({single_spaces_sql('name')}, '') AS name, nullif(replace(sex, '"', ''), '') AS sex,
             year - {AGE} AS born, {decimal_sql('height')} AS height FROM d),
m AS (SELECT athlete_id, column_name, v FROM (
        SELECT athlete_id, 'name' AS column_name, name AS v FROM c UNION ALL SELECT athlete_id, 'sex', sex FROM c
        UNION ALL SELECT athlete_id, 'born', CAST(born AS VARCHAR) FROM c UNION ALL SELECT athlete_id, 'height', CAST(height AS VARCHAR) FROM c)
      WHERE v IS NOT NULL GROUP BY athlete_id, column_name, v
      QUALIFY row_number() OVER (PARTITION BY athlete_id, column_name
              ORDER BY count(*) DESC, CASE WHEN column_name IN ('born', 'height') THEN TRY_CAST(v AS DOUBLE) END, v) = 1)
SELECT c.athlete_id, any_value(n.v) AS name, any_value(s.v) AS sex, CAST(any_value(b.v) AS INTEGER) AS birth_year, CAST(any_value(h.v) AS DOUBLE) AS height,
       count(DISTINCT c.sex) > 1 AS sex_conflict, coalesce(max(born) - min(born) > 1, false) AS birth_conflict
FROM c LEFT JOIN m n ON n.athlete_id = c.athlete_id AND n.column_name = 'name' LEFT JOIN m s ON s.athlete_id = c.athlete_id AND s.column_name = 'sex'
       LEFT JOIN m b ON b.athlete_id = c.athlete_id AND b.column_name = 'born' LEFT JOIN m h ON h.athlete_id = c.athlete_id AND h.column_name = 'height'
GROUP BY c.athlete_id
"""


def athlete_register(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """One master record per athlete: the most frequent name, sex, birth year and height of its distinct entries.

    Each column is decided by itself, ties go to the smallest value and missing values don't count. Athletes whose entries
    hold both sexes, or birth years more than one apart, are flagged. With ``output`` the register is written there,
    replacing an earlier one.
    """
    text = lambda c: F.nullif(c, F.lit(""))
    # Nearly all entries of an athlete agree in these columns, those under an id that many people share do not.
    distinct = count_copies(entries(spark, source), deal_by=["athlete_id", "name", "noc", "sport"])
    known = distinct.select(
        "athlete_id",
        text(single_spaces("name")).alias("name"),
        text(F.translate("sex", '"', "")).alias("sex"),
        (F.col("year") - digits_to_int("age")).alias("birth_year"),
        decimal_or_null("height").alias("height"),
    )
    result = known.groupBy("athlete_id").agg(
        *(F.mode(c, True).alias(c) for c in ("name", "sex", "birth_year", "height")),
        F.coalesce(F.min("sex") != F.max("sex"), F.lit(False)).alias("sex_conflict"),
        F.coalesce(F.max("birth_year") - F.min("birth_year") > 1, F.lit(False)).alias("birth_conflict"),
    )
    if output:
        replace_table(result, output)
    return result


ATHLETE_RETURN_RATES_SQL = """
WITH p AS (SELECT DISTINCT season, athlete_id, year FROM athlete_events),
d AS (SELECT *, min(year) OVER (PARTITION BY season, athlete_id) AS debut FROM p),
g AS (SELECT season, year, row_number() OVER (PARTITION BY season ORDER BY year) AS n FROM (SELECT DISTINCT season, year FROM p)),
s AS (SELECT season, debut, count(DISTINCT athlete_id) AS debutants FROM d GROUP BY season, debut),
c AS (SELECT season, debut, year, count(*) AS athletes FROM d GROUP BY season, debut, year)
SELECT s.season, s.debut AS debut_year, g.year, CAST(g.n - f.n AS INTEGER) AS later, CAST(s.debutants AS BIGINT) AS debutants,
       CAST(coalesce(c.athletes, 0) AS BIGINT) AS athletes, coalesce(c.athletes, 0) / CAST(s.debutants AS DOUBLE) AS share
FROM s JOIN g f ON f.season = s.season AND f.year = s.debut JOIN g ON g.season = s.season AND g.year >= s.debut
LEFT JOIN c ON c.season = s.season AND c.debut = s.debut AND c.year = g.year
"""


def athlete_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Of the athletes who first competed at a Games, how many competed at each later Games of that season.

    The athletes are reduced to counts per debut and year; the rest, with zeros where nobody came back, is arranged within
    one row per debut.
    """
    attended = entries(spark, source).select("season", "athlete_id", "year").distinct()
    debut = F.min("year").over(Window.partitionBy("season", "athlete_id"))
    counts = attended.withColumn("debut_year", debut).groupBy("season", "debut_year", "year").agg(F.count(F.lit(1)).alias("n"))
    by_debut = counts.groupBy("season", "debut_year").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("seen"))
    all_years = F.collect_list(F.map_keys("seen")).over(Window.partitionBy("season"))  # years that anyone competed in
    later = F.filter(F.array_sort(F.array_distinct(F.flatten("all_years"))), lambda y: y >= F.col("debut_year"))
    back = F.coalesce(F.col("seen")[F.col("year")], F.lit(0).cast("bigint"))
    debutants = F.col("seen")[F.col("debut_year")]
    return by_debut.withColumn("all_years", all_years).select("season", "debut_year", "seen", F.posexplode(later).alias("later", "year")).select(
        "season", "debut_year", "year", "later", debutants.alias("debutants"), back.alias("athletes"), (back / debutants).alias("share")
    )
