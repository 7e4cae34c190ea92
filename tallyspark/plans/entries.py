"""Participation trends, age and body statistics, and data-quality reports over the entry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import decimal_or_null, digits_to_int, trim_ws, unquote
from tallyspark.operators.aggregates import count_copies
from tallyspark.plans.sqlparts import AGE, SEX, decimal_sql, trim_ws_sql
from tallyspark.session import cut_lineage
from tallyspark.sources.tables import ENTRY_TABLE, read_table

# Columns of the entry table that must never be null.
REQUIRED_ENTRY_COLUMNS = (
    "athlete_id", "city", "event", "games", "loaded_at", "name", "noc", "season", "sex", "sport", "team", "year",
)


def entries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, ENTRY_TABLE)


# --- participation ---------------------------------------------------------------------------------------

FEMALE_SHARE_PER_GAMES_SQL = f"""
SELECT games, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE {SEX} = 'F') AS BIGINT) AS female_entries,
       CAST(count(DISTINCT athlete_id) FILTER (WHERE {SEX} = 'F') AS BIGINT) AS female_athletes,
       CAST(count(*) FILTER (WHERE {SEX} = 'F') AS DOUBLE) / count(*) AS female_share
FROM athlete_events GROUP BY games
"""


def female_share_per_games(spark: SparkSession, source: str) -> DataFrame:
    """Entries, female entries, distinct female athletes and the female share of entries per Games."""
    rows = entries(spark, source).select("games", "athlete_id", unquote("sex").alias("sex"))
    female = F.col("sex") == "F"
    return (
        rows.groupBy("games")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(female).alias("female_entries"),
            F.countDistinct(F.when(female, F.col("athlete_id"))).alias("female_athletes"),
        )
        .withColumn("female_share", F.col("female_entries").cast("double") / F.col("entries"))
    )


SPORT_PARTICIPATION_TREND_SQL = """
WITH g AS (SELECT games, sport, min(year) AS year, min(season) AS season, CAST(count(*) AS BIGINT) AS entries,
                  CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes, CAST(count(DISTINCT noc) AS BIGINT) AS committees,
                  CAST(count(DISTINCT event) AS BIGINT) AS events
           FROM athlete_events GROUP BY games, sport)
SELECT games, sport, entries, athletes, committees, events,
       entries - lag(entries) OVER (PARTITION BY sport, season ORDER BY year) AS entries_change
FROM g
"""


def sport_participation_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per (games, sport): entries, athletes, committees and events, and the change in entries since the
    sport's previous Games of the same season.

    Committees and events come from fixed domains and are counted as set sizes; athletes, which grow
    with the data, use one distinct aggregate.
    """
    rows = entries(spark, source).select("games", "sport", "year", "season", "athlete_id", "noc", "event")
    per = rows.groupBy("games", "sport").agg(
        F.min("year").alias("year"),
        F.min("season").alias("season"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("athlete_id").alias("athletes"),
        F.size(F.collect_set("noc")).cast("bigint").alias("committees"),
        F.size(F.collect_set("event")).cast("bigint").alias("events"),
    )
    w = Window.partitionBy("sport", "season").orderBy("year")
    return per.select(
        "games", "sport", "entries", "athletes", "committees", "events",
        (F.col("entries") - F.lag("entries").over(w)).alias("entries_change"),
    )


GAMES_HOST_CITIES_SQL = """
SELECT games, min(year) AS year, min(season) AS season, list_sort(list(DISTINCT city)) AS cities,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes,
       CAST(count(DISTINCT noc) AS BIGINT) AS committees, CAST(count(DISTINCT sport) AS BIGINT) AS sports
FROM athlete_events GROUP BY games
"""


def games_host_cities(spark: SparkSession, source: str) -> DataFrame:
    """Each Games with its year, season, host cities (more than one signals inconsistent data) and size."""
    rows = entries(spark, source).select("games", "year", "season", "city", "athlete_id", "noc", "sport")
    return rows.groupBy("games").agg(
        F.min("year").alias("year"),
        F.min("season").alias("season"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("athlete_id").alias("athletes"),
        F.size(F.collect_set("noc")).cast("bigint").alias("committees"),
        F.size(F.collect_set("sport")).cast("bigint").alias("sports"),
    )


# --- ages and bodies -------------------------------------------------------------------------------------

AGE_QUANTILES_PER_SPORT_SQL = f"""
WITH h AS (SELECT sport, {SEX} AS sex, {AGE} AS age, count(*) AS c FROM athlete_events WHERE {AGE} IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(c) OVER (PARTITION BY sport, sex ORDER BY age ROWS UNBOUNDED PRECEDING) AS cum,
             sum(c) OVER (PARTITION BY sport, sex) AS n FROM h)
SELECT sport, sex, CAST(max(n) AS BIGINT) AS n,
       min(CASE WHEN cum * 10 >= n * 5 THEN age END) AS median,
       min(CASE WHEN cum * 10 >= n * 9 THEN age END) AS p90
FROM w GROUP BY sport, sex
"""


def age_histogram(rows: DataFrame, keys) -> DataFrame:
    """Rows per (keys, age) for rows with an all-digit age: at most one row per distinct age per group."""
    return (
        rows.select(*keys, digits_to_int("age").alias("age"))
        .filter(F.col("age").isNotNull())
        .groupBy(*keys, "age")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def exact_quantiles(hist: DataFrame, keys, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact quantiles from a histogram: the smallest age whose cumulative count reaches q * n.

    ``quantiles`` maps an output name to q as a fraction (numerator, denominator), compared in integers.
    The window runs over histogram rows, one per distinct age in a group, however many rows the group has.
    """
    w = Window.partitionBy(*keys).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    aggs = [F.max("n").alias("n")]
    for name, (num, den) in quantiles.items():
        aggs.append(F.min(F.when(F.col("cum") * den >= F.col("n") * num, F.col("age"))).alias(name))
    return with_cum.groupBy(*keys).agg(*aggs)


def age_quantiles_per_sport(spark: SparkSession, source: str) -> DataFrame:
    """Exact median and 90th percentile of entry age per (sport, sex), repeats included."""
    rows = entries(spark, source).select("sport", unquote("sex").alias("sex"), "age")
    hist = age_histogram(rows, ["sport", "sex"])
    return exact_quantiles(hist, ["sport", "sex"], {"median": (1, 2), "p90": (9, 10)})


BODY_STATS_PER_SPORT_SQL = f"""
WITH b AS (SELECT sport, {SEX} AS sex, {decimal_sql('height')} AS h, {decimal_sql('weight')} AS w FROM athlete_events)
SELECT sport, sex, CAST(count(h) AS BIGINT) AS n_height, avg(h) AS mean_height, stddev_samp(h) AS sd_height,
       CAST(count(w) AS BIGINT) AS n_weight, avg(w) AS mean_weight, stddev_samp(w) AS sd_weight
FROM b GROUP BY sport, sex
"""


def body_stats_per_sport(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean and sample standard deviation of height and weight per (sport, sex)."""
    rows = entries(spark, source).select(
        "sport", unquote("sex").alias("sex"), decimal_or_null("height").alias("h"), decimal_or_null("weight").alias("w")
    )
    return rows.groupBy("sport", "sex").agg(
        F.count("h").alias("n_height"),
        F.avg("h").alias("mean_height"),
        F.stddev_samp("h").alias("sd_height"),
        F.count("w").alias("n_weight"),
        F.avg("w").alias("mean_weight"),
        F.stddev_samp("w").alias("sd_weight"),
    )


# --- data quality ----------------------------------------------------------------------------------------

def _profile_sql(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        q = f'"{name}"'
        text = kind == "string"
        na = f"count(*) FILTER (WHERE {q} = 'NA')" if text else "0"
        empty = f"count(*) FILTER (WHERE {q} = '')" if text else "0"
        quoted = (
            f"count(*) FILTER (WHERE length({q}) >= 2 AND starts_with({q}, '\"') AND ends_with({q}, '\"'))" if text else "0"
        )
        parts.append(
            f"SELECT '{name}' AS \"column\", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({q}) AS BIGINT) AS nulls, "
            f"CAST({na} AS BIGINT) AS na, CAST({empty} AS BIGINT) AS empty, CAST({quoted} AS BIGINT) AS quoted, "
            f"CAST(count(DISTINCT {q}) AS BIGINT) AS distinct_values FROM athlete_events"
        )
    return "\nUNION ALL\n".join(parts)


ENTRY_COLUMN_TYPES = [
    ("athlete_id", "bigint"), ("name", "string"), ("sex", "string"), ("age", "string"), ("height", "string"),
    ("weight", "string"), ("team", "string"), ("noc", "string"), ("games", "string"), ("year", "int"),
    ("season", "string"), ("city", "string"), ("sport", "string"), ("event", "string"), ("medal", "string"),
    ("loaded_at", "timestamp"),
]

ENTRIES_QUALITY_PROFILE_SQL = _profile_sql(ENTRY_COLUMN_TYPES)


def column_profile(df: DataFrame, required=()) -> DataFrame:
    """Per column: rows, nulls, ``NA`` markers, empty text, CSV-quoted values and distinct non-null values.

    Every row is unpivoted to (column, value) pairs and counted per distinct value first, so frequent
    values and repeated rows collapse on the map side; a second aggregation per column finishes the
    report. Columns listed in ``required`` make the report fail when they hold nulls.
    """
    types = dict(df.dtypes)
    cells = F.explode(
        F.array(
            *[
                F.named_struct(
                    F.lit("column"), F.lit(c), F.lit("value"), F.col(f"`{c}`").cast("string"), F.lit("text"), F.lit(types[c] == "string")
                )
                for c in df.columns
            ]
        )
    )
    pairs = df.select(cells.alias("cell")).select("cell.*")
    per_value = pairs.groupBy("column", "value", "text").agg(F.count(F.lit(1)).alias("c"))
    v = F.col("value")
    is_text = F.col("text")
    report = per_value.groupBy("column").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.sum(F.when(is_text & (v == "NA"), F.col("c")).otherwise(0)).alias("na"),
        F.sum(F.when(is_text & (v == ""), F.col("c")).otherwise(0)).alias("empty"),
        F.sum(F.when(is_text & (F.length(v) >= 2) & v.startswith('"') & v.endswith('"'), F.col("c")).otherwise(0)).alias("quoted"),
        F.count_if(v.isNotNull()).alias("distinct_values"),
    )
    if required:
        report = report.transform(cut_lineage)  # one row per column, for the check and the result
        failing = report.filter(F.col("column").isin(*required) & (F.col("nulls") > 0)).select("column").collect()
        if failing:
            raise ValueError("required column holds nulls: " + ", ".join(sorted(r["column"] for r in failing)))
    return report.select(
        "column", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "na", "empty", "quoted", "distinct_values")]
    )


def entries_quality_profile(spark: SparkSession, source: str, required=REQUIRED_ENTRY_COLUMNS) -> DataFrame:
    """Validation report over every column of the entry table; fails when a required column holds nulls."""
    return column_profile(entries(spark, source), required)


REPEATED_ENTRIES_SQL = """
SELECT athlete_id, games, event, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM athlete_events
GROUP BY athlete_id, name, sex, age, height, weight, team, noc, games, year, season, city, sport, event, medal, loaded_at
HAVING count(*) >= 2
"""


def repeated_entries(spark: SparkSession, source: str) -> DataFrame:
    """Entry rows that occur more than once (all columns equal, nulls equal), with their copy count."""
    return count_copies(entries(spark, source)).filter(F.col("copies") >= 2).select("athlete_id", "games", "event", "loaded_at", "copies")


ATHLETE_NAME_VARIANTS_SQL = f"""
SELECT athlete_id, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS variants,
       count(DISTINCT upper({trim_ws_sql('name')})) = 1 AS same_when_folded
FROM athlete_events GROUP BY athlete_id HAVING count(DISTINCT name) >= 2
"""


def athlete_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Athletes whose rows spell the name in two or more ways, and whether trimming and upper-casing
    makes the spellings agree."""
    rows = entries(spark, source).select("athlete_id", "name")
    grouped = rows.groupBy("athlete_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.size(F.collect_set(F.upper(trim_ws("name")))).alias("_folded"),
    )
    return (
        grouped.withColumn("variants", F.size("names"))
        .filter(F.col("variants") >= 2)
        .select("athlete_id", "names", "variants", (F.col("_folded") == 1).alias("same_when_folded"))
    )
