"""Catalog jobs: normalising list fields and counting the current catalog by year, country, genre and cast.

The titles table holds every exported version of a title. The *current catalog* is the latest version
per ``show_id`` (``operators.versions.latest_per_key``), resolved once per job with only the columns the
job reads. List fields are comma-joined text and are split with ``functions.split_list``; a title counts
once per list element, so a repeated element counts twice unless a job says otherwise.

Counting jobs explode list elements and aggregate them with a partial aggregate before the shuffle, so
a country or genre present on a large share of titles costs one row per input partition on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import added_on, fold, split_date, split_list, trim_ws, whole_word_match
from tallyspark.operators.aggregates import argmax_by, count_by
from tallyspark.operators.filters import filter_excludes
from tallyspark.operators.ranking import top_k
from tallyspark.operators.reshape import split_multivalue
from tallyspark.operators.similarity import similar_sets
from tallyspark.operators.versions import latest_per_key, with_previous_version
from tallyspark.plans.sqlparts import CURRENT_TITLES, added_on_sql, folded_sql, split_date_sql, split_list_sql, trim_ws_sql
from tallyspark.session import cut_lineage, ensure_checkpoint_dir
from tallyspark.sources.sinks import export_csv, replace_table
from tallyspark.sources.tables import TITLES_TABLE, read_table

LIST_FIELDS = ("director", "cast", "country", "listed_in")


def titles(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, TITLES_TABLE)


def current_titles(spark: SparkSession, source: str, columns=None) -> DataFrame:
    """The latest version of each title, restricted to ``columns`` (plus the key and timestamp)."""
    return latest_per_key(titles(spark, source), "show_id", "updated_at", columns)


def materialize_current_catalog(spark: SparkSession, source: str, output: str) -> str:
    """Write the current catalog (latest version per title, all columns) as ``<output>/titles.parquet``
    and return ``output``, so that many questions can run over it without resolving versions again.

    Every catalog job accepts the returned folder as its source: on a table that already holds one row
    per show_id, the latest-version step returns it unchanged.
    """
    versions = titles(spark, source)
    latest_per_key(versions, "show_id", "updated_at").select(*versions.columns).write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/{TITLES_TABLE}.parquet"
    )
    return output


# --- normalisation -------------------------------------------------------------------------------------

NORMALIZE_CATALOG_SQL = f"""
SELECT show_id, type, title,
       {split_list_sql('director')} AS director, {split_list_sql('"cast"')} AS "cast",
       {split_list_sql('country')} AS country, {split_list_sql('listed_in')} AS listed_in,
       {split_date_sql('date_added')} AS date_added, CAST(release_year AS VARCHAR) AS release_year,
       {added_on_sql('date_added')} AS added_on, rating, duration, description, updated_at
FROM titles
"""

NORMALIZED_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "listed_in", "date_added",
    "release_year", "added_on", "rating", "duration", "description", "updated_at",
]


def normalize(df: DataFrame) -> DataFrame:
    """List fields to arrays, the added date to ``[month day, year]`` plus a parsed ``added_on`` date,
    and the release year to text. One projection, no shuffle."""
    return df.select(
        "show_id", "type", "title",
        *[split_list(c).alias(c) for c in LIST_FIELDS],
        split_date("date_added").alias("date_added"),
        F.col("release_year").cast("string").alias("release_year"),
        added_on("date_added").alias("added_on"),
        "rating", "duration", "description", "updated_at",
    )


def normalize_catalog(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Every titles row, versions and repeats included, with typed list and date columns.

    With ``output`` the normalised catalog is written there as a table, replacing earlier output.
    """
    result = normalize(titles(spark, source))
    if output:
        replace_table(result, output)
    return result


# --- the aggregation questions over the current catalog --------------------------------------------------

TITLES_ADDED_IN_YEAR_SQL = f"""
SELECT show_id, type, title FROM {CURRENT_TITLES}
WHERE list_contains({split_date_sql('date_added')}, '2019')
"""


def titles_added_in_year(spark: SparkSession, source: str, year: int = 2019, output: str | None = None) -> DataFrame:
    """Current titles whose added date's year part is ``year`` (the added year, not the release year)."""
    cur = current_titles(spark, source, ["type", "title", "date_added"])
    result = cur.filter(F.array_contains(split_date("date_added"), str(year))).select("show_id", "type", "title")
    if output:
        replace_table(result, output)
    return result


TV_SHOWS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({split_list_sql('country')}) AS country FROM {CURRENT_TITLES} WHERE type = 'TV Show')
GROUP BY country
"""


def tv_shows_per_country(
    spark: SparkSession, source: str, kind: str = "TV Show", output: str | None = None, export: str | None = None
) -> DataFrame:
    """Current titles of type ``kind`` per country element; a country listed twice in a title counts twice."""
    cur = current_titles(spark, source, ["type", "country"])
    elements = cur.filter(F.col("type") == kind).select(F.explode(split_list("country")).alias("country"))
    result = count_by(elements, ["country"])
    _publish(result, output, export, [F.col("count").desc(), F.col("country")])
    return result


TITLES_PER_GENRE_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({split_list_sql('listed_in')}) AS genre FROM {CURRENT_TITLES})
GROUP BY genre
"""


def titles_per_genre(spark: SparkSession, source: str, output: str | None = None, export: str | None = None) -> DataFrame:
    """(title, genre element) pairs per genre over the current catalog."""
    cur = current_titles(spark, source, ["listed_in"])
    result = count_by(cur.select(F.explode(split_list("listed_in")).alias("genre")), ["genre"])
    _publish(result, output, export, [F.col("count").desc(), F.col("genre")])
    return result


TOP_ACTORS_SQL = f"""
SELECT actor, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({split_list_sql('"cast"')}) AS actor FROM {CURRENT_TITLES})
GROUP BY actor ORDER BY count DESC, actor LIMIT 20
"""


def actor_credits(spark: SparkSession, source: str) -> DataFrame:
    """Credits per cast element of the current catalog (a name repeated within a title counts twice)."""
    cur = current_titles(spark, source, ["cast"])
    return count_by(cur.select(F.explode(split_list("cast")).alias("actor")), ["actor"])


def top_actors(spark: SparkSession, source: str, k: int = 20, output: str | None = None, export: str | None = None) -> DataFrame:
    """The k most credited cast members, ties cut by name."""
    result = top_k(actor_credits(spark, source), [F.col("count").desc(), F.col("actor")], k)
    _publish(result, output, export, [F.col("count").desc(), F.col("actor")])
    return result


TOP_GENRE_PER_ACTOR_SQL = f"""
WITH t AS (SELECT {split_list_sql('"cast"')} AS c, {split_list_sql('listed_in')} AS g FROM {CURRENT_TITLES}),
p AS (SELECT unnest(c) AS actor, g FROM t),
q AS (SELECT actor, unnest(g) AS genre FROM p),
n AS (SELECT actor, genre, CAST(count(*) AS BIGINT) AS count FROM q GROUP BY ALL)
SELECT actor, genre, count FROM n
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY count DESC, genre) = 1
"""


def top_genre_per_actor(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Each cast member's most frequent genre over (cast element, genre element) pairs of current titles.

    Pairs are formed inside each title row and counted before the per-actor choice, so the window sees
    one row per (actor, genre).
    """
    cur = current_titles(spark, source, ["cast", "listed_in"])
    pairs = cur.select(F.explode(split_list("cast")).alias("actor"), split_list("listed_in").alias("g")).select(
        "actor", F.explode("g").alias("genre")
    )
    counts = count_by(pairs, ["actor", "genre"])
    result = argmax_by(counts, ["actor"], [F.col("count").desc(), F.col("genre")])
    if output:
        replace_table(result, output)
    return result


def _publish(result: DataFrame, output: str | None, export: str | None, order) -> None:
    if output:
        replace_table(result, output)
    if export:
        export_csv(result, export, order)


# --- catalog growth and composition ---------------------------------------------------------------------

TITLES_ADDED_PER_YEAR_BY_TYPE_SQL = f"""
WITH c AS (SELECT type, {added_on_sql('date_added')} AS d FROM {CURRENT_TITLES}),
g AS (SELECT CAST(year(d) AS INTEGER) AS year, type, CAST(count(*) AS BIGINT) AS titles
      FROM c WHERE d IS NOT NULL GROUP BY ALL)
SELECT year, type, titles,
       CAST(sum(titles) OVER (PARTITION BY type ORDER BY year ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative
FROM g
"""


def titles_added_per_year_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Current titles per year added and type, with the running total per type."""
    cur = current_titles(spark, source, ["type", "date_added"])
    counts = (
        cur.select(F.year(added_on("date_added")).alias("year"), "type")
        .filter(F.col("year").isNotNull())
        .groupBy("year", "type")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    w = Window.partitionBy("type").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative", F.sum("titles").over(w))


CATALOG_GROWTH_MONTHLY_SQL = f"""
WITH c AS (SELECT {added_on_sql('date_added')} AS d FROM {CURRENT_TITLES}),
g AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS added
      FROM c WHERE d IS NOT NULL GROUP BY ALL)
SELECT month, added, CAST(sum(added) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total FROM g
"""


def catalog_growth_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Titles joining the current catalog per calendar month, with the running total.

    The running total is a window over one row per month, so its single partition is bounded by the
    number of months, not by the catalog size.
    """
    cur = current_titles(spark, source, ["date_added"])
    months = (
        cur.select(F.trunc(added_on("date_added"), "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_total", F.sum("added").over(w))


TITLES_PER_DECADE_AND_GENRE_SQL = f"""
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, genre, CAST(count(*) AS BIGINT) AS count
FROM (SELECT release_year, unnest({split_list_sql('listed_in')}) AS genre FROM {CURRENT_TITLES})
GROUP BY ALL
"""


def titles_per_decade_and_genre(spark: SparkSession, source: str) -> DataFrame:
    """(title, genre element) pairs per release decade and genre."""
    cur = current_titles(spark, source, ["release_year", "listed_in"])
    rows = cur.select(
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"),
        F.explode(split_list("listed_in")).alias("genre"),
    )
    return count_by(rows, ["decade", "genre"])


TOP_DIRECTORS_SQL = f"""
WITH d AS (SELECT DISTINCT show_id, type, director
           FROM (SELECT show_id, type, unnest({split_list_sql('director')}) AS director FROM {CURRENT_TITLES}))
SELECT director, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(CASE WHEN type = 'Movie' THEN 1 END) AS BIGINT) AS movies,
       CAST(count(CASE WHEN type = 'TV Show' THEN 1 END) AS BIGINT) AS shows
FROM d GROUP BY director ORDER BY titles DESC, director LIMIT 20
"""


def top_directors(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The k directors listed on most current titles, with their film and show counts."""
    cur = current_titles(spark, source, ["type", "director"])
    rows = cur.select("type", F.explode(F.array_distinct(split_list("director"))).alias("director"))
    counts = rows.groupBy("director").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("shows"),
    )
    return top_k(counts, [F.col("titles").desc(), F.col("director")], k)


COUNTRY_GENRE_COUNTS_SQL = f"""
WITH t AS (SELECT show_id, {split_list_sql('country')} AS c, {split_list_sql('listed_in')} AS g FROM {CURRENT_TITLES}),
p AS (SELECT DISTINCT show_id, country, genre FROM (SELECT show_id, unnest(c) AS country, g FROM t), unnest(g) AS u(genre))
SELECT country, genre, CAST(count(*) AS BIGINT) AS titles FROM p GROUP BY ALL
"""


def country_genre_counts(spark: SparkSession, source: str) -> DataFrame:
    """Current titles per (country element, genre element) pair, each title once per pair."""
    cur = current_titles(spark, source, ["country", "listed_in"])
    rows = cur.select(
        F.explode(F.array_distinct(split_list("country"))).alias("country"),
        F.array_distinct(split_list("listed_in")).alias("g"),
    ).select("country", F.explode("g").alias("genre"))
    return rows.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("titles"))


GENRE_COOCCURRENCE_SQL = f"""
WITH c AS (SELECT show_id, list_distinct({split_list_sql('listed_in')}) AS g FROM {CURRENT_TITLES}),
e AS (SELECT show_id, unnest(g) AS genre FROM c),
n AS (SELECT count(*) AS n FROM {CURRENT_TITLES}),
gc AS (SELECT genre, count(*) AS cnt FROM e GROUP BY genre),
p AS (SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
      FROM e a JOIN e b ON a.show_id = b.show_id AND a.genre < b.genre GROUP BY ALL)
SELECT genre_a, genre_b, CAST(titles AS BIGINT) AS titles,
       CAST(titles AS DOUBLE) * n.n / (CAST(ga.cnt AS DOUBLE) * gb.cnt) AS lift
FROM p JOIN gc ga ON ga.genre = p.genre_a JOIN gc gb ON gb.genre = p.genre_b, n
"""


def ordered_pairs(arr):
    """All (a, b) pairs with a before b in an array, as structs; the pairs of one row stay in that row."""
    return F.flatten(
        F.transform(arr, lambda x, i: F.transform(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))), lambda y: F.named_struct(F.lit("a"), x, F.lit("b"), y)))
    )


def genre_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Titles sharing each pair of different genres, with lift = titles * N / (titles_a * titles_b).

    One pass over the current catalog: every title emits one item per distinct genre, one per pair of its
    own genres (sorted, so genre_a < genre_b) and one title marker, and a single aggregation counts them
    all. The counts are bounded by the genre pool, so they are checkpointed once and joined with
    themselves for the per-genre totals.
    """
    ensure_checkpoint_dir(spark)
    cur = current_titles(spark, source, ["listed_in"])
    g = F.coalesce(F.array_sort(F.array_distinct(split_list("listed_in"))), F.array().cast("array<string>"))
    items = F.concat(
        F.array(F.named_struct(F.lit("a"), F.lit(None).cast("string"), F.lit("b"), F.lit(None).cast("string"))),
        F.transform(g, lambda x: F.named_struct(F.lit("a"), x, F.lit("b"), F.lit(None).cast("string"))),
        ordered_pairs(g),
    )
    counts = (
        cur.select(F.explode(items).alias("i"))
        .groupBy(F.col("i.a").alias("a"), F.col("i.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .transform(cut_lineage)
    )
    n_titles = counts.filter(F.col("a").isNull()).agg(F.sum("n")).first()[0] or 0
    singles = counts.filter(F.col("a").isNotNull() & F.col("b").isNull())
    pairs = counts.filter(F.col("b").isNotNull()).select(F.col("a").alias("genre_a"), F.col("b").alias("genre_b"), F.col("n").alias("titles"))
    a = singles.select(F.col("a").alias("genre_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("a").alias("genre_b"), F.col("n").alias("n_b"))
    return pairs.join(a, "genre_a").join(b, "genre_b").select(
        "genre_a",
        "genre_b",
        "titles",
        (F.col("titles").cast("double") * F.lit(float(n_titles)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


RELEASE_TO_ADDED_LAG_SQL = f"""
WITH c AS (SELECT type, CAST(year({added_on_sql('date_added')}) - release_year AS INTEGER) AS lag
           FROM {CURRENT_TITLES} WHERE {added_on_sql('date_added')} IS NOT NULL)
SELECT type, CAST(count(*) AS BIGINT) AS titles, avg(lag) AS mean_lag, max(lag) AS max_lag,
       CAST(count(CASE WHEN lag < 0 THEN 1 END) AS BIGINT) AS negative
FROM c GROUP BY type
"""


def release_to_added_lag(spark: SparkSession, source: str) -> DataFrame:
    """Years between release and joining the catalog, per type: count, mean, maximum and negatives."""
    cur = current_titles(spark, source, ["type", "date_added", "release_year"])
    lag = (F.year(added_on("date_added")) - F.col("release_year")).cast("int")
    rows = cur.select("type", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


DURATION_STATS_PER_GENRE_SQL = f"""
WITH c AS (
  SELECT list_distinct({split_list_sql('listed_in')}) AS g,
         CASE WHEN regexp_matches(duration, '^[0-9]+ min') THEN TRY_CAST(regexp_extract(duration, '^([0-9]+) min', 1) AS BIGINT) END AS minutes,
         CASE WHEN regexp_matches(duration, '^[0-9]+ Season') THEN TRY_CAST(regexp_extract(duration, '^([0-9]+) Season', 1) AS BIGINT) END AS seasons
  FROM {CURRENT_TITLES}),
e AS (SELECT unnest(g) AS genre, minutes, seasons FROM c)
SELECT genre, CAST(count(minutes) AS BIGINT) AS films, avg(minutes) AS mean_minutes,
       CAST(count(seasons) AS BIGINT) AS shows, avg(seasons) AS mean_seasons
FROM e GROUP BY genre
"""


def duration_stats_per_genre(spark: SparkSession, source: str) -> DataFrame:
    """Mean film length in minutes and mean show length in seasons per genre (distinct genres per title)."""
    cur = current_titles(spark, source, ["listed_in", "duration"])
    d = F.col("duration")
    minutes = F.when(d.rlike("^[0-9]+ min"), F.regexp_extract(d, "^([0-9]+) min", 1).try_cast("bigint"))
    seasons = F.when(d.rlike("^[0-9]+ Season"), F.regexp_extract(d, "^([0-9]+) Season", 1).try_cast("bigint"))
    rows = cur.select(
        F.explode(F.array_distinct(split_list("listed_in"))).alias("genre"), minutes.alias("minutes"), seasons.alias("seasons")
    )
    return rows.groupBy("genre").agg(
        F.count("minutes").alias("films"),
        F.avg("minutes").alias("mean_minutes"),
        F.count("seasons").alias("shows"),
        F.avg("seasons").alias("mean_seasons"),
    )


RATING_DISTRIBUTION_PER_TYPE_SQL = f"""
WITH g AS (SELECT type, rating, count(*) AS titles FROM {CURRENT_TITLES} GROUP BY ALL)
SELECT type, rating, CAST(titles AS BIGINT) AS titles,
       CAST(titles AS DOUBLE) / sum(titles) OVER (PARTITION BY type) AS share
FROM g
"""


def rating_distribution_per_type(spark: SparkSession, source: str) -> DataFrame:
    """Current titles per (type, rating), a null rating being its own group, with the share within the type."""
    cur = current_titles(spark, source, ["type", "rating"])
    counts = cur.groupBy("type", "rating").agg(F.count(F.lit(1)).alias("titles"))
    return counts.withColumn("share", F.col("titles").cast("double") / F.sum("titles").over(Window.partitionBy("type")))


CATALOG_MISSING_FIELDS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST(count(*) FILTER (WHERE {q} IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE {trim_ws_sql(q)} = '') AS BIGINT) AS empty_count,
       CAST({f"count(*) FILTER (WHERE {trim_ws_sql(q)} <> '' AND {added_on_sql(q)} IS NULL)" if f == 'date_added' else '0'} AS BIGINT) AS unparsable_date
FROM {CURRENT_TITLES}"""
    for f, q in (("director", "director"), ("cast", '"cast"'), ("country", "country"), ("date_added", "date_added"), ("rating", "rating"))
)

OPTIONAL_FIELDS = ("director", "cast", "country", "date_added", "rating")


def catalog_missing_fields_report(spark: SparkSession, source: str) -> DataFrame:
    """Per optional field: current titles where it is null, empty or white space, and unparsable dates.

    One aggregation pass computes every count; the single result row is then unpivoted to one row per field.
    """
    cur = current_titles(spark, source, list(OPTIONAL_FIELDS))
    aggs = []
    for f in OPTIONAL_FIELDS:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__null"))
        aggs.append(F.count_if(trim_ws(f) == "").alias(f"{f}__empty"))
        if f == "date_added":
            aggs.append(F.count_if((trim_ws(f) != "") & added_on(f).isNull()).alias(f"{f}__unparsable"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f}__unparsable"))
    wide = cur.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`, `{f}__unparsable`" for f in OPTIONAL_FIELDS)
    return wide.selectExpr(f"stack({len(OPTIONAL_FIELDS)}, {stack}) AS (field, null_count, empty_count, unparsable_date)")


# --- cast members ---------------------------------------------------------------------------------------

ACTOR_FILMOGRAPHY_SQL = f"""
WITH a AS (SELECT DISTINCT actor, show_id, release_year
           FROM (SELECT show_id, release_year, unnest({split_list_sql('"cast"')}) AS actor FROM {CURRENT_TITLES}))
SELECT actor, CAST(count(*) AS INTEGER) AS titles, min(release_year) AS first_year, max(release_year) AS last_year,
       list(show_id ORDER BY release_year, show_id) AS show_ids
FROM a GROUP BY actor
"""


def actor_filmography(spark: SparkSession, source: str) -> DataFrame:
    """Every cast member's current titles in release order (then show_id), with first and last year."""
    cur = current_titles(spark, source, ["cast", "release_year"])
    rows = cur.select("show_id", "release_year", F.explode(F.array_distinct(split_list("cast"))).alias("actor"))
    grouped = rows.groupBy("actor").agg(
        F.array_sort(F.collect_list(F.struct("release_year", "show_id"))).alias("s"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )
    return grouped.select(
        "actor",
        F.size("s").alias("titles"),
        "first_year",
        "last_year",
        F.transform("s", lambda x: x["show_id"]).alias("show_ids"),
    )


COSTAR_PAIRS_TOP_SQL = f"""
WITH a AS (SELECT DISTINCT show_id, actor
           FROM (SELECT show_id, unnest({split_list_sql('"cast"')}) AS actor FROM {CURRENT_TITLES}))
SELECT x.actor AS actor_a, y.actor AS actor_b, CAST(count(*) AS BIGINT) AS shared
FROM a x JOIN a y ON x.show_id = y.show_id AND x.actor < y.actor
GROUP BY ALL ORDER BY shared DESC, actor_a, actor_b LIMIT 50
"""


def costar_pairs_top(spark: SparkSession, source: str, k: int = 50) -> DataFrame:
    """The k pairs of cast members credited together on most current titles.

    Pairs are formed within each title's own distinct cast list and counted with a partial aggregate.
    """
    cur = current_titles(spark, source, ["cast"])
    cast = cur.select(F.array_sort(F.array_distinct(split_list("cast"))).alias("c"))
    pairs = cast.select(F.explode(ordered_pairs(F.col("c"))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("actor_a"), F.col("p.b").alias("actor_b")).agg(F.count(F.lit(1)).alias("shared"))
    return top_k(counts, [F.col("shared").desc(), F.col("actor_a"), F.col("actor_b")], k)


DIRECTOR_ACTOR_COLLABORATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT show_id, director
           FROM (SELECT show_id, unnest({split_list_sql('director')}) AS director FROM {CURRENT_TITLES})),
a AS (SELECT DISTINCT show_id, actor
      FROM (SELECT show_id, unnest({split_list_sql('"cast"')}) AS actor FROM {CURRENT_TITLES}))
SELECT director, actor, CAST(count(*) AS BIGINT) AS titles
FROM d JOIN a USING (show_id) GROUP BY ALL HAVING count(*) >= 2
"""


def director_actor_collaborations(spark: SparkSession, source: str, min_titles: int = 2) -> DataFrame:
    """(director, cast member) pairs sharing at least ``min_titles`` current titles."""
    cur = current_titles(spark, source, ["director", "cast"])
    rows = cur.select(
        F.explode(F.array_distinct(split_list("director"))).alias("director"),
        F.array_distinct(split_list("cast")).alias("c"),
    ).select("director", F.explode("c").alias("actor"))
    counts = rows.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("titles"))
    return counts.filter(F.col("titles") >= min_titles)


ACTOR_COUNTRY_REACH_SQL = f"""
WITH c AS (SELECT show_id, {split_list_sql('"cast"')} AS ca, {split_list_sql('country')} AS co,
                  {split_list_sql('listed_in')} AS ge FROM {CURRENT_TITLES}),
a AS (SELECT show_id, unnest(ca) AS actor, co, ge FROM c),
t AS (SELECT actor, count(DISTINCT show_id) AS titles FROM a GROUP BY actor),
cc AS (SELECT actor, count(DISTINCT country) AS countries FROM (SELECT actor, unnest(co) AS country FROM a) GROUP BY actor),
gg AS (SELECT actor, count(DISTINCT genre) AS genres FROM (SELECT actor, unnest(ge) AS genre FROM a) GROUP BY actor)
SELECT t.actor, CAST(t.titles AS BIGINT) AS titles, CAST(coalesce(cc.countries, 0) AS BIGINT) AS countries,
       CAST(coalesce(gg.genres, 0) AS BIGINT) AS genres
FROM t LEFT JOIN cc USING (actor) LEFT JOIN gg USING (actor)
"""


def actor_country_reach(spark: SparkSession, source: str) -> DataFrame:
    """Per cast member: distinct current titles, and distinct countries and genres over those titles.

    Each title emits one tagged item per (cast member, title / country / genre); after a distinct, a
    single aggregation counts the three kinds, instead of three separate distinct aggregations.
    """
    cur = current_titles(spark, source, ["cast", "country", "listed_in"])
    items = F.concat(
        F.array(F.named_struct(F.lit("kind"), F.lit("t"), F.lit("value"), F.col("show_id"))),
        F.transform(F.coalesce(split_list("country"), F.array()), lambda x: F.named_struct(F.lit("kind"), F.lit("c"), F.lit("value"), x)),
        F.transform(F.coalesce(split_list("listed_in"), F.array()), lambda x: F.named_struct(F.lit("kind"), F.lit("g"), F.lit("value"), x)),
    )
    tagged = (
        cur.select(F.explode(F.array_distinct(split_list("cast"))).alias("actor"), items.alias("items"))
        .select("actor", F.explode("items").alias("it"))
        .select("actor", F.col("it.kind").alias("kind"), F.col("it.value").alias("value"))
        .distinct()
    )
    return tagged.groupBy("actor").agg(
        F.count_if(F.col("kind") == "t").alias("titles"),
        F.count_if(F.col("kind") == "c").alias("countries"),
        F.count_if(F.col("kind") == "g").alias("genres"),
    )


# --- search and change history ---------------------------------------------------------------------------

TITLE_KEYWORD_SEARCH_SQL = f"""
SELECT show_id, title,
       regexp_matches(lower(title), '(^|[^\\pL\\pN])\\Qharbor\\E($|[^\\pL\\pN])') AS in_title,
       regexp_matches(lower(description), '(^|[^\\pL\\pN])\\Qharbor\\E($|[^\\pL\\pN])') AS in_description
FROM {CURRENT_TITLES}
WHERE regexp_matches(lower(title), '(^|[^\\pL\\pN])\\Qharbor\\E($|[^\\pL\\pN])')
   OR regexp_matches(lower(description), '(^|[^\\pL\\pN])\\Qharbor\\E($|[^\\pL\\pN])')
"""


def title_keyword_search(spark: SparkSession, source: str, word: str = "harbor") -> DataFrame:
    """Current titles whose name or description holds ``word`` as a whole word, ignoring case."""
    cur = current_titles(spark, source, ["title", "description"])
    in_title = whole_word_match("title", word)
    in_description = whole_word_match("description", word)
    return cur.select("show_id", "title", in_title.alias("in_title"), in_description.alias("in_description")).filter(
        F.col("in_title") | F.col("in_description")
    )


TITLE_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year",
    "rating", "duration", "listed_in", "description", "updated_at",
]
_COMPARED = sorted(c for c in TITLE_COLUMNS if c != "updated_at")

TITLE_CHANGE_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM titles),
w AS (SELECT *, lag(updated_at) OVER o AS previous_at,
             {", ".join(f'lag("{c}") OVER o AS "prev_{c}"' for c in _COMPARED)}
      FROM d WINDOW o AS (PARTITION BY show_id ORDER BY updated_at))
SELECT show_id, updated_at, previous_at,
       list_filter([{", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM "prev_{c}" THEN '{c}' END""" for c in _COMPARED)}],
                   lambda x: x IS NOT NULL) AS changed
FROM w WHERE previous_at IS NOT NULL
"""


def title_change_log(spark: SparkSession, source: str) -> DataFrame:
    """For every new version of a title, the sorted names of the fields that changed from the previous one.

    Exact copies are removed first with a de-duplicating aggregate, which collapses copies on the map side.
    The previous version of each row is then found by ``with_previous_version``, which spreads a title with
    very many versions over several tasks instead of one window partition.
    """
    versions = titles(spark, source).dropDuplicates(["show_id", "updated_at"])
    paired = with_previous_version(versions, "show_id", "updated_at")
    prev = F.col("_prev")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"`{c}`").eqNullSafe(prev[c]), F.lit(c)) for c in _COMPARED]), lambda x: x.isNotNull()
    )
    return paired.filter(prev.isNotNull()).select(
        "show_id", "updated_at", prev["updated_at"].alias("previous_at"), changed.alias("changed")
    )

CATALOG_VERSION_STATS_SQL = """
SELECT show_id, CAST(count(DISTINCT updated_at) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT updated_at) AS BIGINT) AS repeats,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM titles GROUP BY show_id
"""


def catalog_version_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per title: exported versions, exact repeat rows (rows with the same show_id and updated_at are
    copies), and the first and last export time."""
    rows = titles(spark, source).select("show_id", "updated_at")
    per_version = rows.groupBy("show_id", "updated_at").agg(F.count(F.lit(1)).alias("n"))
    return per_version.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
    )


# --- titles alike ----------------------------------------------------------------------------------------

SIMILAR_TITLES_ABOVE_SQL = f"""
WITH f AS (SELECT show_id, list_distinct(list_concat(
             list_transform(coalesce({split_list_sql('listed_in')}, []), lambda x: 'g:' || x),
             list_transform(coalesce({split_list_sql('"cast"')}, []), lambda x: 'c:' || x))) AS s FROM {CURRENT_TITLES}),
p AS (SELECT a.show_id, b.show_id AS other_id, len(list_intersect(a.s, b.s)) AS n, len(a.s) + len(b.s) AS total
      FROM f a JOIN f b ON a.show_id <> b.show_id AND len(a.s) > 0 AND len(b.s) > 0)
SELECT show_id, other_id, n / CAST(total - n AS DOUBLE) AS similarity FROM p WHERE 5 * n >= 4 * (total - n)
"""


def similar_titles_above(spark: SparkSession, source: str, t: float = 0.8) -> DataFrame:
    """Pairs of current titles whose genres and cast together are alike to at least ``t``, in both directions.

    Genres and cast members are elements of one set per title; see ``operators.similarity`` for how pairs are found.
    """
    named = lambda column, kind: F.transform(F.coalesce(split_list(column), F.array().cast("array<string>")), lambda x: F.concat(F.lit(kind), x))
    features = F.concat(named("listed_in", "g:"), named("cast", "c:"))
    cur = current_titles(spark, source, ["listed_in", "cast"]).select("show_id", features.alias("features"))
    return similar_sets(cur, "show_id", "features", t).withColumnRenamed("other", "other_id")


# --- family profile --------------------------------------------------------------------------------------

# Genres that a family profile doesn't show, as the catalog spells them.
BLOCKED_GENRES = ("Horror", "Horror Films", "Horror Series", "Crime", "Crime Films", "Crime Series")

FAMILY_PROFILE_TITLES_SQL = f"""
SELECT show_id, type, title FROM {CURRENT_TITLES}
WHERE NOT coalesce(list_has_any({split_list_sql('listed_in')}, {list(BLOCKED_GENRES)}), false)
"""


def family_profile_titles(spark: SparkSession, source: str, blocked=BLOCKED_GENRES) -> DataFrame:
    """Current titles with none of the ``blocked`` genres. One such genre hides the whole title; titles without any
    genre stay."""
    cur = split_multivalue(current_titles(spark, source, ["type", "title", "listed_in"]), ["listed_in"])
    return filter_excludes(cur, "listed_in", *blocked).select("show_id", "type", "title")


# --- works and people listed twice -----------------------------------------------------------------------

DUPLICATE_TITLE_CANDIDATES_SQL = f"""
WITH c AS (SELECT show_id, {folded_sql('title')} AS name, {folded_sql('type')} AS type, release_year FROM {CURRENT_TITLES})
SELECT name, type, release_year, list_sort(list(show_id)) AS show_ids FROM c GROUP BY name, type, release_year HAVING count(*) > 1
"""


def duplicate_title_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of current titles that agree in name, type and release year, case and white space aside: probably one work
    under several ids."""
    cur = current_titles(spark, source, ["title", "type", "release_year"])
    folded = cur.select("show_id", fold("title").alias("name"), fold("type").alias("type"), "release_year")
    groups = folded.groupBy("name", "type", "release_year").agg(F.array_sort(F.collect_set("show_id")).alias("show_ids"))
    return groups.filter(F.size("show_ids") > 1)


def credited_name_misspellings(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of credited names that differ by one character at most, case aside, with the current titles of each.

    If one name turns into another by inserting, deleting or replacing one character, then the two are equal after one
    character is taken out of one or both. Names meet under each form that they have then, so no name is compared with
    all others.
    """
    cur = current_titles(spark, source, ["director", "cast"])
    people = F.array_union(*(F.coalesce(split_list(c), F.array().cast("array<string>")) for c in ("director", "cast")))
    names = count_by(cur.select(F.explode(people).alias("name")), ["name"], "titles").withColumn("folded", F.lower("name")).transform(cut_lineage)
    text = F.col("folded")
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    keyed = names.select("*", F.explode(F.array_distinct(F.concat(F.array(text), without))).alias("form"))
    side = lambda x: keyed.select("form", *(F.col(c).alias(f"{c}_{x}") for c in ("name", "titles", "folded")))
    pairs = side("a").join(side("b"), "form").filter((F.col("name_a") < F.col("name_b")) & (F.levenshtein("folded_a", "folded_b") <= 1))
    return pairs.select("name_a", "name_b", "titles_a", "titles_b").distinct()
