"""The history of every title: what the catalog said about it, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.versions import with_previous_version
from tallyspark.plans.catalog import titles
from tallyspark.session import cut_lineage, work_path
from tallyspark.sources.keyed_table import change_buckets, read_snapshot

KEY, TIME = "show_id", "updated_at"

TITLE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM titles),
c AS (SELECT *, row_number() OVER w = 1 OR (type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description)
        IS DISTINCT FROM (lag(type) OVER w, lag(title) OVER w, lag(director) OVER w, lag("cast") OVER w, lag(country) OVER w, lag(date_added) OVER w,
                          lag(release_year) OVER w, lag(rating) OVER w, lag(duration) OVER w, lag(listed_in) OVER w, lag(description) OVER w) AS changed
      FROM v WINDOW w AS (PARTITION BY show_id ORDER BY updated_at))
SELECT * EXCLUDE (updated_at, changed), updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY show_id ORDER BY updated_at) AS valid_to
FROM c WHERE changed
"""


def mark_changes(versions: DataFrame) -> DataFrame:
    """``versions`` without repeats, with ``changed`` and ``valid_to``.

    A version is a change if it differs from the title's previous one in any column but the export time. It is valid
    until the next change. A title with very many versions is spread over several tasks.
    """
    columns = versions.columns
    rest = [c for c in columns if c not in (KEY, TIME)]
    single = versions.groupBy(KEY, TIME).agg(F.max(F.struct(*rest)).alias("_row")).select(KEY, TIME, "_row.*").select(*columns)
    content = lambda row: F.struct(*(F.col(f"{row}`{c}`") for c in rest))
    compared = with_previous_version(single, KEY, TIME)
    marked = compared.withColumn("changed", F.col("_prev").isNull() | ~content("").eqNullSafe(content("_prev."))).drop("_prev")
    marked = cut_lineage(marked)  # read for the ends of the periods and for the rows

    backwards = marked.filter("changed").select(KEY, TIME, (-F.unix_micros(TIME)).alias("_back"))
    ends = with_previous_version(backwards, KEY, "_back").select(KEY, TIME, F.col(f"_prev.{TIME}").alias("valid_to")).filter("valid_to IS NOT NULL")
    return marked.join(ends, [KEY, TIME], "left").select(*columns, "changed", "valid_to")


def merge_title_versions(spark: SparkSession, versions: DataFrame, history: str, snapshot: int | None = None) -> None:
    """Add title versions to the stored history at ``history``.

    The history is a keyed table of all versions, in which each one is marked as a change or not. A late version can
    therefore split a period or join two. Batches may come in any order, and merging one again changes nothing; only
    the buckets of its titles are written anew.
    """

    def merged(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        known = new if stored is None else stored.select(*new.columns).unionByName(new)
        return mark_changes(known)

    change_buckets(spark, versions, history, KEY, merged, snapshot)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """One row for each period in which a title stayed the same: its columns, valid_from and valid_to."""
    stored = read_snapshot(spark, history)
    columns = [c for c in stored.columns if c not in (TIME, "changed", "valid_to")]
    return stored.filter("changed").select(*columns, F.col(TIME).alias("valid_from"), "valid_to")


def catalog_at(history: DataFrame, moment) -> DataFrame:
    """The catalog as it stood at ``moment`` (a timestamp or its text), from the rows of a history."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def title_history(spark: SparkSession, source: str, history: str | None = None) -> DataFrame:
    """The full history of every title: each version of it with the time for which it was the current one.

    The versions of ``source`` are merged into the stored history, a new one if no ``history`` is given. Versions that
    agree in everything but their export time make one period; ``valid_to`` is null for the present one.
    """
    history = history or work_path(spark, "title-history")
    merge_title_versions(spark, titles(spark, source), history)
    return read_history(spark, history)
