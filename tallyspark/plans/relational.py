"""The current catalog as linked tables, with ids that stay the same from load to load."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import split_list
from tallyspark.operators.joins import join_spread
from tallyspark.plans.catalog import current_titles
from tallyspark.session import cut_lineage, work_path
from tallyspark.sources.keyed_table import merge_into, read_snapshot


def stable_ids(spark: SparkSession, names: DataFrame, registry: str) -> DataFrame:
    """(name, id) for every name that the registry has ever seen, those in ``names`` (name) included.

    A new name gets a hash of itself as its id, or another one if that is taken. The keyed table at ``registry``
    remembers it for good, so it keeps the id even if it is missing from later loads.
    """
    known, fresh = read_snapshot(spark, registry), names.select("name").distinct()
    if known is not None:
        fresh = fresh.join(known, "name", "left_anti")
    fresh = fresh.withColumn("id", F.xxhash64("name")).transform(cut_lineage)
    for attempt in itertools.count(1):
        ids = fresh if known is None else fresh.unionByName(known)
        taken = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        if taken.isEmpty():
            break
        another = F.when(F.col("n").isNotNull(), F.xxhash64("name", F.lit(attempt))).otherwise(F.col("id"))
        fresh = fresh.join(taken, "id", "left").select("name", another.alias("id")).transform(cut_lineage)
    merge_into(spark, fresh, registry, "name", "id")
    found = read_snapshot(spark, registry)
    return fresh if found is None else found


def _elements(cur: DataFrame, column: str) -> DataFrame:
    """(show_id, position, name) for each element of a list field, positions from 1."""
    each = cur.select("show_id", F.posexplode(split_list(column)).alias("_at", "name"))
    return each.select("show_id", (F.col("_at") + 1).alias("position"), "name")


def catalog_relational_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Split the current catalog into linked tables under ``output`` and return the credits.

    ====================================  =====================================================
    titles                                one row per title, without its lists
    people, genres, countries             id and name of each one that the catalog mentions
    credits                               show_id, role (director or cast), position, person_id, name
    title_genres, title_countries         show_id, position and the id of the genre or country
    ====================================  =====================================================

    Each load replaces these tables. The ids come from ``<output>/ids``, which only grows: a name has one id in all
    roles, titles and loads.
    """
    output = output or work_path(spark, "relational")
    lists = {"people": ("director", "cast"), "genres": ("listed_in",), "countries": ("country",)}
    single = ["type", "title", "date_added", "release_year", "rating", "duration", "description"]
    cur = current_titles(spark, source, [*single, *itertools.chain(*lists.values())]).transform(cut_lineage)
    store = lambda df, name: df.write.mode("overwrite").parquet(f"{output}/{name}")

    store(cur.select("show_id", *single), "titles")
    for name, columns in lists.items():
        links = [_elements(cur, c).withColumn("role", F.lit(c)) for c in columns]
        links = (links[0] if len(links) == 1 else links[0].unionByName(links[1])).transform(cut_lineage)
        mentioned = links.select("name").distinct()
        ids = stable_ids(spark, mentioned, f"{output}/ids/{name}").join(mentioned, "name", "left_semi").transform(cut_lineage)
        store(ids.select("id", "name"), name)
        linked = join_spread(links, ids, "name", "show_id")
        if name == "people":
            store(linked.select("show_id", "role", "position", F.col("id").alias("person_id"), "name"), "credits")
        else:
            store(linked.select("show_id", "position", "id"), f"title_{name}")
    return spark.read.parquet(f"{output}/credits")
