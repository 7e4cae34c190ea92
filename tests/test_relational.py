"""The catalog as linked tables: every link leads somewhere, and ids outlast the loads."""

from __future__ import annotations

import os

from conftest import duckdb_rows
from pyspark.sql import functions as F

from tallyspark.plans.relational import catalog_relational_tables, stable_ids
from tallyspark.plans.sqlparts import CURRENT_TITLES, split_list_sql
from tallyspark.sources.keyed_table import merge_into
from tallyspark.sources.tables import read_table

CREDITS_SQL = " UNION ALL ".join(
    f"""SELECT show_id, '{role}' AS role, unnest(range(1, len(s) + 1)) AS position, unnest(s) AS name
        FROM (SELECT show_id, {split_list_sql(f'"{role}"')} AS s FROM {CURRENT_TITLES})"""
    for role in ("director", "cast")
)


def test_tables_link_up_and_ids_outlast_later_loads(spark, odd, scratch):
    out, less = os.path.join(scratch, "tables"), os.path.join(scratch, "less")
    first = catalog_relational_tables(spark, odd, out).collect()
    _, want = duckdb_rows(odd, CREDITS_SQL)
    assert sorted((r.show_id, r.role, r.position, r.name) for r in first) == sorted(want)
    ids = {r.name: r.person_id for r in first}
    assert len(set(ids.values())) == len(ids) and all(ids[r.name] == r.person_id for r in first)
    table = lambda name: spark.read.parquet(f"{out}/{name}")
    for links, name in (("title_genres", "genres"), ("title_countries", "countries")):
        assert table(name).count() == table(name).select("id").distinct().count() == table(name).select("name").distinct().count()
        assert table(links).count() > 0 == table(links).join(table(name), "id", "left_anti").count()
        assert table(links).join(table("titles"), "show_id", "left_anti").count() == 0

    # A load without most titles, and then all of them again.
    read_table(spark, odd, "titles").filter("crc32(show_id) % 5 = 0").write.parquet(f"{less}/titles.parquet")
    assert {r.name: r.person_id for r in catalog_relational_tables(spark, less, out).collect()}.items() <= ids.items()
    assert {r.name: r.person_id for r in catalog_relational_tables(spark, odd, out).collect()} == ids


def test_a_taken_id_is_given_to_nobody_else(spark, scratch):
    names = lambda *found: spark.createDataFrame([(n,) for n in found], "name string")
    path = os.path.join(scratch, "ids")
    taken = names("new").select(F.lit("old").alias("name"), F.xxhash64("name").alias("id"))
    merge_into(spark, taken, path, "name", "id")
    ids = {r.name: r.id for r in stable_ids(spark, names("new", "old"), path).collect()}
    assert ids["old"] == taken.first().id != ids["new"]
    assert {r.name: r.id for r in stable_ids(spark, names("new"), path).collect()} == ids
