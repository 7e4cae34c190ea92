"""Approximate answers for very large inputs, and a reproducible stratified sample.

The exact versions of these questions need a full distinct or sort per group. The estimates below read the
data once, keep a fixed-size summary per group or per partition, and state their error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import digits_to_int, split_list
from tallyspark.operators.sampling import stratified_sample
from tallyspark.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from tallyspark.plans.catalog import current_titles
from tallyspark.sources.tables import ENTRY_TABLE, read_table


def approx_distinct_athletes_per_games(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes per Games (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = read_table(spark, source, ENTRY_TABLE).select("games", "athlete_id")
    return rows.groupBy("games").agg(approx_distinct("athlete_id", rsd).alias("athletes_estimate"))


def approx_distinct_cast_per_country(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cast members per production country of the current catalog.

    (country, cast member) pairs are formed inside each title row; a country present on a large share of
    titles only feeds its own fixed-size sketch. A country whose titles credit nobody has an estimate of 0.
    """
    cur = current_titles(spark, source, ["cast", "country"])
    pairs = cur.select(F.explode(split_list("country")).alias("country"), split_list("cast").alias("c")).select(
        "country", F.explode_outer("c").alias("actor")
    )
    return pairs.groupBy("country").agg(approx_distinct("actor", rsd).alias("cast_estimate"))


def approx_age_quantiles_per_sport(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of entry age per sport, each within n/accuracy ranks; n is exact."""
    rows = read_table(spark, source, ENTRY_TABLE).select("sport", digits_to_int("age").alias("age"))
    aged = rows.filter(F.col("age").isNotNull())
    q = approx_quantiles("age", [0.5, 0.9], accuracy)
    return aged.groupBy("sport").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sport", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )


def approx_top_actors(spark: SparkSession, source: str, epsilon: float = 0.001) -> DataFrame:
    """Most credited cast members from one pass with a bounded summary.

    With M credits in total: every actor with at least 2*epsilon*M credits appears, none with fewer than
    epsilon*M, and each count_estimate is within epsilon*M of the true count.
    """
    cur = current_titles(spark, source, ["cast"])
    credits = cur.select(F.explode(split_list("cast")).alias("actor"))
    return frequent_items(credits, "actor", epsilon).select(F.col("item").alias("actor"), "count_estimate")


def sample_entries_per_sport(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of each sport's entry rows, drawn reproducibly from ``seed``; whole rows."""
    rows = read_table(spark, source, ENTRY_TABLE)
    return stratified_sample(rows, "sport", fraction, seed)
