"""Bounded-memory summaries, as thin names over Spark's own sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, epsilon: float) -> DataFrame:
    """(item, count_estimate) for the items that may reach ``epsilon`` of all non-null values.

    Guarantees for M values in total: every item with at least 2*epsilon*M occurrences is returned, none
    with fewer than epsilon*M, and each estimate is within epsilon*M of the true count. The input is read once, and
    a summary tracks at most 16/epsilon items whatever the input size.
    """
    # The sketch errs by at most 3.5 / tracked (rounded down to three quarters of a power of two) of all values.
    most, tracked = math.ceil(1 / epsilon), math.ceil(16 / epsilon)
    found = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"), F.count(column).alias("total"))
    items = found.select(F.explode("top").alias("i"), "total").select("i.item", F.col("i.count").alias("count_estimate"), "total")
    return items.filter(F.col("count_estimate") >= 1.5 * epsilon * F.col("total")).drop("total")


def approx_distinct(c: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column | str, quantiles, accuracy: int = 10000) -> Column:
    """Quantile summary: values whose rank error is at most n/accuracy."""
    return F.percentile_approx(c, list(quantiles), accuracy)
