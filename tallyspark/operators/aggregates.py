"""Grouped aggregations.

All of them aggregate partially before the shuffle (map-side combine), so a key holding a large share of
the rows is reduced to one row per input partition before it reaches a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per single or compound key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_copies(df: DataFrame, name: str = "copies", deal_by: list[str] | None = None) -> DataFrame:
    """Each distinct row of ``df`` once, nulls equal to nulls, with its number of copies.

    Whole rows hardly repeat, so a map-side combine would hold nearly all rows that a task reads. Here copies are counted
    within one batch of rows at a time instead: a task needs no more memory for a larger part of the input, and a row with
    very many copies still reaches the shuffle as one row per batch.

    Rows are dealt to tasks by all their columns. ``deal_by`` names some of them instead: rows that agree there stay in one
    task, so that a later grouping by one of these columns combines them before its own shuffle.
    """
    columns = df.columns

    def count_in_batches(batches):
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            yield from counted.select([*columns, "count_all"]).rename_columns([*columns, name]).to_batches()

    schema = df.limit(0).withColumn(name, F.lit(0).cast("bigint")).schema
    counted = df.mapInArrow(count_in_batches, schema)
    return counted.repartition(*(deal_by or columns)).groupBy(*columns).agg(F.sum(name).alias(name))


def conditional_count(df: DataFrame, keys, condition: Column, name: str) -> DataFrame:
    """Rows matching ``condition`` per key; groups without a match keep a count of 0."""
    return df.groupBy(*keys).agg(F.count_if(condition).alias(name))


def tally(df: DataFrame, keys, column: Column | str, values, names=None) -> DataFrame:
    """One count per listed value of ``column`` in a single pass, zeros kept."""
    c = F.col(column) if isinstance(column, str) else column
    names = names or [v.lower() for v in values]
    return df.groupBy(*keys).agg(*[F.count_if(c == v).alias(n) for v, n in zip(values, names)])


def reaggregate(df: DataFrame, keys, sums, carry: dict[str, str] | None = None) -> DataFrame:
    """Sum count columns at a coarser key; each dropped column in ``carry`` keeps its greatest value."""
    carry = carry or {}
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(alias) for c, alias in carry.items()]
    return df.groupBy(*keys).agg(*aggs)


def keep_last(df: DataFrame, keys, order_by) -> DataFrame:
    """One whole row per key: the one greatest in ``order_by`` (a column list, compared left to right)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*_cols(order_by))
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row")).select(*keys, "_row.*")


def keep_first(df: DataFrame, keys, order_by) -> DataFrame:
    """One whole row per key: the one smallest in ``order_by``."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*_cols(order_by))
    return df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_row")).select(*keys, "_row.*")


def argmax_by(df: DataFrame, keys, order_by) -> DataFrame:
    """The first row of each group in ``order_by`` (for example measure descending, then a tie-break).

    Written as ``row_number() == 1`` so that Spark limits each group to one row on the map side
    (``WindowGroupLimit``) before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
