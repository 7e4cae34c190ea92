"""Sorting, top-k and ranks.

Three meanings of "top" occur: k rows with dense ranks (``ranked_top_k``), the n highest distinct values
per group with all ties (``top_n_per_group``), and k plain rows (``top_k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage, ensure_checkpoint_dir


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_k(df: DataFrame, order_by, k: int) -> DataFrame:
    """The first k rows in ``order_by``, cutting through ties (planned as ``TakeOrderedAndProject``)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def ranked_top_k(df: DataFrame, order_by, rank_by, k: int, name: str = "rank") -> DataFrame:
    """First k rows in ``order_by``, then the dense rank of ``rank_by`` among those k rows.

    The rank window runs over the k kept rows only, so its single partition is bounded by k.
    """
    kept = top_k(df, order_by, k)
    return kept.withColumn(name, F.dense_rank().over(Window.orderBy(*_cols(rank_by))).cast("bigint"))


def competition_rank(df: DataFrame, partition_by, order_by, name: str = "rank") -> DataFrame:
    """1 plus the number of rows in the same partition that come strictly earlier (equal rows share)."""
    w = Window.partitionBy(*partition_by).orderBy(*_cols(order_by)) if partition_by else Window.orderBy(*_cols(order_by))
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def top_n_per_group(df: DataFrame, keys, measure: str, n: int = 3) -> DataFrame:
    """Rows whose ``measure`` is among the n highest distinct values of their group; ties all stay."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") <= n).drop("_dr")


def sort_by_id(df: DataFrame, column: str) -> DataFrame:
    """Numeric ascending order on an id that may arrive as text."""
    return df.orderBy(F.col(column).try_cast("long").asc_nulls_last(), F.col(column))


def sort_multi(df: DataFrame, keys) -> DataFrame:
    """Mixed-direction sort; pass ``col.cast('string')`` keys to compare numbers as text."""
    return df.orderBy(*_cols(keys))


def sort_by_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Count descending, then key ascending, so ties have a fixed order."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def running_leaders(df: DataFrame, measure: str, segment: str, within_order, levels: int = 3) -> DataFrame:
    """Keep rows whose ``measure`` equals one of ``levels`` running thresholds over one global order.

    The global order is ``segment`` ascending, then ``within_order``. Walking it, every threshold starts
    at 0 and is updated with the current row before testing: threshold 1 is the running maximum; threshold
    i+1 is the running maximum over rows that differed from thresholds 1..i when seen. A displaced
    maximum does not move down a level. A row is kept when it equals any threshold.

    Instead of one unpartitioned window, each threshold is the greater of a running maximum within the
    row's segment and a carry-in from all earlier segments. The carry-in comes from a table with one row
    per segment, so only that small table is ordered globally. Each level is checkpointed, because the
    next level reads it twice (for its carry-in and for its rows); meant for aggregated input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    x = F.col(measure)
    within = Window.partitionBy(segment).orderBy(*_cols(within_order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    out = df.transform(cut_lineage)
    names = []
    eligible = F.lit(True)
    for level in range(1, levels + 1):
        name = f"_t{level}"
        out = out.withColumn("_v", F.when(eligible, x).otherwise(F.lit(0)))
        carry = (
            out.groupBy(segment)
            .agg(F.max("_v").alias("_segmax"))
            .withColumn("_carry", F.coalesce(F.max("_segmax").over(earlier), F.lit(0)))
            .select(segment, "_carry")
        )
        out = (
            out.join(carry, segment)
            .withColumn(name, F.greatest(F.col("_carry"), F.max("_v").over(within)))
            .drop("_carry", "_v")
            .transform(cut_lineage)
        )
        eligible = eligible & (x < F.col(name))
        names.append(name)
    keep = x.isin(*[F.col(n) for n in names])
    return out.filter(keep).drop(*names)
