"""Versioned records: the latest version per key, and merges into a keyed snapshot table.

The catalog export holds several versions of a title; the current catalog is the version with the
greatest ``updated_at`` per ``show_id``. Rows with equal key and timestamp are identical, so the result is
unique without a further tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: str, columns=None) -> DataFrame:
    """One row per ``key`` (a column or a list of columns): the row with the greatest ``order``.

    ``max_by`` aggregates partially on the map side, so a key with many versions is reduced to one row per
    input partition before the shuffle. Pass ``columns`` to read only what the caller needs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else list(df.columns)
    for needed in (*keys, order):
        if needed not in cols:
            cols.append(needed)
    rest = [c for c in cols if c not in keys]
    return (
        df.select(*cols)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.`{c}`").alias(c) for c in rest])
    )


def merge_latest(existing: DataFrame | None, batch: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """Merge a batch of versions into a keyed table: per key the greatest ``order`` wins.

    Older versions arriving late never replace newer ones, and merging the same batch twice changes nothing.
    """
    combined = batch if existing is None else existing.unionByName(batch)
    return latest_per_key(combined, key, order).select(*batch.columns)


def with_previous_version(df: DataFrame, key: str, order: str, partitions: int | None = None) -> DataFrame:
    """Add ``_prev``: the whole previous row (by ``order``) of the same ``key``, null for the first.

    ``df`` must hold one row per (key, order). A plain window would send every version of a key to one
    task. Here all versions are divided into equal ranges by (key, order), looking at these two columns only, and
    one version of each range is a cut. A key with very many versions has several cuts, and the slices between them go
    to different tasks. The version at a cut is dealt to both slices, so that the next one finds it there.
    """
    cols = df.columns
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    position = F.monotonically_increasing_id() % (1 << 33)  # of a row within its partition
    ranged = df.select(F.col(key).alias("_key"), F.col(order).alias("_cut")).repartitionByRange(n, "_key", "_cut")
    cuts = ranged.filter(position == 0).groupBy("_key").agg(F.collect_set("_cut").alias("_cuts"))

    passed = lambda test: F.coalesce(F.array_size(F.filter("_cuts", test)), F.lit(0))
    own, last = passed(lambda cut: cut < F.col(order)), passed(lambda cut: cut <= F.col(order))
    # There are at most as many cuts as partitions.
    dealt = df.join(F.broadcast(cuts), F.col(key).eqNullSafe(F.col("_key")), "left").select(
        *(F.col(f"`{c}`") for c in cols), own.alias("_own"), F.explode(F.sequence(own, last)).alias("_slice")
    )
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    previous = F.lag(row).over(Window.partitionBy(key, "_slice").orderBy(order))
    return dealt.withColumn("_prev", previous).filter(F.col("_slice") == F.col("_own")).drop("_own", "_slice")
