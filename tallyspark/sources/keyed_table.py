"""A keyed table on plain Parquet files, in which a merge rewrites only the part that it touches.

Rows are dealt into buckets by a hash of their key. Merge number n writes the buckets of its batch anew:

    <path>/snapshot=<n>/bucket=<b>-of-<buckets>/*.parquet

The table is the newest version of every bucket. Since merge n starts from versions below n and replaces only its own
folder, running it again (after a failure, or for a replayed micro-batch) gives the same result instead of applying the
batch twice. A snapshot counts once its write has ended, so readers never see half of one.

Of every bucket the last three versions stay, for readers that still use them and for merges that run again. Older ones
are removed by the process that wrote them; those of earlier processes are left to the table's owner.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.versions import merge_latest

BUCKETS = 16  # of a new table; a merge of few rows rewrites this part of it for each bucket touched

KEPT_VERSIONS = 3

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")
_BUCKET = re.compile(r"^bucket=(\d+-of-(\d+))$")
_written_here: set[str] = set()


def _listed(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _complete(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """The bucket folders of every complete snapshot, oldest snapshot first."""
    numbers = sorted(int(m[1]) for m in map(_SNAPSHOT.match, _listed(spark, path)) if m)
    folders = {n: _listed(spark, f"{path}/snapshot={n}") for n in numbers}
    return {n: [f for f in names if _BUCKET.match(f)] for n, names in folders.items() if "_SUCCESS" in names}


def snapshots(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete snapshots of a keyed table, oldest first."""
    return list(_complete(spark, path.rstrip("/")))


def _newest(complete: dict[int, list[str]], before: int | None) -> dict[str, int]:
    """The newest snapshot of every bucket folder."""
    return {folder: n for n, folders in complete.items() if before is None or n < before for folder in folders}


def read_snapshot(spark: SparkSession, path: str, before: int | None = None, buckets: Iterable[str] | None = None) -> DataFrame | None:
    """The table as it is, or as it was ``before`` a snapshot; None if it was empty. ``buckets`` reads only those."""
    path = path.rstrip("/")
    newest = _newest(_complete(spark, path), before)
    wanted = newest if buckets is None else {f"bucket={b}" for b in buckets} & newest.keys()
    folders = [f"{path}/snapshot={newest[f]}/{f}" for f in sorted(wanted)]
    return spark.read.parquet(*folders) if folders else None


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The name of the bucket that a row belongs to."""
    return F.concat(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def change_buckets(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: str | list[str],
    change: Callable[[DataFrame | None, DataFrame], DataFrame],
    snapshot: int | None = None,
    buckets: int = BUCKETS,
) -> int:
    """Write ``change(stored, batch)`` for the buckets that hold a key of ``batch`` as one snapshot.

    ``stored`` has the rows of those buckets, or is None for the first ones. ``change`` returns all rows that they
    should hold, and at least one for each bucket that held any. The bucket of a row comes from ``keys``, and their
    number from the table if it exists. Returns the number of the snapshot (one above the newest, if not given). An
    empty batch writes nothing and returns the newest number, or -1 for an empty table.
    """
    path, keys = path.rstrip("/"), [keys] if isinstance(keys, str) else list(keys)
    complete = _complete(spark, path)
    held = [_BUCKET.match(f)[2] for folders in complete.values() for f in folders]
    bucket = bucket_of(keys, int(held[0]) if held else buckets)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most the number of buckets
        if not touched:
            return max(complete, default=-1)
        if snapshot is None:
            snapshot = max(complete, default=-1) + 1
        rows = change(read_snapshot(spark, path, snapshot, touched), batch).withColumn("bucket", bucket)
        # One file for each bucket; a bucket is as large as its table's owner made it.
        rows.repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(f"{path}/snapshot={snapshot}")
    finally:
        batch.unpersist()
    for b in touched:
        earlier = [n for n, folders in complete.items() if n < snapshot and f"bucket={b}" in folders]
        for n in earlier[: 1 - KEPT_VERSIONS]:
            _remove_own(spark, f"{path}/snapshot={n}/bucket={b}")
    _written_here.update(f"{path}/snapshot={snapshot}/bucket={b}" for b in touched)
    return snapshot


def _remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a bucket version if this process wrote it."""
    if folder in _written_here:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _written_here.discard(folder)


def merge_into(
    spark: SparkSession, batch: DataFrame, path: str, key: str | list[str], order: str, snapshot: int | None = None, buckets: int = BUCKETS
) -> int:
    """Merge ``batch`` into the keyed table at ``path``: the greatest ``order`` of each ``key`` wins."""
    return change_buckets(spark, batch, path, key, lambda stored, new: merge_latest(stored, new, key, order), snapshot, buckets)
