"""Session construction and shared working folders.

Jobs that cut lineage or write intermediate tables do so under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3, ...) so that lost executors
can be replaced without losing the written data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the package: adaptive execution for coalescing and skew splitting,
# UTC so that calendar days and dates do not depend on the machine, and the RocksDB state store, which
# keeps streaming state (seen rows, running tallies) on local disk with incremental checkpoints instead
# of in executor memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "tallyspark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``); raises when
    the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3) "
            "so that iterative and streaming jobs can store state there"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder and return that folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for a job's own intermediate output."""
    return f"{checkpoint_root(spark)}/tallyspark-work/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    The rows are persisted first, so the checkpoint write reads them from the cache instead of computing
    the plan a second time; the cache is released once the checkpoint exists.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
