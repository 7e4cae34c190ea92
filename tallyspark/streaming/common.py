"""Shared pieces of the streaming jobs: running a query to the end of the available input, and
per-batch output folders that make replayed micro-batches idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(
    writer_df: DataFrame,
    checkpoint: str,
    *,
    foreach_batch=None,
    sink_path: str | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with a checkpoint; with ``available_now`` it processes what has landed
    and stops, otherwise it keeps running on a processing-time trigger."""
    w = writer_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    return w.format("parquet").start(sink_path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch. Writing it in overwrite mode makes a replay of the same batch
    replace, not duplicate, its output."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All per-batch outputs under ``root`` as one table (the batch number dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.drop("batch") if "batch" in df.columns else df
