"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import work_path



def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table of a source folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a vocabulary file in the folder that TOKENIZER_DIR names.

    The driver reads it and sends it along with the tasks, so executors need no copy of the folder.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents; a null text counts as empty. Other columns are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str]]:
    """Each (doc_id, text) of Arrow batches, one at a time."""
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), (t.as_py() for t in batch.column(1)))


def rows_to_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000, weight=lambda row: 1) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to ``size`` in summed ``weight`` (rows, if not given) from an iterator of tuples."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += weight(row)
        if total >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder in which the driver found it.

    That covers local runs and clusters with the package at one path; elsewhere pass it with --py-files.
    """
    root, env = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if root not in env.get("PYTHONPATH", "").split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, env.get("PYTHONPATH")]))


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the tasks."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to a new folder under spark.checkpoint.dir and read it back.

    Later steps then start from stored rows, whichever executors are lost meanwhile.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
