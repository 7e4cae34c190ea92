"""Locating and scanning the source tables.

A *source* is a folder holding one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Scans are lazy, so Catalyst prunes columns and pushes filters into the Parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the two domains.
ENTRY_TABLE = "athlete_events"
ENTRY_FILES_TABLE = "entry_files"
ARCHIVE_FILES_TABLE = "archive_entry_files"
TITLES_TABLE = "titles"
TITLE_DOCS_TABLE = "title_docs"


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table of a source folder."""
    return spark.read.parquet(table_path(source, name))


def scan_table(spark: SparkSession, name: str, source: str | None = None) -> DataFrame:
    """A named table: from the session catalog, or from a source folder when one is given."""
    return read_table(spark, source, name) if source else spark.table(name)


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Read a table as a stream of its Parquet files, in arrival order of the files.

    The path is given as a glob so that a single-file table and a folder of part files both work; files
    added later are picked up by the next micro-batch. Without ``schema`` the schema is taken from the
    files already there; pass it to start on an empty landing folder.
    """
    path = table_path(source, name)
    schema = schema if schema is not None else spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob character lets the file source accept a single file as well as a folder.
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(glob)
