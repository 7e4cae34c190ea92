"""Streaming jobs over the catalog: parsing arriving documents and applying arriving title versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import split_list
from tallyspark.operators.versions import latest_per_key
from tallyspark.plans.catalog import TITLES_PER_GENRE_SQL
from tallyspark.plans.loading import LOAD_CATALOG_DOCUMENTS_SQL, UPSERT_TITLES_SQL
from tallyspark.session import work_path
from tallyspark.sources.catalog_docs import invalid_documents, parse_documents, typed_documents
from tallyspark.sources.keyed_table import change_buckets, merge_into, read_snapshot
from tallyspark.sources.tables import TITLE_DOCS_TABLE, TITLES_TABLE, stream_table
from tallyspark.streaming.common import batch_folder, read_batches, run_to_end, start


def load_documents(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> None:
    """Parse catalog documents as they arrive into ``<output>/documents``; invalid ones go to
    ``<output>/quarantine``. Each micro-batch writes its own folders, replaced on replay."""
    docs = stream_table(spark, source, TITLE_DOCS_TABLE)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_documents(batch).persist()
        typed_documents(parsed).write.mode("overwrite").parquet(batch_folder(f"{output}/documents", batch_id))
        invalid_documents(parsed).write.mode("overwrite").parquet(batch_folder(f"{output}/quarantine", batch_id))
        parsed.unpersist()

    run_to_end(start(docs, checkpoint, foreach_batch=write, available_now=available_now, processing_time=processing_time))


# Check SQL: the streamed load equals the batch load of the whole table.
STREAM_LOAD_CATALOG_DOCUMENTS_SQL = LOAD_CATALOG_DOCUMENTS_SQL


def stream_load_catalog_documents(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The typed documents built by streaming; equal to the batch load of the whole table."""
    output = output or work_path(spark, "stream-load-documents")
    load_documents(spark, source, output, f"{output}/_checkpoint")
    return read_batches(spark, f"{output}/documents")


def apply_title_versions(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> None:
    """Merge arriving title versions into the keyed title table after each micro-batch.

    The greatest ``updated_at`` per show_id wins, so versions arriving out of order or twice change
    nothing they should not; the snapshot written for a batch is replaced if the batch is replayed.
    """
    versions = stream_table(spark, source, TITLES_TABLE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch, table, "show_id", "updated_at", snapshot=batch_id)

    run_to_end(start(versions, checkpoint, foreach_batch=upsert, available_now=available_now, processing_time=processing_time))


# Check SQL: applying every version equals the batch upsert.
STREAM_TITLE_UPSERTS_SQL = UPSERT_TITLES_SQL


def stream_title_upserts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The keyed title table after applying every arriving version; equals the batch upsert."""
    output = output or work_path(spark, "stream-title-upserts")
    apply_title_versions(spark, source, f"{output}/table", f"{output}/_checkpoint")
    return read_snapshot(spark, f"{output}/table")


def count_genres(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> None:
    """Keep titles per genre up to date in ``<output>/genres`` while title versions arrive in any order.

    ``<output>/titles`` remembers the latest version of every title. When a newer one arrives, its genres are added to
    the counts and those of the version that it replaces are taken back, so a batch costs as much as its own titles and
    the buckets they lie in. Both tables get one snapshot per micro-batch, which a replay writes again from the one before.
    """
    versions = stream_table(spark, source, TITLES_TABLE).select("show_id", "updated_at", "listed_in")

    def update(batch: DataFrame, batch_id: int) -> None:
        changes: list[DataFrame] = []

        def newest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
            new = latest_per_key(new, "show_id", "updated_at")
            if stored is None:
                stored = new.limit(0)
            old = stored.select("show_id", F.struct("updated_at", "listed_in").alias("old"))
            both = new.select("show_id", F.struct("updated_at", "listed_in").alias("new")).join(old, "show_id", "full")
            wins = F.col("old").isNull() | (F.col("new.updated_at") > F.col("old.updated_at"))
            replaced = both.filter(wins)
            genres = lambda column, n: replaced.select(F.explode(split_list(f"{column}.listed_in")).alias("genre"), F.lit(n).alias("count"))
            changes.append(genres("new", 1).unionByName(genres("old", -1)).groupBy("genre").agg(F.sum("count").alias("count")))
            return both.select("show_id", F.when(wins, F.col("new")).otherwise(F.col("old")).alias("row")).select("show_id", "row.*")

        change_buckets(spark, batch, f"{output}/titles", "show_id", newest, snapshot=batch_id)
        if changes:
            # A genre that no title lists any more stays with a count of 0.
            add = lambda stored, new: (new if stored is None else stored.unionByName(new)).groupBy("genre").agg(F.sum("count").alias("count"))
            change_buckets(spark, changes[0], f"{output}/genres", "genre", add, snapshot=batch_id, buckets=1)

    run_to_end(start(versions, checkpoint, foreach_batch=update, available_now=available_now, processing_time=processing_time))


# Check SQL: the counts kept by the stream equal those of the whole table.
STREAM_TITLES_PER_GENRE_SQL = TITLES_PER_GENRE_SQL


def stream_titles_per_genre(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Titles per genre, kept right while new and corrected versions arrive; equals the count over the whole table."""
    output = output or work_path(spark, "stream-titles-per-genre")
    count_genres(spark, source, output, f"{output}/_checkpoint")
    counts = read_snapshot(spark, f"{output}/genres")
    return spark.createDataFrame([], "genre string, count bigint") if counts is None else counts.filter("count > 0")
