"""Streaming jobs over arriving entries: loading landed files, running medal tallies, de-duplication and
daily arrival windows.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it stopped. Sinks are
either Spark's exactly-once file sink, or ``foreachBatch`` writers whose output is keyed by the
micro-batch number, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.medals import medal_counts, medal_of
from tallyspark.plans.loading import LOAD_ATHLETE_EVENT_FILES_SQL
from tallyspark.plans.sqlparts import MEDAL, medal_counts_sql
from tallyspark.session import work_path
from tallyspark.sources.entry_files import parse_entry_lines, quarantined_lines, typed_entries
from tallyspark.sources.keyed_table import merge_into, read_snapshot
from tallyspark.sources.tables import ENTRY_FILES_TABLE, ENTRY_TABLE, read_table, stream_table
from tallyspark.streaming.common import batch_folder, read_batches, run_to_end, start

# --- loading landed entry files --------------------------------------------------------------------------

# Check SQL: the streamed load equals the batch load of the same lines.
STREAM_LOAD_ENTRY_FILES_SQL = LOAD_ATHLETE_EVENT_FILES_SQL


def load_entry_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> None:
    """Parse entry-file lines as they land into ``<output>/entries`` and ``<output>/quarantine``.

    The file source records which landed files each micro-batch read, so after a stop the job resumes
    with the next files; each batch's output goes to its own folder, replaced if the batch is replayed.
    """
    lines = stream_table(spark, source, ENTRY_FILES_TABLE, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_entry_lines(batch).persist()
        typed_entries(parsed).write.mode("overwrite").parquet(batch_folder(f"{output}/entries", batch_id))
        quarantined_lines(parsed).write.mode("overwrite").parquet(batch_folder(f"{output}/quarantine", batch_id))
        parsed.unpersist()

    run_to_end(start(lines, checkpoint, foreach_batch=write, available_now=available_now, processing_time=processing_time))


def stream_load_entry_files(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The typed entry table built by streaming the landed lines; equal to the batch load."""
    output = output or work_path(spark, "stream-load-entry-files")
    load_entry_files(spark, source, output, f"{output}/_checkpoint")
    return read_batches(spark, f"{output}/entries")


# --- running medal tallies -------------------------------------------------------------------------------


def _tally_stream(
    spark: SparkSession, source: str, keys, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> None:
    """Running gold/silver/bronze/total per key, kept in the stream's state and upserted into a keyed
    snapshot table after each micro-batch (only the keys that changed in the batch are emitted)."""
    rows = stream_table(spark, source, ENTRY_TABLE).select(*keys, medal_of("medal").alias("m"))
    tallies = rows.groupBy(*keys).agg(*medal_counts(F.col("m"))).withColumn(
        "total", F.col("gold") + F.col("silver") + F.col("bronze")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch.withColumn("_batch", F.lit(batch_id)), table, list(keys), "_batch", snapshot=batch_id)

    run_to_end(
        start(tallies, checkpoint, foreach_batch=upsert, output_mode="update", available_now=available_now, processing_time=processing_time)
    )


def tally_committees(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> None:
    """Keep the medals of each committee up to date in the keyed table ``<output>/table``."""
    _tally_stream(spark, source, ["noc"], f"{output}/table", checkpoint, available_now, processing_time)


def tally_games(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> None:
    """Keep the medals of each committee at each Games up to date in the keyed table ``<output>/table``."""
    _tally_stream(spark, source, ["games", "noc"], f"{output}/table", checkpoint, available_now, processing_time)


STREAM_MEDAL_TALLY_PER_COMMITTEE_SQL = f"""
SELECT noc, {medal_counts_sql()},
       CAST(count(CASE WHEN {MEDAL} IN ('Gold', 'Silver', 'Bronze') THEN 1 END) AS BIGINT) AS total
FROM athlete_events GROUP BY noc
"""

STREAM_MEDAL_TALLY_PER_GAMES_SQL = f"""
SELECT games, noc, {medal_counts_sql()},
       CAST(count(CASE WHEN {MEDAL} IN ('Gold', 'Silver', 'Bronze') THEN 1 END) AS BIGINT) AS total
FROM athlete_events GROUP BY games, noc
"""


def stream_medal_tally_per_committee(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Medal table per committee kept up to date while entries arrive; equals the batch tally at the end."""
    output = output or work_path(spark, "stream-tally-committee")
    tally_committees(spark, source, output, f"{output}/_checkpoint")
    return read_snapshot(spark, f"{output}/table").drop("_batch")


def stream_medal_tally_per_games(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Per-Games medal tables per committee kept up to date; late entries for old Games still count."""
    output = output or work_path(spark, "stream-tally-games")
    tally_games(spark, source, output, f"{output}/_checkpoint")
    return read_snapshot(spark, f"{output}/table").drop("_batch")


# --- de-duplication --------------------------------------------------------------------------------------


STREAM_DISTINCT_ENTRIES_SQL = "SELECT DISTINCT * FROM athlete_events"


def keep_distinct(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> None:
    """Write each distinct entry row once to ``<output>/rows``: repeats are dropped against every row seen before, across
    batches and restarts (the seen rows live in the stream's state store, new rows go to an exactly-once file sink)."""
    rows = stream_table(spark, source, ENTRY_TABLE).dropDuplicates()
    run_to_end(start(rows, checkpoint, sink_path=f"{output}/rows", available_now=available_now, processing_time=processing_time))


def stream_distinct_entries(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Each distinct entry row once, from the arriving stream; see ``keep_distinct``."""
    output = output or work_path(spark, "stream-distinct-entries")
    keep_distinct(spark, source, output, f"{output}/_checkpoint")
    return spark.read.schema(read_table(spark, source, ENTRY_TABLE).schema).parquet(f"{output}/rows")


# --- arrival windows -------------------------------------------------------------------------------------


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


STREAM_DAILY_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT athlete_id) AS BIGINT) AS athletes
FROM athlete_events GROUP BY ALL
"""


def count_arrivals(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> None:
    """Publish entries and distinct athletes per UTC day in ``<output>/days`` while entries arrive.

    A day is over once an entry of a later day has arrived. Its row is published then, and again whenever late entries
    change it, however late they are. When the input ends (with ``available_now``), the day still open is published too.

    Every micro-batch stores its counts per day and athlete in a folder of its own, and only the days to publish are summed
    again. A replayed batch writes the same folder and the same snapshot of the published days again.
    """
    rows = stream_table(spark, source, ENTRY_TABLE).select(utc_day(F.col("loaded_at")).alias("day"), "athlete_id")
    counts = lambda: spark.read.schema("day date, athlete_id bigint, n bigint, batch bigint").parquet(f"{output}/counts")

    def publish(days: list, batch_id: int, snapshot: int) -> None:
        athletes = counts().filter((F.col("batch") <= batch_id) & F.col("day").isin(days)).groupBy("day", "athlete_id").agg(F.sum("n").alias("n"))
        found = athletes.groupBy("day").agg(F.sum("n").alias("entries"), F.count(F.lit(1)).alias("athletes"))
        merge_into(spark, found.withColumn("_published", F.lit(snapshot)), f"{output}/days", "day", "_published", snapshot, buckets=1)

    def add(batch: DataFrame, batch_id: int) -> None:
        per_athlete = batch.groupBy("day", "athlete_id").agg(F.count(F.lit(1)).alias("n"))
        # Sorted, so that later reads of a few days skip the other parts of the files.
        per_athlete.sortWithinPartitions("day").write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")
        newest = lambda upto: counts().filter(F.col("batch") <= upto).agg(F.max("day")).first()[0]
        open_before, open_now = newest(batch_id - 1), newest(batch_id)
        arrived = {r.day for r in counts().filter(F.col("batch") == batch_id).select("day").distinct().collect()}  # a batch's calendar days
        over = sorted(d for d in arrived | {open_before} if d and d < open_now)
        if over:
            publish(over, batch_id, 2 * batch_id)

    run_to_end(start(rows, checkpoint, foreach_batch=add, available_now=available_now, processing_time=processing_time))
    last = counts().agg(F.max("batch"), F.max("day")).first()
    if last[1] is not None:
        publish([last[1]], last[0], 2 * last[0] + 1)


def stream_daily_arrivals(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Entries and distinct athletes per UTC day of ``loaded_at``, published as the days end; see ``count_arrivals``."""
    output = output or work_path(spark, "stream-daily-arrivals")
    count_arrivals(spark, source, output, f"{output}/_checkpoint")
    return read_snapshot(spark, f"{output}/days").drop("_published")


# Check SQL for input that arrives in one micro-batch, where no row can be later than the watermark:
# the result is then the number of entries per Games.
STREAM_LATE_ENTRIES_WATERMARKED_SQL = "SELECT games, CAST(count(*) AS BIGINT) AS entries FROM athlete_events GROUP BY games"


def count_in_time(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    lateness: str = "30 days",
) -> None:
    """Count entries per Games and arrival day in the keyed table ``<output>/table``, dropping rows that arrive more than
    ``lateness`` behind the newest arrival time seen so far. The watermark retires old days from the stream's state."""
    rows = stream_table(spark, source, ENTRY_TABLE).select("games", "loaded_at")
    per_day = (
        rows.withWatermark("loaded_at", lateness)
        .groupBy("games", F.window("loaded_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("entries"))
        .select("games", F.col("w.start").alias("day"), "entries")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch.withColumn("_batch", F.lit(batch_id)), f"{output}/table", ["games", "day"], "_batch", snapshot=batch_id)

    run_to_end(
        start(per_day, checkpoint, foreach_batch=upsert, output_mode="update", available_now=available_now, processing_time=processing_time)
    )


def stream_late_entries_watermarked(
    spark: SparkSession, source: str, output: str | None = None, lateness: str = "30 days"
) -> DataFrame:
    """(games, entries) over the stream without rows that arrive too late; see ``count_in_time``."""
    output = output or work_path(spark, "stream-late-entries")
    count_in_time(spark, source, output, f"{output}/_checkpoint", lateness=lateness)
    counts = read_snapshot(spark, f"{output}/table")
    return counts.groupBy("games").agg(F.sum("entries").alias("entries"))
