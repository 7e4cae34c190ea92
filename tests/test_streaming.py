"""Streaming jobs resume from their checkpoints: input landing in several rounds, with stops in between,
gives the same final result as one batch run, with nothing lost or written twice."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, normalise_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.plans import loading
from tallyspark.sources.keyed_table import read_snapshot
from tallyspark.sources.tables import read_table
from tallyspark.streaming import catalog as stream_catalog
from tallyspark.streaming import entries as stream_entries
from tallyspark.streaming.common import read_batches


def _land(df, landing, name):
    """Append one round of landed files to the landing copy of a table."""
    df.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def _forget_commit(checkpoint, batch_id):
    """Remove the commit record of a batch (and its checksum), as if the job stopped before recording it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def test_entry_files_load_resumes_without_loss_or_duplicates(spark, sf001, landing, scratch):
    lines = read_table(spark, sf001, "entry_files")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _land(lines.filter(F.col("file_name") == files[0]), landing, "entry_files")
    stream_entries.load_entry_files(spark, landing, out, ck)
    _land(lines.filter(F.col("file_name") != files[0]), landing, "entry_files")
    stream_entries.load_entry_files(spark, landing, out, ck)
    stream_entries.load_entry_files(spark, landing, out, ck)
    loaded = read_batches(spark, f"{out}/entries")
    assert loaded.count() == loaded.select("file_name", "line_no").distinct().count()
    assert_same_rows(loaded, sf001, loading.LOAD_ATHLETE_EVENT_FILES_SQL)
    assert_same_rows(read_batches(spark, f"{out}/quarantine"), sf001, loading.ENTRY_FILES_QUARANTINE_SQL)


def test_title_upserts_ignore_older_versions_arriving_late(spark, sf001, landing, scratch):
    titles = read_table(spark, sf001, "titles")
    newest_first = titles.withColumn("_r", F.row_number().over(Window.partitionBy("show_id").orderBy(F.col("updated_at").desc())))
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _land(newest_first.filter("_r = 1").drop("_r"), landing, "titles")
    stream_catalog.apply_title_versions(spark, landing, table, ck)
    _land(newest_first.filter("_r > 1").drop("_r"), landing, "titles")
    stream_catalog.apply_title_versions(spark, landing, table, ck)
    _land(titles.limit(50), landing, "titles")
    stream_catalog.apply_title_versions(spark, landing, table, ck)
    assert_same_rows(read_snapshot(spark, table), sf001, loading.UPSERT_TITLES_SQL)


def test_medal_tallies_resume_from_saved_state(spark, sf001, landing, scratch):
    rows = read_table(spark, sf001, "athlete_events")
    out = os.path.join(scratch, "tally")
    early = F.col("year") < 1980
    _land(rows.filter(early), landing, "athlete_events")
    stream_entries._tally_stream(spark, landing, ["games", "noc"], f"{out}/table", f"{out}/ck", True)
    _land(rows.filter(~early), landing, "athlete_events")
    _land(rows.filter(F.col("year") == 1936), landing, "athlete_events")  # late rows for an old Games
    stream_entries._tally_stream(spark, landing, ["games", "noc"], f"{out}/table", f"{out}/ck", True)
    got = read_snapshot(spark, f"{out}/table").drop("_batch")
    doubled = rows.unionByName(rows.filter(F.col("year") == 1936))
    expected = normalise_rows(
        doubled.groupBy("games", "noc").agg(
            *[F.count_if(F.regexp_replace("medal", '^"(.*)"$', "$1") == m).alias(m.lower()) for m in ("Gold", "Silver", "Bronze")]
        ).withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")).collect()
    )
    assert normalise_rows(got.select("games", "noc", "gold", "silver", "bronze", "total").collect()) == expected


def test_distinct_entries_drop_repeats_across_restarts(spark, sf001, landing, scratch):
    rows = read_table(spark, sf001, "athlete_events")
    out = os.path.join(scratch, "distinct")
    _land(rows.filter(F.col("year") < 1980), landing, "athlete_events")
    stream_entries.stream_distinct_entries(spark, landing, out)
    _land(rows, landing, "athlete_events")
    got = stream_entries.stream_distinct_entries(spark, landing, out)
    assert_same_rows(got, sf001, stream_entries.STREAM_DISTINCT_ENTRIES_SQL)


def test_daily_arrivals_emit_closed_days_and_finish(spark, sf001, landing, scratch):
    rows = read_table(spark, sf001, "athlete_events")
    first = F.col("loaded_at") < F.lit("2024-06-01").cast("timestamp")
    _land(rows.filter(first), landing, "athlete_events")
    _land(rows.filter(~first), landing, "athlete_events")
    got = stream_entries.stream_daily_arrivals(spark, landing, os.path.join(scratch, "daily"))
    assert_same_rows(got, sf001, stream_entries.STREAM_DAILY_ARRIVALS_SQL)


def test_replayed_batch_after_a_crash_is_not_duplicated(spark, sf001, landing, scratch):
    lines = read_table(spark, sf001, "entry_files")
    _land(lines, landing, "entry_files")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream_entries.load_entry_files(spark, landing, out, ck)
    # A stop after the batch's output was written but before its commit was recorded: the next start
    # runs the same batch again.
    _forget_commit(ck, 0)
    stream_entries.load_entry_files(spark, landing, out, ck)
    loaded = read_batches(spark, f"{out}/entries")
    assert loaded.count() == loaded.select("file_name", "line_no").distinct().count()
    assert_same_rows(loaded, sf001, loading.LOAD_ATHLETE_EVENT_FILES_SQL)


def test_replayed_tally_batch_is_not_counted_twice(spark, sf001, landing, scratch):
    rows = read_table(spark, sf001, "athlete_events")
    _land(rows, landing, "athlete_events")
    out = os.path.join(scratch, "tally")
    stream_entries._tally_stream(spark, landing, ["noc"], f"{out}/table", f"{out}/ck", True)
    _forget_commit(os.path.join(out, "ck"), 0)
    stream_entries._tally_stream(spark, landing, ["noc"], f"{out}/table", f"{out}/ck", True)
    got = read_snapshot(spark, f"{out}/table").drop("_batch")
    assert_same_rows(got, sf001, stream_entries.STREAM_MEDAL_TALLY_PER_COMMITTEE_SQL)


def test_rows_later_than_the_threshold_are_dropped(spark, sf001, landing, scratch):
    rows = read_table(spark, sf001, "athlete_events")
    recent = F.col("loaded_at") >= F.lit("2024-07-01").cast("timestamp")
    old = F.col("loaded_at") < F.lit("2024-05-01").cast("timestamp")
    out = os.path.join(scratch, "late")
    _land(rows.filter(recent), landing, "athlete_events")
    stream_entries.stream_late_entries_watermarked(spark, landing, out, lateness="30 days")
    _land(rows.filter(old), landing, "athlete_events")
    got = stream_entries.stream_late_entries_watermarked(spark, landing, out, lateness="30 days")
    want = {r.games: r["count"] for r in rows.filter(recent).groupBy("games").count().collect()}
    assert {r.games: r.entries for r in got.collect()} == want


def test_daily_arrivals_count_rows_of_any_lateness(spark, sf001, tmp_path):
    """The newer half lands first and is read; the older half lands after a stop."""
    rows = spark.read.parquet(f"{sf001}/athlete_events.parquet")
    middle = rows.selectExpr("percentile_approx(unix_seconds(loaded_at), 0.5)").first()[0]
    halves = rows.selectExpr("*", f"unix_seconds(loaded_at) >= {middle} AS newer")
    landed, out = f"{tmp_path}/athlete_events.parquet", f"{tmp_path}/out"
    halves.filter("newer").drop("newer").write.parquet(landed)
    stream_entries.stream_daily_arrivals(spark, str(tmp_path), out)
    halves.filter("not newer").drop("newer").write.mode("append").parquet(landed)
    got = stream_entries.stream_daily_arrivals(spark, str(tmp_path), out).selectExpr("count(*)", "sum(entries)").first()
    assert tuple(got) == tuple(rows.selectExpr("count(DISTINCT to_date(loaded_at))", "count(*)").first())


def test_genre_counts_survive_reverse_order_replays_and_stops(spark, odd, landing, scratch):
    titles = read_table(spark, odd, "titles")
    turn = F.ntile(3).over(Window.orderBy(F.col("updated_at").desc()))
    parts = titles.withColumn("_n", turn).persist()
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n in (1, 2, 3):  # newest versions first
        _land(parts.filter(f"_n = {n}").drop("_n"), landing, "titles")
        stream_catalog.count_genres(spark, landing, out, ck)
        if n == 2:
            _forget_commit(ck, 1)
            stream_catalog.count_genres(spark, landing, out, ck)
    _land(titles.limit(50), landing, "titles")  # delivered again
    stream_catalog.count_genres(spark, landing, out, ck)
    assert_same_rows(read_snapshot(spark, f"{out}/genres").filter("count > 0"), odd, stream_catalog.STREAM_TITLES_PER_GENRE_SQL)


def test_a_day_is_published_when_it_ends_and_again_when_late_entries_change_it(spark, landing, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def arrive(*rows):
        at = [(athlete, f"2024-05-0{day} 12:00:00") for athlete, day in rows]
        _land(spark.createDataFrame(at, "athlete_id long, at string").selectExpr("athlete_id", "timestamp(at) AS loaded_at"), landing, "athlete_events")
        stream_entries.count_arrivals(spark, landing, out, ck)

    def published(before=None):
        return sorted((r.day.day, r.entries, r.athletes) for r in read_snapshot(spark, f"{out}/days", before).collect())

    arrive((1, 1), (1, 1), (2, 2), (3, 3))
    assert published(before=1) == [(1, 2, 1), (2, 1, 1)]  # while the input was being read
    assert published() == [(1, 2, 1), (2, 1, 1), (3, 1, 1)]  # and after its end
    arrive((4, 1), (3, 3), (5, 4))
    assert published(before=3) == [(1, 3, 2), (2, 1, 1), (3, 2, 1)]
    assert published() == [(1, 3, 2), (2, 1, 1), (3, 2, 1), (4, 1, 1)]
    _forget_commit(ck, 1)
    stream_entries.count_arrivals(spark, landing, out, ck)
    assert published() == [(1, 3, 2), (2, 1, 1), (3, 2, 1), (4, 1, 1)]
