"""The stored history of titles: any order and any batches of versions give the same periods."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from conftest import assert_same_rows

from tallyspark.plans.history import TITLE_HISTORY_SQL, catalog_at, merge_title_versions, read_history, title_history
from tallyspark.sources.tables import read_table

SCHEMA = "show_id string, type string, title string, rating string, updated_at timestamp"
day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def periods(rows):
    """(show_id, type, title, rating, valid_from, valid_to) in plain Python."""
    found = []
    for show in {r[0] for r in rows}:
        runs = []
        for r in sorted({r for r in rows if r[0] == show}, key=lambda r: r[4]):
            if not runs or runs[-1][:4] != r[:4]:
                runs.append(r)
        ends = [r[4] for r in runs[1:]] + [None]
        found += [(*r, end) for r, end in zip(runs, ends)]
    return sorted(found, key=repr)


def made_up_versions():
    rng = random.Random(4)
    rows = {(f"s{rng.randrange(6)}", day(rng.randrange(60))): (rng.choice(["Film", "Series"]), rng.choice(["One", "one", None]), rng.choice(["PG", None])) for _ in range(150)}
    rows |= {("busy", day(n)): ("Film", "Title", "PG" if n % 7 else None) for n in range(100)}
    return [(show, *content, at) for (show, at), content in rows.items()]


@pytest.mark.parametrize("batches", [1, 5])
def test_any_order_and_any_batches_give_the_same_history(spark, scratch, batches):
    rows = made_up_versions()
    random.Random(batches).shuffle(rows)
    path = os.path.join(scratch, "history")
    read = lambda: sorted(((r.show_id, r.type, r.title, r.rating, r.valid_from, r.valid_to) for r in read_history(spark, path).collect()), key=repr)
    for n in range(batches):
        merge_title_versions(spark, spark.createDataFrame(rows[n::batches] + rows[n:n + 3], SCHEMA), path)
    assert read() == periods(rows)
    merge_title_versions(spark, spark.createDataFrame(rows[:40], SCHEMA), path)
    assert read() == periods(rows)


def test_a_late_version_splits_a_period_and_another_joins_two(spark, scratch):
    path = os.path.join(scratch, "history")
    merge = lambda *rows: merge_title_versions(spark, spark.createDataFrame([("s1", "Film", t, "PG", day(n)) for t, n in rows], SCHEMA), path)
    seen = lambda: sorted((r.valid_from, r.title, r.valid_to) for r in read_history(spark, path).collect())
    merge(("A", 1), ("A", 5), ("A", 9))
    assert seen() == [(day(1), "A", None)]
    merge(("B", 3))
    assert seen() == [(day(1), "A", day(3)), (day(3), "B", day(5)), (day(5), "A", None)]
    merge(("B", 0))
    assert seen()[:2] == [(day(0), "B", day(1)), (day(1), "A", day(3))]
    at = lambda n: [r.title for r in catalog_at(read_history(spark, path), day(n)).collect()]
    assert (at(0), at(2), at(3), at(5), at(99), at(-1)) == (["B"], ["A"], ["B"], ["A"], ["A"], [])


def test_a_version_without_a_time_comes_first_and_has_no_end(spark, scratch):
    path = os.path.join(scratch, "history")
    rows = [("s1", "Film", title, None, at) for title, at in (("A", None), ("B", day(1)), ("B", day(1)), ("B", day(2)), ("C", day(3)))]
    merge_title_versions(spark, spark.createDataFrame(rows, SCHEMA), path)
    found = {(r.title, r.valid_from, r.valid_to) for r in read_history(spark, path).collect()}
    assert found == {("A", None, None), ("B", day(1), day(3)), ("C", day(3), None)}


def test_merging_the_catalog_in_two_halves(spark, odd, scratch):
    versions = read_table(spark, odd, "titles")
    path = os.path.join(scratch, "history")
    merge_title_versions(spark, versions.filter("crc32(cast(updated_at as string)) % 2 = 0"), path)
    assert_same_rows(title_history(spark, odd, path), odd, TITLE_HISTORY_SQL)
