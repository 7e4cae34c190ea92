"""Identity resolution links the same person across the landed files and the entry table."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import ENTRY_SCHEMA

from tallyspark.plans import loading

HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"


def test_links_need_name_sex_and_birth_year(spark, scratch):
    # Made-up people for the test: Ann is the same person in both sources (born 1980), Bo is not (born 1970 vs 1990).
    lines = [
        HEADER,
        "900,Ann Oak,F,20,170,60,Arcadia,ARC,2000 Summer,2000,Summer,Town,Judo,Judo Open,NA",
        "901,Bo Elm,M,30,180,80,Borealia,BOR,2000 Summer,2000,Summer,Town,Judo,Judo Open,NA",
    ]
    spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string").write.parquet(
        os.path.join(scratch, "entry_files.parquet")
    )
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, " ann  oak", "F", "25", "NA", "NA", "Arcadia", "ARC", "2004 Summer", 2004, "Summer", "Town", "Judo", "Judo Open", "NA", t),
        (2, "Bo Elm", "M", "14", "NA", "NA", "Borealia", "BOR", "2004 Summer", 2004, "Summer", "Town", "Judo", "Judo Open", "NA", t),
    ]
    spark.createDataFrame(rows, ENTRY_SCHEMA).write.parquet(os.path.join(scratch, "athlete_events.parquet"))
    got = [(r.file_athlete_id, r.athlete_id, r.birth_year_gap, r.shared_committee) for r in loading.athlete_identity_resolution(spark, scratch).collect()]
    assert got == [(900, 1, 1, True)]
