"""Loading and exporting: landed entry files, catalog documents, keyed result files and the keyed title table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.medals import MEDALS, medal_of
from tallyspark.functions.text import collapse_singletons, decimal_or_null, digits_to_int, integer_or_null, trim_ws, unquote
from tallyspark.operators.aggregates import count_copies
from tallyspark.operators.reshape import strip_chars
from tallyspark.operators.versions import latest_per_key
from tallyspark.plans.athletes import GOLD_MEDALS_PER_ATHLETE_AGE_SQL, gold_medals_per_athlete_age
from tallyspark.plans.catalog import current_titles, normalize
from tallyspark.plans.sqlparts import CURRENT_TITLES, MEDAL, decimal_sql, digits_int_sql, split_list_sql
from tallyspark.session import work_path
from tallyspark.sources.catalog_docs import (
    DOCUMENT_SCHEMA,
    document_fragment,
    documents_in_files,
    invalid_documents,
    parse_documents,
    parse_files,
    typed_documents,
    unreadable_files,
)
from tallyspark.sources.entry_files import (
    ENTRY_FIELDS,
    csv_fields,
    line_text,
    parse_entry_lines,
    quarantined_lines,
    reject_reason,
    typed_entries,
)
from tallyspark.sources.keyed_table import merge_into, read_snapshot
from tallyspark.sources.keyed_text import read_keyed_text, write_keyed_text
from tallyspark.sources.tables import ARCHIVE_FILES_TABLE, ENTRY_FILES_TABLE, ENTRY_TABLE, TITLE_DOCS_TABLE, TITLES_TABLE, read_table

# --- landed entry files ----------------------------------------------------------------------------------

_INT = "(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END)"

_PARSED_LINES_SQL = """
WITH x AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM entry_files WHERE line_no <> 1),
f AS (SELECT *, list_transform(regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
        lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                       THEN replace(substring(v, 2, length(v) - 2), '""', '"') ELSE v END) AS fs FROM x)
SELECT *, CASE WHEN t = '' THEN 'blank' WHEN len(fs) <> 15 THEN 'field_count'
               WHEN """ + _INT.format(x="fs[1]", t="BIGINT") + """ IS NULL THEN 'bad_id'
               WHEN fs[15] = '' THEN 'missing_medal' END AS reason
FROM f
"""

LOAD_ATHLETE_EVENT_FILES_SQL = f"""
SELECT file_name, line_no, {_INT.format(x="fs[1]", t="BIGINT")} AS athlete_id, fs[2] AS name, fs[3] AS sex,
       {_INT.format(x="fs[4]", t="INTEGER")} AS age, {decimal_sql("fs[5]")} AS height, {decimal_sql("fs[6]")} AS weight,
       fs[7] AS team, fs[8] AS noc, fs[9] AS games, {_INT.format(x="fs[10]", t="INTEGER")} AS year, fs[11] AS season,
       fs[12] AS city, fs[13] AS sport, fs[14] AS event, CASE WHEN fs[15] <> 'NA' THEN fs[15] END AS medal
FROM ({_PARSED_LINES_SQL}) WHERE reason IS NULL
"""

ENTRY_FILES_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, line FROM ({_PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def entry_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, ENTRY_FILES_TABLE)


def load_athlete_event_files(spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Typed entry rows from the landed CSV lines, headers skipped and malformed lines set aside.

    With ``output`` the load runs incrementally into ``<output>/entries`` and ``<output>/quarantine``:
    landed files are tracked in a checkpoint, so each file is processed exactly once across restarts
    (see ``streaming.entries.load_entry_files``).
    """
    if output:
        from tallyspark.streaming.entries import load_entry_files

        load_entry_files(spark, source, output, checkpoint or f"{output}/_checkpoint", available_now=True)
    return typed_entries(parse_entry_lines(entry_lines(spark, source)))


def entry_files_quarantine(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Every rejected line of the landed entry files with its reason (blank, field_count, bad_id,
    missing_medal). Loaded rows plus these rows plus one header per file equal the landed lines.

    With ``output`` the quarantine is written as a table there, next to the loaded table.
    """
    result = quarantined_lines(parse_entry_lines(entry_lines(spark, source)))
    if output:
        result.write.mode("overwrite").parquet(output)
    return result


# --- catalog documents -----------------------------------------------------------------------------------


def _doc_array_sql(field: str) -> str:
    p = f"'$.\"{field}\"'"
    jt = f"json_type(doc, {p})"
    s = f"json_extract_string(doc, {p})"
    return (
        f"(CASE WHEN {jt} IS NULL OR {jt} = 'NULL' THEN NULL "
        f"WHEN {jt} = 'ARRAY' THEN from_json(json_extract(doc, {p}), '[\"VARCHAR\"]') "
        f"WHEN {s} = '' THEN []::VARCHAR[] ELSE [{s}] END)"
    )


_VALID_DOCS = "SELECT * FROM title_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'"

LOAD_CATALOG_DOCUMENTS_SQL = (
    "SELECT doc_id, "
    + ", ".join(
        (f'{_doc_array_sql(f.name)} AS "{f.name}"' if f.dataType.typeName() == "array" else f"json_extract_string(doc, '$.\"{f.name}\"') AS \"{f.name}\"")
        for f in DOCUMENT_SCHEMA.fields
    )
    + f" FROM ({_VALID_DOCS})"
)


def title_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, TITLE_DOCS_TABLE)


def load_catalog_documents(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Valid catalog documents in one typed shape; list fields mixing strings and arrays become arrays.

    With ``output`` the typed table goes to ``<output>/documents`` and documents that are not valid JSON
    objects to ``<output>/quarantine`` (doc_id, file name and text), both replacing earlier output.
    """
    parsed = parse_documents(title_documents(spark, source))
    result = typed_documents(parsed)
    if output:
        result.write.mode("overwrite").parquet(f"{output}/documents")
        invalid_documents(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
    return result


def load_catalog_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load JSON files that hold one catalog document or an array of them.

    The typed documents, with their file and their position in it, go to ``<output>/documents`` and the names of files
    that cannot be read to ``<output>/unreadable``, both replacing earlier output. One bad file doesn't stop the load.
    Returns the stored documents.
    """
    parsed = parse_files(spark, path)
    documents_in_files(parsed).write.mode("overwrite").parquet(f"{output}/documents")
    unreadable_files(parsed).write.mode("overwrite").parquet(f"{output}/unreadable")
    return spark.read.parquet(f"{output}/documents")


EXPORT_CATALOG_DOCUMENTS_SQL = f"""
WITH c AS (SELECT show_id, {split_list_sql('director')} AS director, {split_list_sql('"cast"')} AS "cast",
                  {split_list_sql('country')} AS country, {split_list_sql('listed_in')} AS listed_in FROM {CURRENT_TITLES})
SELECT show_id, {", ".join(
    f'(CASE WHEN "{f}" IS NULL THEN NULL WHEN len("{f}") = 0 THEN \'\' WHEN len("{f}") = 1 THEN "{f}"[1] '
    f'ELSE CAST(to_json("{f}") AS VARCHAR) END) AS "{f}"'
    for f in ("director", "cast", "country", "listed_in"))}
FROM c
"""


def export_catalog_documents(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The current catalog with list fields in the exported mixed form: ``""`` for none, the value for one,
    a JSON array for more.

    With ``output`` whole JSON Lines documents are written there (list fields as real JSON strings or
    arrays, the added date as ``[month day, year]``), replacing earlier output. Reading them back with
    ``load_catalog_documents`` gives the normalised arrays again.
    """
    cur = normalize(current_titles(spark, source))
    list_fields = ["director", "cast", "country", "listed_in"]
    if output:
        doc = F.to_json(
            F.struct(
                "show_id", "type", "title",
                *[document_fragment(F.col(c)).alias(c) for c in list_fields],
                "date_added", "release_year", "rating", "duration", "description",
                F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("updated_at"),
            )
        )
        cur.select(doc.alias("value")).write.mode("overwrite").text(output)
    return cur.select("show_id", *[collapse_singletons(c).alias(c) for c in list_fields])


# --- keyed result files ----------------------------------------------------------------------------------

READ_KEYED_RESULT_FILES_SQL = GOLD_MEDALS_PER_ATHLETE_AGE_SQL

KEYED_GOLD_KEY = [("athlete_id", "bigint"), ("name", "string"), ("sex", "string"), ("age", "int")]
KEYED_GOLD_VALUE = [("gold", "bigint")]


def read_keyed_result_files(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Write the per-athlete-and-age gold counts as keyed text, then load those files back as typed rows.

    The files use the keyed text layout: ``id,name,sex,age<TAB>gold`` with ``NA`` for a missing age and CSV
    quoting for names holding commas or quotes. ``folder`` defaults to a fresh folder under the session's
    checkpoint directory.
    """
    folder = folder or work_path(spark, "keyed-gold-per-age")
    per_age = gold_medals_per_athlete_age(spark, source)
    write_keyed_text(per_age, folder, [n for n, _ in KEYED_GOLD_KEY], [n for n, _ in KEYED_GOLD_VALUE])
    return read_keyed_text(spark, folder, KEYED_GOLD_KEY, KEYED_GOLD_VALUE)


# --- keyed title table -----------------------------------------------------------------------------------

UPSERT_TITLES_SQL = f"SELECT * FROM {CURRENT_TITLES}"


def upsert_titles(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Merge the title versions into a catalog keyed by show_id; per key the greatest updated_at wins.

    With ``table`` the versions are merged into that keyed snapshot table (see ``sources.keyed_table``)
    and its new snapshot is returned; re-running the same batch leaves the table unchanged.
    """
    versions = read_table(spark, source, TITLES_TABLE)
    if table:
        merge_into(spark, versions, table, "show_id", "updated_at")
        return read_snapshot(spark, table)
    return latest_per_key(versions, "show_id", "updated_at").select(*versions.columns)


# --- documents against the catalog -----------------------------------------------------------------------

CATALOG_DOCUMENT_RECONCILIATION_SQL = f"""
WITH d AS (SELECT json_extract_string(doc, '$.show_id') AS show_id, json_extract_string(doc, '$.title') AS title,
                  json_extract_string(doc, '$.type') AS type FROM ({_VALID_DOCS})),
c AS (SELECT show_id, title, type FROM {CURRENT_TITLES}),
dj AS (SELECT d.show_id, count(*) AS documents, bool_or(c.show_id IS NOT NULL) AS in_catalog,
              bool_or(c.show_id IS NOT NULL AND (d.title IS DISTINCT FROM c.title OR d.type IS DISTINCT FROM c.type)) AS differs
       FROM d LEFT JOIN c ON d.show_id = c.show_id WHERE d.show_id IS NOT NULL GROUP BY d.show_id)
SELECT coalesce(dj.show_id, c.show_id) AS show_id,
       CASE WHEN dj.show_id IS NULL THEN 'only_catalog' WHEN NOT dj.in_catalog THEN 'only_docs'
            WHEN dj.differs THEN 'differs' ELSE 'same' END AS status,
       CAST(coalesce(dj.documents, 0) AS BIGINT) AS documents
FROM dj FULL OUTER JOIN c ON dj.show_id = c.show_id
"""


def catalog_document_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per show_id in either the valid documents or the current catalog: only_docs, only_catalog,
    differs (some document's title or type differs from the current title's) or same.

    Documents are reduced per show_id to their count and their distinct (title, type) pairs, which the
    partial aggregate collapses for repeated documents; both sides are then keyed by show_id, so the full
    outer join needs no further shuffle and each show_id is one row on each side.
    """
    docs = typed_documents(parse_documents(title_documents(spark, source)), keep=()).select("show_id", "title", "type")
    per_doc_id = (
        docs.filter(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("documents"), F.collect_set(F.struct("title", "type")).alias("versions"))
    )
    cur = current_titles(spark, source, ["title", "type"]).select(
        "show_id", F.col("title").alias("c_title"), F.col("type").alias("c_type")
    )
    joined = per_doc_id.join(cur.withColumn("in_catalog", F.lit(True)), "show_id", "full_outer")
    differs = F.exists("versions", lambda v: ~v["title"].eqNullSafe(F.col("c_title")) | ~v["type"].eqNullSafe(F.col("c_type")))
    status = (
        F.when(F.col("documents").isNull(), F.lit("only_catalog"))
        .when(F.col("in_catalog").isNull(), F.lit("only_docs"))
        .when(differs, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    return joined.select("show_id", status.alias("status"), F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"))


# --- landed entries and the entry table ------------------------------------------------------------------

TEXT_FIELDS = [name for name, kind in ENTRY_FIELDS if kind == "string" and name not in ("name", "medal")]

_CLEAN_TEXT_SQL = ", ".join(f"replace({c}, '\"', '') AS {c}" for c in TEXT_FIELDS)
_CLEAN_SQL = f"""
SELECT athlete_id, name, {digits_int_sql("CAST(age AS VARCHAR)")} AS age, {decimal_sql("CAST(height AS VARCHAR)")} AS height,
       {decimal_sql("CAST(weight AS VARCHAR)")} AS weight, year, {_CLEAN_TEXT_SQL},
       CASE WHEN replace(medal, '"', '') IN ('Gold', 'Silver', 'Bronze') THEN replace(medal, '"', '') END AS medal
"""
MERGE_LANDED_ENTRIES_SQL = f"""
SELECT DISTINCT {", ".join(name for name, _ in ENTRY_FIELDS)}
FROM ({_CLEAN_SQL} FROM athlete_events UNION ALL {_CLEAN_SQL} FROM ({LOAD_ATHLETE_EVENT_FILES_SQL}))
"""


def clean_entries(entries: DataFrame) -> DataFrame:
    """Entries of any source in one typed form: the 15 fields of an entry line, without what its encoding left behind.

    Text loses its double quotes, but names stay as they are. Numbers that are missing or no numbers are null, and so is
    any medal but the three.
    """
    plain = strip_chars(entries, [*TEXT_FIELDS, "medal"])
    number = lambda c, parse: parse(F.col(c).cast("string"))
    return plain.select(
        *(
            (
                F.when(F.col("medal").isin(*MEDALS), F.col("medal")) if name == "medal"
                else number(name, digits_to_int) if name == "age"
                else number(name, decimal_or_null) if kind == "double" and dict(plain.dtypes)[name] == "string"
                else F.col(name).cast(kind)
            ).alias(name)
            for name, kind in ENTRY_FIELDS
        )
    )


def merge_landed_entries(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """One clean entry table from the entry table and the landed files, each distinct entry once.

    With ``output`` the merged table goes to ``<output>/entries`` and the invalid lines, with file, line number and
    reason, to ``<output>/quarantine``, both replacing earlier output. Merging the same files again adds nothing.
    """
    parsed = parse_entry_lines(entry_lines(spark, source))
    both = clean_entries(read_table(spark, source, ENTRY_TABLE)).unionByName(clean_entries(typed_entries(parsed)))
    merged = count_copies(both).drop("copies")
    if output:
        merged.write.mode("overwrite").parquet(f"{output}/entries")
        quarantined_lines(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
        return spark.read.parquet(f"{output}/entries")
    return merged


# --- entries of an older archive -------------------------------------------------------------------------

_NAME_WORDS_SQL = "list_sort(list_filter(regexp_split_to_array(lower(name), '[ \\t\\n\\r\\f\\v,]+'), lambda w: w <> ''))"
MERGE_ARCHIVE_ENTRIES_SQL = f"""
WITH a AS (SELECT athlete_id AS archive_id, games, event, noc, {_NAME_WORDS_SQL} AS words, medal
           FROM ({LOAD_ATHLETE_EVENT_FILES_SQL.replace("entry_files", "archive_entry_files")})),
t AS (SELECT athlete_id, games, event, noc, {_NAME_WORDS_SQL} AS words, medal FROM athlete_events),
l AS (SELECT archive_id, athlete_id FROM a JOIN t USING (games, event, noc, words) GROUP BY archive_id, athlete_id
      QUALIFY row_number() OVER (PARTITION BY archive_id ORDER BY count(DISTINCT (games, event, noc)) DESC, athlete_id) = 1),
u AS (SELECT athlete_id, games, event, medal, true AS in_table FROM t
      UNION ALL SELECT coalesce(l.athlete_id, archive_id), games, event, medal, false FROM a LEFT JOIN l USING (archive_id))
SELECT athlete_id, games, event, list_sort(coalesce(list(DISTINCT {MEDAL}) FILTER (WHERE {MEDAL} IN {MEDALS}), [])) AS medals,
       bool_or(in_table) AS in_table, bool_or(NOT in_table) AS in_archive
FROM u GROUP BY athlete_id, games, event
"""


def link_archive_athletes(archive: DataFrame, table: DataFrame) -> DataFrame:
    """(archive_id, athlete_id) for the archive athletes that the entry table knows under another id.

    Two athletes meet at an event if both entered it for the same committee under names of the same words, in any order.
    An archive athlete is the table athlete whom it meets at most events, ties to the smallest id.
    """
    words = F.array_join(F.array_sort(F.filter(F.split(F.lower("name"), "[ \\t\\n\\r\\f\\x0b,]+"), lambda w: w != "")), " ")
    where = ["games", "event", "noc"]
    entered = lambda df, key: df.select(F.col("athlete_id").alias(key), *where, words.alias("words"))
    # Repeated entries of the table, the larger side, are dropped with those of the few meetings after the join.
    pairs = entered(table, "athlete_id").join(entered(archive, "archive_id").distinct(), [*where, "words"])
    met = pairs.select("archive_id", "athlete_id", *where).distinct()
    times = met.groupBy("archive_id", "athlete_id").agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy("archive_id").agg(F.min_by("athlete_id", F.struct(-F.col("n"), "athlete_id")).alias("athlete_id"))


def merge_archive_entries(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The entry table and the archive's files as one list of athletes' events, each career whole and held once.

    Archive athletes whom the table lists under another id take that id, the others keep theirs. With ``output`` the
    merged table goes to ``<output>/entries``, the ids to ``<output>/links`` and the invalid lines, with file, line number
    and reason, to ``<output>/quarantine``, all replacing earlier output.
    """
    parsed = parse_entry_lines(read_table(spark, source, ARCHIVE_FILES_TABLE))
    archive, table = typed_entries(parsed), read_table(spark, source, ENTRY_TABLE)
    links = link_archive_athletes(archive, table)
    known = archive.withColumnRenamed("athlete_id", "archive_id").join(links, "archive_id", "left")
    columns = lambda df, athlete, in_table: df.select(athlete.alias("athlete_id"), "games", "event", medal_of("medal").alias("medal"), F.lit(in_table).alias("in_table"))
    both = columns(table, F.col("athlete_id"), True).unionByName(columns(known, F.coalesce("athlete_id", "archive_id"), False))
    merged = both.groupBy("athlete_id", "games", "event").agg(
        F.array_sort(F.collect_set(F.when(F.col("medal").isin(*MEDALS), F.col("medal")))).alias("medals"),
        F.max("in_table").alias("in_table"),
        (~F.min("in_table")).alias("in_archive"),
    )
    if output:
        merged.write.mode("overwrite").parquet(f"{output}/entries")
        links.write.mode("overwrite").parquet(f"{output}/links")
        quarantined_lines(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
        return spark.read.parquet(f"{output}/entries")
    return merged


# --- load report -----------------------------------------------------------------------------------------

ENTRY_LOAD_REPORT_SQL = f"""
WITH p AS ({_PARSED_LINES_SQL}), h AS (SELECT file_name, count(*) AS lines FROM entry_files GROUP BY file_name)
SELECT h.file_name, CAST(h.lines AS BIGINT) AS lines,
       CAST(count(p.file_name) FILTER (WHERE p.reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE p.reason = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE p.reason = 'field_count') AS BIGINT) AS field_count,
       CAST(count(*) FILTER (WHERE p.reason = 'bad_id') AS BIGINT) AS bad_id,
       CAST(count(*) FILTER (WHERE p.reason = 'missing_medal') AS BIGINT) AS missing_medal
FROM h LEFT JOIN p USING (file_name) GROUP BY h.file_name, h.lines
"""


def entry_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Per landed file: its lines, the lines loaded and the lines set aside by reason.

    lines = 1 header + loaded + blank + field_count + bad_id + missing_medal for every file, so the report
    shows at a glance which files need repair. One scan and one aggregation.
    """
    text = line_text(F.col("line"))
    outcome = F.when(F.col("line_no") == 1, F.lit("header")).otherwise(
        F.coalesce(reject_reason(text, csv_fields(text)), F.lit("loaded"))
    )
    r = F.col("outcome")
    return (
        entry_lines(spark, source)
        .select("file_name", outcome.alias("outcome"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *[F.count_if(r == kind).alias(kind) for kind in ("loaded", "blank", "field_count", "bad_id", "missing_medal")],
        )
    )


# --- identity resolution ---------------------------------------------------------------------------------


def athlete_profiles(entries: DataFrame, id_column: str = "athlete_id") -> DataFrame:
    """Per athlete: folded name (trimmed, inner spaces collapsed, upper case), decoded sex, birth years
    (Games year minus age) and committees."""
    age = integer_or_null(F.col("age").cast("string"), "int")
    return (
        entries.select(
            F.col(id_column).alias("id"),
            F.upper(F.regexp_replace(trim_ws("name"), r"\s+", " ")).alias("name_key"),
            F.col("name"),
            unquote(F.col("sex")).alias("sex"),
            (F.col("year") - age).alias("birth_year"),
            F.col("noc"),
        )
        .groupBy("id", "name_key", "sex")
        .agg(
            F.min("name").alias("name"),
            F.array_sort(F.collect_set("birth_year")).alias("birth_years"),
            F.array_sort(F.collect_set("noc")).alias("committees"),
        )
    )


def athlete_identity_resolution(spark: SparkSession, source: str, tolerance: int = 1) -> DataFrame:
    """Link athletes of the landed entry files to athletes of the entry table who are the same person
    under another id.

    Candidates must agree on folded name and sex and have birth years (Games year minus age) within
    ``tolerance``; blocking on all three keeps every candidate group small. Each link reports whether
    the two also share a committee. Returns (file_athlete_id, athlete_id, name, sex, birth_year_gap,
    shared_committee).
    """
    landed = typed_entries(parse_entry_lines(entry_lines(spark, source)))
    table = read_table(spark, source, ENTRY_TABLE)
    left = athlete_profiles(landed).select(
        F.col("id").alias("file_athlete_id"), "name_key", "sex", "name", F.explode("birth_years").alias("by"), F.col("committees").alias("c_file")
    )
    right = athlete_profiles(table).select(
        F.col("id").alias("athlete_id"), "name_key", "sex", F.explode("birth_years").alias("by_t"), F.col("committees").alias("c_table")
    )
    shifted = left.select("*", F.explode(F.sequence(F.col("by") - tolerance, F.col("by") + tolerance)).alias("by_t"))
    pairs = shifted.join(right, ["name_key", "sex", "by_t"]).filter(F.col("file_athlete_id") != F.col("athlete_id"))
    return pairs.groupBy("file_athlete_id", "athlete_id", "name", "sex").agg(
        F.min(F.abs(F.col("by") - F.col("by_t"))).alias("birth_year_gap"),
        F.max(F.arrays_overlap("c_file", "c_table")).alias("shared_committee"),
    )
