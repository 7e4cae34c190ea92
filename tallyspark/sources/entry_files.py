"""Landed CSV entry files, stored as one row per raw line: parsing, typing and quarantine.

Each landed file starts with a header line, followed by lines of 15 comma-separated fields in the order of
the entry table's first 15 columns. Fields may be enclosed in double quotes, with doubled quotes inside.
A line is loaded when it has exactly 15 fields, an integer first field and a non-empty 15th field;
every other line except the header is set aside with a reason.

Parsing is one projection per line with built-in expressions (a regular-expression tokenizer and
``transform``), so it runs in generated code and never needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import decimal_or_null, integer_or_null

# The fixed schema of an entry line: field name and type, in file order.
ENTRY_FIELDS = [
    ("athlete_id", "bigint"), ("name", "string"), ("sex", "string"), ("age", "int"), ("height", "double"),
    ("weight", "double"), ("team", "string"), ("noc", "string"), ("games", "string"), ("year", "int"),
    ("season", "string"), ("city", "string"), ("sport", "string"), ("event", "string"), ("medal", "string"),
]

# One CSV field per match, after a comma (one is put before the line): a quoted field with doubled quotes inside
# that ends at the next comma, or else a run of non-commas. Possessive repeats keep long fields off the stack.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# Reasons for setting a line aside, in the order they are tested.
REASONS = ("blank", "field_count", "bad_id", "missing_medal")


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote_field(f: Column) -> Column:
    """A CSV field's value: enclosing quotes removed and doubled quotes undone; unquoted fields unchanged."""
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(quoted, F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)


def csv_fields(text: Column) -> Column:
    """The decoded fields of one CSV line as an array of strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1), unquote_field)


def reject_reason(text: Column, fields: Column) -> Column:
    """Why a line cannot be loaded, or null when it can."""
    n = F.size(fields)
    return (
        F.when(text == "", F.lit("blank"))
        .when(n != len(ENTRY_FIELDS), F.lit("field_count"))
        .when(integer_or_null(F.get(fields, 0)).isNull(), F.lit("bad_id"))
        .when(F.get(fields, 14) == "", F.lit("missing_medal"))
    )


def parse_entry_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason`` to (file_name, line_no, line) rows; header lines are dropped."""
    body = lines.filter(F.col("line_no") != 1)
    text = line_text(F.col("line"))
    return body.withColumn("_text", text).withColumn("fields", csv_fields(F.col("_text"))).withColumn(
        "reason", reject_reason(F.col("_text"), F.col("fields"))
    ).drop("_text")


def _typed_field(i: int, name: str, kind: str) -> Column:
    f = F.get(F.col("fields"), i)
    if kind == "bigint":
        return integer_or_null(f, "bigint").alias(name)
    if kind == "int":
        return integer_or_null(f, "int").alias(name)
    if kind == "double":
        return decimal_or_null(f).alias(name)
    if name == "medal":
        return F.when(f != "NA", f).alias(name)
    return f.alias(name)


def typed_entries(parsed: DataFrame) -> DataFrame:
    """Loaded lines with the fixed schema: numbers typed (``NA`` or non-numbers give null), text kept as is."""
    ok = parsed.filter(F.col("reason").isNull())
    return ok.select("file_name", "line_no", *[_typed_field(i, n, k) for i, (n, k) in enumerate(ENTRY_FIELDS)])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their file, line number, reason and raw text."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def read_participations(spark, path: str) -> DataFrame:
    """Landed CSV entry files read directly from storage: one row per line with its file and line number,
    then parsed, typed and validated as above (quarantined lines are dropped here; use
    ``parse_entry_lines`` on ``read_lines`` to keep them).

    Reading lines rather than using the CSV reader keeps the field count of every line visible, so short
    and long rows are rejected instead of being padded or cut.
    """
    return typed_entries(parse_entry_lines(read_lines(spark, path)))


def read_lines(spark, path: str) -> DataFrame:
    """(file_name, line_no, line) for text files under ``path``; line numbers start at 1 in every file.

    Numbering needs the lines of one file in order, so each file is read whole by one task
    (``wholetext``); landed files are bounded in size (a few thousand lines each).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.split(F.col("value"), "\n").alias("pieces")
    )
    # A final newline leaves an empty piece after it, which is not a line of the file.
    last = F.size("pieces") - 1
    return (
        files.select("file_name", last.alias("_last"), F.posexplode("pieces").alias("pos", "line"))
        .filter(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    )
