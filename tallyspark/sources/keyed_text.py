"""Keyed text results: one line per row, a comma-joined key, a tab, then comma-joined values.

This is the layout in which the batch chains store their stage results. Fields are CSV-quoted where they
hold commas or quotes (quotes doubled inside), missing values are written as ``NA``, and white space is
kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import decimal_or_null, integer_or_null

# CSV options for both directions: doubled quotes, no trimming, NA for null.
WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "NA",
}
READ_OPTIONS = {"quote": '"', "escape": '"'}


def keyed_lines(df: DataFrame, keys, values=()) -> DataFrame:
    """One ``value`` column per row: CSV key, then a tab and the CSV values when there are any."""
    key = F.to_csv(F.struct(*[F.col(c) for c in keys]), WRITE_OPTIONS)
    if not values:
        return df.select(key.alias("value"))
    value = F.to_csv(F.struct(*[F.col(c) for c in values]), WRITE_OPTIONS)
    return df.select(F.concat_ws("\t", key, value).alias("value"))


def write_keyed_text(df: DataFrame, path: str, keys, values=()) -> None:
    """Write keyed text lines; fails when ``path`` already exists. Row order within and across files
    follows the order of ``df`` (sort it first)."""
    keyed_lines(df, keys, values).write.mode("error").text(path)


def _typed(c, spark_type: str):
    if spark_type in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        return integer_or_null(c, "int" if spark_type in ("int", "integer") else spark_type)
    if spark_type in ("double", "float"):
        return decimal_or_null(c)
    return c


def parse_keyed_lines(lines: DataFrame, key_schema: list[tuple[str, str]], value_schema: list[tuple[str, str]] = ()) -> DataFrame:
    """Parse a ``value`` text column of keyed lines into typed columns.

    The line is split at its last tab, so a key field that holds a tab still loads. Fields are first
    read as text and then converted, so that ``NA`` and other non-numbers become null instead of failing.
    """
    line = F.col("value")
    if value_schema:
        key_text = F.regexp_extract(line, r"^(.*)\t([^\t]*)$", 1)
        value_text = F.regexp_extract(line, r"^(.*)\t([^\t]*)$", 2)
    else:
        key_text, value_text = line, None

    def as_strings(schema):
        return ", ".join(f"`{n}` string" for n, _ in schema)

    parsed = lines.select(
        F.from_csv(key_text, as_strings(key_schema), READ_OPTIONS).alias("_k"),
        *([F.from_csv(value_text, as_strings(value_schema), READ_OPTIONS).alias("_v")] if value_schema else []),
    )
    cols = [_typed(F.col(f"_k.`{n}`"), t).alias(n) for n, t in key_schema]
    cols += [_typed(F.col(f"_v.`{n}`"), t).alias(n) for n, t in value_schema]
    return parsed.select(*cols)


def read_keyed_text(spark: SparkSession, path: str, key_schema, value_schema=()) -> DataFrame:
    """Load keyed text files written by ``write_keyed_text`` (or the same layout from elsewhere)."""
    return parse_keyed_lines(spark.read.text(path), key_schema, value_schema)
