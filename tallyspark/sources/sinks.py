"""Result sinks: named tables, CSV exports and JSON Lines documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV export options: a header, doubled quotes, white space kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def replace_table(df: DataFrame, target: str) -> None:
    """Create or replace a named result: a catalog table, or a Parquet folder when ``target`` is a path."""
    if "/" in target or ":" in target:
        df.write.mode("overwrite").parquet(target)
    else:
        df.write.mode("overwrite").saveAsTable(target)


def export_csv(df: DataFrame, path: str, order_by=None) -> None:
    """Write a result as CSV with a header, replacing earlier output.

    With ``order_by`` the rows are range-partitioned and sorted, so the part files read in name order
    give the rows in that order; no single task has to hold the whole result.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per line, replacing earlier output."""
    df.write.mode("overwrite").json(path)
