"""Projection, unwinding of list fields, indicator columns and type casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import split_list


def project(df: DataFrame, columns: dict[str, str | Column] | list[str]) -> DataFrame:
    """Pick, reorder and rename columns; values may be names, nested paths (``a.b``) or expressions."""
    if isinstance(columns, dict):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    return df.select(*columns)


def unwind(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per array element; a null or empty array gives no row."""
    alias = alias or column
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.col(column)).alias(alias))


def unwind_pairs(df: DataFrame, left: str, right: str, left_alias=None, right_alias=None) -> DataFrame:
    """One row per (left element, right element) pair within each row; the product stays inside one row."""
    left_alias = left_alias or left
    right_alias = right_alias or right
    others = [c for c in df.columns if c not in (left, right)]
    return df.select(*others, F.explode(F.col(left)).alias(left_alias), F.col(right)).select(
        *others, left_alias, F.explode(F.col(right)).alias(right_alias)
    )


def indicators(df: DataFrame, column: str | Column, values, prefix: str = "is_") -> DataFrame:
    """One 0/1 column per listed value; every flag is 0 for other values and for null."""
    c = F.col(column) if isinstance(column, str) else column
    return df.withColumns({f"{prefix}{v.lower()}": F.when(c == v, 1).otherwise(0) for v in values})


def split_multivalue(df: DataFrame, columns, sep: str = ",") -> DataFrame:
    """Replace comma-joined text columns by arrays (see ``functions.split_list``)."""
    return df.withColumns({c: split_list(c) for c in columns})


def strip_chars(df: DataFrame, columns, chars: str = '"') -> DataFrame:
    """Remove every occurrence of the given characters from the listed text columns."""
    return df.withColumns({c: F.translate(F.col(c), chars, "") for c in columns})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns, giving null where text does not convert."""
    return df.withColumns({c: F.col(c).try_cast(t) if t != "string" else F.col(c).cast("string") for c, t in types.items()})


def row_total(df: DataFrame, columns=("gold", "silver", "bronze"), name: str = "total") -> DataFrame:
    """Add the sum of the listed count columns."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c)
    return df.withColumn(name, total)
