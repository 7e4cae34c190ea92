"""Row filters with the null handling of document-store predicates made explicit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, **conditions) -> DataFrame:
    """Keep rows where every named column equals its value exactly (case-sensitive); conditions are ANDed."""
    if not conditions:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.filter(cond)


def filter_contains(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose array column holds ``value``; an array matches if any element does."""
    return df.filter(F.array_contains(F.col(column), F.lit(value)))


def filter_excludes(df: DataFrame, column: str, *values) -> DataFrame:
    """Drop a whole row when any element of its array equals one of ``values`` (the empty string, if none are given);
    null arrays pass."""
    return df.filter(~F.coalesce(F.arrays_overlap(F.col(column), F.array(*map(F.lit, values or ("",)))), F.lit(False)))


def filter_nonempty(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where a column is the empty string; nulls pass (applied after unwinding)."""
    cond = reduce(lambda a, b: a & b, [~F.col(c).eqNullSafe("") for c in columns], F.lit(True))
    return df.filter(cond)


def drop_incomplete(df: DataFrame, column: str = "medal") -> DataFrame:
    """Drop rows whose last field is absent or empty, as a short source row leaves it.

    Apply to raw text before ``NA`` markers are turned into nulls.
    """
    return df.filter(F.col(column).isNotNull() & (F.col(column) != ""))
