"""Medal decoding and counting.

The entry export stores the medal as text. A few values still carry CSV quotes (``"Gold"``), and missing
medals are ``NA``, empty or null. After removing one pair of quotes, only the exact, case-sensitive
values below are medals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import unquote

# The medal values, best first.
MEDALS = ("Gold", "Silver", "Bronze")


def medal_of(c: Column | str = "medal") -> Column:
    """The decoded medal text (quotes removed); not yet restricted to the three medal values."""
    return unquote(c)


def raw_value_is(column: str, *values: str) -> Column:
    """True when the raw text decodes to one of ``values``: the value itself or the value in CSV quotes.

    Equivalent to ``unquote(column).isin(values)``, but written on the stored column so that Spark can
    push it into the Parquet scan.
    """
    return F.col(column).isin(*[x for v in values for x in (v, f'"{v}"')])


def is_medal(column: str = "medal") -> Column:
    """True for rows holding any medal."""
    return raw_value_is(column, *MEDALS)


def medal_flag(decoded: Column, kind: str) -> Column:
    """1 when the decoded medal equals ``kind`` exactly, else 0 (null included)."""
    return F.when(decoded == kind, F.lit(1)).otherwise(F.lit(0))


def medal_counts(decoded: Column) -> list[Column]:
    """Aggregates gold, silver and bronze: rows with each medal, zeros kept, as bigint."""
    return [F.count_if(decoded == kind).alias(kind.lower()) for kind in MEDALS]


def total_of(gold: str = "gold", silver: str = "silver", bronze: str = "bronze") -> Column:
    return (F.col(gold) + F.col(silver) + F.col(bronze)).alias("total")
