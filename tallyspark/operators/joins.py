"""Joins for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, salt_by: str, salts: int = SALTS, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row for each ``key``.

    The rows of one key are dealt out by a hash of ``salt_by`` and each part meets a copy of the key's row, so a key
    that many rows share keeps several tasks busy. ``per_key`` should be much smaller than ``rows``. ``how`` is inner or left.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(salts)).cast("int"))
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
