"""Reproducible stratified sampling.

Each row is kept when a seeded hash of all its columns falls below the stratum's fraction. The draw depends
only on the row's content and the seed, not on partitioning or task retries, so a re-run (or a lost and
recomputed partition) draws the same rows. Every stratum is sampled at its own rate without counting or
collecting it first, so a stratum holding a large share of the rows needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform_of_row(df: DataFrame, seed: int):
    """A deterministic number in [0, 1) per row, from a seeded 64-bit hash of every column."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_SCALE)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, fractions: dict | None = None) -> DataFrame:
    """Rows kept with probability ``fraction`` (or ``fractions[stratum value]``) per stratum, reproducibly.

    The result is a sub-multiset of the input; exact copies of a row are kept or dropped together.
    """
    u = uniform_of_row(df, seed)
    rate = F.lit(fraction)
    if fractions:
        rate = F.coalesce(F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(v))])[F.col(stratum)], rate)
    return df.filter(u < rate)
