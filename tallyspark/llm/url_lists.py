"""Filtering crawled URLs by dated lists.

A blocklist changes over time, and a capture should be judged by the list as it stood when the page was fetched.
Dated entries become validity intervals: an addition holds until the next removal of the same domain from the same
list. Each host gets the intervals of its own and its parent domains once, and every capture is then compared with
the intervals of its host at its fetch time. Captures meet one row per host, so the result never multiplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_spread


def url_host(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and closing dot; null if it has none."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, since, until) from dated ``entries`` (list, domain, changed_at, listed).

    ``until`` is exclusive and null while the entry still holds. Of several changes at one moment an addition
    wins. Entries with a null list, domain, time or flag are ignored.
    """
    known = entries.select(
        "list", F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "changed_at", F.col("listed").cast("boolean").alias("listed")
    ).dropna()
    changes = known.groupBy("list", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "domain").orderBy("changed_at")
    # Only changes of state count, so that a repeated addition doesn't cut an interval in two.
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(order)).filter("listed != was")
    return turns.withColumn("until", F.lead("changed_at").over(order)).filter("listed").select(
        "domain", "list", F.col("changed_at").alias("since"), "until"
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with host, lists and allowed.

    ``lists`` names the lists that held the host or a parent domain at the fetch time, sorted; ``allowed`` is true if
    there are none. A capture without a host is on no list. One without a fetch time is judged by the lists'
    latest state. Every row is kept; input columns named host, lists or allowed are replaced. Empty lists allow
    everything.
    """
    rows = captures.drop("host", "lists", "allowed").withColumn("host", url_host(F.col("url")))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = rows.select("host").filter("host is not null").distinct()
    held = (
        hosts.select("host", F.explode(domains).alias("domain"))
        .join(list_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("list", "since", "until")).alias("_intervals"))
    )
    at = F.col("fetched_at")
    holds = lambda x: F.when(at.isNull(), x["until"].isNull()).otherwise((x["since"] <= at) & (x["until"].isNull() | (at < x["until"])))
    lists = F.array_sort(F.array_distinct(F.transform(F.filter("_intervals", holds), lambda x: x["list"])))
    return (
        join_spread(rows, held, "host", "url", how="left")
        .withColumn("lists", F.coalesce(lists, F.array().cast("array<string>")))
        .withColumn("allowed", F.size("lists") == 0)
        .drop("_intervals")
        .select(*captures.drop("host", "lists", "allowed").columns, "host", "lists", "allowed")
    )
